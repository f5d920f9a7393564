"""Session helpers: a tuned SparkSession, the checkpoint folder and per-run working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.refinery.workspace"


def build_session(app_name: str = "refinery", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs are written for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join partitions and
    turns joins with a small measured side into broadcast joins at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.driver.memory": "16g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session without it gets a
    fresh folder of its own, since a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running refinery jobs")
        configured = tempfile.mkdtemp(prefix="refinery-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where several later plans must see exactly the same rows (generated keys), and where a
    lost executor must not force a recomputation that could differ.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, name: str = "run") -> str:
    """A new, empty folder for the outputs of one job run.

    ``spark.refinery.workspace`` names the parent folder; without it the runs go below the
    checkpoint folder, which is shared storage on a cluster.
    """
    parent = spark.conf.get(WORKSPACE_CONF, None)
    if not parent:
        parent = checkpoint_dir(spark).rstrip("/") + "/refinery-work"
    path = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
