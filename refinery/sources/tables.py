"""Named Parquet tables below one root folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("parking_meters", "survey_responses", "incident_reports", "collision_reports")
AUDIT_TABLES = ("landed_files", "file_registry", "run_log", "file_categories", "error_messages")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``: a ``<name>.parquet`` file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with the schema stored in its Parquet footers."""
    return spark.read.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet folder at ``path``, or no rows if it was never written. Any other fault is
    raised, since a table taken for empty would start its IDs and versions again."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Releases:
    """Complete states of a group of tables below ``path``, of which readers see the newest.

    A release is a folder of its own that counts once ``commit`` has logged it. A load that breaks off
    leaves the release before it in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> str | None:
        """Folder of the newest release."""
        log = read_or_empty(self.spark, f"{self.path}/releases", "number BIGINT, folder STRING")
        row = log.orderBy(F.desc("number")).first()
        return f"{self.path}/{row['folder']}" if row else None

    def new(self) -> str:
        """Folder for the tables of the next release."""
        return f"{self.path}/tables-{uuid.uuid4().hex[:12]}"

    def commit(self, folder: str) -> None:
        """Make ``folder`` the current release."""
        log = read_or_empty(self.spark, f"{self.path}/releases", "number BIGINT, folder STRING")
        number = (log.agg(F.max("number")).first()[0] or 0) + 1
        self.spark.createDataFrame([(number, folder.rsplit("/", 1)[1])], "number BIGINT, folder STRING").coalesce(1).write.mode("append").parquet(
            f"{self.path}/releases")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema, so a drifted file fails at the scan."""
    from refinery.sources.schemas import DECLARED

    return spark.read.schema(DECLARED[name]).parquet(table_path(root, name))


def write_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet", order: list[str] | None = None) -> None:
    """Write several tables below ``root`` (``<root>/<name>``), in ``order`` when given (parents
    before the tables that refer to them)."""
    for name in order or list(tables):
        df = tables[name]
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            from refinery.sources.csv import write_csv

            write_csv(df, f"{root.rstrip('/')}/{name}")
        else:
            writer.format(fmt).save(f"{root.rstrip('/')}/{name}")
