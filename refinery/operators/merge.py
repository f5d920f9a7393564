"""A persistent latest-version table that batches are merged into when it is read.

A merge writes the rows of its batch only, and a deletion only the keys that go; the rows already stored
are neither read nor written. Readers put the changes since the last compaction together: per key the
latest version that no later deletion covers. ``compact`` writes the table out as a whole, so that later
reads start from there.

Each change is a folder that counts once a small log names it. A change that breaks off before that
leaves no trace, and one that is repeated under its tag, as a stream does after a restart, replaces itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.versions import latest_versions
from refinery.sources.tables import read_or_empty

LOG_SCHEMA = "version BIGINT, kind STRING, tag STRING"
ROWS, KEYS, WHOLE = "rows", "deleted", "whole"
_VERSION, _GONE = "__merge_version", "__merge_gone"


class VersionedTable:
    """Latest versions below ``path``: one row per ``key``, the greatest in ``order``. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], order: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = list(order)

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/_log", LOG_SCHEMA)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version}"

    def last_version(self) -> int:
        return self._log().agg(F.max("version")).first()[0] or 0

    def _write(self, df: DataFrame, kind: str, version: int | None, tag: str | None) -> int:
        if version is None:
            known = self._log().agg(F.max("version").alias("last"), F.max(F.when(F.col("tag") == tag, F.col("version"))).alias("own")).first()
            version = known["own"] or (known["last"] or 0) + 1
        df.write.mode("overwrite").parquet(self._folder(kind, version))
        self.spark.createDataFrame([(version, kind, tag)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        return version

    def merge(self, batch: DataFrame, version: int | None = None, tag: str | None = None, one_per_key: bool = False) -> int:
        """Merge ``batch`` and return its version. ``one_per_key`` tells that no key repeats in it, so that it is
        written without a shuffle.

        ``tag`` names the batch (a stream's checkpoint and batch ID): merged again under the same tag, it
        takes the place of what it wrote before. Without a known tag or ``version`` it is the next version.
        """
        return self._write(batch if one_per_key else latest_versions(batch, self.key, self.order), ROWS, version, tag)

    def delete(self, keys: DataFrame, tag: str | None = None) -> int:
        """Delete the rows of ``keys`` as they are now; rows merged later under such a key are new."""
        return self._write(keys.select(*self.key).distinct(), KEYS, None, tag)

    def compact(self) -> int:
        """Write the table out as it is read now."""
        return self._write(self.read(), WHOLE, None, None)

    def read(self, schema: str | None = None) -> DataFrame:
        """The table after all changes; ``schema`` is that of a table without any."""
        log = {(r["version"], r["kind"]) for r in self._log().collect()}
        start = max((v for v, kind in log if kind == WHOLE), default=0)
        log = sorted(x for x in log if x[0] >= start)

        def parts(*kinds: str) -> list[DataFrame]:
            return [self.spark.read.parquet(self._folder(kind, v)).withColumn(_VERSION, F.lit(v)) for v, kind in log if kind in kinds]

        rows, deleted = parts(ROWS, WHOLE), parts(KEYS)
        if not rows:
            if schema is None:
                raise ValueError(f"table {self.path} is empty")
            return self.spark.createDataFrame([], schema)
        found = reduce(DataFrame.unionByName, rows)
        if deleted:
            gone = reduce(DataFrame.unionByName, deleted).groupBy(*[F.col(k).alias(f"__gone_{k}") for k in self.key]).agg(F.max(_VERSION).alias(_GONE))
            same = [F.col(k).eqNullSafe(F.col(f"__gone_{k}")) for k in self.key]
            found = found.join(gone, [*same, F.col(_VERSION) < F.col(_GONE)], "left_anti")
        found = found.drop(_VERSION)
        return found if len(rows) == 1 else latest_versions(found, self.key, self.order)
