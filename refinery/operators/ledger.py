"""Ranges of generated keys, given to one owner each and never given again.

The ledger holds one row per table: the highest key ever given and the last owner's range. It is kept in
two slots that are written in turn, so a write that breaks off leaves the other slot as it was, and
reserving a range costs the same however many were reserved before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from refinery.operators.keys import assign_keys
from refinery.session import materialize
from refinery.sources.tables import read_or_empty

LEDGER = "name STRING, owner STRING, first_key BIGINT, highest BIGINT, version BIGINT"


class KeyLedger:
    """Highest keys below ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _rows(self) -> list[Row]:
        slots = [read_or_empty(self.spark, f"{self.path}/slot-{i}", LEDGER).collect() for i in range(2)]
        return max(slots, key=lambda rows: rows[0]["version"] if rows else 0)

    def highest(self, name: str) -> int:
        """Highest key ever given for the table ``name``, 0 at first."""
        return next((r["highest"] for r in self._rows() if r["name"] == name), 0)

    def reserve(self, name: str, owner: str, count: int, above: int = 0) -> int:
        """First of ``count`` keys after the highest one given, which is taken for ``above`` at least.

        The last owner of a table's range gets the same first key when it asks again, as a job or a stream's
        batch does that is repeated after a failure.
        """
        rows = self._rows()
        held = {r["name"]: (r["owner"], r["first_key"], r["highest"]) for r in rows}
        last_owner, last_first, highest = held.get(name, (None, None, 0))
        first = last_first if last_owner == owner else max(highest, above) + 1
        if held.get(name) != (owner, first, first + count - 1):
            held[name] = (owner, first, first + count - 1)
            version = rows[0]["version"] + 1 if rows else 1
            # one file, which appears as a whole or not at all
            self.spark.createDataFrame([(k, *v, version) for k, v in held.items()], LEDGER).coalesce(1).write.mode("overwrite").parquet(
                f"{self.path}/slot-{version % 2}")
        return first


def keep_keys(rows: DataFrame, stored: DataFrame, on: list[str], id_col: str, order: list[str], ledger: KeyLedger, name: str, owner: str) -> DataFrame:
    """``rows`` with the key that ``stored`` has for their columns ``on`` (NULL equal to NULL); the others
    get new keys from ``ledger``, in the total order ``order``.

    Only new rows are numbered and sorted. Keys of stored rows that are gone are not given again.
    """
    known = stored.select(*[F.col(c).alias(f"__known_{c}") for c in on], id_col)
    joined = materialize(rows.join(known, [F.col(c).eqNullSafe(F.col(f"__known_{c}")) for c in on], "left").select(*rows.columns, id_col))
    fresh = joined.filter(F.col(id_col).isNull()).drop(id_col)
    kept, count = joined.filter(F.col(id_col).isNotNull()), fresh.count()
    if not count:
        return kept
    return kept.unionByName(assign_keys(fresh, order, id_col, start=ledger.reserve(name, owner, count)))
