"""Generated keys: dense surrogate keys in a given order, and the highest key of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.session import materialize

_SEQ = "__key_seq"
_PART = "__key_part"
_OFFSET = "__key_offset"
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_keys(df: DataFrame, order: Sequence[str | Column], id_col: str, start: int = 1,
                num_partitions: int | None = None, at_most: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps in the given total order.

    A global ``row_number`` window would pull every row into one task. Instead the rows are
    range-partitioned on the order (so partition ``i`` holds only keys below partition ``i+1``),
    sorted within each partition and given a per-partition sequence number. The result is
    checkpointed, so that every later use sees the same numbering even after a lost executor.
    Each partition's offset is the running sum of the row counts of the partitions before it:
    a table of one row per partition, broadcast back to the rows.

    ``order`` must be total (no two rows equal in it) for the numbering to be deterministic.
    The key column is appended last.

    ``at_most`` is a bound on the row count that the caller guarantees by construction (such
    as a fixed set of labels). Such a table is numbered by one ``row_number`` window: a single
    task over at most that many rows, with no checkpoint.
    """
    if at_most is not None:
        order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
        numbered = F.row_number().over(Window.orderBy(*order_cols)) + F.lit(start - 1)
        return df.withColumn(id_col, numbered.cast("long"))
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = (df.repartitionByRange(max(1, n), *order_cols)
                 .sortWithinPartitions(*order_cols)
                 .withColumn(_SEQ, F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    part = F.shiftright(F.col(_SEQ), _ROW_BITS)
    counts = ordered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("n").over(running), F.lit(0)).alias(_OFFSET))
    row_in_part = F.col(_SEQ) - F.shiftleft(F.col(_PART), _ROW_BITS)
    keyed = (ordered.withColumn(_PART, part)
                    .join(F.broadcast(offsets), _PART)
                    .withColumn(id_col, (F.lit(start) + F.col(_OFFSET) + row_in_part).cast("long")))
    return keyed.select(*[F.col(f"`{c}`") for c in df.columns], id_col)


def max_key(df: DataFrame, id_col: str) -> int:
    """Highest value of ``id_col``, 0 for an empty table; new IDs are allocated after it."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
