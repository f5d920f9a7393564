"""Reference (dimension) tables: static members, members in first-seen order, key lookups and
get-or-create upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from refinery.operators.keys import assign_keys


def static_dimension(spark: SparkSession, id_col: str, columns: dict[str, list], id_start: int = 1,
                     types: dict[str, str] | None = None) -> DataFrame:
    """A small literal dimension: IDs ``id_start..`` in list order plus parallel columns."""
    names = list(columns)
    lengths = {len(v) for v in columns.values()}
    if len(lengths) != 1:
        raise ValueError("dimension columns must have the same length")
    n = lengths.pop()
    types = types or {}
    schema = StructType([StructField(id_col, LongType(), False)] + [
        StructField(c, LongType() if types.get(c) == "long" else StringType(), True) for c in names])
    rows = [(id_start + i, *[columns[c][i] for c in names]) for i in range(n)]
    return spark.createDataFrame(rows, schema)


def first_seen_dimension(df: DataFrame, value_col: str | Column, order_col: str, id_col: str,
                         name_col: str, at_most: int | None = None) -> DataFrame:
    """Every distinct value once, NULL included as a member, numbered ``1..n`` by the smallest
    ``order_col`` among its rows; equal first positions put NULL first, then values in ascending
    binary order.

    The distinct values are found with a grouped ``min`` (partial on the map side), so the work
    is one shuffle of at most one row per value and task. ``at_most`` passes a guaranteed
    bound on the number of members to ``assign_keys``.
    """
    value = F.col(value_col) if isinstance(value_col, str) else value_col
    members = df.groupBy(value.alias(name_col)).agg(F.min(order_col).alias("__first"))
    keyed = assign_keys(members, [F.col("__first").asc_nulls_last(), F.col(name_col).asc_nulls_first()], id_col,
                        at_most=at_most)
    return keyed.select(id_col, name_col)


def attach_key(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str | Column, str]], id_col: str,
               null_safe: bool, small_dim: bool = False) -> DataFrame:
    """Left-join ``dim``'s ``id_col`` onto ``fact`` through ``(fact column, dim column)`` pairs.

    ``null_safe`` makes NULL match a NULL member (derived dimensions hold NULL as a member);
    without it a NULL label gets no ID. ``dim`` must be unique on its join columns, so the fact
    keeps its row count. ``small_dim`` marks a dimension of known, fixed size for broadcast;
    otherwise adaptive execution picks broadcast or a skew-split sort-merge join from the
    measured sizes.
    """
    right = dim.select(*[F.col(d).alias(f"__dim_{i}") for i, (_, d) in enumerate(on)], F.col(id_col))
    if small_dim:
        right = F.broadcast(right)
    cond = None
    for i, (f, _) in enumerate(on):
        fc = F.col(f) if isinstance(f, str) else f
        term = fc.eqNullSafe(F.col(f"__dim_{i}")) if null_safe else fc == F.col(f"__dim_{i}")
        cond = term if cond is None else cond & term
    joined = fact.join(right, cond, "left")
    return joined.drop(*[f"__dim_{i}" for i in range(len(on))])


def new_members(existing: DataFrame, incoming: DataFrame, name_col: str, order: Sequence[str]) -> DataFrame:
    """Distinct non-NULL names of ``incoming`` equal to no name of ``existing`` (exactly), each
    with the smallest ``order`` struct among its rows as ``__first``."""
    firsts = (incoming.filter(F.col(name_col).isNotNull())
                      .groupBy(name_col).agg(F.min(F.struct(*order)).alias("__first")))
    known = existing.select(F.col(name_col)).filter(F.col(name_col).isNotNull()).distinct()
    return firsts.join(known, name_col, "left_anti")


def upsert_dimension(existing: DataFrame, incoming: DataFrame, name_col: str, id_col: str,
                     order: Sequence[str], next_id: int, extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows to append so that every name of ``incoming`` has a member: new names numbered
    ``next_id, next_id+1, ...`` in order of their first ``order`` value.

    Running it again with the appended rows in ``existing`` returns no rows.
    """
    fresh = new_members(existing, incoming, name_col, order)
    keyed = assign_keys(fresh, [F.col("__first"), F.col(name_col)], id_col, start=next_id)
    cols = [F.col(id_col), F.col(name_col)] + [v.alias(k) for k, v in (extra or {}).items()]
    return keyed.select(*cols)


def find_ids(dim: DataFrame, name_col: str, name: str, id_col: str) -> DataFrame:
    """IDs of every member whose name equals ``name`` exactly (case and white space count)."""
    return dim.filter(F.col(name_col) == F.lit(name)).select(id_col)


def smallest_id_per_name(dim: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """One row per name with its smallest ID: the ID other jobs use when a name repeats."""
    return dim.groupBy(name_col).agg(F.min(id_col).alias(id_col))
