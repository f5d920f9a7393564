"""Latest-version selection for revised feeds, and reports of keys held by several rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__latest"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_versions(df: DataFrame, key: Sequence[str], order: Sequence[str],
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (NULL lowest), then in the remaining
    columns, so ties are broken the same way whatever the input order or batching.

    This is a grouped ``max`` over a struct that leads with the ordering columns. The aggregate
    runs partially on the map side, so repeated and revised rows of a hot key collapse before
    the shuffle instead of being shipped to one task. Running it again on its own output, or on
    its output plus older rows, returns the same rows: the merge law of an upsert target.

    ``carry`` adds columns computed from each input row (such as its rule violations) after
    all input columns, so they travel with the chosen row without affecting the choice.
    Checking rows before the merge keeps later filters on a single column instead of on many
    fields re-aliased out of the struct, which keeps the optimizer's work small.
    """
    key = list(key)
    carry = carry or {}
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = F.struct(*[_q(c).alias(c) for c in [*order, *rest]], *[v.alias(k) for k, v in carry.items()])
    picked = df.groupBy(*[_q(k) for k in key]).agg(F.max(ranked).alias(_PICK))
    return picked.select(*[_q(k) if k in key else F.col(f"{_PICK}.`{k}`").alias(k) for k in [*df.columns, *carry]])


def repeated_keys(df: DataFrame, key: Sequence[str], version_col: str | None = None) -> DataFrame:
    """Keys held by two or more rows, with ``row_count`` and ``distinct_rows`` (whole rows,
    NULL equal to NULL), and ``versions``, the distinct values of ``version_col``, when given.

    Exact repeats are first folded by grouping on every column (map-side, so a key with many
    identical copies costs one row per task), then the folded rows are grouped by key.
    """
    key = list(key)
    folded = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    aggs = [F.sum("__copies").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows")]
    if version_col:
        aggs.append(F.count_distinct(_q(version_col)).cast("long").alias("versions"))
    out = folded.groupBy(*[_q(k) for k in key]).agg(*aggs)
    return out.filter(F.col("row_count") >= 2)
