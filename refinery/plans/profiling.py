"""Profiles of the raw sources: blank and NULL shares per column, exact and approximate
distinct counts, approximate quantiles, duplicate rates and stored sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.columns import is_blank
from refinery.sources.files import table_sizes
from refinery.sources.tables import RAW_TABLES, read_table, table_path

PROFILED_TABLES = RAW_TABLES + ("landed_files", "file_registry", "run_log", "file_categories", "error_messages")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _q(c: str) -> F.Column:
    return F.col(f"`{c}`")


def blank_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blank strings and the filled share of every column: one aggregate pass,
    then the one-row result is unpivoted on the executors."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(_q(f.name).isNull()).alias(f"n{i}"))
        blank = F.count_if(is_blank(_q(f.name))) if f.dataType.typeName() == "string" else F.lit(0).cast("long")
        aggs.append(blank.alias(f"b{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"),
                                 F.col(f"b{i}").cast("long").alias("blank_count"))
                        for i, f in enumerate(df.schema.fields)])
    long = wide.select(F.col("__rows").cast("long").alias("row_count"), F.inline(entries))
    filled = F.try_divide(F.col("row_count") - F.col("null_count") - F.col("blank_count"), F.col("row_count"))
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count",
                       "blank_count", filled.cast("double").alias("filled_fraction"))


def distinct_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct whole rows (NULL equal to NULL): one grouping on every column."""
    folded = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return folded.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
                      F.count(F.lit(1)).cast("long").alias("distinct_rows")) \
                 .select(F.lit(table_name).alias("table_name"), "row_count", "distinct_rows")


def sketched_distinct(hashes: DataFrame, group: list[str], h: str = "h", buckets: int = 64,
                      rsd: float = 0.03) -> DataFrame:
    """Estimated distinct non-NULL ``h`` per ``group``.

    The hash space is split into ``buckets`` disjoint parts with one small HyperLogLog++ sketch
    each; distinct counts of disjoint parts add up exactly, and the independent errors of the
    parts average out, so the sum has about ``rsd / sqrt(buckets)`` relative error while every
    sketch stays small and cheap to update and merge.
    """
    part = F.pmod(F.col(h), F.lit(buckets)).alias("__bucket")
    per_part = hashes.filter(F.col(h).isNotNull()).groupBy(*group, part).agg(
        F.approx_count_distinct(h, rsd).alias("__d"))
    return per_part.groupBy(*group).agg(F.sum("__d").cast("double").alias("approx_distinct"))


def _value_hashes(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (row, column): the column name and a 64-bit hash of the non-NULL value
    (NULL for NULL). Hashing keeps every type's own notion of equality and makes all values
    one fixed-width type."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.when(_q(c).isNotNull(), F.xxhash64(_q(c))).alias("h")) for c in columns])
    return df.select(F.inline(pairs))


def approx_distinct(df: DataFrame, table_name: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-NULL values per column, then an exact count for the columns
    estimated below ``exact_below``, so small counts come out exact.

    Rows are unpivoted into (column, value hash) pairs and grouped by column: one pass, one
    HyperLogLog++ sketch per column per task, and a shuffle of one sketch per column. The exact
    pass groups only the few-valued columns, which the map side folds to their distinct values.
    """
    pairs = _value_hashes(df, df.columns)
    est = sketched_distinct(pairs, ["column_name"], buckets=16, rsd=max(rsd, 0.02)).collect()
    estimates = {c: 0.0 for c in df.columns}
    estimates.update({r["column_name"]: float(r["approx_distinct"]) for r in est})
    small = [c for c, v in estimates.items() if v < exact_below]
    if small:
        exact = (_value_hashes(df, small).filter(F.col("h").isNotNull()).distinct()
                 .groupBy("column_name").count().collect())
        counts = {r["column_name"]: float(r["count"]) for r in exact}
        for c in small:
            estimates[c] = counts.get(c, 0.0)
    spark = df.sparkSession
    return spark.createDataFrame([(table_name, c, estimates[c]) for c in df.columns],
                                 "table_name STRING, column_name STRING, approx_distinct DOUBLE")


def approx_quantiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """25th, 50th and 75th percentile of each column, each a value of the column whose rank is
    within ``1/accuracy`` of the row count of the exact rank; one aggregate pass."""
    aggs = [F.percentile_approx(_q(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}")[0].alias("q25"),
                                 F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"))
                        for i, c in enumerate(columns)])
    return wide.select(F.inline(entries))


def duplicate_rate(df: DataFrame, table_name: str) -> DataFrame:
    """Exact rows and estimated distinct whole rows, from sketches of a 64-bit hash of each
    row (NULLs hash alike) over 64 disjoint hash buckets (see ``sketched_distinct``): one pass,
    and only small sketches and counts are shuffled."""
    buckets, rsd = 64, 0.03
    h = F.xxhash64(*[_q(c) for c in df.columns])
    per_part = (df.select(h.alias("h")).groupBy(F.pmod("h", F.lit(buckets)).alias("__bucket"))
                  .agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("h", rsd).alias("d")))
    agg = per_part.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                       F.coalesce(F.sum("d"), F.lit(0)).cast("double").alias("approx_distinct_rows"))
    return agg.select(F.lit(table_name).alias("table_name"), "row_count", "approx_distinct_rows",
                      F.when(F.col("row_count") > 0, 1 - F.col("approx_distinct_rows") / F.col("row_count"))
                       .otherwise(F.lit(0.0)).alias("duplicate_fraction"))


# -- queries over a folder of tables ---------------------------------------------------------

def column_blank_profile(spark: SparkSession, root: str) -> DataFrame:
    return _union([blank_profile(read_table(spark, root, t), t) for t in RAW_TABLES])


def distinct_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return _union([distinct_rows(read_table(spark, root, t), t) for t in PROFILED_TABLES])


def input_file_sizes(spark: SparkSession, root: str) -> DataFrame:
    return table_sizes(spark, [(t, table_path(root, t)) for t in PROFILED_TABLES])


def approx_distinct_per_column(spark: SparkSession, root: str) -> DataFrame:
    return _union([approx_distinct(read_table(spark, root, t), t) for t in RAW_TABLES])


def approx_survey_quantiles(spark: SparkSession, root: str) -> DataFrame:
    survey = read_table(spark, root, "survey_responses")
    numeric = [f.name for f in survey.schema.fields
               if f.dataType.typeName() in ("long", "double", "integer") and f.name != "user_id"]
    return approx_quantiles(survey, numeric)


def approx_duplicate_rate(spark: SparkSession, root: str) -> DataFrame:
    return _union([duplicate_rate(read_table(spark, root, t), t) for t in RAW_TABLES])


# -- SQL statements of the same results, for DuckDB over the input tables --------------------

def _columns(table: str) -> list[tuple[str, bool]]:
    from refinery.sources.schemas import DECLARED

    return [(c.strip().split(" ")[0], c.strip().endswith("STRING")) for c in DECLARED[table].split(",")]


def _blank_sql(table: str) -> str:
    parts = []
    for name, is_text in _columns(table):
        blank = f"count(*) FILTER (WHERE regexp_full_match({name}, '[ \\t\\r\\n]*'))" if is_text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*)::BIGINT AS row_count, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS null_count, ({blank})::BIGINT AS blank_count, "
            f"(count(*) - count(*) FILTER (WHERE {name} IS NULL) - ({blank}))::DOUBLE / count(*) AS filled_fraction "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_BLANK_PROFILE_SQL = "\nUNION ALL\n".join(_blank_sql(t) for t in RAW_TABLES)

DISTINCT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows" for t in PROFILED_TABLES)
