"""Stored sizes of input files, read from the file system listing (no file content is read)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file below ``path`` with its ``length`` in bytes.

    The binary-file source lists the files and, as the content column is not selected, never
    opens them. Hidden files (``_SUCCESS``, ``.crc``) are skipped like any Spark reader does.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(path).select("path", "length"))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Total stored bytes of the files of one table; empty files count 0."""
    row = file_listing(spark, path).agg(F.sum("length").alias("b")).first()
    return int(row["b"] or 0)


def table_sizes(spark: SparkSession, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """``(table_name, file_bytes)`` for ``(name, path)`` pairs, computed in one Spark job."""
    parts = [file_listing(spark, path).agg(F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("file_bytes"))
             .select(F.lit(name).alias("table_name"), "file_bytes") for name, path in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for streaming the files of a table.

    A file stream watches a folder. A table stored as a single file is streamed from its
    folder with a filter on its name; a table stored as a folder is streamed as it is.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    found = file_listing(spark, path).select("path").limit(2).collect()
    if len(found) == 1 and found[0]["path"].rstrip("/").endswith("/" + name):
        return path.rstrip("/").rsplit("/", 1)[0], name
    return path, None
