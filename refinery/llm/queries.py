"""The corpus jobs over a folder of Parquet tables, each applied to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import decontamination, license_scan, near_duplicates, nearest, packing, quality_rules, repeated_text, sharding, toxicity, web_archive, whitening
from refinery.session import workspace

SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.json"


def vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return packing.packing_report(table(spark, folder, "documents"), vocabulary())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies of every document and the one that is kept of each."""
    return near_duplicates.near_duplicates(spark, table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with row counts one apart at most."""
    return sharding.shard_documents(spark, table(spark, folder, "documents"), SHARDS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from confirmed toxic and unlabelled ones."""
    return toxicity.toxicity_report(spark, table(spark, folder, "documents"), table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with each payload stored once, and read the archive back."""
    archive = workspace(spark, "web-archive")
    web_archive.write_archive(table(spark, folder, "pages"), archive)
    return web_archive.archive_report(spark, archive)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage of 100 bytes, and what is left."""
    return repeated_text.repeat_report(spark, table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited."""
    return decontamination.contaminated(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_wordings(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and wordings in every document."""
    return license_scan.license_report(spark, table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(spark, table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_neighbours(spark, table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
