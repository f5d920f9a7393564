"""Training documents that hold benchmark items, exactly or edited.

1. One pass over the documents finds every place where a run of three words of an item occurs.
2. The runs of an item that are rare among these places, compared with those near them, are its seeds.
   So a frequent phrase doesn't join an item to all documents that use it, and an item of frequent
   phrases only still has seeds.
3. The stretch of the document where the item would lie, if it held it around the seed, is aligned with the
   whole item word by word (Smith-Waterman), so that changed, missing and added words lower the score
   but don't hide the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm import text_arrays
from refinery.session import workspace

SEED_WORDS = 3
STRETCH = 8
"""Runs of an item in a row of which the rarest is a seed in any case."""
FREQUENT = 4
"""A run that occurs more than so many times as often as the rarest of its stretch is no seed."""
SLACK = 8
"""Words by which a copy may begin or end earlier or later than its seed tells, besides a quarter of the item."""
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1

ALIGNED_WORDS = 1 << 18
"""Words of documents that are aligned at a time."""
FILTER_BITS = 1 << 22
FILTER_HASHES = 3


_ITEM = "item struct<item_id: long, text_hash: long>"
"""Items that share an id but not their text are compared each."""


def _grams(found: text_arrays.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of SEED_WORDS words within a row, and the place of their first word."""
    count = max(0, len(found.hashes) - SEED_WORDS + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for i in range(SEED_WORDS):
        rolled = text_arrays.mixed(rolled) + found.hashes[i:i + count]
    at = np.flatnonzero(found.rows[:count] == found.rows[SEED_WORDS - 1:SEED_WORDS - 1 + count])
    return rolled[at], at


def _words(block: text_arrays.Block) -> text_arrays.Words:
    return text_arrays.words(block, ends_word=text_arrays.PUNCTUATION)


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_arrays.blocks(batch.column("text")):
            found = _words(block)
            grams, at = _grams(found)
            ids = batch.column("item").slice(block.first, block.rows).take(pa.array(found.rows[at]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(at - found.firsts[found.rows[at]]), pa.array(grams.view(np.int64))], names=["item", "at", "seed"])


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every text as 32-bit hashes."""
    for batch in batches:
        for block in text_arrays.blocks(batch.column("text")):
            found = _words(block)
            words = (found.hashes >> np.uint64(32)).astype(np.uint32)
            texts = [words[a:b].tobytes() for a, b in zip(found.firsts[:-1], found.firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.array(texts, pa.binary())], names=["id", "words"])


def item_seeds(grams: DataFrame, hits: DataFrame) -> DataFrame:
    """The runs of words (item, at, seed) by which each item is looked for, rare ones among ``hits``."""
    uses = hits.groupBy("seed").agg(F.count(F.lit(1)).alias("uses"))
    stretch = Window.partitionBy("item", F.floor(F.col("at") / STRETCH))
    return (grams.join(uses, "seed").withColumn("least", F.min("uses").over(stretch))
            .filter(F.col("uses") <= FREQUENT * F.col("least")).select("item", "at", "seed"))


def _filter_places(seeds: np.ndarray) -> np.ndarray:
    return np.stack([(text_arrays.mixed(seeds + np.uint64(i)) & np.uint64(FILTER_BITS - 1)).astype(np.int64) for i in range(FILTER_HASHES)])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_filter_places(batch.column("seed").to_numpy().view(np.uint64))))], names=["place"])


def _finder(bits: np.ndarray):
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column("text")):
                found = _words(block)
                grams, at = _grams(found)
                for i in range(FILTER_HASHES):
                    place = (text_arrays.mixed(grams + np.uint64(i)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    near = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                    grams, at = grams[near], at[near]
                ids = batch.column("doc_id").slice(block.first, block.rows).take(pa.array(found.rows[at]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(at - found.firsts[found.rows[at]]), pa.array(grams.view(np.int64))],
                                                 names=["doc_id", "place", "seed"])
    return hits


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each passage with its item, as a share of the item's best possible.

    All pairs advance by one item word at a time; gaps along the passage follow from a running
    maximum, so the only loop is over the words of the longest item.
    """
    if not passages:
        return np.empty(0)
    wide, long = max(map(len, passages)), max(map(len, items))
    text, query = np.zeros((len(passages), wide), np.int64), np.full((len(items), long), -1, np.int64)
    for i, (passage, item) in enumerate(zip(passages, items)):
        text[i, :len(passage)], query[i, :len(item)] = passage, item
        text[i, len(passage):] = -2
    row = np.zeros((len(passages), wide + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    slope = np.arange(wide + 1, dtype=np.int32) * -GAP
    for k in range(long):
        new = np.zeros_like(row)
        new[:, 1:] = np.maximum(row[:, :-1] + np.where(text == query[:, k:k + 1], MATCH, MISMATCH), row[:, 1:] + GAP)
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        best = np.maximum(best, row.max(axis=1))
    return best / (MATCH * np.array([max(1, len(i)) for i in items]))


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [[np.frombuffer(x, np.uint32) for x in batch.column(c).to_pylist()] for c in ("doc_words", "item_words")]
        # pairs of like length together, and few long ones at a time
        order = np.argsort([len(x) for x in sides[0]], kind="stable")
        scores, first = np.zeros(len(order)), 0
        while first < len(order):
            last = first + 1
            while last < len(order) and (last + 1 - first) * len(sides[0][order[last]]) <= ALIGNED_WORDS:
                last += 1
            scores[order[first:last]] = align(*([side[i] for i in order[first:last]] for side in sides))
            first = last
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item"), pa.array(scores)], names=["doc_id", "item", "score"])


def contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return doc_id, item_id and score for documents (doc_id, text) that hold an item (item_id, text).

    The score is that of the best alignment as a share of the item's own: 1 is a word-for-word copy of the
    whole item, half an item scores 0.5. Case and punctuation don't count. Null texts and ids match
    nothing, nor do items of fewer than three words; repeated rows and ids yield a pair once, with the best
    score. Other columns are ignored.
    """
    folder = workspace(spark, "decontamination")
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.filter("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    items.withColumn("item", F.struct("item_id", F.xxhash64("text").alias("text_hash"))).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items").select("item", "text")
    grams = items.mapInArrow(_item_grams, f"{_ITEM}, at long, seed long")

    # which places to look at: a bit field of fixed size, however many items there are
    places = grams.select("seed").mapInArrow(_places, "place long").distinct().toArrow().column("place").to_numpy()
    bits = np.zeros(FILTER_BITS >> 3, dtype=np.uint8)
    np.bitwise_or.at(bits, places >> 3, (1 << (places & 7)).astype(np.uint8))
    texts.mapInArrow(_finder(bits), "doc_id long, place long, seed long").write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")

    item_words = items.mapInArrow(_word_hashes, "id struct<item_id: long, text_hash: long>, words binary").select(
        F.col("id").alias("item"), F.col("words").alias("item_words"), (F.length("words") / 4).cast("long").alias("length"))
    slack = F.floor(F.col("length") / 4) + SLACK
    # places a quarter of the item apart, or less, share a stretch of the document
    band = F.floor((F.col("place") - F.col("at")) / slack)
    found = hits.join(item_seeds(grams, hits), "seed").join(item_words.select("item", "length"), "item")
    found.select("doc_id", "item", (band * slack).alias("start"), "length", slack.alias("slack")).distinct().write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")

    held = texts.join(stretches.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_word_hashes, "id long, words binary")
    first = F.greatest(F.col("start") - F.col("slack"), F.lit(0))
    last = F.col("start") + F.col("length") + 2 * F.col("slack")
    pairs = stretches.join(held.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", "item", F.col("words").substr((4 * first + 1).cast("int"), (4 * (last - first)).cast("int")).alias("doc_words"))
    scored = pairs.join(item_words.select("item", "item_words"), "item").select("doc_id", "item", "doc_words", "item_words").mapInArrow(
        _aligned, f"doc_id long, {_ITEM}, score double")
    return scored.filter(F.col("score") >= min_score).groupBy("doc_id", F.col("item.item_id").alias("item_id")).agg(F.max("score").alias("score"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item; rows without an id stay."""
    return docs.join(contaminated(spark, docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
