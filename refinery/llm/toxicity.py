"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents are used as labels; every other document is unlabelled and may be
toxic too. The risk of calling unlabelled texts clean is corrected by the share of toxic ones among
them, and is kept from going below zero, which would reward overfitting. Several numpy classifiers
are trained, each in a task of its own on its part of a bounded sample, and their scores averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import text_arrays

MAX_TOXIC = 12_000
MAX_UNLABELLED = 36_000
"""Largest numbers of documents the classifiers are fitted on. All documents are scored."""
CLASSIFIERS = 3
FEATURES = 4096
PREFIX_BYTES = (4, 5, 6)
STEPS = 300
LEARNING_RATE = 0.1
PENALTY = 1e-4
PREDICTED_FROM = 0.3

_MODEL = "part int, features binary, weights binary, bias double"


def _features(block: text_arrays.Block) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words of each row and of the words' first letters, with their rows."""
    found = text_arrays.words(block, ends_word=text_arrays.PUNCTUATION)
    hashes = text_arrays.ByteHashes(block.data, lower=True)
    kinds, rows = [found.hashes], [found.rows]
    for size in PREFIX_BYTES:
        long = np.flatnonzero(found.ends - found.starts >= size)
        starts = found.starts[long]
        kinds.append(text_arrays.mixed(hashes.of(starts, starts + size) + np.uint64(size)))
        rows.append(found.rows[long])
    return (np.concatenate(kinds) >> np.uint64(32)).astype(np.uint32), np.concatenate(rows)


def _read_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each document, as the bytes of their hashes."""
    for batch in batches:
        for block in text_arrays.blocks(batch.column("text")):
            features, rows = _features(block)
            both = np.unique((rows.astype(np.uint64) << np.uint64(32)) | features)
            bounds = np.searchsorted(both, np.arange(block.rows + 1, dtype=np.uint64) << np.uint64(32))
            values = both.astype(np.uint32)
            lists = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            own = batch.slice(block.first, block.rows)
            yield pa.RecordBatch.from_arrays([own.column("part"), own.column("toxic"), pa.array(lists, pa.binary())],
                                             names=["part", "toxic", "features"])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Train one classifier on documents given as arrays of distinct features.

    Returns the features it uses in order, their weights and the bias of the log-odds.
    """
    if not toxic or not unlabelled or not 0 < prior < 1:
        return np.empty(0, np.uint32), np.empty(0), float(np.log(max(prior, 1e-3) / (1 - min(prior, 0.999))))

    # the features that most exceed their share in unlabelled text by more than chance
    names, counts = np.unique(np.concatenate(toxic), return_counts=True)
    common, others = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.searchsorted(common, names)
    at[at == len(common)] = 0
    shares = (np.where(common[at] == names, others[at], 0) + 1) / (len(unlabelled) + 2) if len(common) else np.full(len(names), 0.5)
    excess = (counts / len(toxic) - shares) / np.sqrt(shares * (1 - shares) / len(toxic))
    usable = np.flatnonzero((excess > 4) & (counts > 2))
    chosen = np.sort(names[usable[np.argsort(-excess[usable])[:FEATURES]]])
    if not len(chosen):
        return chosen, np.empty(0), float(np.log(prior / (1 - prior)))

    def matrix(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        flat = np.concatenate(docs)
        place = np.minimum(np.searchsorted(chosen, flat), len(chosen) - 1)
        known = chosen[place] == flat
        return rows[known], place[known]

    sides = [(matrix(docs), len(docs)) for docs in (toxic, unlabelled)]
    weights, moment, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, STEPS + 1):
        slopes, risks = [], []
        for (rows, place), n in sides:
            score = np.bincount(rows, weights[place], n) + weights[-1]
            risks.append(np.logaddexp(0, score).mean())

            def slope(each: np.ndarray) -> np.ndarray:
                return np.append(np.bincount(place, each[rows], len(chosen)), each.sum()) / n

            chance = 1 / (1 + np.exp(-score))
            slopes.append((slope(chance - 1), slope(chance)))
        clean = risks[1] - prior * risks[0]
        clean_slope = slopes[1][1] - prior * slopes[0][1]
        change = prior * slopes[0][0] + clean_slope if clean >= 0 else -clean_slope
        change[:-1] += PENALTY * weights[:-1]
        moment = 0.9 * moment + 0.1 * change
        square = 0.999 * square + 0.001 * change**2
        weights -= LEARNING_RATE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return chosen, weights[:-1], float(weights[-1])


def train(spark: SparkSession, docs: DataFrame, toxic_ids: DataFrame, prior: float, max_toxic: int = MAX_TOXIC,
          max_unlabelled: int = MAX_UNLABELLED, classifiers: int = CLASSIFIERS) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Fit classifiers on ``docs`` (doc_id, text), of which ``toxic_ids`` (doc_id) are confirmed toxic.

    ``prior`` is the share of toxic documents in ``docs``, all of which count as unlabelled. At most ``max_toxic`` and
    ``max_unlabelled`` documents are used, chosen by the hash of their id.
    """
    order = F.xxhash64("doc_id")
    marked = toxic_ids.select("doc_id").distinct().orderBy(order).limit(max_toxic).withColumn("toxic", F.lit(True))
    # the confirmed ones stay among the unlabelled, so that these have the same share of toxic texts as all
    rest = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit("unlabelled"))).limit(max_unlabelled).withColumn("toxic", F.lit(False))
    sample = F.broadcast(marked.union(rest))  # max_toxic + max_unlabelled ids at most
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(classifiers)).cast("int")
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(part.alias("part"), "toxic", "text").mapInArrow(
        _read_features, "part int, toxic boolean, features binary")

    def fitted(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        docs = [[np.frombuffer(f, np.uint32) for f in rows["features"][rows["toxic"] == kind]] for kind in (True, False)]
        features, weights, bias = fit(*docs, prior)
        return pd.DataFrame([(key[0], features.tobytes(), weights.tobytes(), bias)], columns=["part", "features", "weights", "bias"])

    models = rows.groupBy("part").applyInPandas(fitted, _MODEL).collect()  # as many rows as classifiers
    return [(np.frombuffer(m.features, np.uint32), np.frombuffer(m.weights), m.bias) for m in sorted(models, key=lambda m: m.part)]


def score_texts(docs: DataFrame, models: list[tuple[np.ndarray, np.ndarray, float]]) -> DataFrame:
    """Return doc_id and score (0 to 1) for every row of ``docs`` (doc_id, text).

    Null and empty texts get the score of a text without any known feature. Without models all
    scores are 0.
    """
    known = np.unique(np.concatenate([np.empty(0, np.uint32), *(m[0] for m in models)]))
    table = np.zeros((len(known), len(models)))
    for i, (features, weights, _) in enumerate(models):
        table[np.searchsorted(known, features), i] = weights
    biases = np.array([m[2] for m in models])
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[known >> 12] = True

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column("text")):
                features, rows = _features(block)
                near = np.flatnonzero(maybe[features >> 12])
                features, rows = features[near], rows[near]
                score = np.zeros(block.rows)
                if len(known):
                    place = np.minimum(np.searchsorted(known, features), len(known) - 1)
                    hit = known[place] == features
                    both = np.unique(rows[hit] * len(known) + place[hit])
                    rows, place = both // len(known), both % len(known)
                for i, bias in enumerate(biases):
                    odds = np.bincount(rows, table[place, i], block.rows) + bias if len(known) else np.full(block.rows, bias)
                    score += 1 / (1 + np.exp(-np.clip(odds, -50, 50))) / len(biases)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, block.rows), pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scored, "doc_id long, score double")


def toxicity_report(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Score all ``docs`` (doc_id, text) after learning from ``labels`` (doc_id, toxic) outside one fold.

    A document's fold is the CRC-32 of its id, written out, modulo ``folds``; neither labels nor
    texts of ``held_out_fold`` are learned from. Returns doc_id, held_out, score and predicted.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (fold != held_out_fold))
    share, rows = known.agg(F.avg(F.col("toxic").cast("double")), F.count("*")).first()
    models = train(spark, docs.filter(F.col("doc_id").isNotNull() & (fold != held_out_fold)), known.filter("toxic = 1"), share or 0.0) if rows else []
    return score_texts(docs, models).select("doc_id", (fold == held_out_fold).alias("held_out"), "score",
                                            (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
