"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of quantised vectors. Vectors are summarised by the mean and the deviation of
each of their segments. For two vectors, the products of the means give the middle of a range that holds
their score, the products of the deviations its half width. Pairs whose range can't reach the best found
so far, or the scores asked for, are left out; the others go on to finer segments, and at last to the
exact score. So nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.vectors import TILE_VALUES, Best, first_of_each, matrix, quantised, search_in_blocks, slices, usable_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
"""Scores of negatives, in percent of the positive's score."""

SEGMENTS = (1, 4, 16)
"""Segments of a vector at each level of refinement; each level splits those of the one before."""
SPARSE = 8
"""Pairs are scored one by one if at most every so-manieth is left, else all in one product."""

FOUND = "anchor int, positive int, vec_id long, score double"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Vectors:
    """Quantised vectors with their labels and segment summaries."""

    def __init__(self, ids: pa.Array, vectors: pa.Array, labels: pa.Array, scale: int):
        self.ids, self.labels = np.asarray(ids), np.asarray(labels)
        self.values = quantised(matrix(vectors), scale)
        self.levels = [self._summary(min(n, self.values.shape[1])) for n in SEGMENTS]

    def _summary(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Mean and deviation of every segment, both times the root of its length."""
        bounds = np.arange(segments) * self.values.shape[1] // segments
        lengths = np.diff([*bounds, self.values.shape[1]])
        means = np.add.reduceat(self.values, bounds, axis=1) / lengths
        apart = self.values - np.repeat(means, lengths, axis=1)
        return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart * apart, bounds, axis=1))


def scores_within(anchors: Vectors, part: slice, rows: Vectors, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Scores of the ``wanted`` pairs of some anchors and rows; -inf for those surely outside low..high of the anchor."""
    left = wanted & (low <= high)[:, None]
    for (mean, deviation), (row_mean, row_deviation) in zip(anchors.levels, rows.levels):
        a, r = np.flatnonzero(left.any(1)), np.flatnonzero(left.any(0))
        middle = mean[part][a] @ row_mean[r].T
        spread = deviation[part][a] @ row_deviation[r].T
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding of the bounds themselves
        left[np.ix_(a, r)] &= (middle + spread >= low[a, None]) & (middle - spread <= high[a, None])
    scores = np.full(left.shape, -np.inf)
    if left.sum() * SPARSE <= left.size:
        a, r = np.nonzero(left)
        scores[a, r] = np.einsum("ij,ij->i", anchors.values[part][a], rows.values[r])
    else:
        np.copyto(scores, anchors.values[part] @ rows.values.T, where=left)
    return scores


def _tiles(anchors: Vectors, batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[slice, Vectors]]:
    """Some anchors with some rows at a time; rows by rising id."""
    step = 512
    for batch in slices(batches, TILE_VALUES // step):
        rows = Vectors(*batch.sort_by("vec_id").columns, scale)
        for first in range(0, len(anchors.ids), step):
            yield slice(first, first + step), rows


def _positives(anchors: Vectors, scale: int, k: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(anchors.ids), k)
        for part, rows in _tiles(anchors, batches, scale):
            wanted = (anchors.labels[part, None] == rows.labels) & (anchors.ids[part, None] != rows.ids)
            low = best.least[part]
            at = np.arange(part.start, part.start + len(low))
            best.add(at, scores_within(anchors, part, rows, low, np.full(len(low), np.inf), wanted), rows.ids)
        anchor, ids, scores = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int32()), pa.array(np.zeros(len(anchor)), pa.int32()), pa.array(ids),
                                          pa.array(scores)], names=["anchor", "positive", "vec_id", "score"])
    return found


def _negatives(anchors: Vectors, scale: int, k: int, lowest: np.ndarray, highest: np.ndarray):
    """``lowest`` and ``highest`` hold the scores allowed for every anchor (row) and positive (column)."""
    positives = lowest.shape[1]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(len(anchors.ids), k) for _ in range(positives)]
        for part, rows in _tiles(anchors, batches, scale):
            wanted = anchors.labels[part, None] != rows.labels
            low = np.min([np.maximum(lowest[part, p], best[p].least[part]) for p in range(positives)], axis=0)
            scores = scores_within(anchors, part, rows, low, highest[part].max(1), wanted)
            at = np.arange(part.start, part.start + len(low))
            for p in range(positives):
                allowed = (scores >= lowest[part, p, None]) & (scores <= highest[part, p, None])
                best[p].add(at, np.where(allowed, scores, -np.inf), rows.ids)
        for p in range(positives):
            anchor, ids, scores = best[p].found()
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int32()), pa.array(np.full(len(anchor), p), pa.int32()), pa.array(ids),
                                              pa.array(scores)], names=["anchor", "positive", "vec_id", "score"])
    return found


def mine_hard_negatives(spark: SparkSession, rows: DataFrame, anchors: Column, vector: str = "embedding", scale: int = SCALE,
                        positives: int = POSITIVES, negatives: int = NEGATIVES, lowest_percent: int = LOWEST_PERCENT,
                        highest_percent: int = HIGHEST_PERCENT) -> DataFrame:
    """The hard negatives of every anchor and positive among ``rows`` (vec_id, ``vector``, label).

    ``anchors`` is a condition that tells which rows are anchors. An anchor's positives are the ``positives`` rows of its
    label that score highest; a positive's negatives the ``negatives`` rows of other labels that score
    highest among those with ``lowest_percent`` to ``highest_percent`` of the positive's score. Equal scores
    go by the smaller vec_id. Entries are taken as whole numbers of 1/``scale``, rounded down; those beyond
    16,384 count as that.

    Rows with a null vec_id or label, or without a proper vector (see ``usable_vectors``), take no part. No
    row with an anchor's vec_id is its positive. A repeated row holds a place each time; a repeated anchor
    has results each time. Anchors without positives, and positives without negatives, have no rows in the
    result. Other columns are ignored.
    """
    label = F.col("label").cast("long").alias("label")
    candidates = usable_vectors(rows.filter("vec_id IS NOT NULL AND label IS NOT NULL"), "vec_id", vector, label)

    def search(block: pa.Table) -> DataFrame:
        held = Vectors(*(c.combine_chunks() for c in block.columns), scale)
        best = first_of_each(candidates.mapInArrow(_positives(held, scale, positives), FOUND), ["anchor"], "vec_id", positives).toArrow()
        at = np.asarray(best["anchor"]), np.asarray(best["rank"]) - 1
        scores = np.asarray(best["score"]).astype(np.int64)
        lowest, highest = np.full((2, len(held.ids), positives), [[[np.inf]], [[-np.inf]]])
        lowest[at], highest[at] = -(-lowest_percent * scores // 100), highest_percent * scores // 100
        chosen = pa.table({"anchor": best["anchor"], "positive": pa.array(at[1], pa.int32()), "anchor_id": pa.array(held.ids[at[0]]),
                           "positive_id": best["vec_id"], "positive_score": pa.array(scores)})
        found = first_of_each(candidates.mapInArrow(_negatives(held, scale, negatives, lowest, highest), FOUND),
                              ["anchor", "positive"], "vec_id", negatives)
        return found.join(spark.createDataFrame(chosen), ["anchor", "positive"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").cast("long").alias("negative_score"))

    return search_in_blocks(spark, candidates.filter(anchors), vector, search, MINED)
