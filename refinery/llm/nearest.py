"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Vectors are given one more entry, so that all have the length of the longest; then the largest inner
product belongs to the smallest distance. Every task projects its rows on ``PROJECTIONS`` random
directions and sorts each projection. A query opens a window around its own place in every sorted
array and widens the windows step by step (virtual rehashing). A row that lies in enough of the windows
is verified: its exact score is computed. The search of a query ends once its windows are so wide that
a row as near as the worst of its best ones would have been verified with probability ``FOUND_SHARE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.vectors import Best, first_of_each, leading, matrix, search_in_blocks, slices, usable_vectors

NEIGHBOURS = 20
PROJECTIONS = 48
FOUND_SHARE = 0.95
WINDOW = 0.8
"""Half width of a window, as a share of the distance that it is meant for."""
FIRST_DISTANCE, WIDENING = 0.25, 1.4
"""Distances are those of vectors scaled to length 1; 2 is the largest."""
ROWS = 1 << 15
"""Rows whose projections are sorted together."""

FOUND = "query int, vec_id long, score double"


@lru_cache
def collisions_needed(projections: int = PROJECTIONS, share: float = FOUND_SHARE, window: float = WINDOW) -> int:
    """Most windows that a row at the distance they are meant for lies in with probability ``share``."""
    inside = erf(window / sqrt(2))
    chance, needed = 1.0, 0
    while chance >= share:
        chance -= comb(projections, needed) * inside ** needed * (1 - inside) ** (projections - needed)
        needed += 1
    return needed - 1


def directions(dimensions: int, projections: int = PROJECTIONS) -> np.ndarray:
    """Random directions, the same in every task."""
    return np.random.default_rng(7).standard_normal((dimensions, projections))


class SortedProjections:
    """Rows by each of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(1)))
        projected = (np.column_stack([scaled, rest]) @ directions(vectors.shape[1] + 1)).T
        self.order = np.argsort(projected, axis=1)
        # one sorted array: the projections one after another, each moved beyond the one before
        self.step = 4 * np.abs(projected).max() + 100
        self.moved = (np.take_along_axis(projected, self.order, 1) + self.step * np.arange(PROJECTIONS)[:, None]).ravel()
        self.order = self.order.ravel()

    def search(self, vector: np.ndarray, projected: np.ndarray, longest: float, own: int, scores: np.ndarray, ids: np.ndarray) -> tuple:
        """The best ``scores`` and ``ids`` of a query after a search of these rows."""
        k, length = len(scores), longest * np.sqrt(vector @ vector)
        places = projected + self.step * np.arange(PROJECTIONS)
        low = high = np.searchsorted(self.moved, places)
        counts = np.zeros(len(self.ids), dtype=np.int64)
        verified = self.ids == own
        distance = FIRST_DISTANCE
        while True:
            if distance < 2:
                half = WINDOW * distance
                bounds = np.searchsorted(self.moved, np.concatenate([places - half, places + half]))
                wider_low, wider_high = bounds[:PROJECTIONS], bounds[PROJECTIONS:]
                new = [self.order[a:b] for a, b in zip(wider_low.tolist(), low.tolist()) if a < b]
                new += [self.order[a:b] for a, b in zip(high.tolist(), wider_high.tolist()) if a < b]
                low, high = wider_low, wider_high
                if new:
                    counts += np.bincount(np.concatenate(new), minlength=len(counts))
                fresh = np.flatnonzero((counts >= collisions_needed()) & ~verified)
            else:
                fresh = np.flatnonzero(~verified)
            if len(fresh):
                verified[fresh] = True
                exact = np.einsum("ij,j->i", self.vectors[fresh], vector)
                near = exact >= scores[-1]
                scores, ids = leading(np.concatenate([scores, exact[near]])[None], np.concatenate([ids, self.ids[fresh[near]]])[None], k)
                scores, ids = scores[0], ids[0]
            needed = np.sqrt(max(0.0, 2 - 2 * scores[-1] / length)) if scores[-1] > -np.inf else np.inf
            if distance >= min(needed, 2):
                return scores, ids
            distance = min(distance * WIDENING, needed, 2)


def _searcher(queries: pa.Table, longest: float, k: int):
    own, vectors = np.asarray(queries.column(0)), matrix(queries.column(1))
    lengths = np.sqrt(np.square(vectors).sum(1, keepdims=True))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projected = vectors / lengths @ directions(vectors.shape[1] + 1)[:-1]
        best = Best(len(own), k)
        for rows in _gathered(batches):
            block = SortedProjections(np.asarray(rows.column(0)), matrix(rows.column(1)), longest)
            for q in range(len(own)):
                best.scores[q], best.ids[q] = block.search(vectors[q], projected[q], longest, own[q], best.scores[q], best.ids[q])
        query, ids, scores = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids), pa.array(scores)], names=["query", "vec_id", "score"])
    return found


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to tables of some ``ROWS`` rows."""
    held, rows = [], 0
    for batch in slices(batches, ROWS):
        held, rows = [*held, batch], rows + batch.num_rows
        if rows >= ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def nearest_neighbours(spark: SparkSession, rows: DataFrame, queries: Column, vector: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows (vec_id, ``vector``) with the largest inner product with each query, nearest first.

    ``queries`` is a condition that tells which rows are queries. Found rows have their exact score; a row that belongs to the result is missed with a probability of
    1 - ``FOUND_SHARE`` at most. Equal scores go by the smaller vec_id. Fewer than ``k`` rows are all returned.

    Rows with a null vec_id, and vectors that are zero or not proper (see ``usable_vectors``), take no part.
    No row with the query's vec_id is in its result. A repeated row holds a place each time; a repeated
    query has results each time. Other columns are ignored.

    Returns query_id, rank (from 1), vec_id and score.
    """
    candidates = usable_vectors(rows.filter("vec_id IS NOT NULL"), "vec_id", vector).filter(F.exists(vector, lambda x: x != 0))
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    longest = candidates.agg(F.sqrt(F.max(square)).alias("longest")).first()["longest"]

    def search(block: pa.Table) -> DataFrame:
        found = candidates.mapInArrow(_searcher(block, longest, k), FOUND)
        ids = spark.createDataFrame(pa.table({"query": pa.array(range(block.num_rows), pa.int32()), "query_id": block["vec_id"]}))
        return first_of_each(found, ["query"], "vec_id", k).join(ids, "query").select("query_id", "rank", "vec_id", "score")

    return search_in_blocks(spark, candidates.filter(queries), vector, search, "query_id long, rank int, vec_id long, score double")
