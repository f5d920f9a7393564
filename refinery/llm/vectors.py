"""Vectors of embedding tables as arrays, and searches of a stated set of queries against all rows.

A search takes its queries in blocks of bounded size. Each block is sent to all tasks, which read
the rows where they lie, so neither side is shuffled and no pair of rows leaves a task unless it is
among the best of its query there. What a block has found is written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.session import workspace

BLOCK_VALUES = 1 << 22
"""Most vector entries of a block of queries (32 MB as doubles)."""
TILE_VALUES = 1 << 20
"""Most entries of an array that holds a number for every pair of some queries and rows."""
LARGEST = 1 << 22
"""Bound of quantised entries. It keeps inner products of 512 dimensions exact in a double."""


def usable_vectors(rows: DataFrame, key: str, vector: str, *others: str) -> DataFrame:
    """The columns ``key``, ``vector`` (as doubles) and ``others`` of the rows with a proper vector.

    A vector that is null, empty or holds null, NaN or infinite entries is left out, and so is one of
    another length than most rows have (of equally frequent lengths, the largest counts).
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    found = (rows.select(F.col(key).cast("long").alias(key), F.col(vector).cast("array<double>").alias(vector), *others)
                 .filter((F.size(vector) > 0) & finite))
    lengths = found.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found.filter(F.size(vector) == usual["length"]) if usual else found


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=float).reshape(len(column), -1)


def quantised(values: np.ndarray, scale: int) -> np.ndarray:
    """Entries as whole numbers of 1/``scale``, rounded down and held within ``LARGEST``."""
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST) + 0.0


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of at most ``rows`` rows."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def leading(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` columns of every row, by falling score and then by rising id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of every row; of equal ones, the first columns."""
    width = scores.shape[1]
    if width <= k:
        return np.broadcast_to(np.arange(width), scores.shape)
    least = np.partition(scores, width - k, axis=1)[:, [width - k]]
    above, tied = scores > least, scores == least
    room = k - above.sum(1, keepdims=True)
    return np.nonzero(above | tied & (np.cumsum(tied, 1) <= room))[1].reshape(-1, k)


class Best:
    """The ``k`` best rows of every query among those seen so far."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.zeros((queries, k), dtype=np.int64)

    @property
    def least(self) -> np.ndarray:
        """A score below this one can't be among the best any more."""
        return self.scores[:, -1]

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some queries (rows) for rows with rising ``ids`` (columns); -inf: not a match."""
        if not scores.size:
            return
        top = scores.max(1)
        open_ = np.flatnonzero((top >= self.least[queries]) & (top > -np.inf))
        if len(open_):
            at, scores, k = queries[open_], scores[open_], self.scores.shape[1]
            columns = best_columns(scores, k)
            self.scores[at], self.ids[at] = leading(np.hstack([self.scores[at], np.take_along_axis(scores, columns, 1)]),
                                                    np.hstack([self.ids[at], ids[columns]]), k)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of everything found."""
        query, place = np.nonzero(self.scores > -np.inf)
        return query, self.ids[query, place], self.scores[query, place]


def first_of_each(found: DataFrame, by: list[str], key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for every value of ``by``, ties to the smaller ``key``, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search_in_blocks(spark: SparkSession, queries: DataFrame, vector: str, search: Callable[[pa.Table], DataFrame],
                     schema: str, block_values: int = BLOCK_VALUES) -> DataFrame:
    """Everything that ``search`` finds for ``queries``, taken in blocks of at most ``block_values`` entries.

    The queries are written once, in files of a block each; a block's results are written too.
    """
    folder = workspace(spark, "search")
    size = queries.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size(vector)).alias("length")).first()
    if not size["rows"]:
        return spark.createDataFrame([], schema)
    rows = max(1, block_values // size["length"])
    queries.repartition(-(-size["rows"] // rows)).write.option("maxRecordsPerFile", rows).parquet(f"{folder}/queries")
    written = []
    for file in sorted(spark.read.parquet(f"{folder}/queries").inputFiles()):
        block = spark.read.parquet(file).toArrow()
        if block.num_rows:
            written.append(f"{folder}/found/{len(written)}")
            search(block).write.parquet(written[-1])
    return spark.read.schema(schema).parquet(*written)
