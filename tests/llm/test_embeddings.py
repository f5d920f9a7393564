"""Whitening, hard negatives and nearest neighbours against plain versions on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import nearest, vectors
from refinery.llm.hard_negatives import mine_hard_negatives
from refinery.llm.nearest import nearest_neighbours
from refinery.llm.whitening import one_sided_jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int, component int"
BAD = [None, [], [None] * 6, [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5, [1.0, 2.0]]


def made_up(n: int, dimensions: int = 6, seed: int = 1) -> list[tuple]:
    """Vectors in a few clusters; every ninth one is the copy of the one before it."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(4, dimensions))
    values = (centres[pick.integers(0, 4, n)] + 0.4 * pick.normal(size=(n, dimensions))).astype(np.float32)
    values[9::9] = values[8:-1:9]
    return [(i, values[i].tolist(), int(pick.integers(0, 3))) for i in range(n)]


def table(spark, rows: list[tuple]):
    odd = [(1000 + i, vector, 1) for i, vector in enumerate(BAD)]
    return spark.createDataFrame([(*row, "x", 7, 7) for row in rows + odd], SCHEMA).repartition(5)


def test_jacobi_on_the_cholesky_factor_gives_the_eigenvectors():
    pick = np.random.default_rng(3)
    for rank in (1, 4, 9):
        half = pick.normal(size=(9, rank)) * 2.0 ** -np.arange(rank)
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (9, rank)
        values, components = one_sided_jacobi(factor)
        np.testing.assert_allclose(components * values @ components.T, matrix, atol=1e-14 * matrix.max())
        np.testing.assert_allclose(components.T @ components, np.eye(rank), atol=1e-9)
        np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], atol=1e-13 * values[0])


def test_whitened_components_equal_those_of_numpy(spark):
    rows = made_up(200)
    result = whiten(spark, table(spark, rows + rows[:3])).orderBy("vec_id", "component").toPandas()
    whole = np.floor(256 * np.array([row[1] for row in rows]))
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(result) == 4 * 203 and set(result.n) == {n} and result.identity_error.max() < 1e-12
    result = result.drop_duplicates(["vec_id", "component"])
    expected = (whole - sums / n) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    np.testing.assert_allclose(np.abs(result.whitened.to_numpy().reshape(-1, 4)), np.abs(expected), atol=1e-10)
    np.testing.assert_allclose(result.explained[:4], values[::-1][:4] / values.sum(), rtol=1e-12)
    assert result.deviation[::4].tolist() == np.square(n * whole - sums).sum(1).astype(int).tolist()


def test_whitening_without_variance_is_empty(spark):
    assert whiten(spark, table(spark, [])).collect() == []
    assert whiten(spark, table(spark, [(i, [1.0] * 6, 1) for i in range(9)])).collect() == []
    line = whiten(spark, table(spark, [(i, [float(i)] * 6, 1) for i in range(9)])).toPandas()
    assert set(line.component) == {1} and line.explained.round(12).unique().tolist() == [1]


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    found, whole = [], {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label = {i: name for i, _, name in rows}
    for a in label:
        if a % every:
            continue
        score = {i: int(whole[a] @ whole[i]) for i in label if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            near = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:3])]
    return sorted(found)


@pytest.mark.parametrize("block_values", [vectors.BLOCK_VALUES, 12])
def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch, block_values):
    monkeypatch.setattr(vectors.search_in_blocks, "__defaults__", (block_values,))
    rows = made_up(160)
    unlabelled = table(spark, rows).union(table(spark, [(500, rows[0][1], None), (None, rows[0][1], 1)]).filter("vec_id IS NULL OR vec_id = 500"))
    found = mine_hard_negatives(spark, unlabelled, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, 20)


def test_many_copies_are_ranked_by_id(spark):
    rows = [(i, [1.0] + [0.0] * 5, 0) for i in range(40)] + [(i, [0.75] + [0.0] * 5, 1) for i in range(40, 80)]
    assert sorted(map(tuple, mine_hard_negatives(spark, table(spark, rows), F.col("vec_id") % 40 == 0).collect())) == plain_negatives(rows, 40)
    found = nearest_neighbours(spark, table(spark, rows), F.col("vec_id") == 3, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 4, 5]


def test_searches_of_empty_tables_are_empty(spark):
    nothing = table(spark, []).filter("false")
    assert mine_hard_negatives(spark, nothing, F.lit(True)).collect() == []
    assert nearest_neighbours(spark, nothing, F.lit(True)).collect() == []
    assert nearest_neighbours(spark, table(spark, made_up(9)), F.lit(False)).collect() == []


def test_fewer_rows_than_neighbours_are_all_found(spark):
    rows = [(0, [0.0] * 6, 1), (1, [1.0] * 6, 1), (2, [-1.0] * 6, 1), (3, [9.0] + [0.0] * 5, 1)]
    found = nearest_neighbours(spark, table(spark, rows), F.col("vec_id") < 3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 9.0), (1, 2, 2, -6.0), (2, 1, 1, -6.0), (2, 2, 3, -9.0)]


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_of_nearest_neighbours(spark, monkeypatch, clustered):
    monkeypatch.setattr(nearest, "ROWS", 300)
    pick = np.random.default_rng(5)
    values = pick.normal(size=(2000, 32)) * pick.uniform(0.5, 2, (2000, 1))
    if clustered:
        values += 5 * pick.normal(size=(20, 32))[pick.integers(0, 20, 2000)]
    values = values.astype(np.float32).astype(float)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(spark, rows, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = values @ values[query]
        np.testing.assert_allclose(part.sort_values("rank").score, np.sort(scores[part.vec_id])[::-1], rtol=1e-12)
        scores[query] = -np.inf
        hits += len(set(part.vec_id) & set(np.argsort(-scores)[:20]))
    assert len(found) == 2000 and hits >= 0.9 * 2000
