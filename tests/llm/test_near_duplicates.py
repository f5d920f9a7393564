"""Near-duplicate groups against a comparison of all pairs of small made-up documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from refinery.llm import near_duplicates as nd
from tests.llm.rows import ODD_TEXTS, documents, edited, prose


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def found(spark, df) -> dict[int, tuple[int, int]]:
    rows = nd.near_duplicates(spark, df).collect()
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_same_groups_as_comparing_all_pairs(spark):
    pick = random.Random(3)
    texts = list(ODD_TEXTS) * 2
    for i in range(25):
        base = prose(i, 60 + 10 * i)
        texts += [base, base.upper(), edited(base, i, 1), edited(base, i + 50, 2 + i // 8), edited(base, i + 99, 6)]
    # a chain: neighbours are alike, its ends are not
    chain = prose(77, 300)
    for i in range(12):
        texts.append(chain)
        chain = edited(chain, 1000 + i, 3)
    pick.shuffle(texts)
    assert found(spark, documents(spark, texts)) == expected(dict(enumerate(texts)))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BUCKET_BLOCK", 3)
    base = prose(5, 120)
    texts = [edited(base, i, 1 + i % 5) for i in range(40)]
    assert found(spark, documents(spark, texts)) == expected(dict(enumerate(texts)))


def test_empty_table_missing_ids_and_repeated_ids(spark):
    none = documents(spark, ["x"]).filter("false")
    assert nd.near_duplicates(spark, none).collect() == []
    text = prose(1, 50)
    df = spark.createDataFrame([(None, text), (4, text), (4, prose(2, 50)), (9, prose(2, 50))], "doc_id long, text string")
    rows = sorted((r.doc_id or -1, r.component_id, r.kept) for r in nd.near_duplicates(spark, df).collect())
    assert rows == [(-1, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_repeated_ids_lose_no_text_and_no_link(spark):
    a, c = prose(1, 60), prose(2, 60)
    df = spark.createDataFrame([(2, a, 1), (4, a, 2), (4, c, 3), (9, c, 4), (None, c, 5)], "doc_id long, text string, component_id int")
    kept = nd.drop_near_duplicates(spark, df)
    assert kept.columns == df.columns and sorted(r.component_id for r in kept.collect()) == [1, 3, 5]
    # both texts of document 1 lead a group, and each has a near-copy
    near = {i: edited(text, i, 1) for i, text in ((7, prose(3, 300)), (8, prose(4, 300)))}
    df = spark.createDataFrame([(1, prose(3, 300)), (1, prose(4, 300)), *near.items()], "doc_id long, text string")
    rows = sorted((r.doc_id, r.component_id, r.kept) for r in nd.near_duplicates(spark, df).collect())
    assert rows == [(1, 1, True), (1, 1, True), (7, 1, False), (8, 1, False)]
    assert nd.drop_near_duplicates(spark, df).count() == 2


def test_every_pair_within_the_distance_shares_a_key():
    pick = np.random.default_rng(1)
    one = pick.integers(0, 256, (500, nd.SYMBOLS), dtype=np.uint8)
    other = one.copy()
    for row in other:
        at = pick.choice(nd.SYMBOLS, nd.MAX_DISTANCE, replace=False)
        row[at] ^= pick.integers(1, 256, nd.MAX_DISTANCE, dtype=np.uint8)
    assert (nd.signature_keys(one) == nd.signature_keys(other)).any(axis=1).all()


@pytest.mark.parametrize("distance", [23, 29, 40])
def test_allowances_add_up_to_the_distance(distance):
    assert sum(a + 1 for a in nd.allowances(distance=distance)) == distance + 1


def test_parities_never_overstate_how_far_two_sets_differ():
    numbers = np.random.default_rng(5)
    for size, changed in [(1, 1), (40, 3), (150, 60), (5000, 900)]:
        one = numbers.integers(0, 1 << 63, size, dtype=np.uint64)
        other = np.concatenate([one[changed:], numbers.integers(0, 1 << 63, changed, dtype=np.uint64)])
        bits = nd.parities(np.concatenate([one, other]), np.array([0, size, size, 2 * size]))
        assert not bits[1].any()
        assert np.bitwise_count(bits[0] ^ bits[2]).sum() <= len(set(one.tolist()) ^ set(other.tolist()))
