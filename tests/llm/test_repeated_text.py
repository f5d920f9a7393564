"""Removal of repeated passages against a plain search through small made-up documents."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from refinery.llm import interleave, repeated_text, text_arrays
from tests.llm.rows import ODD_TEXTS, documents, edited, prose


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int, str]]:
    seen, found = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if (window := data[at:at + 100]) in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        left = bytes(b for b, x in zip(data, gone) if not x)
        spans = sum(x and not (k and gone[k - 1]) for k, x in enumerate(gone))
        found[i] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return found


def found(spark, df) -> dict[int, tuple[int, int, int, str]]:
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_text.repeat_report(spark, df).collect()}


def test_same_bytes_removed_as_by_a_plain_search(spark):
    pick = random.Random(8)
    passages = [prose(i, 12 + 5 * i) for i in range(12)]
    texts = [*ODD_TEXTS, "é" * 300, "ab" * 400, "x" * 99, "x" * 100, "x" * 101]
    for i in range(60):
        texts.append(" ".join(pick.choice([prose(100 + i * 9 + k, 15), edited(pick.choice(passages), i, 1), pick.choice(passages)]) for k in range(5)))
    texts += texts[20:40]
    pick.shuffle(texts)
    assert found(spark, documents(spark, texts)) == expected(dict(enumerate(texts)))


def test_large_groups_are_divided_and_lose_nothing(spark, monkeypatch):
    """A passage that all of many made-up documents share, with other text around it, is compared in small groups."""
    pick = random.Random(5)
    shared = [prose(k, 60)[:60 + 15 * k] for k in range(5)]
    texts = ["".join(prose(10 * i + k, 6)[:pick.randrange(30, 60)] + pick.choice(shared) for k in range(4)) for i in range(80)]
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    sizes, compare = [], repeated_text.equal_windows
    monkeypatch.setattr(repeated_text, "MERGE_BYTES", 1000)
    monkeypatch.setattr(repeated_text, "equal_windows", lambda flat, *args: sizes.append(len(flat)) or compare(flat, *args))
    block = text_arrays.Block(0, np.concatenate(data), np.cumsum([0, *map(len, data)]))
    opened, repeated = repeated_text._settle(repeated_text._pieces(block, np.arange(len(texts))))
    opened = repeated_text._take(opened, np.lexsort((opened["starts"], opened["docs"])))
    lengths = opened["counts"].astype(np.int64) + 99
    flat = np.concatenate([data[d][s:s + n] for d, s, n in zip(opened["docs"], opened["starts"], lengths)])
    gone = [np.zeros(len(d), bool) for d in data]
    for rows in [repeated, *repeated_text._compare(opened, flat, np.cumsum(lengths) - lengths, lengths)]:
        for doc, start, count in zip(rows["docs"], rows["starts"], rows["counts"]):
            gone[doc][start:start + count + 99] = True
    assert [int(g.sum()) for g in gone] == [x[1] for x in expected(dict(enumerate(texts))).values()]
    assert sum(g.sum() for g in gone) > 1000 and 0 < max(sizes) <= 1000


def test_empty_table_missing_ids_and_repeated_ids(spark):
    assert found(spark, documents(spark, ["x"]).filter("false")) == {}
    text = prose(1, 60)
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (7, text), (7, "short")], "doc_id long, text string")
    rows = sorted((r.doc_id or -1, r.n_bytes, r.n_removed) for r in repeated_text.repeat_report(spark, df).collect())
    size = len(text.encode())
    assert rows == [(-1, size, 0), (3, size, 0), (3, size, 0), (7, 5, 0), (7, size, size)]


def test_merged_transforms_find_all_equal_windows():
    pick = random.Random(2)
    for width, shard in [(4, 1), (10, 60), (20, 10_000)]:
        parts = [bytes(pick.choice(b"ab\x00\xff") for _ in range(pick.randrange(1, 50))) for _ in range(6)]
        strings = list({b"".join(pick.choice(parts) for _ in range(pick.randrange(1, 6))) for _ in range(15)})
        places: dict[bytes, set] = {}
        for i, s in enumerate(strings):
            for k in range(len(s) - width + 1):
                places.setdefault(s[k:k + width], set()).add((i, k))
        got: dict[int, set] = {}
        for group, i, k in zip(*interleave.equal_windows(np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings]), width, shard)):
            got.setdefault(int(group), set()).add((int(i), int(k)))
        assert sorted(map(sorted, got.values())) == sorted(sorted(p) for p in places.values() if len(p) > 1)


def test_columns_named_like_those_of_the_operator_stay(spark):
    text = prose(1, 60)
    df = spark.createDataFrame([(1, text, b"a", 77, 5), (2, text + " end", b"b", 78, 6)],
                               "doc_id long, text string, left_bytes binary, n_removed int, n_chars int")
    kept = repeated_text.drop_repeated_text(spark, df)
    rows = sorted(kept.collect())
    assert kept.columns == df.columns and [(r.doc_id, bytes(r.left_bytes), r.n_removed) for r in rows] == [(1, b"a", 77), (2, b"b", 78)]
    assert rows[0].n_chars == 5 and rows[1].n_chars == len(rows[1].text) < 10
