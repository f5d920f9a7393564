"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_copies_are_dropped_from_four_fifths_alike(spark):
    # of 196 runs of five words, a changed tail of n words leaves 196 - n: 82 % and 78 % alike
    words = prose(1, 200).split()
    texts = [" ".join(words[:200 - n] + [f"other{i}" for i in range(n)]) for n in (0, 19)]
    words = prose(2, 200).split()
    texts += [" ".join(words[:200 - n] + [f"other{i}" for i in range(n)]) for n in (0, 24)]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
