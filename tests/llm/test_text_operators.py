"""Quality rules, license scan, packing, sharding and toxicity on small made-up documents."""

from __future__ import annotations

import re
import time
import zlib

import numpy as np
from tokenizers import Tokenizer

from refinery.llm import decontamination, license_scan, packing, quality_rules, sharding, toxicity
from refinery.llm.queries import vocabulary
from tests.llm.rows import ODD_TEXTS, documents, edited, prose

TEXTS = [*ODD_TEXTS, prose(1, 80), prose(2, 900), "a b c " * 40, "x y\nx y\n\nz\nx y", "word " * 3, prose(3, 60) + " a b c d a b c", "#$ %& " * 60]


def test_quality_counts(spark):
    rows = {r.doc_id: r for r in quality_rules.quality_report(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (r.base_failed and r.kept)
    kept = quality_rules.keep_good_documents(documents(spark, TEXTS))
    assert kept.columns == ["doc_id", "text", "component", "key"]
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}


def test_stop_words_judge_only_scripts_with_a_list(spark):
    words = [a + b for a in ("дом", "лес", "река", "город", "поле", "мост", "снег", "ветер") for b in ("", "а", "у", "ом", "е", "ы", "ам", "ах")]
    rows = {r.doc_id: r for r in quality_rules.quality_report(documents(spark, [" ".join(words), prose(4, 90)])).collect()}
    assert rows[0].kept and rows[1].failed_rules == ["stop_word_ratio"]


def test_filtered_report_takes_no_longer_than_the_report(spark):
    df = documents(spark, [prose(4, 20_000)])
    quality_rules.quality_report(df).collect()
    times = []
    for report in (quality_rules.quality_report(df), quality_rules.quality_report(df).filter("kept")):
        start = time.perf_counter()
        assert len(report.collect()) == 1
        times.append(time.perf_counter() - start)
    assert times[1] < 3 * times[0] + 2


def test_license_phrases_and_edited_wordings(spark):
    texts = [*ODD_TEXTS, "CC-BY! cc by", "the GNU General Public License, all rights reserved", "general public", "All Rights\nReserved " * 3,
             prose(1, 40) + " Licensed under the Apache Software License, Version 2.0."]
    rows = {r.doc_id: r for r in license_scan.license_report(spark, documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    assert rows[len(texts) - 1].labels == "apache-2.0"


def test_license_wordings_equal_a_plain_search(spark):
    wording = "permission is granted to copy and change this text as long as this notice is kept with every copy"
    words = wording.split()
    texts = [wording, " ".join(words[:9] + ["freely"] + words[9:]), " ".join(words[:6] + words[8:]), " ".join(words[10:] + words[:10]), " ".join(words[:5] * 4),
             " ".join(edited(wording, 3, 9).split()), f"{prose(1, 30)} {wording} {prose(2, 9)}"]
    found = license_scan.scan_licenses(spark, documents(spark, texts), {}, {wording: "own"}, min_covered=0.01).groupBy("doc_id").agg({"covered": "max"})
    covered = {r[0]: r[1] for r in found.collect()}
    runs = list(zip(words, words[1:]))
    for i in (0, 1, 2, 6):
        own = re.findall(r"[a-z0-9]+", texts[i].lower())
        # most runs of the wording that follow each other in the text
        best = [0] * (len(runs) + 1)
        for pair in zip(own, own[1:]):
            new = best[:]
            for k, run in enumerate(runs):
                new[k + 1] = max(new[k], best[k] + (pair == run), best[k + 1])
            best = new
        first, last = own.index("permission"), len(own) - 2 if i < 6 else own.index("permission") + len(runs) - 1
        assert covered[i] == best[-1] / max(len(runs), last - first + 1)
    assert covered[3] < 0.6 and covered.get(4, 0) < 0.4
    twice = license_scan.license_report(spark, documents(spark, ["released under the released under the"])).first()
    assert twice.labels == "" and twice.score == 0


def test_packed_pieces_hold_the_ids_of_the_tokenizer(spark):
    # made-up texts that hold the string of the vocabulary's added token
    marked = ["a<|endoftext|>b", "<|endoftext|>", "x  <|endoftext|> \n y<|endoftext|><|endoftext|>", "<|endoftext| >", prose(8, 1500) + "<|endoftext|>" + prose(7, 50)]
    texts = [*TEXTS, prose(9, 3000), *marked]
    tokenizer = Tokenizer.from_file(vocabulary())
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for t in texts]
    found, filled = {}, {}
    for r in packing.pack_documents(documents(spark, texts), vocabulary()).collect():
        assert r.piece == 0 or r.length == 1024
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sum((x for _, x in sorted(p)), []) for i, p in found.items()} == dict(enumerate(ids))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_very_long_white_space_is_packed(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000]
    tokenizer = Tokenizer.from_file(vocabulary())
    found = {}
    for r in packing.pack_documents(documents(spark, texts), vocabulary()).orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for i, t in enumerate(texts)}


def test_few_more_sequences_than_their_tokens_need(spark):
    rows = packing.pack_documents(documents(spark, [prose(i, 20 + 37 * i % 700) for i in range(400)]).coalesce(1), vocabulary()).collect()
    assert len({r.sequence_id for r in rows}) <= 1.03 * sum(r.length for r in rows) / 1024 + 1


def test_best_fit_closes_the_fullest_first():
    held = packing.OpenSequences(10, 2)
    assert [held.place(n) for n in (6, 7, 3, 5, 4, 5)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (2, 5)]
    held = packing.OpenSequences(10, 1)
    assert [held.place(n) for n in (4, 8, 6)] == [(0, 0), (1, 0), (0, 4)]


def test_shards_are_even_and_growth_moves_few_rows(spark):
    df = documents(spark, ["x" * (i % 50) for i in range(5000)])
    shards = {}
    for count in (9, 10):
        rows = sharding.shard_documents(spark, df, count).collect()
        sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(count)]
        assert max(map(len, sizes)) - min(map(len, sizes)) <= 1 and all(x == list(range(len(x))) for x in sizes)
        shards[count] = {r.doc_id: r.shard for r in rows}
        assert all(r.text_crc32 == zlib.crc32(b"x" * (r.doc_id % 50)) and r.size == 16 + r.doc_id % 50 for r in rows)
    assert sum(shards[9][i] != shards[10][i] for i in shards[9]) < 0.3 * len(shards[9])
    assert sharding.shard_documents(spark, df.filter("false"), 4).collect() == []


def test_toxicity_on_held_out_documents(spark):
    # the insults are invented words
    texts = [prose(i, 60) + (f" grumblo{i % 7}x and snarkwit" if i % 8 == 0 else "") for i in range(1200)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 1200) if i % 3], "doc_id long, toxic int")
    rows = toxicity.toxicity_report(spark, documents(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out]
    assert np.mean([r.predicted == int(r.doc_id % 8 == 0 and r.doc_id < 1200) for r in held]) > 0.97


def test_benchmark_items_are_found_copied_and_edited(spark):
    items = [prose(500 + i, 30) for i in range(20)]
    texts = [*ODD_TEXTS, *(prose(i, 100) for i in range(30))]
    leaks = {}
    for i, item in enumerate(items):
        leaks[len(texts)] = i
        texts.append(f"{prose(900 + i, 40)} {edited(item, i, i % 4).upper()} {prose(950 + i, 300)}")
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "two words")], "item_id long, text string")
    docs = documents(spark, texts)
    found = decontamination.contaminated(spark, docs, benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == leaks and len(found) == len(leaks)
    assert decontamination.drop_contaminated(spark, docs, benchmark).count() == len(texts) - len(leaks)


def plain_alignment(text: list, item: list) -> float:
    rows = [[0] * (len(item) + 1) for _ in range(len(text) + 1)]
    for i, word in enumerate(text, 1):
        for k, other in enumerate(item, 1):
            rows[i][k] = max(0, rows[i - 1][k - 1] + (2 if word == other else -1), rows[i - 1][k] - 1, rows[i][k - 1] - 1)
    return max(map(max, rows)) / (2 * len(item))


def test_scores_equal_those_of_a_plain_alignment(spark):
    item = prose(70, 400).replace("\n", " ")
    words = item.split()
    part = [(0, 400), (100, 300), (300, 340), (0, 200)]
    texts = [" ".join([prose(80, 30), edited(" ".join(words[a:b]), i, 20 * (i == 0)), prose(81, 900)]) for i, (a, b) in enumerate(part)]
    # an added passage in the middle of the copy
    texts.append(" ".join(words[:250] + prose(82, 40).split() + words[250:]))
    found = decontamination.contaminated(spark, documents(spark, texts), spark.createDataFrame([(5, item)], "item_id long, text string"), min_score=0.01)
    scores = {r.doc_id: r.score for r in found.collect()}
    plain = [plain_alignment(re.findall(r"[a-z0-9]+", t), re.findall(r"[a-z0-9]+", item)) for t in texts]
    np.testing.assert_allclose([scores[i] for i in range(len(texts))], plain)
    assert scores[2] < 0.15 and abs(scores[1] - 0.5) < 0.02


def test_phrases_that_all_documents_use_join_no_item(spark):
    phrase = "in the end of the day it is what it is"
    docs = documents(spark, [f"{prose(i, 40)} {phrase} {prose(100 + i, 40)}" for i in range(200)])
    items = [prose(300, 20) + " " + phrase + " " + prose(301, 20), phrase]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {r.item_id for r in decontamination.contaminated(spark, docs, benchmark).collect()} == {1}
