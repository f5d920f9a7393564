"""License wordings in documents, found by voting for diagonals.

Every run of ``GRAM`` words of every document is joined by its hash to the places where licence
templates have the same run. A hit at word p of the document and word t of the template votes for
the diagonal p - t: an exact copy has all its votes on one. An edited copy moves to neighbouring
diagonals, which are merged. A merged span is verified: it must hold enough of the template's runs, each
once and in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 2
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "K"

# Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Longer wordings, which may be edited, and their labels: notices as the licenses ask to state them.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
    "distribute sublicense and or sell copies of the software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
    "without warranties or conditions of any kind either express or implied": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published "
    "by the free software foundation either version 3 of the license or at your option any later version": "gpl-3.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the "
    "above copyright notice and this permission notice appear in all copies": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
}
MIN_COVERED = 0.7
MAX_SHIFT = 3


def words_of(text: Column) -> Column:
    """Lower-cased words of letters, digits and all characters beyond ASCII."""
    # the Kelvin sign is the one other character whose lower case is an ASCII letter
    folded = F.lower(F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit(KELVIN_SIGN), F.lit("ĸ")))
    return F.filter(F.split(folded, WORD_GAP), lambda w: w != "")


def _grams(words: Column) -> Column:
    count = F.size(words) - GRAM
    return F.when(count >= 0, F.transform(F.sequence(F.lit(0), count), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(GRAM)))))


def template_grams(spark: SparkSession, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """Hash and place of every run of words in the wordings; as many rows as these have words."""
    rows = [(text, label, exact) for exact, part in ((True, phrases), (False, templates)) for text, label in part.items()]
    words = spark.createDataFrame(rows, "template string, label string, exact boolean").withColumn("words", F.split("template", " "))
    return words.select("template", "label", "exact", (F.size("words") - GRAM + 1).alias("grams"),
                        F.posexplode(_grams(F.col("words"))).alias("template_at", "gram"))


def in_order(places: Column) -> Column:
    """Length of the longest rising sequence of ``template_at`` among places (at, template_at) of one wording."""
    # runs of a document's word that fit several places count once: the later place comes first
    sorted_ = F.array_sort(F.transform(places, lambda p: F.struct(p["at"].alias("at"), (-p["template_at"]).alias("before"))))

    def longer(ends: Column, place: Column) -> Column:
        """``ends`` holds the smallest last place of a sequence of each length."""
        at = -place["before"]
        rest = F.filter(ends, lambda e: e >= at)
        return F.concat(F.filter(ends, lambda e: e < at), F.array(at), F.slice(rest, 2, F.greatest(F.size(rest), F.lit(1))))
    return F.size(F.aggregate(sorted_, F.array().cast("array<int>"), longer))


def scan_licenses(spark: SparkSession, docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  min_covered: float = MIN_COVERED) -> DataFrame:
    """Spans of license wordings in ``docs`` (doc_id, text), one row each.

    Returns doc_id, text_hash, template, label, exact, first_word, end_word and covered (0 to 1).
    text_hash tells rows apart that share an id; equal rows yield their spans once.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    places = F.broadcast(template_grams(spark, phrases, templates))  # a row for each word of the given wordings
    hits = (keyed.select("doc_id", "text_hash", F.posexplode(_grams(F.col("words"))).alias("at", "gram")).join(places, "gram")
            .withColumn("diagonal", F.col("at") - F.col("template_at")))
    own = ["doc_id", "text_hash", "template", "label", "exact", "grams"]
    diagonals = hits.groupBy(*own, "diagonal").agg(F.count_distinct("template_at").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"),
                                                   F.collect_set(F.when(~F.col("exact"), F.struct("at", "template_at"))).alias("places"))

    exact = diagonals.filter("exact and votes = grams").select(
        *own[:5], F.col("first").alias("first_word"), (F.col("last") + GRAM).alias("end_word"), F.lit(1.0).alias("covered"))

    order = Window.partitionBy(*own).orderBy("first", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > MAX_SHIFT) | (F.col("first") - F.lag("last").over(order) > F.col("grams"))
    spans = (diagonals.filter("not exact").withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*own, "span").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"),
                                        F.flatten(F.collect_list("places")).alias("places"))
             .filter(F.col("votes") >= min_covered * F.col("grams"))
             .withColumn("covered", in_order(F.col("places")) / F.greatest("grams", F.col("last") - F.col("first") + 1)))
    return exact.union(spans.filter(F.col("covered") >= min_covered).select(
        *own[:5], F.col("first").alias("first_word"), (F.col("last") + GRAM).alias("end_word"), "covered"))


def license_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """License wordings of every row of ``docs`` (doc_id, text); null texts have no words.

    n_base counts the places of the fixed phrases, first_word and last_word are the first and last
    of their starts. labels adds those of longer wordings; score is the best coverage of any wording.
    """
    def joined(values: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(values)), ",")

    found = scan_licenses(spark, docs).groupBy("doc_id", "text_hash").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("covered").alias("score"))
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    all_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    rows = all_docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    return rows.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                       F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
                       F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                       F.coalesce("score", F.lit(0.0)).alias("score"))
