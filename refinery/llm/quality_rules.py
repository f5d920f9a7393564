"""Quality rules for documents: a table of thresholds compiled into one projection.

All measures are built-in column functions on the text of one row, so a scan is enough: no
shuffle, no join and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
OTHER_LETTERS = r"[\p{L}&&[^\p{IsLatin}]]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "are", "with", "as", "be", "at", "this", "have", "from",
    "der", "die", "das", "und", "ist", "zu", "den", "mit", "von", "ein", "eine", "nicht", "für", "auf", "dem",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "est", "que", "pour", "dans", "qui", "sur",
    "el", "los", "las", "y", "en", "es", "por", "con", "una", "del", "se", "para",
]

COMMON_STOP_WORDS = 0.1
"""With this share of stop words a text is surely in one of their languages."""

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# measure, smallest and largest value with which a document is kept (None: no bound)
THRESHOLDS = (
    ("n_words", MIN_WORDS, None),
    ("repeat_percent", None, MAX_REPEAT_PERCENT),
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
    ("bullet_line_ratio", None, 0.9),
    ("ellipsis_line_ratio", None, 0.5),
)


def _repeat_words(words: Column, n_words: Column) -> Column:
    """Number of words in windows of three words that occur twice or more in ``words``."""
    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def covered(rows: Column) -> Column:
            repeated = F.filter(rows, lambda x, i: F.coalesce(F.get(rows, i - 1)["h"] == x["h"], F.lit(False))
                                | F.coalesce(F.get(rows, i + 1)["h"] == x["h"], F.lit(False)))
            return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _bound(placed, covered)).otherwise(0)

    windows = F.transform(F.sequence(F.lit(0), n_words - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(n_words >= 3, _bound(windows, count)).otherwise(0)


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add all counts and ratios of the column ``text``, in columns that begin with quality_.

    Null, empty and blank texts have zero counts and ratios. The ratio of stop words is null for texts that
    are mostly in another script than the languages with a list, so that no rule judges them by it. The steps are columns of their own,
    not fields of a struct, since Spark would copy those into each place that uses them.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words, lines, n_words, n_lines = (F.col(f"quality_{c}") for c in ("words", "lines", "n_words", "n_lines"))

    def lines_with(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ratio(part: str, whole: Column) -> Column:
        return F.coalesce(F.try_divide(F.col(f"quality_{part}"), whole), F.lit(0.0))

    split = docs.withColumns({
        "quality_words": F.filter(F.split(content, WORD_GAP), lambda w: w != ""),
        "quality_lines": F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_CHARACTER)),
        "quality_n_symbols": F.regexp_count(content, F.lit(SYMBOLS)).cast("long")})
    sized = split.withColumns({"quality_n_words": F.size(words).cast("long"), "quality_n_lines": F.size(lines).cast("long")})
    counted = sized.withColumns({
        "quality_word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "quality_n_dup_lines": n_lines - F.size(F.array_distinct(lines)),
        "quality_n_repeat_words": _repeat_words(words, n_words.cast("int")).cast("long"),
        "quality_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        "quality_bullets": lines_with(r"^\s*[-*•] "), "quality_ellipses": lines_with(r"(\.\.\.|…)\s*$")}).drop("quality_words", "quality_lines")
    stop_words = ratio("stop_words", n_words)
    # the script is looked at only where stop words are few
    other_script = F.when(stop_words >= COMMON_STOP_WORDS, False).otherwise(
        2 * F.regexp_count(content, F.lit(OTHER_LETTERS)) > F.col("quality_word_chars"))
    return counted.withColumns({
        "quality_repeat_percent": 100 * ratio("n_repeat_words", n_words), "quality_mean_word_length": ratio("word_chars", n_words),
        "quality_symbols_per_word": ratio("n_symbols", n_words), "quality_stop_word_ratio": F.when(~other_script, stop_words),
        "quality_duplicate_line_ratio": ratio("n_dup_lines", n_lines), "quality_bullet_line_ratio": ratio("bullets", n_lines),
        "quality_ellipsis_line_ratio": ratio("ellipses", n_lines)})


def failed_rules(thresholds: tuple = THRESHOLDS) -> Column:
    """Names of the measures that lie outside their bounds."""
    checks = []
    for name, low, high in thresholds:
        value = F.col(f"quality_{name}")
        outside = (value < low if low is not None else F.lit(False)) | (value > high if high is not None else F.lit(False))
        checks.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*checks))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows; in whole numbers, so without rounding."""
    return (F.col("quality_n_words") < MIN_WORDS) | (
        100 * F.col("quality_n_repeat_words") > MAX_REPEAT_PERCENT * F.col("quality_n_words"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text); repeated rows are judged each.

    A word is a run of characters that are not white space. n_dup_lines counts lines with a word
    that equal an earlier line. failed_rules names what the document is rejected for.
    """
    judged = measured(docs.select("doc_id", "text")).withColumn("failed_rules", failed_rules())
    counts = [F.col(f"quality_{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    report = F.struct("doc_id", *counts, base_failed().alias("base_failed"),
                      (~base_failed() & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")
    # a later filter would be pushed below the steps and repeat them for each word; a generator stays where it is
    return judged.select(F.explode(F.array(report)).alias("report")).select("report.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with the columns they have."""
    judged = measured(docs.select(F.struct("*").alias("row"), "text"))
    # a generator, as in the report, since a filter would be pushed below the steps
    passes = F.when(~base_failed() & (F.size(failed_rules()) == 0), F.array(F.lit(True)))
    return judged.select("row", F.explode(passes).alias("passes")).select("row.*")
