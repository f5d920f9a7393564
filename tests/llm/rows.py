"""Small made-up documents for the tests: odd texts, copies and edited copies."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \t\n ", "one", "two words", "Ünï cödé wörds ñ", "a a a a a a a a a a", "x\n\nx\n", "tab\tand\x0bvertical",
             "emoji \U0001F600 \U0001F600 text", "no break space"]


def prose(seed: int, n_words: int, vocabulary: int = 4000) -> str:
    """Made-up prose: ``n_words`` invented words in sentences."""
    pick = random.Random(seed)
    words = []
    for i in range(n_words):
        word = "".join(pick.choice("ktmnrslv") + pick.choice("aeiou") for _ in range(1 + pick.randrange(vocabulary) % 4))
        words.append(word + ("." if i % 11 == 10 else "") + ("\n" if i % 40 == 39 else ""))
    return " ".join(words)


def edited(text: str, seed: int, changes: int) -> str:
    """``text`` with some words replaced."""
    pick = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"changed{pick.randrange(1000)}"
    return " ".join(words)


def documents(spark, texts: list, first_id: int = 0):
    """Rows (doc_id, text) and columns whose names an operator might use itself."""
    rows = [(first_id + i, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, key int")
