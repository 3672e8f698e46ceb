"""Small tables with odd rows, and plain versions of what the operators compute."""

from __future__ import annotations

import re
from collections import Counter

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FOLDED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

LONG = " ".join(f"word{i % 997} and{i % 13}" for i in range(40_000))
SENTENCE = (
    "When the rain stopped the children ran down to the river and built a small dam of stones, "
    "which held until the evening when their father called them home for supper."
)
# Columns beside those of documents carry names that operators use themselves.
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, row long, size string, n_words string, copies int, class_id string, ids string, _part int"
ROWS = [
    (1, SENTENCE, "en", "a"), (2, SENTENCE, "en", "a"), (2, SENTENCE, "en", "a"),  # equal texts, a repeated row
    (3, None, "en", None), (4, "", None, "b"), (5, " \n\t", "en", "b"), (6, "!?", "en", None),
    (7, LONG, "en", "c"), (8, "é " * 30, "fr", "c"), (None, "a text without an id " * 9, "en", "a"),
    (None, None, None, None), (9, "One\x00two \U0001F600 three", "en", "d"),
]


def documents(spark, rows=ROWS):
    extra = (7, "x", "x", 5, "x", "x", 3)
    return spark.createDataFrame([(*r, None, *extra) for r in rows], DOCUMENT)


def folded_words(text: str | None) -> list[str]:
    return FOLDED_WORD.findall((text or "").translate(FOLD))


def shingles(text: str | None) -> Counter:
    words = folded_words(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(1, sum((a | b).values()))
