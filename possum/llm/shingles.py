"""Hashes of word runs inside one text, as array expressions.

Long runs are hashed by joining the hashes of shorter ones, so a run of k words costs
about log2(k) hash calls a word instead of k."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from possum.llm.tables import let


def ahead(values: Column, by: int) -> Column:
    """``values`` without its first ``by`` elements; empty if it has no more."""
    return F.slice(values, F.lit(by + 1), F.size(values))


def combined(values: Column, length: int, join) -> Column:
    """Per position, ``join`` over that element and the ``length - 1`` after it.

    Ranges are joined from two shorter ones that may overlap, so ``join`` must allow
    that: minimum, maximum, or a hash of the parts. The last ``length - 1`` results lack
    elements and mean nothing."""

    def grow(state: Column, have: int) -> Column:
        if have == length:
            return state
        step = min(have, length - have)
        return let(state, lambda s: grow(F.zip_with(s, ahead(s, step), join), have + step))

    return grow(values, 1)


def run_hashes(single: Column, length: int) -> Column:
    """64-bit hashes of the runs of ``length`` words starting at each word, from the
    words' own hashes. The last ``length - 1`` results belong to shorter runs."""
    return combined(single, length, lambda a, b: F.xxhash64(a, b))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def folded_words(text: Column) -> Column:
    """The words of ``text``: runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(text) == F.length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
