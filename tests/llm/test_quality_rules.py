from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from possum.llm import quality_rules
from tests.llm.cases import ROWS, SENTENCE, WORD, documents


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = defaultdict(list)
    for i in range(len(words) - 7):
        runs[tuple(words[i : i + 8])].append(i)
    repeated = {i + j for starts in runs.values() if len(starts) > 1 for i in starts for j in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    extra = [
        "a b c d e f g h a b c d e f g h", "x " * 8, "x " * 9, "one\n\none\n two\none", "# | <>\n#",
        " ".join("abcdefgh" + "pqr" + "abcdefgh" + "bcdefghi"),
    ]
    rows = ROWS + [(100 + i, text, "en", "z") for i, text in enumerate(extra)]
    docs = documents(spark, rows).withColumn("original", F.col("text"))
    got = quality_rules.assess(docs).select("original", "quality_rules.*").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.original)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_texts_that_several_rules_dislike_go(spark):
    good = [(i, f"{SENTENCE} It was day {i} of the holidays.", "en", "a") for i in range(40)]
    noisy = " ".join(f"{word}###" for word in SENTENCE.split())
    loud = " ".join(f"{word}!!" for word in SENTENCE.upper().split())
    bad = [(100 + i, f"{text} {i}", "en", "a") for i in range(5) for text in (noisy, loud)]
    kept = quality_rules.keep_good(documents(spark, good + bad)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(40))


def test_votes_separate_two_kinds_without_labels():
    # Three rules that each err on a tenth of the texts, in a corpus with a fifth of bad ones.
    patterns = {}
    n = len(quality_rules.RULES)
    for share, right, wrong in ((800, "2", "0"), (200, "0", "2")):
        for miss in range(n + 1):
            votes = wrong * miss + right * (n - miss)
            patterns[votes] = patterns.get(votes, 0) + int(share * 0.1**miss)
    chance = quality_rules.fit_votes(patterns)
    assert chance["2" * n] > 0.99 and chance["0" * n] < 0.01
    assert quality_rules.fit_votes({}) == {}
