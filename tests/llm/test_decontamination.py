from __future__ import annotations

import random

import pytest

from possum.llm import decontamination
from tests.llm.cases import folded_words


def plain_overlap(docs, items) -> dict:
    windows = {}
    for item, text in items:
        words = folded_words(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    found = {}
    for doc, text in docs:
        words, hit, names = folded_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[tuple(words[i : i + n])]
        found[doc] = (len(words), len(hit), sorted(names), len(hit) > 0 and 20 * len(hit) >= len(words))
    return found


@pytest.mark.parametrize("sizes", [(13, 14, 20, 30), (0, 2, 5, 6, 12, 13, 25)])
@pytest.mark.parametrize("words", ["a b c Dé", " ".join(f"w{i}" for i in range(40))])
def test_hits_match_a_plain_search(spark, sizes, words):
    pick, words = random.Random(7), words.split()
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate(sizes)]
    docs = [(i, f"{text(i % 40)}, {pick.choice(items)[1] if i % 3 else ''} - {text(i % 7)}") for i in range(120)]
    docs += [(500, None), (501, ""), (502, text(3000))]
    got = decontamination.find_overlap(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == plain_overlap(docs, items)


def test_a_benchmark_too_large_to_send_around_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "x " + " ".join("abcdefghijklmn") + " y")], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join("abcdefghijklmn"))], "item_id long, text string")
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    row = decontamination.find_overlap(docs, items).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (16, 14, ["5"])


def test_contaminated_texts_go_whatever_their_id(spark):
    item, clean = " ".join(f"w{i}" for i in range(20)), "a clean text"
    docs = spark.createDataFrame([(None, item), (1, item), (1, clean), (None, clean), (2, None)], "doc_id long, text string")
    kept = decontamination.without_benchmark_text(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, clean), (None, clean), (2, None)]))
