from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from possum.llm import near_duplicates
from possum.llm.components import components
from possum.llm.tables import written
from possum.llm.words import shingle_counts
from tests.llm.cases import shingles, similarity


def joined(pairs) -> dict:
    """Node to the smallest node it is connected to."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9)]
    edges += [(pick.randint(1000, 1100), pick.randint(1000, 1100)) for _ in range(60)]
    got = components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == joined(edges)


def test_components_of_long_chains_take_few_rounds(spark, monkeypatch):
    """A round is several Spark jobs, however few edges are left."""
    tables = []
    monkeypatch.setitem(components.__globals__, "written", lambda df, purpose: tables.append(purpose) or written(df, purpose))
    edges = [(i, i + 1) for i in range(2000)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(2001)}
    assert tables.count("component-edges") <= 9


def test_registers_agree_as_often_as_texts_are_alike():
    pick, error = np.random.default_rng(0), []
    for _ in range(200):
        n = pick.integers(3, 400)
        a = Counter(dict(zip(pick.integers(0, 2**60, n).tolist(), pick.integers(1, 9, n).tolist())))
        b = Counter({x: int(c if pick.random() < 0.7 else pick.integers(1, 9)) for x, c in a.items()})
        keys = np.concatenate([np.fromiter(x, np.uint64) for x in (a, b)])
        counts = np.array([*a.values(), *b.values()])
        first = near_duplicates.signatures(np.repeat([0, 1], [len(a), len(b)]), keys, counts, 2)
        error.append((first[0] == first[1]).mean() - similarity(a, b))
    assert abs(np.mean(error)) < 0.01 and np.std(error) < 0.05


def test_shingles_match_a_plain_count():
    texts = ["Ab cd é", "", None, "a b c d e f a b c d e f", "x", " - "]
    text, _, count = shingle_counts(pa.array(texts), 5)
    for i, value in enumerate(texts):
        assert sorted(count[text == i].tolist()) == sorted(shingles(value).values())


def test_classes_match_all_pairs(spark):
    pick = random.Random(5)
    texts = []
    for group in range(25):
        base = [f"w{pick.randint(0, 5000)}" for _ in range(pick.choice([3, 12, 60, 300]))]
        for _ in range(pick.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 1, 3])):
                copy[pick.randrange(len(copy))] = f"n{pick.randint(0, 5000)}"
            texts.append(" ".join(copy))
    texts += ["", "", "!", texts[0].upper()]
    docs = list(enumerate(texts))
    alike = [
        (i, j) for i, a in docs for j, b in docs[:i]
        if a == b or similarity(shingles(a), shingles(b)) >= near_duplicates.SIMILARITY
    ]
    expected = {i: i for i, _ in docs} | joined(alike)
    got = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == expected
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(docs + docs[:3], "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_pairs_among_pages_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100_000, raising=False)
    template, texts = [f"t{i}" for i in range(165)], []
    for page in range(500):
        own = [f"p{page}w{i}" for i in range(40)]
        texts += [" ".join(template + own), " ".join(template + own[:-21] + [f"q{page}w{i}" for i in range(21)])]
    first, pair, other = map(shingles, texts[:3])
    assert similarity(first, pair) > near_duplicates.SIMILARITY > similarity(first, other) > 0.6
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_documents_with_shared_or_missing_ids(spark):
    """Made-up texts: near copies without ids, and different texts under one id."""
    base = [f"w{i}" for i in range(60)]
    near, other = " ".join([*base[:-1], "end"]), " ".join(f"o{i}" for i in range(60))
    rows = [(None, " ".join(base)), (None, near), (None, near), (5, other), (5, "a text of its own"), (7, other), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert len(kept) == 5 and {(5, other), (5, "a text of its own"), (8, None)} <= set(kept)
    assert sum(text in (" ".join(base), near) for _, text in kept) == 1
