from __future__ import annotations

import random
from collections import defaultdict

import pytest

from possum.llm import source_mixing


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else level * weight[s] for s in names}
        full |= over


@pytest.mark.parametrize("sources", [1, 4, 9])
def test_words_taken_come_near_the_targets(spark, sources, monkeypatch):
    monkeypatch.setattr(source_mixing, "RANKED_TOGETHER", 40)
    pick = random.Random(sources)
    names = [None, *"zyxwvuts"][:sources]
    rows = [(i, pick.choice(names[: 1 + i % sources]), pick.choice([0, 3, 7, 7, 7, 50, 400])) for i in range(900)]
    docs = spark.createDataFrame(rows, "row long, source string, size long")
    got = source_mixing.plan_copies(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        assert 0 <= r.copies <= 2
    assert len(got) == len(rows)
    targets = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.01 * target + 7
    again = source_mixing.plan_copies(docs.repartition(5)).collect()
    assert {r.row: r.copies for r in again} == {r.row: r.copies for r in got}
