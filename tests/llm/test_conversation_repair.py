"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re

from possum.llm import conversation_repair
from possum.llm.conversation_repair import repair
from possum.llm.repair_tables import KINDS, MUST_GO, RepairTables
from possum.llm.queries import repair_turns


def cheapest(kinds) -> tuple[int, str]:
    """The cheapest edits of turns of these kinds, the first in the alphabet, found by trying all."""
    waiting, seen = [(0, "", 0, " ")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if at == len(kinds) and last in " a":
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", at, following))
        if at == len(kinds):
            continue
        heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
        if kinds[at] != MUST_GO:
            initial, cut = KINDS[kinds[at]]
            heapq.heappush(waiting, (cost + 2 + cut, edits + "R", at + 1, following))
            if initial == following or (initial, last) == ("s", " "):
                heapq.heappush(waiting, (cost + cut, edits + "K", at + 1, initial))


def test_edits_are_the_cheapest():
    tables, pick = RepairTables(), random.Random(1)
    for _ in range(5_000):
        kinds = bytes(pick.choices(range(len(KINDS)), k=pick.randint(0, 14)))
        edits, roles = tables.repair(kinds)
        assert "".join(edits) == cheapest(kinds)[1]
        assert re.fullmatch("(s?(ua)+)?", "".join(roles).replace("-", ""))


# Made-up turns with every fault.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 5, "assistant", "Well"), (2, None, "user", " \n"), (2, 9, "assistant", "Well"),
    (3, 0, None, None), (None, 1, "tool", "42."), (None, 1, "tool", "42."),
    *[(4, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(2_001)],
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, edit string, place int")
    found = {}
    for r in sorted(repair(turns.repartition(5)).collect(), key=lambda r: (r.place, r.step)):
        found.setdefault(r.conv_id, []).append((r.edit, r.fault, r.new_role, r.text))
    assert found[1] == [("K", None, role, text) for _, _, role, text in TURNS[:3]]
    assert found[2] == [("D", "blank", None, " \n"), ("D", "truncated", None, "Well"), ("D", "duplicate", None, "Well")]
    assert found[3] == [("D", "blank", None, "")]
    assert found[None] == [("D", None, None, "42."), ("D", "duplicate", None, "42.")]
    assert [x[0] for x in found[4]] == ["K"] * 2_001 + ["I"] and found[4][-1][2:] == ("assistant", "")
    reports = {r.conv_id: r for r in repair_turns(turns).collect()}
    assert (reports[2].gaps, reports[2].illegal, reports[2].cost, reports[2].audit) == (3, 1, 9, "DDD")
    assert (reports[4].gaps, reports[4].cost) == (0, 2) and set(reports) == set(found)
    assert repair(turns.limit(0)).count() == 0


def test_turns_are_kept_where_edits_fill_several_batches(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "EDITS_PER_BATCH", 7)
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").where("conv_id = 4")
    edits = sorted(repair(turns).collect(), key=lambda r: (r.place, r.step))
    assert [(r.edit, r.turn) for r in edits] == [*(("K", i) for i in range(2_001)), ("I", None)]
