"""The cheapest edits that give a conversation a legal order of roles, by block tables.

Legal is an optional system turn, then pairs of a user and an assistant turn. Edits are
Keep (cost 0), Rerole to user or assistant (2), Delete (3) and Insert of a user or
assistant turn (2); a truncated turn that stays costs 1 more.

What a rest of a conversation costs depends on what came before it: nothing, a system, a
user or an assistant turn. Less their minimum, these four costs form one of a few vectors.
A table gives, for each vector and each block of turns, the vector before the block, so a
conversation takes one look-up per block, from its end. Its blocks are then expanded from
the start, each with the vector behind it, which tells all cheapest edits from others: the
first in the alphabet is taken.
"""

from __future__ import annotations

from itertools import product

import numpy as np

BLOCK = 4
# What a turn can be: one that must go, or a role by its initial, whole or truncated.
MUST_GO = 0
KINDS = [None, *product("sua*", (False, True))]
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that a new or changed role makes after each of the four.
FOLLOWING = [USER, USER, ASSISTANT, USER]
LETTER = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
RISING_EDITS = "DIKR"


def kind_of(initial: str, truncated: bool) -> int:
    return KINDS.index((initial if initial in ("s", "u", "a") else "*", truncated))


def options(state: int, kind: int) -> list[tuple[str, int, int]]:
    """The edits of a turn: their letter, their cost and the last turn after them."""
    found = [("D", 3, state)]
    if kind != MUST_GO:
        initial, truncated = KINDS[kind]
        following = FOLLOWING[state]
        if initial == LETTER[following]:
            found.append(("K", int(truncated), following))
        if initial == "s" and state == START:
            found.append(("K", int(truncated), SYSTEM))
        found.append(("R", 2 + int(truncated), following))
    return found


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """``costs`` by last turn when turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, 2 + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class RepairTables:
    """Transitions of cost vectors for every block of BLOCK turns, and expanded blocks."""

    def __init__(self):
        end = with_inserts([0, 99, 99, 0])
        self.vectors, rows, place = [end], [], {end: 0}
        for vector in self.vectors:  # grows while it is read
            row = []
            for kind in range(len(KINDS)):
                before = with_inserts([min(c + vector[s] for _, c, s in options(state, kind)) for state in range(4)])
                before = tuple(c - min(before) for c in before)
                if before not in place:
                    place[before] = len(self.vectors)
                    self.vectors.append(before)
                row.append(place[before])
            rows.append(row)
        self.step = np.array(rows)
        blocks = np.array(list(product(range(len(KINDS)), repeat=BLOCK)))
        self.jump = np.broadcast_to(np.arange(len(rows))[:, None], (len(rows), len(blocks)))
        for turn in reversed(range(BLOCK)):
            self.jump = self.step[self.jump, blocks[:, turn]]
        self.expanded: dict = {}

    def _expand(self, kinds: bytes, behind: int, state: int) -> tuple[list[str], list[str], int]:
        """Edits and new roles of each turn of a block, inserted ones first, and the last turn."""
        known = self.expanded.get((kinds, behind, state))
        if known:
            return known
        vectors = [behind]
        for kind in reversed(kinds):
            vectors.append(int(self.step[vectors[-1], kind]))
        entry, edits, roles = state, [], []
        for kind, after in zip(kinds, reversed(vectors[:-1])):
            edit, role = "", ""
            after = self.vectors[after]
            while not edit or edit[-1] == "I":
                rest = with_inserts([min(c + after[s] for _, c, s in options(s0, kind)) for s0 in range(4)])
                steps = [*options(state, kind), ("I", 2, FOLLOWING[state])]
                best = rest[state]
                letter, _, new = min(
                    step for step in steps if step[1] + (rest if step[0] == "I" else after)[step[2]] == best
                )
                edit += letter
                role += "-" if letter == "D" else LETTER[new]
                state = new
            edits.append(edit)
            roles.append(role)
        self.expanded[kinds, behind, entry] = edits, roles, state
        return edits, roles, state

    def repair(self, kinds: bytes) -> tuple[list[str], list[str]]:
        """For each turn of a conversation, given by its kinds, the edits up to and with its own
        and the initials of the roles they give ("-" for a deleted turn). One more item holds
        the turns inserted at the end."""
        first = len(kinds) % BLOCK
        codes = np.frombuffer(kinds[first:], np.uint8).reshape(-1, BLOCK) @ (len(KINDS) ** np.arange(BLOCK)[::-1])
        behind = [0]
        for code in reversed(codes.tolist()):
            behind.append(int(self.jump[behind[-1], code]))
        state, edits, roles = START, [], []
        starts = [0, *range(first, len(kinds) + 1, BLOCK)] if first else range(0, len(kinds) + 1, BLOCK)
        for start, end, vector in zip(starts, starts[1:], reversed(behind if first else behind[:-1])):
            more, new, state = self._expand(kinds[start:end], vector, state)
            edits += more
            roles += new
        last = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}[state]
        return [*edits, "I" * len(last)], [*roles, last]
