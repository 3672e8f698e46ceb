"""Filling bins of one size with pieces of many lengths, as a cutting-stock problem.

A pattern says how many pieces of which lengths share a bin. A linear program over
patterns gives how often to use each; a knapsack over the lengths' prices finds the
pattern to add next. Only the histogram of lengths goes in, so the work depends on the
size of a bin and not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np

# The program ends when no more than this share of its bins could still be saved, or
# after this many patterns in a row that save nothing, or this many knapsacks. Its bins
# hold all pieces at any time; more work only saves bins.
GAP = 0.0005
MAX_IDLE = 200
MAX_KNAPSACKS = 2_000
COLUMNS_PER_KNAPSACK = 25
SMALL = 1e-9


def largest_first(counts: np.ndarray, size: int) -> tuple[list[Counter], np.ndarray, list[int]]:
    """Patterns that use up the lengths from the largest to the smallest: how often each is
    used (a fraction, too), and the length that each one uses up."""
    left = {int(n): float(counts[n]) for n in np.flatnonzero(counts)}
    lengths, patterns, uses, ends = sorted(left), [], [], []
    while lengths:
        pattern, room, below = Counter(), size, len(lengths)
        while below := bisect_right(lengths, room, 0, below):
            length = lengths[below - 1]
            pattern[length] = room // length
            room -= pattern[length] * length
            below -= 1
        use = min(left[n] / k for n, k in pattern.items())
        for length, k in pattern.items():
            left[length] -= use * k
        done = [n for n in pattern if left[n] <= SMALL * counts[n]]
        for i, length in enumerate(done):
            patterns.append(pattern if i == 0 else Counter({length: 1}))
            uses.append(use if i == 0 else 0.0)
            ends.append(length)
            lengths.remove(length)
    return patterns, np.array(uses), ends


def best_patterns(prices: np.ndarray, size: int) -> tuple[float, list[Counter]]:
    """The value of the most valuable pattern under ``prices`` (per length, from 0), and the
    best patterns that hold each of the lengths that promise most."""
    value, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        with_last = prices[1 : room + 1] + value[room - 1 :: -1][:room]
        best = int(with_last.argmax())
        value[room], last[room] = (with_last[best], best + 1) if with_last[best] > value[room - 1] else (value[room - 1], 0)
    through = prices[1:] + value[size - 1 :: -1]
    patterns = []
    through[prices[1:] <= 0] = -1
    for length in (np.argsort(-through)[: min(COLUMNS_PER_KNAPSACK, int((through >= 0).sum()))] + 1).tolist():
        pattern, room = Counter({length: 1}), size - length
        while room:
            if last[room]:
                pattern[int(last[room])] += 1
            room -= max(1, int(last[room]))
        patterns.append(pattern)
    return float(value[size]), patterns


def inverse_of_greedy(patterns: list[Counter], ends: list[int], row: dict[int, int]) -> np.ndarray:
    """The inverse of the matrix with ``patterns`` as columns and lengths as rows. Each pattern
    uses up a length that no later one holds, so one substitution gives it row by row."""
    users: dict[int, list[tuple[int, int]]] = {}
    for i, pattern in enumerate(patterns):
        for length, k in pattern.items():
            users.setdefault(length, []).append((i, k))
    inverse = np.zeros((len(ends), len(ends)))
    for i, length in enumerate(ends):
        inverse[i, row[length]] = 1
        for earlier, k in users[length]:
            if earlier != i:
                inverse[i] -= k * inverse[earlier]
        inverse[i] /= patterns[i][length]
    return inverse


def solve(counts: np.ndarray, size: int) -> tuple[list[Counter], np.ndarray]:
    """Patterns and how often to use each, a fraction too, so that each length is used as
    often as ``counts`` (per length, from 0) says, in nearly as few bins as possible."""
    patterns, uses, ends = largest_first(counts, size)
    row = {length: i for i, length in enumerate(sorted(ends))}
    lengths = np.array(sorted(ends), np.int64)

    def column(pattern: Counter) -> np.ndarray:
        out = np.zeros(len(row))
        out[[row[n] for n in pattern]] = list(pattern.values())
        return out

    inverse = inverse_of_greedy(patterns, ends, row)
    prices, least, idle = inverse.sum(0), float(counts @ np.arange(len(counts))) / size, 0
    for _ in range(MAX_KNAPSACKS):
        if not patterns or uses.sum() <= (1 + GAP) * least or idle >= MAX_IDLE:
            break
        by_length = np.full(size + 1, -1.0)
        by_length[lengths] = prices
        value, found = best_patterns(by_length, size)
        least = max(least, uses.sum() / value)
        if value <= 1 + SMALL:
            break
        for pattern in found:
            new = column(pattern)
            gain = float(prices @ new) - 1
            if gain <= SMALL:
                continue
            change = inverse @ new
            leaving = np.flatnonzero(change > SMALL)
            ratios = uses[leaving] / change[leaving]
            out = int(leaving[ratios.argmin()])
            step = float(ratios.min())
            uses = np.maximum(uses - step * change, 0)
            uses[out], patterns[out] = step, pattern
            pivot, touched = inverse[out] / change[out], np.flatnonzero(np.abs(change) > 0)
            across = np.flatnonzero(pivot)
            inverse[np.ix_(touched, across)] -= np.outer(change[touched], pivot[across])
            inverse[out] = pivot
            prices = prices - gain * pivot
            idle = 0 if step * gain > 1e-7 * uses.sum() else idle + 1
    return patterns, uses


def fill(left: dict[int, int], size: int) -> list[tuple[Counter, int]]:
    """Whole pieces, ``left`` many of each length, put into bins from the largest down: patterns
    and how often to use each."""
    lengths, out = sorted(n for n, k in left.items() if k), []
    while lengths:
        pattern, room, below = Counter(), size, len(lengths)
        while below := bisect_right(lengths, room, 0, below):
            length = lengths[below - 1]
            pattern[length] = min(room // length, left[length])
            room -= pattern[length] * length
            below -= 1
        use = min(left[n] // k for n, k in pattern.items())
        for length, k in pattern.items():
            left[length] -= use * k
            if not left[length]:
                lengths.remove(length)
        out.append((pattern, use))
    return out


# For pieces of one length by their rank: the first rank, how many share a bin, the first
# bin, and the place in the bin where the first of them starts.
RANGE = np.dtype([("length", "i8"), ("rank", "i8"), ("together", "i8"), ("bin", "i8"), ("offset", "i8")])


def plan_bins(counts: np.ndarray, size: int) -> np.ndarray:
    """Where the pieces of each length go, ordered by length and rank. The solution of the
    linear program is rounded; the few pieces left are put into bins one by one."""
    left = {int(n): int(counts[n]) for n in np.flatnonzero(counts)}
    patterns, uses = solve(counts, size)
    whole = []
    # Down first; then up where pieces are left, the largest fractions before others.
    for i in [*range(len(patterns)), *np.argsort(-(uses % 1)).tolist()]:
        use = int(uses[i] + 1e-6) if len(whole) < len(patterns) else 1
        use = min(use, *(left[n] // k for n, k in patterns[i].items()))
        whole.append((patterns[i], use))
        for length, k in patterns[i].items():
            left[length] -= use * k
    ranges, used, first = [], Counter(), 0
    for pattern, use in whole + fill(left, size):
        offset = 0
        if not use:
            continue
        for length, k in sorted(pattern.items(), reverse=True):
            ranges.append((length, used[length], k, first, offset))
            used[length] += use * k
            offset += k * length
        first += use
    return np.sort(np.array(ranges, RANGE), order=["length", "rank"])


def bins_of(ranges: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, given by its length and its rank among those of equal length,
    and where in the bin it starts."""
    key = lambda length, rank: length.astype(np.int64) << 48 | rank.astype(np.int64)
    found = ranges[np.searchsorted(key(ranges["length"], ranges["rank"]), key(lengths, ranks), side="right") - 1]
    turn = ranks - found["rank"]
    return found["bin"] + turn // found["together"], found["offset"] + turn % found["together"] * lengths
