"""Canonical Huffman codes of limited length for token ids, on whole arrays at a time."""

from __future__ import annotations

import numpy as np

# Ids between two checkpoints; each stretch can be decoded on its own.
STRETCH = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits per symbol (0 for count 0) of an optimal prefix code of at most ``limit`` bits,
    by the package-merge method."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    level, single = leaves, np.ones(len(leaves), bool)
    levels = [single]
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, pairs])
        order = np.argsort(merged, kind="stable")
        level, single = merged[order], order < len(leaves)
        levels.append(single)
    take = 2 * len(leaves) - 2
    for single in reversed(levels):
        whole = int(single[:take].sum())
        lengths[used[:whole]] += 1
        take = 2 * (take - whole)
    return lengths


class Code:
    """The canonical code with the given bits per symbol: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.limit = max(1, int(lengths.max(initial=0)))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        room = 1 << (self.limit - self.lengths[symbols])  # table entries that start with the code
        starts = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (starts >> (self.limit - self.lengths[symbols])).astype(np.uint64)
        self.symbol_at = np.zeros(1 << self.limit, np.uint32)
        self.length_at = np.ones(1 << self.limit, np.int64)
        self.symbol_at[: room.sum()] = np.repeat(symbols, room)
        self.length_at[: room.sum()] = np.repeat(self.lengths[symbols], room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit at which each stretch of STRETCH ids starts."""
        lengths = self.lengths[ids]
        starts = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        words = np.zeros(total // 64 + 2, np.uint64)
        at, shift = starts >> 6, 64 - (starts & 63) - lengths
        codes = self.codes[ids]
        high = np.where(shift >= 0, codes << np.maximum(shift, 0).astype(np.uint64),
                        codes >> np.maximum(-shift, 0).astype(np.uint64))
        if len(ids):
            first = np.flatnonzero(np.diff(at, prepend=-1))
            words[at[first]] = np.bitwise_or.reduceat(high, first)
            over = np.flatnonzero(shift < 0)
            words[at[over] + 1] |= codes[over] << (64 + shift[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[: (total + 7) // 8], starts[::STRETCH]

    def decode(self, bits: bytes, starts: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of ``encode``. All stretches advance together, an id at a time,
        each by one look into the table of the next ``limit`` bits."""
        padded = np.frombuffer(bits + bytes(8 + STRETCH * self.limit // 8), np.uint8).astype(np.uint32)
        ahead = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        at = starts.astype(np.int64)
        ids = np.empty((len(at), STRETCH), np.uint32)
        for step in range(min(n, STRETCH)):
            entry = (ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.limit)
            ids[:, step] = self.symbol_at[entry]
            at += self.length_at[entry]
        return ids.reshape(-1)[:n]
