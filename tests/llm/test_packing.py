"""Packing texts into sequences: whole texts, full sequences, and the plan behind them."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from possum.llm.cutting_stock import bins_of, plan_bins, solve
from possum.llm.packing import pack
from tests.llm.cases import ROWS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_bins(bins, offsets, lengths, size):
    order = np.lexsort((offsets, bins))
    bins, offsets, lengths = bins[order], offsets[order], lengths[order]
    first = np.diff(bins, prepend=-1) > 0
    ends = offsets + lengths
    assert (offsets[first] == 0).all() and (offsets[~first] == ends[:-1][~first[1:]]).all()
    assert ends.max(initial=0) <= size


@pytest.mark.parametrize("kind", ["any", "few", "wide", "large", "one"])
def test_every_piece_gets_its_own_place(kind):
    pick = np.random.default_rng(1)
    lengths = {
        "any": pick.integers(1, 257, 20_000), "few": pick.choice([3, 100, 130], 5_000),
        "wide": pick.integers(60, 120, 9_000), "large": pick.integers(129, 257, 700), "one": np.array([7]),
    }[kind]
    counts = np.bincount(lengths, minlength=257)
    order = np.argsort(lengths, kind="stable")
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(lengths)) - (np.cumsum(counts) - counts)[lengths[order]]
    bins, offsets = bins_of(plan_bins(counts, 256), lengths, ranks)
    check_bins(bins, offsets, lengths, 256)
    least = {"few": 2_500, "large": 700, "wide": 3_184}.get(kind, lengths.sum() / 256)
    assert bins.max() + 1 <= 1.01 * least + 1


def test_the_program_finds_patterns_that_a_greedy_choice_misses():
    """Greedy bins hold 60 + 30 and later 50 + 50; full ones hold 60 + 40, 50 + 50 and 40 + 30 + 30."""
    counts = np.zeros(101, np.int64)
    counts[[60, 50, 40, 30]] = [100, 200, 200, 200]
    patterns, uses = solve(counts, 100)
    assert uses.sum() == pytest.approx((counts @ np.arange(101)) / 100)
    used = np.zeros(101)
    for pattern, use in zip(patterns, uses):
        used[list(pattern)] += use * np.array(list(pattern.values()))
    assert used == pytest.approx(counts)
    assert solve(np.zeros(101, np.int64), 100)[1].sum() == 0


def test_texts_come_back_from_the_sequences(spark):
    library = Tokenizer.from_file(TOKENIZER)
    got = pack(documents(spark).repartition(3), TOKENIZER, 1, 64).collect()
    lengths = np.array([r.length for r in got])
    check_bins(np.array([r.sequence_id for r in got]), np.array([r.offset for r in got]), lengths, 64)
    rows, texts = sorted(got, key=lambda r: (str(r.doc_id), r.start)), {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert len(ids) == r.length
        texts.setdefault((r.doc_id, r.doc_tokens), {}).setdefault(r.start, []).append(ids)
    for doc, _, in {(r[0], r[1]) for r in ROWS}:
        own = [r[1] for r in ROWS if r[0] == doc]
        for text in own:
            expected = library.encode(text or "", add_special_tokens=False).ids + [1]
            found = texts[doc, len(expected)]
            assert [i for start in sorted(found) for i in found[start][0]] == expected
    assert sum(lengths) == sum(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in ROWS)
    assert pack(documents(spark, []), TOKENIZER, 1).count() == 0
