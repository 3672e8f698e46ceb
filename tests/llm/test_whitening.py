"""Whitening against a dense eigenvalue solver, and the solver on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from possum.llm import whitening
from possum.llm.jacobi_davidson import largest_pairs, minres

SPECTRA = {
    "flat": np.linspace(3, 1, 64), "falling": 1 / np.arange(1, 301), "ties": np.repeat(np.arange(8.0, 0, -1), 8),
    "few": np.r_[5.0, 4, 3, np.zeros(61)], "none": np.zeros(20), "one": np.array([2.0]),
}


@pytest.mark.parametrize("kind", sorted(SPECTRA))
def test_pairs_are_exact(kind):
    values = SPECTRA[kind]
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    dense = (turn * values) @ turn.T
    found, vectors = largest_pairs(lambda x: dense @ x, len(values), 16)
    k = min(16, len(values))
    assert found == pytest.approx(values[:k], abs=1e-12)
    assert np.abs(dense @ vectors - vectors * found).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-12


def test_minres_solves_indefinite_systems():
    values = np.array([-3.0, -1, 0.5, 2, 4, 7])
    right = np.random.default_rng(2).standard_normal((6, 3))
    assert minres(lambda x: values[:, None] * x, right, 6) == pytest.approx(right / values[:, None])


def vectors(spark, rows):
    """Made-up embeddings, with vectors that can't be used."""
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened int, N string")
    return table.where(whitening.usable(F.col("embedding"))).withColumn(
        "x", whitening.as_whole_numbers(F.col("embedding"), 64, 1_000_000)
    )


def test_whitened_vectors(spark):
    pick = np.random.default_rng(3)
    data = pick.standard_normal((300, 6)).astype("f4") * np.arange(1, 7)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(data)]
    rows += [(900, rows[0][1], None, None)] * 50 + [(None, rows[1][1], 1, "")]
    bad = [(901, None, 1, ""), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, ""), (903, [float("nan")] * 6, 1, ""), (904, [float("-inf")] * 6, 1, "")]
    usable = vectors(spark, rows + bad)
    model = whitening.fit(usable, 4)
    x = np.floor(64 * data.astype("f8")).astype(int) + 1_000_000
    x = np.unique(x, axis=0)
    dense, turn = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    assert (model.n, model.sums.tolist()) == (len(x), x.sum(0).tolist())
    assert model.eigenvalues == pytest.approx(dense[::-1][:4]) and model.trace == pytest.approx(dense.sum())
    assert model.identity_error < 1e-9
    got = whitening.whiten(usable, model).collect()
    assert len(got) == len(rows)
    for r in got:
        own = np.floor(64 * np.array(rows[1 if r.vec_id is None else 0 if r.vec_id == 900 else r.vec_id][1])).astype(int) + 1_000_000
        apart = len(x) * own - x.sum(0)
        assert r.deviation == int((apart**2).sum())
        assert np.abs(r.whitened) == pytest.approx(np.abs(apart / len(x) @ turn[:, ::-1][:, :4] / np.sqrt(dense[::-1][:4])), abs=1e-8)


def test_vectors_without_variance_or_rows(spark):
    assert whitening.fit(vectors(spark, []), 16) is None
    same = vectors(spark, [(i, [0.5, 2.0], 1, "") for i in range(3)])
    model = whitening.fit(same, 16)
    assert (model.n, len(model.eigenvalues)) == (1, 0)
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[], [], []]
