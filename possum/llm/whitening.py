"""Whitening embeddings: principal components scaled to variance one.

Vectors are whole numbers, so sums and distances from the mean are exact. The components
come from products of the covariance with narrow matrices (``jacobi_davidson``): each is
one pass over the vectors, which are centred first and stored as packed blocks. No
covariance matrix is formed, and only sums of the size of such a product reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.jacobi_davidson import largest_pairs
from possum.llm.tables import written

BLOCK_ROWS = 4096


class Whitening(NamedTuple):
    """The mean as ``sums`` / ``n``, one component per column, and their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or missing entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def as_whole_numbers(vector: Column, scale: int, shift: int) -> Column:
    """Each entry times ``scale``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long") + shift)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def packed(vectors: DataFrame) -> DataFrame:
    """The distinct vectors in blocks, each a matrix of 64-bit integers as one binary value."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = matrix(batch["x"].slice(at, BLOCK_ROWS))
                yield pa.RecordBatch.from_pylist([{"rows": len(rows), "block": rows.astype("<i8").tobytes()}])

    return written(vectors.select("x").distinct().mapInArrow(pack, "rows long, block binary"), "vector-blocks")


def summed(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure(block)`` over all blocks, a flat array of ``kind`` (long or double)."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, block in zip(batch["rows"].to_pylist(), batch["block"]):
                part = measure(np.frombuffer(block.as_buffer(), "<i8").reshape(rows, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = blocks.mapInArrow(add, f"place long, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return sums["value"].to_numpy()


def fit(vectors: DataFrame, wanted: int) -> Whitening | None:
    """Learn the ``wanted`` largest components from the distinct vectors ``x`` (arrays of longs
    of one length). Components without variance are left out; a table without vectors gives
    None."""
    blocks = packed(vectors)
    n = blocks.agg(F.sum("rows")).first()[0]
    if not n:
        return None
    sums = summed(blocks, lambda x: x.sum(0), "long")
    size = len(sums)
    centred = lambda x: (n * x - sums) / n  # whole numbers until the division
    trace = float(summed(blocks, lambda x: (centred(x) ** 2).sum(0), "double").sum()) / n

    def product(narrow: np.ndarray) -> np.ndarray:
        def multiply(x: np.ndarray) -> np.ndarray:
            z = centred(x)
            return (z.T @ (z @ narrow)).ravel()

        return summed(blocks, multiply, "double").reshape(size, -1) / n

    values, components = largest_pairs(product, size, wanted)
    real = values > size * np.finfo(float).eps * max(trace, np.finfo(float).tiny)
    values, components = values[real], components[:, real]
    error = 0.0
    if len(values):
        scaled = components / np.sqrt(values)

        def covariance(x: np.ndarray) -> np.ndarray:
            white = centred(x) @ scaled
            return (white.T @ white).ravel()

        found = summed(blocks, covariance, "double").reshape(len(values), -1) / n
        error = float(np.abs(found - np.eye(len(values))).max())
    return Whitening(int(n), sums, components, values, trace, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """For each row of ``vectors`` (vec_id, x), ``whitened``, one number per component, and
    ``deviation``, the exact sum of (n * x - sums) squared, null beyond 64 bits."""
    n, sums, scaled = model.n, model.sums, model.components / np.sqrt(model.eigenvalues)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = n * matrix(batch["x"]) - sums
            far = (apart.astype(float) ** 2).sum(1) >= 2.0**63
            white = (apart / n) @ scaled
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array((apart**2).sum(1), mask=far), pa.ListArray.from_arrays(ends, white.ravel())],
                ["vec_id", "deviation", "whitened"],
            )

    return vectors.select("vec_id", "x").mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")
