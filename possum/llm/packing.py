"""Packing texts into training sequences of one size with hardly any padding.

Each text becomes token ids and is cut into pieces of the full size and a rest. The
histogram of the pieces' lengths decides how they share sequences (``cutting_stock``);
pieces of equal length take the planned places by their rank. Only that histogram, one
number per length, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.batches import pieces
from possum.llm.cutting_stock import bins_of, plan_bins
from possum.llm.running import PART
from possum.llm.tables import broadcast_if_small, written
from possum.llm.tokens import TextEncoder, as_binary
from possum.llm.worker_store import kept_in_worker

TEXT_BYTES = 8 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, rank long, ids binary"


def cut(docs: DataFrame, tokenizer_path: str, end: int, size: int) -> DataFrame:
    """The token ids of every text of ``docs`` (doc_id, text), each followed by ``end``, in
    pieces of at most ``size``. ``rank`` counts pieces of equal length within ``_part``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"encoder {tokenizer_path}", lambda: TextEncoder(tokenizer_path))
        seen = np.zeros(size + 1, np.int64)
        for piece in pieces(batches, "text", TEXT_BYTES):
            ids, sizes = encoder.encode(piece["text"], end)
            parts = -(-sizes // size)
            doc = np.repeat(np.arange(len(sizes)), parts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * size
            lengths = np.minimum(size, sizes[doc] - start)
            order = np.argsort(lengths, kind="stable")
            found = np.bincount(lengths, minlength=size + 1)
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) + (seen - np.cumsum(found) + found)[lengths[order]]
            seen += found
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"].take(pa.array(doc)), *map(pa.array, (start, lengths, sizes[doc], rank)), as_binary(ids, lengths)],
                ["doc_id", "start", "length", "doc_tokens", "rank", "ids"],
            )

    encoded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, PIECES)
    return written(encoded.withColumn(PART, F.spark_partition_id()), "pieces")


def pack(docs: DataFrame, tokenizer_path: str, end: int, size: int = 2048) -> DataFrame:
    """Sequences of at most ``size`` token ids that together hold every text of ``docs``
    (doc_id, text) followed by ``end``, each id once.

    One row per piece: doc_id; ``start``, the text's ids before it; ``length``;
    ``doc_tokens``, the ids of its text; ``sequence_id``; ``offset``, its place in the
    sequence, without gaps from 0; and ``ids``, little-endian integers of as few bytes as
    the vocabulary needs. Null texts count as empty and have the end id alone; rows with
    null or equal doc_ids all stay; other columns are ignored. An empty table gives no row."""
    cuts = cut(docs, tokenizer_path, end, size)
    per_part = written(cuts.groupBy(PART, "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = np.zeros(size + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        counts[row["length"]] = row["n"]
    ranges = plan_bins(counts, size)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = bins_of(ranges, length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select(PART, "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = cuts.join(broadcast_if_small(written(before, "piece-ranks")), [PART, "length"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("rank")))
    return placed.select("doc_id", "start", "length", "doc_tokens", "_place.*", "ids")
