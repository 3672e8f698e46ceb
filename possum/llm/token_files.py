"""Token files: the ids of all documents, in the order of their ids, Huffman-coded.

The code is canonical and made from the counts of all ids. A token file is a Parquet
folder of blocks. Each block holds some consecutive documents and decodes on its own:

* ``first``: place of its first token id among all ids of the corpus
* ``doc_ids``, ``lengths``: its documents and their numbers of ids
* ``bits``: the codes of its ids without gaps
* ``checkpoints``: the bit at which every 256th id starts

Folders ``range=0``, ``range=1`` and so on hold rising document ids. A folder ``code``
beside them has the code length of each id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.batches import pieces
from possum.llm.huffman import Code, code_lengths
from possum.llm.running import PART, offsets
from possum.llm.tables import written
from possum.llm.tokens import TextEncoder, as_binary
from possum.llm.worker_store import kept_in_worker

MAX_CODE_BITS = 20
BLOCK_BYTES = 1 << 19
TEXT_BYTES = 8 << 20
BLOCKS = (
    "first long, doc_ids array<long>, lengths array<long>, bits binary, checkpoints array<long>, range int"
)


def encode_documents(docs: DataFrame, tokenizer_path: str, end: int) -> DataFrame:
    """The ids of each text followed by ``end``, in the order of doc_id: columns doc_id,
    ``before`` (ids before it in its range), ``n``, ids (little-endian integers of as few
    bytes as the vocabulary needs) and _part (the range). Null texts count as empty; null
    ids come first; rows with equal ids all stay."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = kept_in_worker(f"encoder {tokenizer_path}", lambda: TextEncoder(tokenizer_path)), 0
        for piece in pieces(batches, "text", TEXT_BYTES):
            ids, sizes = encoder.encode(piece["text"], end)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(starts), pa.array(sizes), as_binary(ids, sizes)],
                ["doc_id", "before", "n", "ids"],
            )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, before long, n long, ids binary")
    return written(encoded.withColumn(PART, F.spark_partition_id()), "token-ids")


def flat_ids(piece: pa.RecordBatch) -> np.ndarray:
    """The ids of all rows of ``piece`` (n, ids), one after another."""
    data, n = b"".join(piece["ids"].to_pylist()), pc.sum(piece["n"]).as_py() or 0
    return np.frombuffer(data, f"<u{len(data) // n}" if n else "<u4")


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs; one row per id of the vocabulary reaches the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for piece in pieces(batches, "ids"):
            found = np.bincount(flat_ids(piece), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = encoded.select("n", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    counts[[r["id"] for r in rows]] = [r["n"] for r in rows]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end: int) -> None:
    """Write the token ids of ``docs`` (doc_id, text) as a token file at ``path``, which
    must not exist yet."""
    spark = docs.sparkSession
    encoded = encode_documents(docs, tokenizer_path, end)
    lengths = code_lengths(count_ids(encoded), MAX_CODE_BITS)
    used = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(used, "id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for piece in pieces(batches, "ids", BLOCK_BYTES):
            parts = piece[PART].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), piece.num_rows]
            for a, b in zip(edges, edges[1:]):
                block = piece.slice(a, b - a)
                bits, checkpoints = code.encode(flat_ids(block))
                yield pa.RecordBatch.from_pylist([{
                    "first": block["start"][0].as_py(), "doc_ids": block["doc_id"].to_pylist(),
                    "lengths": block["n"].to_pylist(), "bits": bits, "checkpoints": checkpoints.tolist(),
                    "range": int(parts[a]),
                }], block_schema())

    placed = encoded.join(F.broadcast(offsets(encoded, "n")), PART)
    placed = placed.select("doc_id", (F.col("_before") + F.col("before")).alias("start"), "n", "ids", PART)
    placed.mapInArrow(pack, BLOCKS).write.partitionBy("range").parquet(f"{path}/blocks")


def block_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([
        ("first", pa.int64()), ("doc_ids", longs), ("lengths", longs), ("bits", pa.binary()),
        ("checkpoints", longs), ("range", pa.int32()),
    ])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian 32-bit integers)."""
    rows = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.uint8)
    lengths[[r["id"] for r in rows]] = [r["bits"] for r in rows]

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch[name][i] for name in batch.schema.names}
                sizes = block["lengths"].values.to_numpy()
                ids = code.decode(block["bits"].as_py(), block["checkpoints"].values.to_numpy(), int(sizes.sum()))
                ends = np.cumsum(sizes)
                whole = ids.astype("<u4").tobytes()
                texts = [whole[4 * (end - n) : 4 * end] for end, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_ids"].values, pa.array(block["first"].as_py() + ends - sizes), pa.array(sizes),
                     pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").drop("range")
    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
