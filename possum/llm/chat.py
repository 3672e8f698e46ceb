"""Chat conversations as token sequences with a loss mask.

Role and text of each turn are encoded on their own, and reserved ids outside the
vocabulary are put between them, so no text can produce a control token. In the rendered
string, which shows the reserved ids as START, MIDDLE and END, control strings inside a
text are escaped: ``<|`` becomes ``<\\|`` and ``<\\|`` becomes ``<\\\\|``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from possum.llm.batches import pieces

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def load(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """The token ids of every turn of ``turns`` (conv_id, turn, role, text), and where they go.

    Columns: conv_id; ``place``, the number of the turn in its conversation from 1;
    ``start``, the tokens of all turns before it; ``ids``; and ``mask``, 1 for the ids to
    learn: the text of assistant turns. A conversation is its rows by ``place``, so a very
    long one never has to fit one row. Turns go by turn, null first; ties by role, then
    text; repeated rows all stay. Null roles and texts are empty."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_path)
        start, middle, end = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3)
        for piece in pieces(batches, "text"):
            roles, texts = (
                [e.ids for e in tokenizer.encode_batch_fast(piece[name].to_pylist(), add_special_tokens=False)]
                for name in ("role", "text")
            )
            turns = [[start, *role, middle, *text, end] for role, text in zip(roles, texts)]
            sizes = np.array([len(t) for t in turns])
            ends = np.cumsum(sizes)
            # The mask is the running sum of 1 where a learned text starts and -1 after it.
            learned = piece["learned"].to_numpy(zero_copy_only=False).astype(np.int8)
            change = np.zeros(ends[-1] + 1, np.int8)
            change[ends - 1 - [len(t) for t in texts]] += learned
            change[ends - 1] -= learned
            mask = np.cumsum(change[:-1], dtype=np.int8)
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            ids = pa.array(np.concatenate(turns).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(piece[name] for name in ("conv_id", "turn", "role", "text")),
                 pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(offsets, pa.array(mask))],
                ["conv_id", "turn", "role", "text", "ids", "mask"],
            )

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    safe = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), escaped(role).alias("role"),
        escaped(text).alias("text"), (role == LEARNED_ROLE).alias("learned"),
    )
    encoded = safe.mapInArrow(
        encode, "conv_id long, turn long, role string, text string, ids array<int>, mask array<tinyint>"
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = F.sum(F.size("ids")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return encoded.select(
        "conv_id", F.row_number().over(order).alias("place"), (so_far - F.size("ids")).alias("start"), "ids", "mask"
    )


def read_turns(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """The turns in the output of ``format_conversations``: conv_id, place, role, text,
    ``learned`` (the text under the mask) and ``rendered`` (the turn as a string)."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_path)
        middle = tokenizer.get_vocab_size() + 1
        for batch in batches:
            found = []
            for ids, mask in zip(batch["ids"], batch["mask"]):
                ids = ids.values.to_numpy()
                at = int(np.flatnonzero(ids == middle)[0])
                found.append((ids[1:at], ids[at + 1 : -1], ids[mask.values.to_numpy() > 0]))
            parts = [
                tokenizer.decode_batch([x.tolist() for x in part], skip_special_tokens=False)
                for part in (zip(*found) if found else ([], [], []))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["place"], *(pa.array(part, pa.string()) for part in parts)],
                ["conv_id", "place", "role", "text", "learned"],
            )

    read = formatted.select("conv_id", "place", "ids", "mask").mapInArrow(
        decode, "conv_id long, place int, role string, text string, learned string"
    )
    rendered = F.concat(F.lit(START), "role", F.lit(MIDDLE), "text", F.lit(END))
    return read.select(
        "conv_id", "place", *[unescaped(F.col(c)).alias(c) for c in ("role", "text", "learned")],
        rendered.alias("rendered"),
    )
