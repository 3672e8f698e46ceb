"""Repairing the turns of conversations: blank, repeated and cut-off turns, and roles that
don't alternate.

Every turn gets a place in the order of the whole table, which Spark sorts in ranges, so a
very long conversation is spread over many tasks. Only one byte per turn of a conversation
comes together to find its cheapest edits (``repair_tables``); texts stay where they are
and take their edits by place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.repair_tables import MUST_GO, RepairTables, kind_of
from possum.llm.tables import written

ROLES = {"s": "system", "u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITS = "place long, step int, edit string, initial string"
EDITS_PER_BATCH = 50_000


def kind() -> Column:
    """What the repair tables call a turn with these columns ``role`` and ``fault``."""
    out = F.lit(None).cast("int")
    cut = F.col("fault") == TRUNCATED
    for initial in ("s", "u", "a"):
        same = F.substring("role", 1, 1) == initial
        out = F.when(same & cut, kind_of(initial, True)).when(same, kind_of(initial, False)).otherwise(out)
    other = F.when(cut, kind_of("*", True)).otherwise(kind_of("*", False))
    return F.when(F.col("fault").isin(BLANK, DUPLICATE), MUST_GO).otherwise(F.coalesce(out, other))


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place``, which rises in the order of
    conversations and turns, and the first ``fault`` of each."""
    order = ["conv_id", "turn", "role", "text"]
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = turns.select("conv_id", "turn", *texts).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(ordered.withColumn("place", F.monotonically_increasing_id()), "turns-in-order")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    judged = placed.select("conv_id", "place", "role", F.sha2("text", 256).alias("text"), last.alias("last"))
    again = judged.groupBy("conv_id", "role", "text").agg(F.min("place").alias("first"))
    same = judged["conv_id"].eqNullSafe(again["conv_id"]) & (judged["role"] == again["role"]) & (judged["text"] == again["text"])
    judged = judged.join(again, same).select("place", "last", "first")
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.col("place") > F.col("first"), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED)
    )
    return placed.join(judged.select("place", fault.alias("fault")), "place")


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """The edits of all conversations of ``turns`` (conv_id, place, role, fault): their
    letter, the initial of the new role, and where they go: at ``step`` 0 of the ``place`` of
    their turn, inserted turns before (below 0) or after it."""

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = RepairTables()

        def rows(places: list[int], kinds: bytearray) -> Iterator[tuple[int, int, str, str]]:
            edits, roles = tables.repair(bytes(kinds))
            for place, letters, initials in zip(places, edits, roles):
                yield from ((place, i - len(letters) + 1, *new) for i, new in enumerate(zip(letters, initials)))
            yield from ((places[-1], i, "I", initial) for i, initial in enumerate(roles[-1], 1))

        def all_rows() -> Iterator[tuple[int, int, str, str]]:
            current, places, kinds = None, [], bytearray()
            for batch in batches:
                for conv, place, one in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "kind"))):
                    if places and conv != current:
                        yield from rows(places, kinds)
                        places, kinds = [], bytearray()
                    current = conv
                    places.append(place)
                    kinds.append(one)
            if places:
                yield from rows(places, kinds)

        found = all_rows()
        for first in found:
            part = [first, *islice(found, EDITS_PER_BATCH - 1)]
            columns = [pa.array(c, t) for c, t in zip(zip(*part), (pa.int64(), pa.int32(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "step", "edit", "initial"])

    narrow = turns.select("conv_id", "place", kind().alias("kind"))
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(edit, EDITS)


def repair(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its fault and its edit, and the
    turns to insert.

    Columns: conv_id; ``place`` and ``step``, the order; ``turn``, ``role`` and ``fault`` as
    found (null for inserted turns); ``edit``: Keep, Rerole, Delete or Insert by its initial;
    ``new_role`` (null for deleted turns); and ``text``, empty for inserted turns. The rows
    without edit D are the repaired conversations.

    Turns go by turn, null first; ties by role, then text. Null roles and texts are empty;
    rows without a conv_id form one conversation; repeated rows count as duplicates. Other
    columns are ignored, and an empty table gives no row."""
    judged = written(with_faults(turns), "turn-faults")
    edits = cheapest_edits(judged)
    own = F.col("step") == 0
    names = F.create_map(*[F.lit(x) for x in chain(*ROLES.items())])
    return edits.join(judged, "place").select(
        "conv_id", "place", "step", *[F.when(own, F.col(c)).alias(c) for c in ("turn", "role", "fault")], "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(names[F.col("initial")]).alias("new_role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
    )
