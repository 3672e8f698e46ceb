"""Near-duplicate documents by weighted MinHash over word shingles.

The similarity of two texts is that of their multisets of SHINGLE-word runs: the sum of
the smaller counts over the sum of the larger. Signatures are made as by BagMinHash. Each
shingle has Poisson processes of points in time over the levels 0-1, 1-2, 2-4, 4-8 and so
on of its count. A text sees the points below its own counts, and each of the signature's
registers keeps the first point that falls to it. Two texts agree in a register with a
probability equal to their similarity, and a shingle costs only as many points as are
needed before all registers are taken.

Registers are banded; documents that agree in a band are compared in full. Equal texts
are merged first, and within a band each text is first compared with one pivot instead of
with all others, so a group of n copies costs n comparisons. Only where that leaves several
classes in a band, as among pages of one template, are all texts of different classes
compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.batches import pieces
from possum.llm.components import components
from possum.llm.tables import broadcast_if_small, written
from possum.llm.words import mix, shingle_counts

SHINGLE = 5
SIMILARITY = 0.8
# A pair of the least similarity shares none of the bands with probability
# (1 - 0.8 ** 5) ** 25, under 1 in 20,000.
BANDS = 25
BAND_WIDTH = 5
REGISTERS = BANDS * BAND_WIDTH
# Texts of one band that are compared with one another at once hold about twice as much.
BLOCK_BYTES = 1 << 20


def signatures(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_docs: int) -> np.ndarray:
    """Registers of each document as an (n_docs, REGISTERS) array; infinity where a
    document has no shingle. ``doc``, ``shingle`` and ``count`` list the distinct shingles
    of all documents."""
    first = np.full((n_docs, REGISTERS), np.inf)
    flat = first.reshape(-1)
    levels = 1 + np.ceil(np.log2(count)).astype(np.int64)  # levels whose lower end is under the count
    owner = np.repeat(np.arange(len(doc)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed = mix(shingle[owner] ^ mix(level.astype(np.uint64)))
    limit, of = count[owner].astype(float), doc[owner]
    time = np.zeros(len(owner))
    while len(time):
        seed = mix(seed)
        time = time - np.log((seed >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / width
        place = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        register = (place & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)
        height = low + width * (place >> np.uint64(32)).astype(float) * 2.0**-32
        seen = height < limit
        np.minimum.at(flat, of[seen] * REGISTERS + register[seen].astype(np.int64), time[seen])
        going = time < first.max(axis=1)[of]
        seed, time, low, width, limit, of = (x[going] for x in (seed, time, low, width, limit, of))
    return first


def band_keys(first: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band; equal keys mean equal registers of one band."""
    bits = first.view(np.uint64).reshape(len(first), BANDS, BAND_WIDTH)
    keys = mix(np.arange(BANDS, dtype=np.uint64))[None, :]
    for i in range(BAND_WIDTH):
        keys = mix(keys ^ bits[:, :, i])
    return keys.view(np.int64)


def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the band keys of ``text`` and drops it; texts without words have no bands."""
    for piece in pieces(batches, "text", 1 << 20):
        doc, shingle, count = shingle_counts(piece["text"], SHINGLE)
        keys = band_keys(signatures(doc, shingle, count, piece.num_rows))
        bands = np.where(np.isin(np.arange(piece.num_rows), doc), BANDS, 0)
        keys = keys[bands > 0].reshape(-1)
        offsets = np.concatenate([[0], np.cumsum(bands)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"], piece["text_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))],
            ["doc_id", "text_id", "bands"],
        )


def similarity(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the texts ``text`` and ``other`` of each row by their similarity."""
    for half in pieces(batches, "text", 1 << 20):
        for piece in pieces([half], "other", 1 << 20):
            sums, keys, counts = [], [], []
            for column in ("text", "other"):
                doc, shingle, count = shingle_counts(piece[column], SHINGLE)
                sums.append(np.bincount(doc, count, minlength=piece.num_rows))
                keys.append(mix(shingle) ^ mix(doc.astype(np.uint64) + np.uint64(1)))
                counts.append((doc, count))
            _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            (doc, count), (_, other) = counts
            shared = np.bincount(doc[i], np.minimum(count[i], other[j]), minlength=piece.num_rows)
            with np.errstate(invalid="ignore"):
                result = np.nan_to_num(shared / (sums[0] + sums[1] - shared))
            yield pa.RecordBatch.from_arrays([piece["a"], piece["b"], pa.array(result)], ["a", "b", "similarity"])


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts have a similarity of SIMILARITY or more."""
    one = texts.select(F.col("text_id").alias("a"), "text")
    two = texts.select(F.col("text_id").alias("b"), F.col("text").alias("other"))
    compared = pairs.join(one, "a").join(two, "b").select("a", "b", "text", "other")
    found = compared.mapInArrow(similarity, "a binary, b binary, similarity double")
    return written(found.where(f"similarity >= {SIMILARITY}").select("a", "b"), "text-links")


def links_between_classes(group: pa.Table) -> pa.Table:
    """Pairs of texts of different ``component`` in ``group`` with a similarity of SIMILARITY
    or more, one for each text and component that it is linked to."""
    _, component, size = np.unique(group["component"].to_numpy(), return_inverse=True, return_counts=True)
    # Texts of the largest class come last and need no comparison with one another.
    order = np.argsort(component == size.argmax(), kind="stable")
    component, ids = component[order], group["text_id"].take(pa.array(order))
    doc, shingle, count = shingle_counts(group["text"].take(pa.array(order)).combine_chunks(), SHINGLE)
    kinds, shingle = np.unique(shingle, return_inverse=True)
    count = count.astype(float)
    ends = np.searchsorted(doc, np.arange(len(order)), side="right")
    total = np.bincount(doc, count, minlength=len(order))
    own, a, b = np.zeros(len(kinds)), [], []
    for i in range(len(order) - size.max()):
        mine, later = slice(ends[i - 1] if i else 0, ends[i]), slice(ends[i], None)
        own[shingle[mine]] = count[mine]
        shared = np.bincount(doc[later], np.minimum(count[later], own[shingle[later]]), minlength=len(order))
        own[shingle[mine]] = 0
        alike = np.flatnonzero((shared >= SIMILARITY * (total[i] + total - shared)) & (component != component[i]))
        alike = alike[alike > i]
        alike = alike[np.unique(component[alike], return_index=True)[1]]
        a += [i] * len(alike)
        b += alike.tolist()
    return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})


def compare_classes(held: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between texts of ``held`` (band, text_id, component) that share a band but
    not a component. All such pairs are compared, except in bands of two texts, which are
    each other's pivot.

    The texts of a large band are dealt to blocks, and each two blocks are compared by
    themselves, so that no task holds a whole band."""
    sized = held.join(texts.select("text_id", F.octet_length("text").alias("size")), "text_id")
    groups = sized.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("text_id")).alias("members"), F.sum("size").alias("size"),
    ).where("low != high AND n > 2").dropDuplicates(["n", "members"])
    blocks = F.least(F.ceil(F.col("size") / BLOCK_BYTES), F.col("n"))
    groups = written(groups.select("band", blocks.alias("blocks")), "bands-of-several-classes")
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: (i != block) | (F.col("blocks") == 1))
    dealt = held.join(broadcast_if_small(groups), "band").select(
        "band", "text_id", "component", block.alias("block"), F.explode(others).alias("other")
    )
    ends = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    dealt = dealt.select("band", *ends, "text_id", "component").join(texts, "text_id")
    found = dealt.groupBy("band", "low", "high").applyInArrow(links_between_classes, "a binary, b binary")
    return written(found, "text-links")


def classes_of_texts(different: DataFrame, texts: DataFrame) -> DataFrame:
    """text_id and ``component`` of every text of ``different`` (text_id, first, bands) that
    has a near duplicate. ``texts`` has the texts themselves (doc_id, text_id, text).

    First each text is compared with the smallest text of each of its bands. Bands that
    still hold texts of several classes are then compared again, each with a pivot of its
    own. In those that hold several classes even then, all texts of different classes are
    compared."""
    bands = different.select("text_id", "first", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("text_id").alias("pivot"), F.max("text_id").alias("last"))
    members = written(bands.join(shared.where("pivot != last").drop("last"), "band"), "shared-bands")
    pairs = members.where("text_id != pivot").select(F.col("text_id").alias("a"), F.col("pivot").alias("b"))
    tried = written(pairs.distinct(), "text-pairs")

    wanted = written(members.select(F.col("first").alias("doc_id"), "text_id").distinct(), "texts-to-compare")
    same_row = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_id"] == wanted["text_id"])
    texts = texts.join(broadcast_if_small(wanted), same_row, "left_semi")
    texts = written(texts.select("text_id", "text"), "compared-texts")
    texts = texts.dropDuplicates(["text_id"]) if texts.count() > wanted.count() else texts

    def in_classes(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        classes = written(components(links).withColumnRenamed("node", "text_id"), "text-classes")
        held = members.select("band", "text_id").join(classes, "text_id", "left")
        return classes, held.withColumn("component", F.coalesce("component", "text_id"))

    links = linked(tried, texts)
    classes, held = in_classes(links)
    pivots = held.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min_by(F.struct("text_id", "component"), F.xxhash64("text_id", "band")).alias("pivot"),
    ).where("low != high").select("band", "pivot")
    apart = held.join(pivots, "band").where("component != pivot.component")
    ends = [F.greatest("text_id", "pivot.text_id").alias("a"), F.least("text_id", "pivot.text_id").alias("b")]
    more = linked(written(apart.select(*ends).distinct().join(tried, ["a", "b"], "left_anti"), "text-pairs"), texts)
    if not more.isEmpty():
        links = links.unionByName(more)
        classes, held = in_classes(links)
    more = compare_classes(written(held, "classes-by-band"), texts)
    return classes if more.isEmpty() else in_classes(links.unionByName(more))[0]


def classify(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """doc_id and text_id of every row of ``docs``, and of every different text its
    ``component`` and ``first``, its smallest doc_id."""
    texts = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("text_id"), "text")
    signed = written(texts.mapInArrow(sign, "doc_id long, text_id binary, bands array<long>"), "signed-texts")
    different = signed.where("text_id IS NOT NULL").groupBy("text_id").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    different = written(different, "different-texts")
    classes = classes_of_texts(different, texts)
    smallest = different.select("text_id", "first").join(classes, "text_id", "left")
    smallest = smallest.withColumn("component", F.coalesce("component", "text_id"))
    return signed.select("doc_id", "text_id"), written(smallest, "text-classes")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id and ``class_id`` for every row of ``docs`` (doc_id, text): the smallest doc_id
    among all documents that are linked to it, directly or through others, by a similarity
    of SIMILARITY or more.

    Equal texts always share a class, empty ones too. A null text is alone in its class.
    Texts of fewer than SHINGLE words are one shingle. Repeated rows stay repeated; rows
    without a doc_id get the class of their text."""
    rows, texts = classify(docs)
    named = texts.groupBy("component").agg(F.min("first").alias("class_id"))
    by_text = texts.join(named, "component").select("text_id", "class_id")
    found = rows.join(by_text, "text_id", "left")
    return found.select("doc_id", F.when(F.col("text_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, that of the smallest doc_id. Rows are told
    apart by doc_id and text: different texts under one doc_id are different documents, and
    of texts without a doc_id one of each class stays, too. All null texts stay."""
    rows, texts = classify(docs)
    order = F.struct(F.col("first").isNull(), "first", "text_id")
    best = texts.groupBy("component").agg(F.min_by(F.struct("text_id", "first"), order).alias("best"))
    placed = rows.join(texts.join(best, "component").select("text_id", "best"), "text_id")
    stays = (F.col("text_id") == F.col("best.text_id")) & F.col("doc_id").eqNullSafe(F.col("best.first"))
    copies = written(placed.where(~stays).select("doc_id", "text_id").distinct(), "near-duplicate-rows")
    repeated = placed.where(stays).groupBy("doc_id", "text_id").count().where("count > 1")
    repeated = written(repeated.drop("count"), "repeated-rows")

    def same_row(table: DataFrame):
        same_text = F.unhex(F.md5(docs["text"])) == table["text_id"]
        return docs["doc_id"].cast("long").eqNullSafe(table["doc_id"]) & same_text

    kept = docs.join(broadcast_if_small(copies), same_row(copies), "left_anti")
    if repeated.isEmpty():
        return kept
    once = docs.join(broadcast_if_small(repeated), same_row(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(broadcast_if_small(repeated), same_row(repeated), "left_anti").unionByName(once)
