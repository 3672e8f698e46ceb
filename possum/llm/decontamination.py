"""Finding benchmark passages in training documents by winnowing.

Both sides are reduced to fingerprints: of every GUARANTEE - RUN + 1 consecutive hashes
of RUN words, the smallest is kept. Two texts that share GUARANTEE words in a row keep
the same hash at the same place in that passage, so joining the fingerprints misses no
such passage. Each match is then extended word by word on both sides, which tells
exactly which words of the document lie in a shared window of GUARANTEE words.

Benchmark items of fewer words are matched whole, at every place of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.shingles import combined, folded_words, run_hashes, word_hashes
from possum.llm.tables import broadcast_if_small, let, written

GUARANTEE = 13
RUN = 6
KEPT_FROM = GUARANTEE - RUN + 1
# A fingerprint row takes under 300 bytes, so a benchmark within this bound takes under 60 MB.
BROADCAST_ROWS = 200_000


def fingerprints(hashes: Column) -> Column:
    """The winnowed fingerprints of a text given the hashes of its words: the hash of a
    run, where it starts, and the words around it. Among equal smallest hashes all are
    kept, so that equal passages keep equal places."""

    def select(runs: Column) -> Column:
        lowest = F.slice(combined(runs, KEPT_FROM, lambda a, b: F.least(a, b)), F.lit(1), F.size(runs) - (KEPT_FROM - 1))
        edge = F.array_repeat(F.lit(-(2**63)), KEPT_FROM - 1)
        highest = combined(F.concat(edge, lowest, edge), KEPT_FROM, lambda a, b: F.greatest(a, b))
        marked = F.zip_with(runs, highest, lambda run, high: run == high)
        places = F.filter(F.transform(marked, lambda kept, i: F.when(kept, i)), lambda i: i.isNotNull())
        return F.transform(
            places,
            lambda i: fingerprint(
                F.get(runs, i), i, 0,
                F.reverse(F.slice(hashes, F.greatest(i - KEPT_FROM + 2, F.lit(1)), F.least(i, F.lit(KEPT_FROM - 1)))),
                F.slice(hashes, i + 1, GUARANTEE),
            ),
        )

    runs = F.slice(run_hashes(hashes, RUN), F.lit(1), F.size(hashes) - (RUN - 1))
    return F.when(F.size(hashes) >= GUARANTEE, let(runs, select)).otherwise(no_fingerprints())


def whole_runs(hashes: Column, length: int) -> Column:
    """Fingerprints of all runs of ``length`` words, to find items that have no more."""
    runs = F.slice(run_hashes(hashes, length), F.lit(1), F.size(hashes) - (length - 1))
    nothing = F.array().cast("array<bigint>")
    found = F.transform(runs, lambda run, i: fingerprint(run, i, length, nothing, nothing))
    return F.when(F.size(hashes) >= length, found).otherwise(no_fingerprints())


def fingerprint(run: Column, place: Column, length: int, before: Column, after: Column) -> Column:
    """``length`` is that of a whole item, or 0 if the match has to be extended."""
    return F.struct(
        run.alias("run"), place.cast("int").alias("place"), F.lit(length).alias("length"),
        before.alias("before"), after.alias("after"),
    )


def no_fingerprints() -> Column:
    return F.array().cast(
        "array<struct<run:bigint,place:int,length:int,before:array<bigint>,after:array<bigint>>>"
    )


def equal_words(a: Column, b: Column) -> Column:
    """How many words two contexts share before they first differ."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return let(same, lambda s: let(
        F.array_position(s, F.lit(False)), lambda at: F.when(at == 0, F.size(s)).otherwise(at - 1)
    )).cast("int")


def covered_words(spans: Column) -> Column:
    """The number of words in the union of ``spans``, an array of (start, end)."""
    return F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc.total + F.greatest(s["end"] - F.greatest(s["start"], acc.end), F.lit(0))).alias("total"),
            F.greatest(acc.end, s["end"]).alias("end"),
        ),
        lambda acc: acc.total,
    )


def benchmark_fingerprints(benchmark: DataFrame) -> DataFrame:
    hashes = word_hashes(folded_words(F.col("text")))
    per_length = F.coalesce(*[
        F.when(F.size("hashes") == n, whole_runs(F.col("hashes"), n)) for n in range(1, GUARANTEE)
    ], fingerprints(F.col("hashes")))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), hashes.alias("hashes"))
        .select("item_id", F.explode(per_length).alias("f"))
        .select("item_id", *[F.col(f"f.{c}").alias(f"item_{c}") for c in ("run", "length", "before", "after")])
        .distinct()
    )


def find_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit (words inside a benchmark
    passage), item_ids (the items found, sorted as strings) and ``contaminated``: at
    least one word in twenty is hit.

    Null and empty texts have no words and are clean. Rows are told apart by their place
    in ``docs``, not by doc_id, so repeated rows and null ids get a row each. An item
    without an id still counts as a passage but isn't listed."""
    items = written(benchmark_fingerprints(benchmark), "benchmark-fingerprints")
    sizes = items.groupBy("item_length").count().collect()
    lengths = sorted(r["item_length"] for r in sizes if r["item_length"])
    if sum(r["count"] for r in sizes) <= BROADCAST_ROWS:
        items = F.broadcast(items)

    def all_runs(hashes: Column) -> Column:
        size = fingerprint(F.lit(None).cast("bigint"), F.size(hashes), 0, *[F.lit(None).cast("array<bigint>")] * 2)
        return F.concat(F.array(size), fingerprints(hashes), *[whole_runs(hashes, n) for n in lengths])

    hashes = word_hashes(folded_words(F.col("text")))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    runs = numbered.select("row", "doc_id", F.explode(let(hashes, all_runs)).alias("f")).select("row", "doc_id", "f.*")
    # Every document sends one row without a run, which has its number of words.
    found = runs.join(
        items, (F.col("run") == F.col("item_run")) & (F.col("length") == F.col("item_length")), "left"
    ).where("run IS NULL OR item_run IS NOT NULL")
    back = equal_words(F.col("before"), F.col("item_before"))
    on = equal_words(F.col("after"), F.col("item_after"))
    hits = found.select(
        "row", "doc_id", "item_id", "place", "length",
        F.when(F.col("run").isNull(), F.col("place")).alias("n_words"),
        F.when(F.col("item_length") == 0, back).alias("back"),
        F.when(F.col("item_length") == 0, on).otherwise(F.col("item_length")).alias("on"),
    )
    hit = (F.col("length") > 0) | ((F.col("on") >= RUN) & (F.col("back") + F.col("on") >= GUARANTEE))
    start = F.col("place") - F.coalesce("back", F.lit(0))
    span = F.struct(start.alias("start"), (F.col("place") + F.col("on")).alias("end"))
    by_row = hits.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(hit, span)).alias("spans"),
        F.sort_array(F.collect_set(F.when(hit, F.col("item_id")))).alias("item_ids"),
    )
    counted = by_row.select("doc_id", "n_words", covered_words(F.col("spans")).cast("long").alias("n_hit"), "item_ids")
    return counted.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents. Equal texts are judged alike, so these are
    looked up by a hash of the text, whatever their doc_id."""
    text_hash = F.unhex(F.md5("text"))
    found = find_overlap(docs.select(text_hash.alias("doc_id"), "text"), benchmark).where("contaminated")
    found = written(found.select(F.col("doc_id").alias("_text")).distinct(), "contaminated-texts")
    return docs.join(broadcast_if_small(found), text_hash == F.col("_text"), "left_anti").select(*docs.columns)
