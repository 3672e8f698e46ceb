"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all document rates that reach the
target, at most MAX_COPIES each, entropy balancing takes those closest to one copy of
each document. They are ``exp(tilt * size)``, with one tilt per source, found by Newton's
method on the convex dual. Rates are then rounded to whole copies, so that each source's
words stay near the target.

Documents of one source and size have equal rates, so the dual is solved on the number of
documents per size. A source of W words has under sqrt(2 * W) different sizes, which
bounds the rows that meet in one task, also for a source with a third of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.running import numbered
from possum.llm.tables import let, record, written

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
NEWTON_STEPS = 60
# Documents of one source and size that are ranked together; larger groups are split.
RANKED_TOGETHER = 100_000


def size_in_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target, from columns source, size and n (documents).

    Sources in code point order, null last, weigh WEIGHTS in turn and share TOTAL_SHARE of
    all words. No target exceeds MAX_COPIES times its source: what is above goes to the
    others by weight, until none is above."""
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    placed = numbered(totals, F.col("source").asc_nulls_last(), name="place", purpose="source-order")
    weight = F.array(*map(F.lit, WEIGHTS))[(F.col("place") % len(WEIGHTS)).cast("int")]
    sources = written(placed.withColumn("weight", weight).drop("place"), "source-weights")
    full = MAX_COPIES * F.col("source_size")
    level = 0.0  # words per unit of weight
    while True:
        at_limit = full <= level * F.col("weight")
        spread = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(at_limit, full).otherwise(0)).alias("held"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("weight"),
        ).first()
        if not spread["weight"]:
            break
        new = (TOTAL_SHARE * spread["all"] - spread["held"]) / spread["weight"]
        if new <= level * (1 + 1e-12):
            break
        level = new
    target = F.least(full.cast("double"), level * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def tilt(groups: Column, target: Column) -> Column:
    """The tilt for one source: ``groups`` has its sizes (``size``, ascending) and the
    number of documents of each (``n``). Newton steps that leave the bracket known to hold
    the solution are replaced by its middle."""
    smallest = F.get(groups, F.lit(0))["size"].cast("double")

    def sums(at: Column) -> Column:
        def add(acc: Column, g: Column) -> Column:
            free = F.exp(F.least(at * g["size"], F.lit(1.0)))
            words = g["n"] * g["size"]
            return record(
                words=acc["words"] + words * F.least(free, F.lit(float(MAX_COPIES))),
                slope=acc["slope"] + F.when(free < MAX_COPIES, words * g["size"] * free).otherwise(0.0),
            )

        return F.aggregate(groups, record(words=F.lit(0.0), slope=F.lit(0.0)), add)

    def step(state: Column, _: Column) -> Column:
        def move(s: Column) -> Column:
            low = F.when(s["words"] < target, state["at"]).otherwise(state["low"])
            high = F.when(s["words"] < target, state["high"]).otherwise(state["at"])
            newton = state["at"] - (s["words"] - target) / F.when(s["slope"] > 0, s["slope"])
            inside = (newton > low) & (newton < high)
            return record(at=F.when(inside, newton).otherwise((low + high) / 2), low=low, high=high)

        return let(sums(state["at"]), move)

    start = record(at=F.lit(0.0), low=-60.0 / smallest, high=1.0 / smallest)
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step, lambda s: s["at"])
    words = F.aggregate(groups, F.lit(0.0), lambda n, g: n + g["n"] * g["size"])
    return F.when(target >= words * MAX_COPIES * (1 - 1e-12), 1.0 / smallest).otherwise(solved)


def settle(groups: Column, missing: Column) -> Column:
    """``groups`` (size, n, copies) after adding or taking back copies, from large to small
    documents, until the source lacks fewer words than a small document has."""
    nothing = F.array().cast("array<struct<size:bigint,change:bigint>>")

    def change(acc: Column, g: Column) -> Column:
        room = MAX_COPIES * g["n"] - g["copies"]
        whole = F.greatest(F.least((acc["missing"] / g["size"]).cast("long"), room), -g["copies"])
        return let(whole, lambda c: F.when(c == 0, acc).otherwise(record(
            missing=acc["missing"] - c * g["size"],
            made=F.concat(acc["made"], F.array(record(size=g["size"], change=c))),
        )))

    start = record(missing=missing.cast("long"), made=nothing)
    made = F.aggregate(F.reverse(groups), start, change, lambda acc: F.map_from_entries(acc["made"]))
    return let(made, lambda m: F.transform(groups, lambda g: record(
        size=g["size"], n=g["n"], copies=g["copies"] + F.coalesce(F.try_element_at(m, g["size"]), F.lit(0)),
    )))


def copies_by_size(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """source, size, n and ``copies``: how many copies the n documents get together."""
    by_source = Window.partitionBy("source")
    group = F.struct("size", "n")
    tilts = (
        sizes.where("size > 0").groupBy("source").agg(F.sort_array(F.collect_list(group)).alias("groups"))
        .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("tilt", tilt(F.col("groups"), F.col("target")))  # apart from explode: once per source
        .select("source", "target", "tilt", F.explode("groups").alias("g"))
        .select("source", "target", "tilt", "g.*")
    )
    rate = F.least(F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(1.0))), F.lit(float(MAX_COPIES)))
    upto = F.sum(F.col("n") * F.col("rate")).over(by_source.orderBy("size"))
    rounded = (
        tilts.withColumn("rate", rate)
        .withColumn("upto", F.floor(upto + 0.5))
        .withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(by_source.orderBy("size")), F.lit(0)))
        .withColumn("copies", F.least("copies", MAX_COPIES * F.col("n")))
    )
    settled = rounded.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("size", "n", "copies"))).alias("groups"),
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"),
    ).select("source", F.explode(settle(F.col("groups"), F.col("missing"))).alias("g"))
    return settled.select("source", "g.*")


def plan_copies(docs: DataFrame) -> DataFrame:
    """``docs``, which has columns row (an id), source and size, with columns source_size,
    target and ``copies``, 0 to MAX_COPIES.

    Documents without words get one copy, as nothing hangs on them. Null is a source of
    its own. Within a source and size the copies go to documents in the order of a hash of
    their row id, so reruns agree."""
    sizes = written(docs.groupBy("source", "size").agg(F.count("*").alias("n")), "source-sizes")
    targets = written(source_targets(sizes), "source-targets")
    plan = written(copies_by_size(sizes, targets), "source-copies")
    plan = plan.select(F.col("source").alias("_s"), F.col("size").alias("_size"), "n", F.col("copies").alias("_all"))
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_size"))
    parts = F.ceil(F.coalesce("n", F.lit(1)) / RANKED_TOGETHER)
    split = F.pmod(F.xxhash64("row"), parts)
    # Copies due up to a rank. Each part of a split group rounds at another point.
    due = lambda rank: F.floor(rank * F.col("_all") / F.col("n") + F.col("split") / parts + 1e-9)
    together = Window.partitionBy("source", "size", "split").orderBy(F.xxhash64("row"), "row")
    ranked = (
        docs.join(plan, same, "left").withColumn("split", split).withColumn("rank", F.row_number().over(together))
        .withColumn("copies", due(F.col("rank")) - due(F.col("rank") - 1))
    )
    copies = F.least(F.coalesce("copies", F.lit(1)), F.lit(MAX_COPIES)).cast("int")
    targets = targets.withColumnRenamed("source", "_t")
    return (
        ranked.select(*docs.columns, copies.alias("copies"))
        .join(targets, F.col("source").eqNullSafe(F.col("_t"))).drop("_t")
    )


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it: not at all, once or twice. Rows
    are told apart by a hash of doc_id and text; equal rows are taken equally often."""
    row = F.xxhash64("doc_id", "text")
    sized = docs.select(row.alias("row"), "source", size_in_words(F.col("text")).alias("size"))
    plan = plan_copies(written(sized, "document-sizes")).where("copies > 0").dropDuplicates(["row"])
    taken = plan.select(F.col("row").alias("_row"), F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return docs.join(taken, row == F.col("_row")).select(*docs.columns)
