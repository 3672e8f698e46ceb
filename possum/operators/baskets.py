"""Baskets: which drinks are bought together with sweets, and which category
groups share receipts.

"Receipt holds sweets" is a left semi-join of drink lines against the distinct
sweets receipt numbers. The id list grows with the data, so no broadcast hint
is given: Spark picks a shuffled join by size, and adaptive execution turns it
into a broadcast at run time only when the list turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.columns import category_group, first_arrivals
from possum.functions.segments import DRINKS, SWEETS, SegmentRules, filter_drinks, filter_sweets
from possum.operators.timing import DRINK_LINE_SQL, SWEETS_LINE_SQL
from possum.session import checkpointed


def lines_on_receipts(lines: DataFrame, ids: DataFrame, key: str | list[str] = "receipt_id") -> DataFrame:
    """Lines whose receipt key appears in ``ids``; each line kept once however
    many matches it has (left semi-join), with its columns in their order."""
    return lines.join(ids, key, "left_semi").select(*lines.columns)


def sweets_receipt_ids(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Distinct receipt numbers with at least one sweets line, at any location."""
    return filter_sweets(lines, rules).select("receipt_id").distinct()


def drinks_with_sweets(
    lines: DataFrame, rules: SegmentRules, sweets_ids: DataFrame | None = None
) -> DataFrame:
    """Drink units per three-character category on receipts that also hold
    sweets. ``sweets_ids`` is the hand-over list of ``sweets_receipt_ids``;
    when omitted it is derived from ``lines`` in the same plan."""
    ids = sweets_receipt_ids(lines, rules) if sweets_ids is None else sweets_ids
    drinks = filter_drinks(lines, rules).select("receipt_id", "category_code", "quantity")
    return (
        lines_on_receipts(drinks, ids)
        .select(category_group().alias("category_group"), "quantity")
        .groupBy("category_group")
        .agg(F.sum("quantity").alias("units"))
    )


def drinks_with_sweets_by_location(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Drink units and receipts per location and drink category, counting each
    line once, on (receipt_id, location) receipts that hold sweets."""
    receipt = ["receipt_id", "location"]
    ids = filter_sweets(lines, rules).select(*receipt).distinct()
    # Copies of a line share its category code, so other goods can go first.
    drinks = first_arrivals(filter_drinks(lines, rules), *receipt, "category_code", "quantity")
    return (
        lines_on_receipts(drinks, ids, receipt)
        .groupBy("location", category_group().alias("category_group"))
        .agg(
            F.sum("quantity").alias("units"),
            F.countDistinct("receipt_id").alias("receipts"),
        )
    )


def drink_sweets_lift(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Support, confidence and lift of "drink category with sweets" baskets,
    a basket being a receipt number at any location.

    Receipts are reduced to patterns (has sweets, which drink groups) with a
    count, a small table that gives the totals and the figures of each group."""
    per_receipt = lines.groupBy("receipt_id").agg(
        F.max(rules.predicate(SWEETS).cast("int")).alias("has_sweets"),
        F.sort_array(F.collect_set(F.when(rules.predicate(DRINKS), category_group()))).alias("drinks"),
    )
    patterns = checkpointed(per_receipt.groupBy("has_sweets", "drinks").agg(F.count(F.lit(1)).alias("n")))
    with_sweets = F.sum(F.col("has_sweets") * F.col("n"))
    totals = patterns.agg(F.sum("n").alias("n"), with_sweets.alias("s")).first()
    # No sweets at all leaves lift undefined (null) rather than dividing by 0.
    sweets_share = F.lit(totals.s / totals.n if totals.n and totals.s else None).cast("double")
    drink_receipts = (
        patterns.select("has_sweets", "n", F.explode("drinks").alias("category_group"))
        .groupBy("category_group")
        .agg(F.sum("n").alias("drink_receipts"), with_sweets.alias("with_sweets"))
    )
    confidence = F.col("with_sweets") / F.col("drink_receipts")
    return drink_receipts.select(
        "category_group",
        "drink_receipts",
        "with_sweets",
        confidence.alias("confidence"),
        (confidence / sweets_share).alias("lift"),
    )


def basket_groups(lines: DataFrame) -> DataFrame:
    """Per (receipt_id, location): the sorted distinct category groups.

    A basket's set is bounded by the number of category groups, whatever the
    number of lines, and collect_set merges partially before the shuffle."""
    return lines.groupBy("receipt_id", "location").agg(
        F.array_sort(F.collect_set(category_group())).alias("items")
    )


def category_pair_receipts(lines: DataFrame) -> DataFrame:
    """Receipts holding both groups of each unordered pair of category groups.

    Receipts are first folded into distinct basket patterns with a count, so a
    pattern shared by a million receipts is expanded into its pairs once. The
    pairs of a pattern are bounded by the square of the number of category
    groups, not by the number of lines."""
    patterns = basket_groups(lines).groupBy("items").agg(F.count(F.lit(1)).alias("weight"))
    pairs = patterns.select(
        F.explode(
            F.flatten(
                F.transform(
                    "items",
                    lambda a, i: F.transform(
                        F.slice("items", i + 2, F.greatest(F.size("items") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("group_a"), b.alias("group_b")),
                    ),
                )
            )
        ).alias("pair"),
        "weight",
    )
    return pairs.groupBy(
        F.col("pair.group_a").alias("group_a"), F.col("pair.group_b").alias("group_b")
    ).agg(F.sum("weight").alias("receipts"))


# Reference SQL (DuckDB).

SWEETS_RECEIPT_IDS_SQL = f"""
SELECT DISTINCT receipt_id FROM receipt_lines l WHERE {SWEETS_LINE_SQL}
"""
DRINKS_WITH_SWEETS_SQL = f"""
SELECT substring(category_code, 1, 3) AS category_group, CAST(sum(quantity) AS BIGINT) AS units
FROM receipt_lines l
WHERE {DRINK_LINE_SQL}
  AND receipt_id IN (SELECT receipt_id FROM receipt_lines l WHERE {SWEETS_LINE_SQL})
GROUP BY 1
"""
FIRST_ARRIVAL_LINES_SQL = """
SELECT * FROM receipt_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1
"""
DRINKS_WITH_SWEETS_BY_LOCATION_SQL = f"""
WITH u AS ({FIRST_ARRIVAL_LINES_SQL}),
s AS (SELECT DISTINCT receipt_id, location FROM u l WHERE {SWEETS_LINE_SQL})
SELECT location, substring(category_code, 1, 3) AS category_group,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT receipt_id) AS receipts
FROM u l
WHERE {DRINK_LINE_SQL}
  AND (receipt_id, location) IN (SELECT (receipt_id, location) FROM s)
GROUP BY 1, 2
"""
DRINK_SWEETS_LIFT_SQL = f"""
WITH r AS (
  SELECT receipt_id, bool_or({SWEETS_LINE_SQL}) AS has_sweets
  FROM receipt_lines l GROUP BY receipt_id
),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE has_sweets) AS s FROM r),
d AS (
  SELECT DISTINCT receipt_id, substring(category_code, 1, 3) AS category_group
  FROM receipt_lines l WHERE {DRINK_LINE_SQL}
)
SELECT d.category_group, count(*) AS drink_receipts,
       count(*) FILTER (WHERE r.has_sweets) AS with_sweets,
       (count(*) FILTER (WHERE r.has_sweets))::DOUBLE / count(*) AS confidence,
       ((count(*) FILTER (WHERE r.has_sweets))::DOUBLE / count(*))
         / (max(t.s)::DOUBLE / max(t.n)) AS lift
FROM d JOIN r USING (receipt_id) CROSS JOIN t
GROUP BY d.category_group
"""
CATEGORY_PAIR_RECEIPTS_SQL = """
WITH g AS (
  SELECT DISTINCT receipt_id, location, substring(category_code, 1, 3) AS grp
  FROM receipt_lines
)
SELECT a.grp AS group_a, b.grp AS group_b, count(*) AS receipts
FROM g a JOIN g b ON a.receipt_id = b.receipt_id AND a.location = b.location AND a.grp < b.grp
GROUP BY 1, 2
"""
