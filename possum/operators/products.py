"""Product-level analyses: best sellers, product shares, price history, new
product launch curves and rice-ball flavors through the day.

Rankings run on aggregated (group, product) rows, whose number is bounded by
the product catalogue, never on raw lines; a product on a tenth of all lines
is one row after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.columns import first_arrivals, sale_date
from possum.functions.segments import NEW_GOODS, SWEETS, FlavorRules, SegmentRules, filter_onigiri
from possum.operators.baskets import FIRST_ARRIVAL_LINES_SQL
from possum.operators.timing import NEW_GOODS_LINE_SQL, ONIGIRI_LINE_SQL, SWEETS_LINE_SQL


def top_items_by_location(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products selling the most units at each location (ties by
    jan_code), named as on their line with the smallest line_id."""
    unique = first_arrivals(lines, "location", "jan_code", "item_name", "quantity")
    products = (
        unique.where(F.col("jan_code").isNotNull())
        .groupBy("location", "jan_code")
        .agg(F.sum("quantity").alias("units"), F.min_by("item_name", "line_id").alias("item_name"))
    )
    ranking = Window.partitionBy("location").orderBy(F.col("units").desc_nulls_last(), "jan_code")
    return (
        products.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("location", "rank", "jan_code", "item_name", "units")
    )


def top_sweets_by_hour(lines: DataFrame, rules: SegmentRules, k: int = 3) -> DataFrame:
    """The ``k`` sweets products on the most receipt numbers in each hour."""
    counts = (
        rules.filter(lines, SWEETS)
        .where(F.col("jan_code").isNotNull() & F.col("hour").isNotNull())
        .groupBy("hour", "jan_code")
        .agg(F.countDistinct("receipt_id").alias("receipts"))
    )
    ranking = Window.partitionBy("hour").orderBy(F.col("receipts").desc(), "jan_code")
    return (
        counts.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("hour", "rank", "jan_code", "receipts")
    )


def hot_product_share(lines: DataFrame) -> DataFrame:
    """Lines, units and share of the location's lines taken by each product.
    Lines without a product code count in the location's total only."""
    unique = first_arrivals(lines, "location", "jan_code", "quantity")
    per_product = unique.groupBy("location", "jan_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    location_total = F.sum("lines").over(Window.partitionBy("location"))
    return (
        per_product.withColumn("line_share", F.col("lines") / location_total)
        .where(F.col("jan_code").isNotNull())
        .select("location", "jan_code", "lines", "units", "line_share")
    )


def price_history(lines: DataFrame) -> DataFrame:
    """Every unit price of each product, with the first and last sale date
    and the number of lines sold at that price."""
    unique = first_arrivals(lines, "jan_code", "unit_price", "year", "month", "day")
    return (
        unique.where(F.col("jan_code").isNotNull() & F.col("unit_price").isNotNull())
        .select("jan_code", "unit_price", sale_date().alias("sale_date"))
        .groupBy("jan_code", "unit_price")
        .agg(
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def new_goods_lifecycle(lines: DataFrame, rules: SegmentRules, launch_days: int = 28) -> DataFrame:
    """Launch curve of each new product: first and last sale date, units,
    units within ``launch_days`` of the first sale, and receipt numbers.

    Daily units per product are summed first; the first-weeks total joins those
    daily rows with the product's first date, so no window has to hold a
    product's lines (one product may be on a tenth of all lines)."""
    # Copies of a line share its category code, so other goods can go first.
    new = rules.filter(lines, NEW_GOODS)
    goods = (
        first_arrivals(new, "jan_code", "receipt_id", "quantity", "year", "month", "day")
        .where(F.col("jan_code").isNotNull())
        .select("jan_code", "receipt_id", "quantity", sale_date().alias("sale_date"))
    )
    overall = goods.groupBy("jan_code").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.sum("quantity").alias("units"),
        F.countDistinct("receipt_id").alias("receipts"),
    )
    daily = goods.groupBy("jan_code", "sale_date").agg(F.sum("quantity").alias("day_units"))
    launch = (
        daily.join(overall.select("jan_code", "first_sale_date"), "jan_code")
        .where(F.col("sale_date") < F.date_add("first_sale_date", launch_days))
        .groupBy("jan_code")
        .agg(F.sum("day_units").alias("units_first_28_days"))
    )
    return overall.join(launch, "jan_code", "left").select(
        "jan_code", "first_sale_date", "last_sale_date", "units", "units_first_28_days", "receipts"
    )


def onigiri_flavor_by_hour(lines: DataFrame, rules: SegmentRules, flavors: FlavorRules) -> DataFrame:
    """Rice-ball units per folded flavor and hour of day, each line once."""
    unique = first_arrivals(lines, "category_name", "category_code", "item_name", "hour", "quantity")
    return (
        filter_onigiri(unique, rules)
        .select(flavors.flavor().alias("flavor"), "hour", "quantity")
        .groupBy("flavor", "hour")
        .agg(F.sum("quantity").alias("units"))
    )


# Reference SQL (DuckDB).

TOP_ITEMS_BY_LOCATION_SQL = f"""
WITH p AS (
  SELECT location, jan_code, CAST(sum(quantity) AS BIGINT) AS units,
         arg_min_null(item_name, line_id) AS item_name
  FROM ({FIRST_ARRIVAL_LINES_SQL}) WHERE jan_code IS NOT NULL GROUP BY 1, 2
)
SELECT location, CAST(rank AS INTEGER) AS rank, jan_code, item_name, units FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY units DESC NULLS LAST, jan_code) AS rank
  FROM p
) WHERE rank <= 10
"""
TOP_SWEETS_BY_HOUR_SQL = f"""
SELECT hour, CAST(rank AS INTEGER) AS rank, jan_code, receipts FROM (
  SELECT hour, jan_code, count(DISTINCT receipt_id) AS receipts,
         row_number() OVER (PARTITION BY hour ORDER BY count(DISTINCT receipt_id) DESC, jan_code) AS rank
  FROM receipt_lines l
  WHERE {SWEETS_LINE_SQL} AND jan_code IS NOT NULL AND hour IS NOT NULL
  GROUP BY 1, 2
) WHERE rank <= 3
"""
HOT_PRODUCT_SHARE_SQL = f"""
WITH u AS ({FIRST_ARRIVAL_LINES_SQL}),
t AS (SELECT location, count(*) AS n FROM u GROUP BY 1)
SELECT location, jan_code, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       count(*)::DOUBLE / max(t.n) AS line_share
FROM u JOIN t USING (location) WHERE jan_code IS NOT NULL GROUP BY 1, 2
"""
PRICE_HISTORY_SQL = f"""
SELECT jan_code, unit_price, min(make_date(year, month, day)) AS first_sale_date,
       max(make_date(year, month, day)) AS last_sale_date, count(*) AS lines
FROM ({FIRST_ARRIVAL_LINES_SQL})
WHERE jan_code IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2
"""
NEW_GOODS_LIFECYCLE_SQL = f"""
WITH g AS (
  SELECT jan_code, receipt_id, quantity, make_date(year, month, day) AS sale_date
  FROM ({FIRST_ARRIVAL_LINES_SQL}) l WHERE {NEW_GOODS_LINE_SQL} AND jan_code IS NOT NULL
),
f AS (SELECT jan_code, min(sale_date) AS first_sale_date FROM g GROUP BY 1)
SELECT jan_code, f.first_sale_date, max(sale_date) AS last_sale_date,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity) FILTER (WHERE sale_date < f.first_sale_date + INTERVAL 28 DAY) AS BIGINT)
         AS units_first_28_days,
       count(DISTINCT receipt_id) AS receipts
FROM g JOIN f USING (jan_code) GROUP BY jan_code, f.first_sale_date
"""
ONIGIRI_FLAVOR_BY_HOUR_SQL = f"""
WITH rice AS (
  SELECT l.item_name, l.hour, l.quantity,
         (SELECT f.flavor FROM flavor_rules f
          WHERE regexp_matches(l.item_name, f.pattern) ORDER BY f.priority LIMIT 1) AS matched
  FROM ({FIRST_ARRIVAL_LINES_SQL}) l WHERE {ONIGIRI_LINE_SQL}
)
SELECT coalesce(matched, item_name) AS flavor, hour, CAST(sum(quantity) AS BIGINT) AS units
FROM rice GROUP BY 1, 2
"""
