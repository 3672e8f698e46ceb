"""Revenue over time and across locations: daily figures, trailing windows,
day-over-day change, month to date, anomalies, rollups, ranks and heatmaps.

All of these count each line once, as it first arrived (re-sent copies are
dropped), and use quantity times unit price as revenue. The per-day tables are
small (locations times calendar days), so the window functions run on
aggregated rows, never on raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.columns import amount, category_group, first_arrivals, sale_date
from possum.operators.baskets import FIRST_ARRIVAL_LINES_SQL
from possum.operators.reshape import HOUR_COLUMNS, HOURS

_SALE_PARTS = ("year", "month", "day")


def daily_revenue_by_location(lines: DataFrame) -> DataFrame:
    """Revenue, distinct receipts and units per sale date and location."""
    return daily_sales(first_arrivals(lines, *_SALE_PARTS, "location", "receipt_id", "quantity", "unit_price"))


def daily_sales(unique: DataFrame) -> DataFrame:
    """The same for lines that are each there once."""
    return unique.groupBy(sale_date().alias("sale_date"), "location").agg(
        F.sum(amount()).alias("revenue"),
        F.countDistinct("receipt_id").alias("receipts"),
        F.sum("quantity").alias("units"),
    )


def location_daily_revenue(lines: DataFrame) -> DataFrame:
    """(location, sale_date, revenue): one row per location and day with lines."""
    unique = first_arrivals(lines, *_SALE_PARTS, "location", "quantity", "unit_price")
    return unique.groupBy("location", sale_date().alias("sale_date")).agg(
        F.sum(amount()).alias("revenue")
    )


def rolling_7day_revenue_by_location(lines: DataFrame) -> DataFrame:
    """Each day's revenue and the sum over it and the six calendar days
    before; days without lines add nothing."""
    daily = location_daily_revenue(lines)
    trailing = (
        Window.partitionBy("location").orderBy(F.unix_date("sale_date")).rangeBetween(-6, 0)
    )
    return daily.select(
        "location", "sale_date", "revenue", F.sum("revenue").over(trailing).alias("revenue_7d")
    )


def revenue_day_over_day(lines: DataFrame) -> DataFrame:
    """Each day's revenue, the revenue of the calendar day before (null when
    that day has no lines) and the change."""
    daily = location_daily_revenue(lines)
    by_day = Window.partitionBy("location").orderBy("sale_date")
    prev_day = F.lag("sale_date").over(by_day)
    prev_revenue = F.when(prev_day == F.date_sub("sale_date", 1), F.lag("revenue").over(by_day))
    return daily.select("location", "sale_date", "revenue", prev_revenue.alias("prev_revenue")).withColumn(
        "change", F.col("revenue") - F.col("prev_revenue")
    )


def month_to_date_revenue(lines: DataFrame) -> DataFrame:
    """Each day's revenue and the running total since the start of its month."""
    daily = location_daily_revenue(lines)
    running = (
        Window.partitionBy("location", F.year("sale_date"), F.month("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "location", "sale_date", "revenue", F.sum("revenue").over(running).alias("mtd_revenue")
    )


def hourly_sales_anomalies(lines: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Store hours whose revenue lies more than ``threshold`` population
    standard deviations from the mean of the same location and hour of day."""
    unique = first_arrivals(lines, *_SALE_PARTS, "hour", "location", "quantity", "unit_price")
    cells = (
        unique.where(F.col("hour").isNotNull())
        .groupBy("location", sale_date().alias("sale_date"), "hour")
        .agg(F.sum(amount()).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    same_hour = Window.partitionBy("location", "hour")
    scored = cells.select(
        "*",
        F.avg("revenue").over(same_hour).alias("mean"),
        F.stddev_pop("revenue").over(same_hour).alias("deviation"),
    )
    return scored.where(
        (F.col("deviation") > 0)
        & (F.abs(F.col("revenue") - F.col("mean")) > threshold * F.col("deviation"))
    ).select(
        "location",
        "sale_date",
        "hour",
        "revenue",
        ((F.col("revenue") - F.col("mean")) / F.col("deviation")).alias("z"),
    )


def category_revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue per location and category group, with location subtotals and a
    grand total, in one result (``level`` says which)."""
    unique = first_arrivals(lines, "location", "category_code", "quantity", "unit_price")
    rolled = (
        unique.select("location", category_group().alias("category_group"), amount().alias("amount"))
        .rollup("location", "category_group")
        .agg(F.sum("amount").alias("revenue"), F.grouping_id().alias("gid"))
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("detail"))
        .when(F.col("gid") == 1, F.lit("location"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "location", "category_group", "revenue")


def category_rank_by_location(lines: DataFrame) -> DataFrame:
    """Category groups ranked by revenue within each location: 1 plus the
    number of groups with strictly more revenue; null revenue ranks last."""
    unique = first_arrivals(lines, "location", "category_code", "quantity", "unit_price")
    revenue = unique.groupBy("location", category_group().alias("category_group")).agg(
        F.sum(amount()).alias("revenue")
    )
    ranking = Window.partitionBy("location").orderBy(F.col("revenue").desc_nulls_last())
    return revenue.select("location", "category_group", "revenue", F.rank().over(ranking).alias("rank"))


def location_hour_revenue_heatmap(lines: DataFrame) -> DataFrame:
    """Location by hour-of-day revenue matrix, 0 where a cell has none."""
    unique = first_arrivals(lines, "location", "hour", "quantity", "unit_price")
    return (
        unique.where(F.col("hour").isNotNull())
        .select("location", "hour", amount().alias("amount"))
        .groupBy("location")
        .pivot("hour", HOURS)
        .agg(F.sum("amount"))
        .fillna(0, subset=HOUR_COLUMNS)
        .select("location", *[F.col(c).cast("long").alias(c) for c in HOUR_COLUMNS])
    )


# Reference SQL (DuckDB).

_DAILY_SQL = f"""
SELECT location, make_date(year, month, day) AS sale_date,
       CAST(sum(quantity * unit_price) AS BIGINT) AS revenue
FROM ({FIRST_ARRIVAL_LINES_SQL}) GROUP BY 1, 2
"""
DAILY_REVENUE_BY_LOCATION_SQL = f"""
SELECT make_date(year, month, day) AS sale_date, location,
       CAST(sum(quantity * unit_price) AS BIGINT) AS revenue,
       count(DISTINCT receipt_id) AS receipts, CAST(sum(quantity) AS BIGINT) AS units
FROM ({FIRST_ARRIVAL_LINES_SQL}) GROUP BY 1, 2
"""
ROLLING_7DAY_REVENUE_BY_LOCATION_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT a.location, a.sale_date, a.revenue,
       CAST((SELECT sum(b.revenue) FROM d b WHERE b.location = a.location
             AND b.sale_date BETWEEN a.sale_date - INTERVAL 6 DAY AND a.sale_date) AS BIGINT) AS revenue_7d
FROM d a
"""
REVENUE_DAY_OVER_DAY_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT a.location, a.sale_date, a.revenue, b.revenue AS prev_revenue,
       a.revenue - b.revenue AS change
FROM d a LEFT JOIN d b ON b.location = a.location AND b.sale_date = a.sale_date - INTERVAL 1 DAY
"""
MONTH_TO_DATE_REVENUE_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT a.location, a.sale_date, a.revenue,
       CAST((SELECT sum(b.revenue) FROM d b WHERE b.location = a.location
             AND year(b.sale_date) = year(a.sale_date) AND month(b.sale_date) = month(a.sale_date)
             AND b.sale_date <= a.sale_date) AS BIGINT) AS mtd_revenue
FROM d a
"""
HOURLY_SALES_ANOMALIES_SQL = f"""
WITH c AS (
  SELECT location, make_date(year, month, day) AS sale_date, hour,
         CAST(sum(quantity * unit_price) AS BIGINT) AS revenue
  FROM ({FIRST_ARRIVAL_LINES_SQL}) WHERE hour IS NOT NULL GROUP BY 1, 2, 3
  HAVING sum(quantity * unit_price) IS NOT NULL
),
s AS (SELECT location, hour, avg(revenue) AS m, stddev_pop(revenue) AS sd FROM c GROUP BY 1, 2)
SELECT c.location, c.sale_date, c.hour, c.revenue, (c.revenue - s.m) / s.sd AS z
FROM c JOIN s USING (location, hour)
WHERE s.sd > 0 AND abs(c.revenue - s.m) > 3 * s.sd
"""
CATEGORY_REVENUE_ROLLUP_SQL = f"""
WITH u AS (
  SELECT location, substring(category_code, 1, 3) AS category_group, quantity * unit_price AS amount
  FROM ({FIRST_ARRIVAL_LINES_SQL})
)
SELECT 'detail' AS level, location, category_group, CAST(sum(amount) AS BIGINT) AS revenue
FROM u GROUP BY 2, 3
UNION ALL
SELECT 'location', location, NULL, CAST(sum(amount) AS BIGINT) FROM u GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(amount) AS BIGINT) FROM u
"""
CATEGORY_RANK_BY_LOCATION_SQL = f"""
WITH r AS (
  SELECT location, substring(category_code, 1, 3) AS category_group,
         CAST(sum(quantity * unit_price) AS BIGINT) AS revenue
  FROM ({FIRST_ARRIVAL_LINES_SQL}) GROUP BY 1, 2
)
SELECT a.location, a.category_group, a.revenue,
       CAST(1 + (SELECT count(*) FROM r b WHERE b.location = a.location
                 AND (a.revenue IS NULL AND b.revenue IS NOT NULL OR b.revenue > a.revenue)) AS INTEGER) AS rank
FROM r a
"""
LOCATION_HOUR_REVENUE_HEATMAP_SQL = (
    "SELECT location,\n  "
    + ",\n  ".join(
        f"CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE hour = {h}), 0) AS BIGINT) AS \"{h}\""
        for h in HOURS
    )
    + f"\nFROM ({FIRST_ARRIVAL_LINES_SQL}) WHERE hour IS NOT NULL GROUP BY location"
)
