"""Single stores, weekly segment trends, the product list and the effect of price
changes. Lines count once, as first arrived; windows run over a product's or a
segment's calendar days, never over lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.columns import amount, first_arrivals, sale_date
from possum.functions.segments import SegmentRules
from possum.operators.baskets import FIRST_ARRIVAL_LINES_SQL

_SALE_PARTS = ("year", "month", "day")


def store_site_reports(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily revenue, receipts and units per store. Lines of a receipt without a known
    store have a null site."""
    receipt = ["source_file", "receipt_id"]
    unique = first_arrivals(lines, *receipt, *_SALE_PARTS, "quantity", "unit_price")
    placed = unique.join(sites.select(*receipt, "site").dropDuplicates(receipt), receipt, "left")
    return placed.groupBy("site", sale_date().alias("sale_date")).agg(
        F.sum(amount()).alias("revenue"),
        F.count_distinct(*receipt).alias("receipts"),
        F.sum("quantity").alias("units"),
    )


def weekly_segment_trend(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Receipts per segment and week from Monday, with the change from the week before.
    Weeks without lines of a segment count 0."""
    week = F.trunc(sale_date(), "week")
    segments = F.array(*map(F.lit, rules.segments))
    member = F.array_compact(F.array(*[F.when(rules.predicate(s), F.lit(s)) for s in rules.segments]))
    sold = lines.select("receipt_id", week.alias("week_start"), F.explode(member).alias("segment"))
    counts = sold.groupBy("week_start", "segment").agg(F.count_distinct("receipt_id").alias("receipts"))
    span = lines.agg(F.min(week).alias("first"), F.max(week).alias("last")).where("first IS NOT NULL")
    weeks = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    every = weeks.select("week_start", F.explode(segments).alias("segment"))
    before = F.lag("receipts").over(Window.partitionBy("segment").orderBy("week_start"))
    full = every.join(counts, ["week_start", "segment"], "left").fillna(0, ["receipts"])
    return full.withColumn("before", before).select(
        "week_start", "segment", "receipts",
        (F.col("receipts") - F.col("before")).alias("change"),
        ((F.col("receipts") - F.col("before")) / F.nullif("before", F.lit(0))).alias("change_share"),
    )


def product_master(lines: DataFrame) -> DataFrame:
    """Each barcode's newest known name, maker, category and price, and its first and last
    sale date."""
    known = ["item_name", "maker", "category_code", "category_name", "unit_price"]
    unique = first_arrivals(lines, "jan_code", *known, *_SALE_PARTS).where("jan_code IS NOT NULL")
    dated = unique.withColumn("sale_date", sale_date())
    newest = F.struct("sale_date", "line_id")
    return dated.groupBy("jan_code").agg(
        *[F.max_by(c, F.when(F.col(c).cast("string") != "", newest)).alias(c) for c in known],
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )


def price_change_effect(lines: DataFrame) -> DataFrame:
    """Units sold per calendar day before and after every price change of a product. The
    price of a day is that of most lines, the lowest on a tie."""
    last_day = lines.agg(F.max(sale_date()).alias("last_day"))
    unique = first_arrivals(lines, "jan_code", "unit_price", "quantity", *_SALE_PARTS)
    priced = unique.where("jan_code IS NOT NULL AND unit_price >= 0").withColumn("sale_date", sale_date())
    by_price = priced.groupBy("jan_code", "sale_date", "unit_price").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    daily = by_price.groupBy("jan_code", "sale_date").agg(
        F.max_by("unit_price", F.struct(F.col("lines"), -F.col("unit_price"))).alias("price"),
        F.sum("units").alias("units"),
    )
    days = Window.partitionBy("jan_code").orderBy("sale_date")
    starts = F.coalesce(F.col("price") != F.lag("price").over(days), F.lit(True)).cast("int")
    numbered = daily.withColumn("starts", starts).withColumn("period", F.sum("starts").over(days))
    periods = numbered.groupBy("jan_code", "period").agg(
        F.min("sale_date").alias("change_date"), F.first("price").alias("new_price"), F.sum("units").alias("units")
    )
    order = Window.partitionBy("jan_code").orderBy("period")
    end = F.coalesce(F.lead("change_date").over(order), F.date_add("last_day", 1))
    rated = periods.join(F.broadcast(last_day), F.col("change_date") <= F.col("last_day")).withColumn(
        "new_units_per_day", F.col("units") / F.date_diff(end, "change_date")
    )
    return rated.select(
        "jan_code", "change_date", F.lag("new_price").over(order).alias("old_price"), "new_price",
        F.lag("new_units_per_day").over(order).alias("old_units_per_day"), "new_units_per_day", "period",
    ).where("period > 1").drop("period")


# Reference SQL (DuckDB).

_DATED_LINES_SQL = f"SELECT *, make_date(year, month, day) AS d FROM ({FIRST_ARRIVAL_LINES_SQL})"
STORE_SITE_REPORTS_SQL = f"""
SELECT s.site, d AS sale_date, sum(quantity * unit_price) AS revenue,
       count(DISTINCT u.source_file || '/' || u.receipt_id) AS receipts, sum(quantity) AS units
FROM ({_DATED_LINES_SQL}) u
LEFT JOIN (SELECT DISTINCT * FROM receipt_sites) s ON s.source_file = u.source_file AND s.receipt_id = u.receipt_id
GROUP BY 1, 2
"""
WEEKLY_SEGMENT_TREND_SQL = """
WITH l AS (SELECT *, CAST(date_trunc('week', make_date(year, month, day)) AS DATE) AS w FROM receipt_lines),
c AS (
  SELECT w, segment, count(DISTINCT receipt_id) AS n FROM l JOIN segment_rules r
    ON CASE match_kind WHEN 'prefix' THEN starts_with(category_code, pattern)
                       WHEN 'contains' THEN contains(category_code, pattern)
                       ELSE category_name = pattern END
  GROUP BY 1, 2
),
g AS (
  SELECT CAST(w AS DATE) AS w, segment
  FROM (SELECT unnest(generate_series((SELECT min(w) FROM l), (SELECT max(w) FROM l), INTERVAL 7 DAY)) AS w),
       (SELECT DISTINCT segment FROM segment_rules)
),
t AS (SELECT g.w, g.segment, coalesce(n, 0) AS n FROM g LEFT JOIN c ON c.w = g.w AND c.segment = g.segment),
p AS (SELECT *, lag(n) OVER (PARTITION BY segment ORDER BY w) AS b FROM t)
SELECT w AS week_start, segment, n AS receipts, n - b AS change, (n - b) / nullif(b, 0) AS change_share FROM p
"""
PRODUCT_MASTER_SQL = f"""
SELECT jan_code,
  {", ".join(
      f"first({c} ORDER BY d DESC, line_id DESC) FILTER (WHERE CAST({c} AS VARCHAR) <> '') AS {c}"
      for c in ("item_name", "maker", "category_code", "category_name", "unit_price")
  )},
  min(d) AS first_sale_date, max(d) AS last_sale_date
FROM ({_DATED_LINES_SQL}) WHERE jan_code IS NOT NULL GROUP BY 1
"""
PRICE_CHANGE_EFFECT_SQL = f"""
WITH u AS (SELECT * FROM ({_DATED_LINES_SQL}) WHERE jan_code IS NOT NULL AND unit_price >= 0),
m AS (
  SELECT jan_code, d, unit_price AS price FROM u GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY jan_code, d ORDER BY count(*) DESC, unit_price) = 1
),
q AS (SELECT jan_code, d, coalesce(sum(quantity), 0) AS units FROM u GROUP BY 1, 2),
f AS (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY jan_code ORDER BY d) AS starts
      FROM m JOIN q USING (jan_code, d)),
n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY jan_code ORDER BY d) AS period FROM f),
p AS (SELECT jan_code, period, min(d) AS start, min(price) AS price, sum(units) AS units FROM n GROUP BY 1, 2),
e AS (
  SELECT *, units / (coalesce(lead(start) OVER w, (SELECT max(make_date(year, month, day)) FROM receipt_lines) + 1) - start) AS rate
  FROM p WINDOW w AS (PARTITION BY jan_code ORDER BY period)
)
SELECT jan_code, start AS change_date, lag(price) OVER w AS old_price, price AS new_price,
       lag(rate) OVER w AS old_units_per_day, rate AS new_units_per_day
FROM e WINDOW w AS (PARTITION BY jan_code ORDER BY period) QUALIFY period > 1
"""
