"""Monthly sales per manufacturer and its share of each product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.columns import amount, category_group, first_arrivals

MAKER_SALES = (
    "maker STRING, year INT, month INT, category_group STRING, units BIGINT, revenue BIGINT, revenue_share DOUBLE"
)


def maker_sales_reports(lines: DataFrame) -> DataFrame:
    """Units, revenue and share of the category's revenue per maker, month and category group,
    without discount lines.

    A line without a maker gets the one that all other lines of its barcode agree on. Lines
    are summed per product and month first, so makers are looked up and shares taken on
    small tables. Lines whose maker stays unknown count in the category's revenue only."""
    sold = first_arrivals(lines, "maker", "jan_code", "category_code", "year", "month", "quantity", "unit_price")
    sold = sold.where(~F.coalesce(F.col("unit_price") < 0, F.lit(False)))
    period = ["year", "month", "category_group"]
    products = sold.groupBy(
        F.nullif("maker", F.lit("")).alias("maker"), "jan_code", "year", "month", category_group().alias("category_group")
    ).agg(F.sum("quantity").alias("units"), F.sum(amount()).alias("revenue"))
    makers = products.where("maker IS NOT NULL").groupBy("jan_code").agg(
        F.min("maker").alias("settled"), F.max("maker").alias("largest")
    ).where("settled = largest").drop("largest")
    named = products.join(makers, "jan_code", "left").withColumn("maker", F.coalesce("maker", "settled"))
    sums = named.groupBy("maker", *period).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    share = F.try_divide("revenue", F.sum("revenue").over(Window.partitionBy(*period)))
    return sums.withColumn("revenue_share", share).where("maker IS NOT NULL")


# Reference SQL (DuckDB).

MAKER_SALES_REPORTS_SQL = """
WITH sold AS (
  SELECT nullif(maker, '') AS maker, jan_code, year, month, substring(category_code, 1, 3) AS category_group,
         quantity, quantity * unit_price AS amount
  FROM (SELECT * FROM receipt_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1)
  WHERE unit_price IS NULL OR unit_price >= 0
), named AS (
  SELECT s.* REPLACE (coalesce(s.maker, m.maker) AS maker) FROM sold s LEFT JOIN (
    SELECT jan_code, min(maker) AS maker FROM sold GROUP BY jan_code HAVING count(DISTINCT maker) = 1
  ) m ON m.jan_code = s.jan_code
), totals AS (
  SELECT year, month, category_group, sum(amount) AS total FROM named GROUP BY ALL
)
SELECT maker, n.year, n.month, n.category_group, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS BIGINT) AS revenue, sum(amount) / nullif(any_value(total), 0) AS revenue_share
FROM named n LEFT JOIN totals t ON t.year IS NOT DISTINCT FROM n.year
  AND t.month IS NOT DISTINCT FROM n.month AND t.category_group IS NOT DISTINCT FROM n.category_group
WHERE maker IS NOT NULL GROUP BY maker, n.year, n.month, n.category_group
"""
