"""Sweets spend per receipt and per category, by store location.

Three money measures exist and are never substituted for one another: the
recorded ``line_total`` (coupons can change it), the ``unit_price`` alone, and
quantity times unit price. Means are per line (not weighted by quantity) and
truncate toward zero. Every row counts, re-sent copies included, and a receipt
here is a (receipt_id, location) pair with the location compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.columns import int_div, int_mean
from possum.functions.segments import SegmentRules, filter_sweets
from possum.operators.timing import SWEETS_LINE_SQL


def sweets_spend_by_receipt(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Sum of the recorded line totals of a receipt's sweets lines."""
    return (
        filter_sweets(lines, rules)
        .groupBy("receipt_id", "location")
        .agg(F.sum("line_total").alias("spend"))
    )


def sweets_avg_price_by_receipt(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Truncated mean unit price of a receipt's sweets lines."""
    return (
        filter_sweets(lines, rules)
        .groupBy("receipt_id", "location")
        .agg(int_mean("unit_price").alias("avg_price"))
    )


def sweets_price_sum_by_receipt(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Sum of the unit prices of a receipt's sweets lines, quantities ignored."""
    return (
        filter_sweets(lines, rules)
        .groupBy("receipt_id", "location")
        .agg(F.sum("unit_price").alias("price_sum"))
    )


def sweets_avg_price_by_category(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Truncated mean unit price of sweets lines per category name and location."""
    return (
        filter_sweets(lines, rules)
        .groupBy("category_name", "location")
        .agg(int_mean("unit_price").alias("avg_price"))
    )


def sweets_receipt_measures(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """The three per-receipt sweets measures in one aggregation, for running
    the receipt reports together: line total sum, unit price sum and count."""
    return (
        filter_sweets(lines, rules)
        .groupBy("receipt_id", "location")
        .agg(
            F.sum("line_total").alias("spend"),
            F.sum("unit_price").alias("price_sum"),
            F.count("unit_price").alias("priced_lines"),
        )
    )


def receipt_reports_from_measures(measures: DataFrame) -> dict[str, DataFrame]:
    """The three per-receipt sweets reports from ``sweets_receipt_measures``."""
    keys = ["receipt_id", "location"]
    return {
        "sweets_spend_by_receipt": measures.select(*keys, "spend"),
        "sweets_avg_price_by_receipt": measures.select(
            *keys, int_div(F.col("price_sum"), F.col("priced_lines")).alias("avg_price")
        ),
        "sweets_price_sum_by_receipt": measures.select(*keys, "price_sum"),
    }


# Reference SQL (DuckDB). DuckDB sums BIGINT into HUGEINT, hence the casts;
# trunc() of the quotient truncates toward zero like Spark's div.

SWEETS_SPEND_BY_RECEIPT_SQL = f"""
SELECT receipt_id, location, CAST(sum(line_total) AS BIGINT) AS spend
FROM receipt_lines l WHERE {SWEETS_LINE_SQL}
GROUP BY receipt_id, location
"""
SWEETS_AVG_PRICE_BY_RECEIPT_SQL = f"""
SELECT receipt_id, location,
       CAST(trunc(sum(unit_price) / nullif(count(unit_price), 0)) AS BIGINT) AS avg_price
FROM receipt_lines l WHERE {SWEETS_LINE_SQL}
GROUP BY receipt_id, location
"""
SWEETS_PRICE_SUM_BY_RECEIPT_SQL = f"""
SELECT receipt_id, location, CAST(sum(unit_price) AS BIGINT) AS price_sum
FROM receipt_lines l WHERE {SWEETS_LINE_SQL}
GROUP BY receipt_id, location
"""
SWEETS_AVG_PRICE_BY_CATEGORY_SQL = f"""
SELECT category_name, location,
       CAST(trunc(sum(unit_price) / nullif(count(unit_price), 0)) AS BIGINT) AS avg_price
FROM receipt_lines l WHERE {SWEETS_LINE_SQL}
GROUP BY category_name, location
"""
