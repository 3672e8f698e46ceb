"""Basic sales figures: rice-ball units, daily revenue, payments by buyer sex.

Every row counts, re-sent copies included. Revenue and payments use quantity
times unit price in 64 bits; lines with a null factor are skipped by the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.columns import amount, int_mean, sales_date_text, sex_label
from possum.functions.segments import FlavorRules, SegmentRules, filter_onigiri
from possum.operators.timing import ONIGIRI_LINE_SQL


def onigiri_units(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Total rice balls sold under the constant key 'onigiri'.

    Grouping by a literal (rather than a bare global aggregate) gives no row
    at all when no rice ball was sold. Partial aggregation leaves one row per
    map task, so the single group does not concentrate the input."""
    return (
        filter_onigiri(lines, rules)
        .groupBy(F.lit("onigiri").alias("item"))
        .agg(F.sum("quantity").alias("units"))
    )


def revenue_by_date(lines: DataFrame) -> DataFrame:
    """Revenue of all products per sale date written 'YYYY/MM/DD'."""
    return (
        lines.select(sales_date_text().alias("sales_date"), amount().alias("amount"))
        .groupBy("sales_date")
        .agg(F.sum("amount").alias("revenue"))
    )


def onigiri_units_by_flavor(
    lines: DataFrame, rules: SegmentRules, flavors: FlavorRules
) -> DataFrame:
    """Rice-ball units per flavor; spelling variants fold into one label and
    an unmatched item name is its own flavor."""
    return (
        filter_onigiri(lines, rules)
        .select(flavors.flavor().alias("flavor"), "quantity")
        .groupBy("flavor")
        .agg(F.sum("quantity").alias("units"))
    )


def receipt_payments(lines: DataFrame) -> DataFrame:
    """One (sex, payment) row per sex label and receipt number.

    Unknown or empty sex flags are labelled 'female'. The receipt number is
    dropped after grouping, so equal rows repeat and are all kept; lines of one
    number at two locations merge."""
    return (
        lines.select(sex_label().alias("sex"), "receipt_id", amount().alias("amount"))
        .groupBy("sex", "receipt_id")
        .agg(F.sum("amount").alias("payment"))
        .select("sex", "payment")
    )


def avg_payment_by_sex(payments: DataFrame) -> DataFrame:
    """Truncated mean payment per sex label, from ``receipt_payments`` rows."""
    return payments.groupBy("sex").agg(int_mean("payment").alias("avg_payment"))


# Reference SQL (DuckDB).

ONIGIRI_UNITS_SQL = f"""
SELECT 'onigiri' AS item, CAST(sum(quantity) AS BIGINT) AS units
FROM receipt_lines l WHERE {ONIGIRI_LINE_SQL}
GROUP BY ALL
HAVING count(*) > 0
"""
REVENUE_BY_DATE_SQL = """
SELECT printf('%04d/%02d/%02d', year, month, day) AS sales_date,
       CAST(sum(quantity * unit_price) AS BIGINT) AS revenue
FROM receipt_lines
GROUP BY 1
"""
ONIGIRI_UNITS_BY_FLAVOR_SQL = f"""
WITH rice AS (
  SELECT l.item_name, l.quantity,
         (SELECT f.flavor FROM flavor_rules f
          WHERE regexp_matches(l.item_name, f.pattern)
          ORDER BY f.priority LIMIT 1) AS matched
  FROM receipt_lines l WHERE {ONIGIRI_LINE_SQL}
)
SELECT coalesce(matched, item_name) AS flavor, CAST(sum(quantity) AS BIGINT) AS units
FROM rice GROUP BY 1
"""
RECEIPT_PAYMENTS_SQL = """
SELECT sex, payment FROM (
  SELECT CASE WHEN buyer_sex = '1' THEN 'male' ELSE 'female' END AS sex, receipt_id,
         CAST(sum(quantity * unit_price) AS BIGINT) AS payment
  FROM receipt_lines GROUP BY 1, 2
)
"""
AVG_PAYMENT_BY_SEX_SQL = f"""
SELECT sex, CAST(trunc(sum(payment) / nullif(count(payment), 0)) AS BIGINT) AS avg_payment
FROM ({RECEIPT_PAYMENTS_SQL}) GROUP BY sex
"""
