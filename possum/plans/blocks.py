"""The building blocks of the reports as jobs of their own: text sources and
sinks (as write-then-read round trips in a new folder), the segment and
day-type filters, the derived columns, the receipt semi-join, the heatmap
pivot and result ordering. Each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions import columns, segments
from possum.operators import baskets, feed, reshape, sales, spend, timing
from possum.plans.inputs import flavor_rules, lines, segment_rules
from possum.schema import SALE_COLUMNS
from possum.session import run_dir
from possum.sources import text
from possum.sources.tables import read_pos_feed

# ------------------------------------------------------------ sources and sinks


def write_pos_csv(df: DataFrame, path: str) -> None:
    """Write the 20 sale columns as store export text: comma-separated, no
    quoting, an empty field for a null."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SALE_COLUMNS]
    df.select(F.concat_ws(",", *fields).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_pos_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loadable feed lines exported as text and read back with the export
    reader: equal to the loaded lines' 20 sale columns."""
    loaded = feed.load_pos_feed(read_pos_feed(spark, tables_dir)).select(*SALE_COLUMNS)
    path = run_dir(spark, "export")
    write_pos_csv(loaded, path)
    return text.read_pos_csv(spark, path)


def write_result_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sweets spend report written as a tab-separated folder and read back."""
    report = spend.sweets_spend_by_receipt(lines(spark, tables_dir), segment_rules(spark, tables_dir))
    path = run_dir(spark, "results")
    text.write_result_tsv(report, path)
    return text.read_result_tsv(spark, path, report.schema)


def read_result_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments hand-over folder read back by the average payment report's
    reader."""
    payments = sales.receipt_payments(lines(spark, tables_dir))
    path = run_dir(spark, "results")
    text.write_result_tsv(payments, path)
    return text.read_result_tsv(spark, path, "sex STRING, payment BIGINT")


def write_heatmap_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekend and holiday new-goods heatmap written as one ordered CSV
    file and read back (hour columns only, as in the file)."""
    report = timing.new_goods_by_holiday_hour(lines(spark, tables_dir), segment_rules(spark, tables_dir))
    heat = reshape.hourly_heatmap(report, "day_of_week")
    path = run_dir(spark, "heatmap")
    text.write_heatmap_csv(heat, "day_of_week", path)
    schema = ", ".join(f"`{h}` BIGINT" for h in reshape.HOUR_COLUMNS)
    return spark.read.schema(schema).option("header", "true").csv(os.path.join(path, "*.csv"))


# ------------------------------------------------------------ filters


def _filtered(spark: SparkSession, tables_dir: str, segment: str) -> DataFrame:
    return segment_rules(spark, tables_dir).filter(lines(spark, tables_dir), segment)


def filter_sweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines of the sweets segment."""
    return _filtered(spark, tables_dir, segments.SWEETS)


def filter_child_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines of the child-goods segment."""
    return _filtered(spark, tables_dir, segments.CHILD_GOODS)


def filter_drinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines of the drinks segment."""
    return _filtered(spark, tables_dir, segments.DRINKS)


def filter_new_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines whose category code carries the new-goods marker."""
    return _filtered(spark, tables_dir, segments.NEW_GOODS)


def filter_onigiri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines whose category name is exactly the rice-ball name."""
    return _filtered(spark, tables_dir, segments.ONIGIRI)


def filter_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines sold on weekend days or flagged holidays."""
    return segments.filter_holidays(lines(spark, tables_dir))


def filter_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines sold on known working days without the holiday flag."""
    return segments.filter_weekdays(lines(spark, tables_dir))


# ------------------------------------------------------------ derived columns


def with_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with quantity times unit price (64-bit)."""
    return lines(spark, tables_dir).withColumn("amount", columns.amount())


def with_sales_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with the zero-padded 'YYYY/MM/DD' date text."""
    return lines(spark, tables_dir).withColumn("sales_date", columns.sales_date_text())


def with_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with the 'male'/'female' label."""
    return lines(spark, tables_dir).withColumn("sex", columns.sex_label())


def with_flavor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with the folded rice-ball flavor (else the item name)."""
    return lines(spark, tables_dir).withColumn("flavor", flavor_rules(spark, tables_dir).flavor())


def with_category_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with the three-character category group."""
    return lines(spark, tables_dir).withColumn("category_group", columns.category_group())


# ------------------------------------------------------------ join, reshape, order


def lines_on_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drink lines whose receipt number has a sweets line (left semi-join)."""
    rules = segment_rules(spark, tables_dir)
    all_lines = lines(spark, tables_dir)
    ids = baskets.sweets_receipt_ids(all_lines, rules)
    return baskets.lines_on_receipts(segments.filter_drinks(all_lines, rules), ids)


def hourly_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekend and holiday new-goods report pivoted to 24 hour columns."""
    report = timing.new_goods_by_holiday_hour(lines(spark, tables_dir), segment_rules(spark, tables_dir))
    return reshape.hourly_heatmap(report, "day_of_week")


def sort_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sweets timing report ordered by day and hour."""
    report = timing.sweets_by_day_hour(lines(spark, tables_dir), segment_rules(spark, tables_dir))
    return reshape.sort_result(report, "day", "hour")


# Reference SQL (DuckDB) for the blocks.

FILTER_SWEETS_SQL = f"SELECT * FROM receipt_lines l WHERE {timing.SWEETS_LINE_SQL}"
FILTER_CHILD_GOODS_SQL = f"SELECT * FROM receipt_lines l WHERE {timing.CHILD_GOODS_LINE_SQL}"
FILTER_DRINKS_SQL = f"SELECT * FROM receipt_lines l WHERE {timing.DRINK_LINE_SQL}"
FILTER_NEW_GOODS_SQL = f"SELECT * FROM receipt_lines l WHERE {timing.NEW_GOODS_LINE_SQL}"
FILTER_ONIGIRI_SQL = f"SELECT * FROM receipt_lines l WHERE {timing.ONIGIRI_LINE_SQL}"
FILTER_HOLIDAYS_SQL = f"SELECT * FROM receipt_lines l WHERE {timing.HOLIDAY_LINE_SQL}"
FILTER_WEEKDAYS_SQL = f"SELECT * FROM receipt_lines l WHERE {timing.WEEKDAY_LINE_SQL}"
WITH_AMOUNT_SQL = "SELECT *, quantity * unit_price AS amount FROM receipt_lines"
WITH_SALES_DATE_SQL = "SELECT *, printf('%04d/%02d/%02d', year, month, day) AS sales_date FROM receipt_lines"
WITH_SEX_SQL = "SELECT *, CASE WHEN buyer_sex = '1' THEN 'male' ELSE 'female' END AS sex FROM receipt_lines"
WITH_FLAVOR_SQL = """
SELECT l.*, coalesce((SELECT f.flavor FROM flavor_rules f WHERE regexp_matches(l.item_name, f.pattern)
                      ORDER BY f.priority LIMIT 1), l.item_name) AS flavor
FROM receipt_lines l
"""
WITH_CATEGORY_GROUP_SQL = "SELECT *, substring(category_code, 1, 3) AS category_group FROM receipt_lines"
LINES_ON_RECEIPTS_SQL = f"""
SELECT * FROM receipt_lines l WHERE {timing.DRINK_LINE_SQL}
  AND receipt_id IN (SELECT receipt_id FROM receipt_lines l WHERE {timing.SWEETS_LINE_SQL})
"""
HOURLY_HEATMAP_SQL = reshape.heatmap_sql(timing.NEW_GOODS_BY_HOLIDAY_HOUR_SQL, "day_of_week")
SORT_RESULT_SQL = timing.SWEETS_BY_DAY_HOUR_SQL + " ORDER BY day, hour"
WRITE_RESULT_TSV_SQL = spend.SWEETS_SPEND_BY_RECEIPT_SQL
READ_RESULT_TSV_SQL = sales.RECEIPT_PAYMENTS_SQL
READ_POS_CSV_SQL = f"SELECT * EXCLUDE (file_name, line_no) FROM ({feed.LOAD_POS_FEED_SQL})"
WRITE_HEATMAP_CSV_SQL = (
    "SELECT * EXCLUDE (day_of_week) FROM ("
    + reshape.heatmap_sql(timing.NEW_GOODS_BY_HOLIDAY_HOUR_SQL, "day_of_week")
    + ")"
)
