"""Distinct receipts per product segment that add up over days.

Receipt numbers get small whole numbers once. A day's receipts of a segment are then
bitmaps over those, which can be merged exactly, so any period follows from saved days.
Merging twice changes nothing: lines that arrive late only add bitmaps to their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.columns import sale_date
from possum.functions.segments import SegmentRules
from possum.operators.receipts import segment_names

NUMBERS = "receipt_id STRING, number BIGINT"
# A row without a segment stands for all lines of a run: their first day and last arrival.
DAYS = "segment STRING, sale_date DATE, bucket BIGINT, bits BINARY, arrived_at TIMESTAMP"
PART_BITS = 33  # monotonically_increasing_id counts within a partition in the lower bits


def new_numbers(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers above all ``known`` ones for the receipts of ``lines`` that have none. Receipts of
    one day get close numbers, so few bitmaps hold a day."""
    last = known.agg(F.max("number")).first()[0]
    offset = 0 if last is None else ((last >> PART_BITS) + 1) << PART_BITS
    new = lines.groupBy("receipt_id").agg(F.min(sale_date()).alias("day")).join(known, "receipt_id", "left_anti")
    ordered = new.repartitionByRange("day", "receipt_id").sortWithinPartitions("day", "receipt_id")
    return ordered.select("receipt_id", (F.monotonically_increasing_id() + offset).alias("number"))


def days_of(lines: DataFrame, rules: SegmentRules, numbers: DataFrame) -> DataFrame:
    """The bitmaps of each segment and day of ``lines``."""
    marked = lines.select(sale_date().alias("sale_date"), "receipt_id", F.explode(segment_names(rules)).alias("segment"))
    placed = marked.distinct().join(numbers, "receipt_id")
    bits = placed.groupBy("segment", "sale_date", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    )
    no_time = F.lit(None).cast("timestamp").alias("arrived_at")
    run = lines.agg(F.min(sale_date()).alias("sale_date"), F.max("ingested_at").alias("arrived_at"))
    empty = [F.lit(None).cast(t).alias(n) for n, t in (("bucket", "long"), ("bits", "binary"))]
    return bits.select("*", no_time).unionByName(run.select(F.lit(None).cast("string").alias("segment"), "sale_date", *empty, "arrived_at"))


def receipts_any_period(days: DataFrame) -> DataFrame:
    """Distinct receipts per segment for days, weeks, months and the whole time, from saved days."""
    first = days.where("segment IS NULL").agg(F.min("sale_date").alias("first"))
    starts = {"day": F.col("sale_date"), "week": F.trunc("sale_date", "week"), "month": F.trunc("sale_date", "month"), "all": F.col("first")}
    periods = F.array(*[F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in starts.items()])
    saved = days.where("segment IS NOT NULL").join(F.broadcast(first))  # one row
    merged = saved.select("segment", "bucket", "bits", F.inline(periods)).groupBy(
        "segment", "period", "period_start", "bucket"
    ).agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("receipts"))
    return merged.groupBy("segment", "period", "period_start").agg(F.sum("receipts").alias("receipts"))


# Reference SQL (DuckDB).

SEGMENT_RECEIPTS_ANY_PERIOD_SQL = """
WITH s AS (
  SELECT make_date(year, month, day) AS d, receipt_id, segment FROM receipt_lines JOIN segment_rules r
    ON CASE match_kind WHEN 'prefix' THEN starts_with(category_code, pattern)
                       WHEN 'contains' THEN contains(category_code, pattern)
                       ELSE category_name = pattern END
), p AS (
  SELECT segment, receipt_id, 'day' AS period, d AS period_start FROM s
  UNION ALL SELECT segment, receipt_id, 'week', CAST(date_trunc('week', d) AS DATE) FROM s
  UNION ALL SELECT segment, receipt_id, 'month', CAST(date_trunc('month', d) AS DATE) FROM s
  UNION ALL SELECT segment, receipt_id, 'all', (SELECT min(make_date(year, month, day)) FROM receipt_lines) FROM s
)
SELECT segment, period, period_start, count(DISTINCT receipt_id) AS receipts FROM p GROUP BY ALL
"""
