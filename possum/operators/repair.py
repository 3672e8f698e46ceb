"""Filling gaps in receipt lines from other lines that settle them.

Only values as given count as evidence, and only where all of them agree, so repairing
the repaired lines changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.functions.columns import sale_date

REPAIRED = ["category_name", "day_of_week", "holiday_flag", "hour", "location"]


def is_gap(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string") == "", F.lit(True))


def settled_values(lines: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Groups of equal ``keys`` with gaps in ``column`` and exactly one value beside them, as ``_settled``."""
    value = F.when(~is_gap(column), F.col(column))
    groups = lines.groupBy(*keys).agg(
        F.min(value).alias("_settled"), F.max(value).alias("_largest"), F.count_if(is_gap(column)).alias("_gaps")
    )
    return groups.where("_settled = _largest AND _gaps > 0").select(*keys, "_settled")


def repair_receipt_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with gaps filled, and ``repairs``, the names of the columns that changed.

    Locations lose capitals and outer spaces, weekdays follow from the date. An empty
    holiday flag is taken from the same day, an hour from the same receipt of a file, a
    category name from the same code. Flags and names come from small tables, one row per
    day or code; only lines without an hour are joined with their receipts."""
    flags = settled_values(lines, "holiday_flag", ["year", "month", "day"]).withColumnRenamed("_settled", "_holiday_flag")
    names = settled_values(lines, "category_name", ["category_code"]).withColumnRenamed("_settled", "_category_name")
    receipt = ["source_file", "receipt_id"]
    hours = settled_values(lines, "hour", receipt).withColumnRenamed("_settled", "_hour")
    timed = lines.where("hour IS NOT NULL").withColumn("_hour", F.lit(None).cast("int"))
    untimed = lines.where("hour IS NULL").join(hours, receipt, "left")
    found = timed.unionByName(untimed).join(flags, ["year", "month", "day"], "left").join(names, "category_code", "left")
    new = {
        "location": F.trim(F.lower("location")),
        "day_of_week": F.coalesce(F.weekday(sale_date()) + 1, F.col("day_of_week")),
        **{c: F.when(is_gap(c), F.coalesce(f"_{c}", c)).otherwise(F.col(c)) for c in ("holiday_flag", "hour", "category_name")},
    }
    changed = [F.when(~F.col(c).eqNullSafe(new[c]), F.lit(c)) for c in REPAIRED]
    columns = [new[c].alias(c) if c in new else F.col(c) for c in lines.columns]
    return found.select(*columns, F.array_compact(F.array(*changed)).alias("repairs"))


def repair_counts(repaired: DataFrame) -> DataFrame:
    """How many values of each column were repaired, one row per column, also for none."""
    counts = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.array_contains("repairs", c)).alias("repaired")) for c in REPAIRED]
    return repaired.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


# Reference SQL (DuckDB).

REPAIR_RECEIPT_LINES_SQL = """
WITH flags AS (
  SELECT year, month, day, min(holiday_flag) AS flag FROM receipt_lines WHERE holiday_flag <> ''
  GROUP BY ALL HAVING count(DISTINCT holiday_flag) = 1
), hours AS (
  SELECT source_file, receipt_id, min(hour) AS hour FROM receipt_lines
  GROUP BY ALL HAVING count(DISTINCT hour) = 1
), names AS (
  SELECT category_code, min(category_name) AS name FROM receipt_lines WHERE category_name <> ''
  GROUP BY ALL HAVING count(DISTINCT category_name) = 1
), new AS (
  SELECT l.line_id, l.ingested_at, trim(lower(l.location), ' ') AS location,
         CAST(isodow(make_date(l.year, l.month, l.day)) AS INT) AS day_of_week,
         CASE WHEN coalesce(l.holiday_flag, '') = '' THEN coalesce(flag, l.holiday_flag) ELSE l.holiday_flag END AS holiday_flag,
         coalesce(l.hour, hours.hour) AS hour,
         CASE WHEN coalesce(l.category_name, '') = '' THEN coalesce(name, l.category_name) ELSE l.category_name END AS category_name,
         l.location AS location0, l.day_of_week AS dow0, l.holiday_flag AS flag0, l.hour AS hour0, l.category_name AS name0
  FROM receipt_lines l LEFT JOIN flags USING (year, month, day)
  LEFT JOIN hours ON hours.source_file = l.source_file AND hours.receipt_id = l.receipt_id
  LEFT JOIN names USING (category_code)
)
SELECT line_id, ingested_at, location, day_of_week, holiday_flag, hour, category_name,
       list_filter([
         CASE WHEN category_name IS DISTINCT FROM name0 THEN 'category_name' END,
         CASE WHEN day_of_week IS DISTINCT FROM dow0 THEN 'day_of_week' END,
         CASE WHEN holiday_flag IS DISTINCT FROM flag0 THEN 'holiday_flag' END,
         CASE WHEN hour IS DISTINCT FROM hour0 THEN 'hour' END,
         CASE WHEN location IS DISTINCT FROM location0 THEN 'location' END], lambda x: x IS NOT NULL) AS repairs
FROM new
"""
