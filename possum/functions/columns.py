"""Derived columns and small aggregate helpers used across the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def amount() -> Column:
    """Quantity times unit price as a 64-bit integer; null when either is null.

    This is the money measure of revenue and payments; the recorded
    ``line_total`` (which coupons can change) is a different measure."""
    return F.col("quantity") * F.col("unit_price")


def sales_date_text() -> Column:
    """Sale date as zero-padded text ``YYYY/MM/DD``; null if a part is missing."""
    known = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    return F.when(known, F.format_string("%04d/%02d/%02d", "year", "month", "day"))


def sale_date() -> Column:
    """Sale date as a DATE; null for an impossible calendar date."""
    return F.to_date(
        F.try_make_timestamp_ntz(
            F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0)
        )
    )


def sale_time() -> Column:
    """Sale moment, the local clock fields read as UTC; null unless hour and
    second are known (and the fields form a real time)."""
    return F.try_make_timestamp(
        F.col("year"),
        F.col("month"),
        F.col("day"),
        F.col("hour"),
        F.col("minute"),
        F.col("second"),
        F.lit("UTC"),
    )


def sex_label() -> Column:
    """'male' for buyer_sex '1', 'female' for every other value (including
    '0', '' and null)."""
    return F.when(F.col("buyer_sex") == "1", F.lit("male")).otherwise(F.lit("female"))


def category_group() -> Column:
    """First three characters of the category code (e.g. '071')."""
    return F.substring(F.col("category_code"), 1, 3)


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in hours, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient truncated toward zero (-7 div 2 is -3); null when
    either side is null or the denominator is zero."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def int_mean(column: str) -> Column:
    """Mean truncated toward zero: sum div count over non-null values; null
    when no value is present."""
    return int_div(F.sum(column), F.count(column))


def first_arrivals(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per line_id: the given columns of its earliest-arriving row.

    Re-sent copies of a line arrive later with the same line_id; reports that
    count each line once read it as first loaded. Rows tied on line_id and
    ingested_at are copies, so the choice is unique. ``min_by`` aggregates
    partially before the shuffle on line_id, so a line re-sent many times
    costs no more than one row per map task.
    """
    wanted = [c for c in columns if c != "line_id"]
    if not wanted:
        return lines.select("line_id").distinct()
    picked = F.min_by(F.struct(*[F.col(c) for c in wanted]), F.col("ingested_at"))
    return lines.groupBy("line_id").agg(picked.alias("_first")).select("line_id", "_first.*")
