"""Reshape and order report results for charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = list(range(24))
HOUR_COLUMNS = [str(h) for h in HOURS]


def hourly_heatmap(report: DataFrame, row_key: str, value: str = "receipts") -> DataFrame:
    """Pivot (row_key, hour, value) rows into one row per key and 24 hour
    columns '0' … '23'.

    Cells are placed by their hour, never by arrival order; a missing hour is 0
    and rows with a null hour are left out. The pivot values are given, so
    Spark skips the extra job that would discover them."""
    return (
        report.where(F.col("hour").isNotNull())
        .groupBy(row_key)
        .pivot("hour", HOURS)
        .agg(F.sum(value))
        .fillna(0, subset=HOUR_COLUMNS)
        .select(row_key, *[F.col(c).cast("long").alias(c) for c in HOUR_COLUMNS])
    )


def sort_result(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Order a result by its keys (nulls last)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys])


# Reference SQL (DuckDB) building a heatmap from a report query.


def heatmap_sql(report_sql: str, row_key: str, value: str = "receipts") -> str:
    """SQL pivoting ``report_sql``'s (row_key, hour, value) rows into 24 hour
    columns with zeros for absent cells."""
    cells = ",\n  ".join(
        f"CAST(coalesce(sum({value}) FILTER (WHERE hour = {h}), 0) AS BIGINT) AS \"{h}\""
        for h in HOURS
    )
    return (
        f"SELECT {row_key},\n  {cells}\n"
        f"FROM ({report_sql}) WHERE hour IS NOT NULL GROUP BY {row_key}"
    )
