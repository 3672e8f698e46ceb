"""Streaming jobs run over a folder of tables.

Each function streams the table's Parquet files through its Structured
Streaming job until everything available is processed (``availableNow``),
with its checkpoint and output under ``out_dir`` (by default a new folder
under the session's shared checkpoint folder), and returns the job's final
table. Pointing ``out_dir`` at the same folder again resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.plans.inputs import segment_rules
from possum.session import run_dir
from possum.sources.tables import table_path
from possum.streaming import feed as feed_streams
from possum.streaming import lines as line_streams


def stream_dedupe_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arriving receipt lines with re-sent copies dropped: each line id once, as first arrived."""
    return line_streams.stream_dedupe_lines(
        spark, table_path(tables_dir, "receipt_lines"), out_dir or run_dir(spark, "stream_dedupe")
    )


def stream_late_line_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert per line first arriving more than a day after its sale."""
    return line_streams.stream_late_line_alerts(
        spark, table_path(tables_dir, "receipt_lines"), out_dir or run_dir(spark, "stream_alerts")
    )


def stream_receipt_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-receipt lines, units, amount and last arrival, kept up to date as lines arrive."""
    return line_streams.stream_receipt_totals(
        spark, table_path(tables_dir, "receipt_lines"), out_dir or run_dir(spark, "stream_receipts")
    )


def stream_hourly_revenue_by_location(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Live revenue and lines per location and sale hour, dropping lines over 15 days late."""
    return line_streams.stream_hourly_revenue_by_location(
        spark, table_path(tables_dir, "receipt_lines"), out_dir or run_dir(spark, "stream_hourly")
    )


def stream_sweets_by_day_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live receipts with sweets per day of month and hour."""
    return line_streams.stream_sweets_by_day_hour(
        spark,
        table_path(tables_dir, "receipt_lines"),
        segment_rules(spark, tables_dir),
        out_dir or run_dir(spark, "stream_sweets"),
    )


def stream_load_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export deliveries parsed as they arrive, with quarantine; each file's latest delivery counts."""
    return feed_streams.stream_load_feed(
        spark, table_path(tables_dir, "pos_feed"), out_dir or run_dir(spark, "stream_feed")
    )
