"""Streaming jobs: once everything has arrived, each final table equals its
batch counterpart, whether the input arrives in one batch or in several, and
whether or not the stream is stopped and restarted on the way."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from possum.functions.columns import amount, first_arrivals
from possum.operators import feed
from possum.sources.tables import read_pos_feed
from possum.streaming import feed as feed_streams
from tests.conftest import rows_of


def batch_receipt_totals(lines):
    firsts = first_arrivals(lines, "receipt_id", "location", "quantity", "unit_price", "ingested_at")
    return firsts.groupBy("receipt_id", "location").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(amount()).alias("amount"),
        F.max("ingested_at").alias("last_arrival"),
    )


NAMES = [
    "stream_dedupe_lines",
    "stream_sweets_by_day_hour",
    "stream_load_feed",
    "stream_receipt_totals",
    "stream_hourly_revenue_by_location",
    "stream_late_line_alerts",
]


def split_by_time(table_file: str, order: str, parts: int, folder: str) -> list[str]:
    """Write the table's rows, in arrival order, as ``parts`` files."""
    table = pq.read_table(table_file).sort_by(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_feed_deliveries_in_batches(spark, odd):
    staged = tempfile.mkdtemp(prefix="possum-staged-")
    source = tempfile.mkdtemp(prefix="possum-source-")
    out = tempfile.mkdtemp(prefix="possum-out-")
    table = pq.read_table(os.path.join(odd, "pos_feed.parquet")).sort_by("received_at")
    deliveries = sorted(set(table.column("received_at").to_pylist()))
    cut = deliveries[len(deliveries) // 2]
    first = table.filter(pc.less(table.column("received_at"), cut))
    second = table.filter(pc.greater_equal(table.column("received_at"), cut))
    pq.write_table(first, os.path.join(staged, "a.parquet"))
    pq.write_table(second, os.path.join(staged, "b.parquet"))
    os.link(os.path.join(staged, "a.parquet"), os.path.join(source, "a.parquet"))
    feed_streams.stream_load_feed(spark, source, out, max_files_per_trigger=1)
    os.link(os.path.join(staged, "b.parquet"), os.path.join(source, "b.parquet"))
    got = feed_streams.stream_load_feed(spark, source, out, max_files_per_trigger=1)
    raw = read_pos_feed(spark, odd)
    assert rows_of(got) == rows_of(feed.load_pos_feed(raw))
    assert rows_of(feed_streams.streamed_quarantine(spark, out)) == rows_of(feed.quarantine_pos_feed(raw))
