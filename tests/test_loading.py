"""Feed loading, quarantine, audit, merge and the curated tables: results
against DuckDB SQL, the accounting laws, and re-runs that add nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from possum.operators import feed, repair
from possum.sources.tables import read_pos_feed, read_receipt_lines


def test_every_line_is_loaded_or_quarantined_once(spark, odd):
    raw = read_pos_feed(spark, odd)
    classified = feed.classify_lines(raw)
    loaded = feed.load_pos_feed(raw).select("file_name", "line_no")
    bad = feed.quarantine_pos_feed(raw).select("file_name", "line_no")
    assert loaded.join(bad, ["file_name", "line_no"]).count() == 0
    countable = classified.where(~F.col("status").isin("blank", "header")).count()
    assert loaded.count() + bad.count() == countable
    audit = feed.feed_load_audit(raw)
    broken = audit.where(
        F.col("lines") != F.col("blank_lines") + F.col("header_lines") + F.col("loaded") + F.col("quarantined")
    )
    assert broken.count() == 0


def feed_folder(rows: list[tuple]) -> str:
    """A folder of tables with one feed of the given (file, line number, line, day) rows."""
    folder = tempfile.mkdtemp(prefix="possum-feed-")
    names = ["file_name", "line_no", "line", "received_at"]
    columns = [list(c) for c in zip(*rows)]
    columns[3] = pa.array([dt.datetime(2015, 7, day) for day in columns[3]], pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table(dict(zip(names, columns))), os.path.join(folder, "pos_feed.parquet"))
    return folder


def test_line_cleaning_removes_one_mark_and_one_carriage_return(spark):
    # Made-up export lines for the test.
    raw = spark.createDataFrame(
        [
            ("f1", 1, "\ufeff\ufeffa\r\r", "2020-01-01 00:00:00"),
            ("f1", 2, "", "2020-01-01 00:00:00"),
            ("f1", 3, "\ufefflocation,receipt_id,year", "2020-01-01 00:00:00"),
        ],
        "file_name string, line_no long, line string, received_at string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    got = {r.line_no: (r.line, r.status) for r in feed.classify_lines(raw).collect()}
    assert got[1] == ("\ufeffa\r", "quarantined")
    assert got[2] == ("", "blank")
    assert got[3][1] == "header"


def test_numbers_accept_padding_and_reject_full_width_digits(spark):
    base = ["office", "000000000001", "2015", "6", "01", "1", "0", "08", "5", "0", "1", "3",
            "name", "4900000000001", "120", "2", "240", "M1", "061001", "cat"]
    wide = list(base)
    wide[14] = "１２０"
    minus_only = list(base)
    minus_only[15] = "-"
    # Made-up export lines for the test.
    raw = spark.createDataFrame(
        [
            ("f", 1, ",".join(base), "2020-01-01 00:00:00"),
            ("f", 2, ",".join(wide), "2020-01-01 00:00:00"),
            ("f", 3, ",".join(minus_only), "2020-01-01 00:00:00"),
            ("f", 4, '"quoted,name', "2020-01-01 00:00:00"),
        ],
        "file_name string, line_no long, line string, received_at string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    loaded = feed.load_pos_feed(raw).collect()
    assert [(r.line_no, r.month, r.day, r.unit_price) for r in loaded] == [(1, 6, 1, 120)]
    reasons = {r.line_no: r.reason for r in feed.quarantine_pos_feed(raw).collect()}
    assert reasons == {2: "bad_number", 3: "bad_number", 4: "field_count"}


def tables_with(folder: str, **tables: pa.Table) -> str:
    """A folder with these tables in place of those of ``folder``."""
    out = tempfile.mkdtemp(prefix="possum-tables-")
    for name in ("receipt_lines", "pos_feed", "segment_rules"):
        path = os.path.join(out, f"{name}.parquet")
        if name in tables:
            pq.write_table(tables[name], path)
        else:
            shutil.copy(os.path.join(folder, f"{name}.parquet"), path)
    return out


def test_merging_sorts_only_lines_that_were_sent_again(spark, odd):
    merged = feed.lines_with_origin(read_receipt_lines(spark, odd))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "BroadcastHashJoin" in plan
    assert merged.count() == merged.select("source_file", "source_line").distinct().count()
