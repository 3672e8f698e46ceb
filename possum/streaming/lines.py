"""Streaming jobs over arriving receipt lines.

Lines are read as a Structured Streaming file source in arrival order. What a job has to
remember is in Spark's streaming state, so a batch costs the same however long the stream
has run:

1. A first query passes on each line once, at its first arrival. Its state holds the line
   ids seen so far as one bitmap per range of ids. It writes through Spark's file sink,
   which lists the files of finished batches only, so a restart neither loses nor repeats
   lines.
2. Jobs that keep totals run a second query over those files: a streaming aggregation in
   update mode, whose changed rows are written batch by batch. A key's latest row counts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from possum.functions.columns import amount, hours_between, sale_time
from possum.functions.segments import SWEETS, SegmentRules
from possum.schema import RECEIPT_LINES_COLUMNS, RECEIPT_LINES_SCHEMA
from possum.sources.tables import path_exists
from possum.streaming.batches import BatchLog, run_available, stream_files

# Line ids whose bitmap is one value of the state.
IDS_PER_RANGE = 1 << 14


def lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipt lines arriving as Parquet files under ``source``."""
    return files_stream(spark, source, RECEIPT_LINES_SCHEMA, max_files_per_trigger)


def files_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream_files(spark, reader, source)


def unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest row of each line id in ``frames`` that ``state`` doesn't hold yet. All ids
    are of one range."""
    rows = None
    for frame in frames:
        rows = frame if rows is None else pd.concat([rows, frame])
        rows = rows.sort_values("ingested_at", kind="stable").drop_duplicates("line_id")
    packed = zlib.decompress(state.get[0]) if state.exists else bytes(IDS_PER_RANGE // 8)
    seen = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
    place = rows["line_id"].to_numpy() % IDS_PER_RANGE
    new = rows[~seen[place]].drop(columns="range")
    seen[place] = True
    state.update((zlib.compress(np.packbits(seen).tobytes()),))
    yield new


def first_arrivals(lines: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each line of the stream ``lines``, once per line_id, at its first
    arrival; of copies in one batch the earliest counts. Line ids are never null.

    The other columns travel through Python as text, which keeps nulls and whole numbers
    as they are."""
    others = [c for c in columns if c not in ("line_id", "ingested_at")]
    keyed = lines.select(
        F.floor(F.col("line_id") / IDS_PER_RANGE).alias("range"), "line_id",
        F.unix_micros("ingested_at").alias("ingested_at"), *[F.col(c).cast("string").alias(c) for c in others],
    )
    schema = ", ".join(["line_id BIGINT, ingested_at BIGINT", *[f"{c} STRING" for c in others]])
    new = keyed.groupBy("range").applyInPandasWithState(unseen, schema, "ids BINARY", "append", "NoTimeout")
    back = {c: F.col(c).cast(lines.schema[c].dataType).alias(c) for c in others}
    back |= {"line_id": F.col("line_id"), "ingested_at": F.timestamp_micros("ingested_at").alias("ingested_at")}
    return new.select(*[back[c] for c in columns])


def append_rows(stream: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Run ``stream`` until it has read everything available, appending its rows to the
    table ``out_dir/name``; returns that table."""
    spark, path = stream.sparkSession, os.path.join(out_dir, name)
    sink = stream.writeStream.format("parquet").option("path", path)
    run_available(sink.option("checkpointLocation", os.path.join(out_dir, f"{name}-checkpoint")))
    if not path_exists(spark, path):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(path)


def keep_totals(totals: DataFrame, keys: list[str], out_dir: str, name: str) -> DataFrame:
    """Run the streaming aggregation ``totals`` over everything available, writing the rows
    that each batch changes to ``out_dir/name``; returns the latest row of each key."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in totals.schema)
    log = BatchLog(os.path.join(out_dir, name), columns)
    sink = totals.writeStream.outputMode("update").foreachBatch(log.write)
    run_available(sink.option("checkpointLocation", os.path.join(out_dir, f"{name}-checkpoint")))
    return log.latest(totals.sparkSession, keys)


# ------------------------------------------------------------ de-duplication


def stream_dedupe_lines(
    spark: SparkSession, source: str, out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Continuously keep the first arrival of each line id; returns the
    de-duplicated table written under ``out_dir/lines``."""
    lines = lines_stream(spark, source, max_files_per_trigger)
    return append_rows(first_arrivals(lines, *RECEIPT_LINES_COLUMNS), out_dir, "lines")


# ------------------------------------------------------------ late-line alerts


def late_alerts(new: DataFrame, late_hours: float) -> DataFrame:
    delay = hours_between(F.col("ingested_at"), sale_time())
    return new.select(
        "line_id",
        "source_file",
        sale_time().alias("sale_time"),
        F.col("ingested_at").alias("arrived_at"),
        delay.alias("delay_hours"),
    ).where(F.col("delay_hours") > late_hours)


def stream_late_line_alerts(
    spark: SparkSession, source: str, out_dir: str, late_hours: float = 24.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append one alert per line whose first arrival is more than
    ``late_hours`` after its sale; returns the alerts table."""
    lines = lines_stream(spark, source, max_files_per_trigger)
    time = ["year", "month", "day", "hour", "minute", "second"]
    new = first_arrivals(lines, "line_id", "source_file", "ingested_at", *time)
    return append_rows(late_alerts(new, late_hours), out_dir, "alerts")


# ------------------------------------------------------------ upserted totals


def stream_receipt_totals(
    spark: SparkSession, source: str, out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-receipt lines, units, amount and last arrival up to date as
    lines arrive, each line once; returns the current table."""
    lines = lines_stream(spark, source, max_files_per_trigger)
    new = first_arrivals(lines, "receipt_id", "location", "quantity", "unit_price", "ingested_at")
    append_rows(new, out_dir, "lines")
    new = files_stream(spark, os.path.join(out_dir, "lines"), new.schema, max_files_per_trigger)
    totals = new.groupBy("receipt_id", "location").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(amount()).alias("amount"),
        F.max("ingested_at").alias("last_arrival"),
    )
    return keep_totals(totals, ["receipt_id", "location"], out_dir, "receipt_totals")


def in_time(new: DataFrame, max_delay_days: int) -> DataFrame:
    """Location, start of the sale hour, and amount of lines that arrive at most
    ``max_delay_days`` after that start."""
    sale_hour = F.try_make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0), F.lit("UTC")
    )
    last = F.col("window_start") + F.make_interval(days=F.lit(max_delay_days))
    timed = new.where(F.col("hour").isNotNull()).select(
        "location", sale_hour.alias("window_start"), "ingested_at", amount().alias("amount")
    )
    return timed.where(F.col("ingested_at") <= last).drop("ingested_at")


def stream_hourly_revenue_by_location(
    spark: SparkSession, source: str, out_dir: str, max_delay_days: int = 15,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Revenue and lines per location and sale hour from arriving lines, each
    line once at its first arrival; a line arriving more than
    ``max_delay_days`` after its sale hour starts is dropped."""
    lines = lines_stream(spark, source, max_files_per_trigger)
    time = ["year", "month", "day", "hour"]
    new = in_time(first_arrivals(lines, "location", "quantity", "unit_price", "ingested_at", *time), max_delay_days)
    append_rows(new, out_dir, "lines")
    new = files_stream(spark, os.path.join(out_dir, "lines"), new.schema, max_files_per_trigger)
    totals = new.groupBy("location", "window_start").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    return keep_totals(totals, ["location", "window_start"], out_dir, "hourly_totals")


# ------------------------------------------------------------ live timing report


def stream_sweets_by_day_hour(
    spark: SparkSession, source: str, rules: SegmentRules, out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live receipts-with-sweets per day of month and hour.

    Spark keeps each (day, hour, receipt number) once in its streaming state, so a
    copy of a line changes nothing however late it comes."""
    lines = rules.filter(lines_stream(spark, source, max_files_per_trigger), SWEETS)
    new = lines.select("day", "hour", "receipt_id").dropDuplicates()
    append_rows(new, out_dir, "receipts")
    new = files_stream(spark, os.path.join(out_dir, "receipts"), new.schema, max_files_per_trigger)
    counts = new.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("receipts"))
    return keep_totals(counts, ["day", "hour"], out_dir, "receipt_counts")
