"""Streaming load of export-file deliveries.

Deliveries are read as a Structured Streaming file source in arrival order,
a delivery arriving whole. Each micro-batch is parsed with exactly the batch
loader's rules (``possum.operators.feed``) and written to three batch logs:
the deliveries seen, the loaded lines and the quarantined lines, each row
tagged with its delivery's ``received_at``. A file delivered again replaces
its earlier delivery: the current tables keep, per file, only the rows of its
latest delivery. Replayed batches rewrite their own partitions, so a restart
after a stop neither loses nor repeats lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.operators import feed
from possum.schema import LOADED_FEED_SCHEMA, POS_FEED_SCHEMA
from possum.session import shared_dir
from possum.streaming.batches import BatchLog, run_available, stream_files


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(POS_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream_files(spark, reader, source)


def _logs(out_dir: str) -> tuple[BatchLog, BatchLog, BatchLog]:
    """The deliveries seen, the loaded and the quarantined lines."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOADED_FEED_SCHEMA)
    key = "file_name STRING, line_no BIGINT, received_at TIMESTAMP"
    return (
        BatchLog(os.path.join(out_dir, "deliveries"), "file_name STRING, received_at TIMESTAMP"),
        BatchLog(os.path.join(out_dir, "loaded"), f"{fields}, received_at TIMESTAMP"),
        BatchLog(os.path.join(out_dir, "quarantine"), f"{key}, line STRING, reason STRING"),
    )


def _latest_only(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    latest = deliveries.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return rows.join(latest, ["file_name", "received_at"], "left_semi")


def stream_load_feed(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load deliveries continuously; returns the current loaded lines (the
    quarantine is kept beside them, see ``streamed_quarantine``)."""
    deliveries, loaded, quarantined = _logs(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        shared_dir(batch.sparkSession)  # checkpoint() below writes to the shared folder
        classified = feed.classify_lines(batch).checkpoint(eager=True)
        deliveries.write(batch.select("file_name", "received_at").distinct(), batch_id)
        loaded.write(
            classified.where(F.col("status") == "loaded").select(
                *feed.FEED_KEY, "received_at", *feed.typed_fields()
            ),
            batch_id,
        )
        quarantined.write(
            classified.where(F.col("status") == "quarantined").select(
                *feed.FEED_KEY, "received_at", "line", "reason"
            ),
            batch_id,
        )

    run_available(
        feed_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .foreachBatch(handle)
    )
    return streamed_loaded(spark, out_dir)


def streamed_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current loaded lines: each file's latest delivery only."""
    deliveries, loaded, _ = _logs(out_dir)
    current = _latest_only(loaded.read(spark), deliveries.read(spark)).dropDuplicates(feed.FEED_KEY)
    return current.select(*LOADED_FEED_SCHEMA.fieldNames())


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current quarantined lines: each file's latest delivery only."""
    deliveries, _, quarantined = _logs(out_dir)
    current = _latest_only(quarantined.read(spark), deliveries.read(spark)).dropDuplicates(feed.FEED_KEY)
    return current.select(*feed.FEED_KEY, "line", "reason")
