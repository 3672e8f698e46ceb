"""Exactly-once building blocks for ``foreachBatch`` sinks.

A ``BatchLog`` is a Parquet table partitioned by the micro-batch id. Each
micro-batch writes its rows into its own partition with dynamic partition
overwrite, so when Structured Streaming replays a batch after a stop (it
replays the same offsets with the same id) the partition is rewritten, not
appended to: nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.sources.tables import path_exists

BATCH_ID = "batch_id"


class BatchLog:
    """A table of rows with the given schema, written one micro-batch at a time.
    Batches without rows leave it as it is."""

    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_ID)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows written so far, with their batch id."""
        schema = f"{self.schema}, {BATCH_ID} BIGINT"
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def rows(self, spark: SparkSession) -> DataFrame:
        """All rows written so far."""
        return self.read(spark).drop(BATCH_ID)

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """The row that each key got last, for logs of rows that replace earlier ones."""
        rows = self.read(spark)
        others = [c for c in rows.columns if c not in (*keys, BATCH_ID)]
        last = F.max_by(F.struct(*others), F.col(BATCH_ID)).alias("last")
        return rows.groupBy(*keys).agg(last).select(*keys, "last.*")


def run_available(query_builder) -> None:
    """Start a streaming query that processes everything available now and
    wait for it to finish."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_files(spark: SparkSession, reader, path: str) -> DataFrame:
    """Stream the Parquet files of a table: a folder is streamed as is; a
    single-file table is streamed through its folder, filtered to its name."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(str(hadoop_path.getParent()))
    return reader.parquet(path)
