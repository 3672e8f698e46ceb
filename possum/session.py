"""Session helpers: building a session for command-line runs and finding the
shared folder where jobs put intermediate tables, models and stream state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "possum", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution
    (partition coalescing and skew-join splitting), and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, models and stream state that every
    executor reaches: the session's ``spark.checkpoint.dir``. Where that is unset,
    a folder in the session's warehouse is set in its place."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return str(path).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder while it is in use."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), purpose, uuid.uuid4().hex)
