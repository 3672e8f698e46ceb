"""Readers for the project's Parquet tables, always with their fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from possum.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its declared schema.

    Declaring the schema skips footer-based inference and keeps text columns
    such as category codes as text. Filters and column selections applied later
    reach the Parquet scan as pushed filters and a pruned read schema.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whichever store ``path`` names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_lines")


def read_pos_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_feed")


def read_segment_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_rules")


def read_flavor_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flavor_rules")
