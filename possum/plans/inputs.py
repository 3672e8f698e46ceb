"""Inputs shared by the jobs: the receipt lines and the two rules tables of a
folder of tables, read with their fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.functions.segments import FlavorRules, SegmentRules
from possum.sources.tables import read_flavor_rules, read_receipt_lines, read_segment_rules


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_receipt_lines(spark, tables_dir)


def segment_rules(spark: SparkSession, tables_dir: str) -> SegmentRules:
    return SegmentRules.from_frame(read_segment_rules(spark, tables_dir))


def flavor_rules(spark: SparkSession, tables_dir: str) -> FlavorRules:
    return FlavorRules.from_frame(read_flavor_rules(spark, tables_dir))
