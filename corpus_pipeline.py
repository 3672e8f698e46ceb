"""From raw documents to token files: filter, de-duplicate, decontaminate, mix, encode.

``STAGES`` names the stages in order. Each takes (spark, docs, tables_dir) and returns
what it keeps of ``docs``; the last returns the contents of the token files. ``run``
applies them to the table ``documents``, each to the written result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.llm import decontamination, near_duplicates, quality_rules, source_mixing
from possum.llm.queries import table, token_file_contents
from possum.llm.tables import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are free of benchmark passages."""
    return decontamination.without_benchmark_text(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return source_mixing.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files written from ``docs``."""
    return token_file_contents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
