"""Text sources and sinks: store export CSV in, tab-separated results out.

Export files are 20 comma-separated fields with no quoting; results are
written as folders of tab-separated part files without a header, keys first
and the measure last, the way the reports hand data to one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from possum.schema import SALE_SCHEMA

# Writer options that keep text exactly: no quoting, no trimming, and an empty
# string written as nothing (not as "").
_TSV_WRITE = {
    "sep": "\t",
    "header": "false",
    "quote": "",
    "escape": "",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def read_pos_csv(
    spark: SparkSession,
    path: str,
    mode: str = "FAILFAST",
    header: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read store export text: 20 comma-separated fields, split on every comma.

    A leading '"' is text, not a quote. Empty text fields come back as '' (the
    CSV reader would give null). ``mode`` is Spark's parse mode; FAILFAST
    raises on a line with the wrong field count or a bad number in a column the
    query reads. To audit files use the feed loader, which checks every field.
    """
    df = (
        spark.read.schema(SALE_SCHEMA)
        .options(
            sep=",",
            quote="",
            escape="",
            header=str(header).lower(),
            encoding=encoding,
            mode=mode,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )
    return df.fillna("", subset=_string_columns(SALE_SCHEMA))


def read_result_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a result folder written by ``write_result_tsv`` with its schema
    (a StructType or a DDL string such as ``"sex STRING, payment BIGINT"``)."""
    df = (
        spark.read.schema(schema)
        .options(
            sep="\t",
            header="false",
            quote="",
            escape="",
            mode="FAILFAST",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )
    return df.fillna("", subset=_string_columns(df.schema))


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toString()).rstrip("/")


def refuse_overwrite(spark: SparkSession, target: str, *sources: str) -> None:
    """Raise when ``target`` is or holds one of the ``sources``: replacing it
    would delete the input before it is read."""
    out = _qualified(spark, target)
    for source in sources:
        if f"{_qualified(spark, source)}/".startswith(f"{out}/"):
            raise ValueError(f"refusing to write {target}: it holds the input {source}")


def write_result_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write keys then measures, tab-separated, without header, replacing
    earlier output at ``path``. Text is written unchanged; a null is an
    empty field."""
    df.write.mode(mode).options(**_TSV_WRITE).csv(path)


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column text result one value per line (an empty value is
    an empty line), replacing earlier output."""
    df.write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a folder written by ``write_lines`` back as one string column."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)


def write_heatmap_csv(df: DataFrame, row_key: str, path: str, mode: str = "overwrite") -> None:
    """Write a heatmap as one CSV file: header '0,…,23', then one line per
    row key in ascending order (null last), without the key.

    A heatmap has one row per calendar key (a few dozen at most), so it is
    gathered into one partition to make a single ordered file."""
    (
        df.coalesce(1)
        .sortWithinPartitions(F.col(row_key).asc_nulls_last())
        .drop(row_key)
        .write.mode(mode)
        .options(header="true", quote="", escape="")
        .csv(path)
    )
