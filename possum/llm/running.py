"""Running totals over a whole table in a global order, without one task seeing it all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.tables import written

PART = "_part"


def in_order(df: DataFrame, *order, purpose: str) -> DataFrame:
    """``df`` written in the order of ``order``: ranges of rows in ``_part`` 0, 1, 2 and so
    on, each sorted."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ranged.withColumn(PART, F.spark_partition_id()), purpose)


def offsets(ordered: DataFrame, value: str) -> DataFrame:
    """For each ``_part`` of a table made by ``in_order``, the sum of ``value`` over all
    earlier parts. One row per part travels through the driver."""
    sums = ordered.groupBy(PART).agg(F.sum(value).alias("n")).orderBy(PART).collect()
    before = accumulate((r["n"] or 0 for r in sums), initial=0)
    rows = [(r[PART], n) for r, n in zip(sums, before)]
    return ordered.sparkSession.createDataFrame(rows, f"{PART} int, _before long")


def numbered(df: DataFrame, *order, name: str, purpose: str) -> DataFrame:
    """``df`` with the 0-based place of each row in the global order as column ``name``."""
    ordered = in_order(df.withColumn("_one", F.lit(1)), *order, purpose=purpose)
    place = F.row_number().over(Window.partitionBy(PART).orderBy(*order)) - 1
    return (
        ordered.join(F.broadcast(offsets(ordered, "_one")), PART)
        .withColumn(name, F.col("_before") + place)
        .drop(PART, "_before", "_one")
    )
