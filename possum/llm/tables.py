"""Intermediate tables shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.session import run_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder and read back.

    This cuts the lineage at storage that every executor reaches, so later steps
    neither compute ``df`` again nor depend on the executors that made it."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of ids and hashes that are sent to all executors at most: under 100 MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, a written one of a few narrow columns, marked for a broadcast join if it
    has at most BROADCAST_ROWS rows. Larger ones are joined by shuffling."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def record(**fields: Column) -> Column:
    """A struct with these fields."""
    return F.named_struct(*[x for name, value in fields.items() for x in (F.lit(name), value)])


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns called ``names`` in any letter case, to make room for new ones."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])
