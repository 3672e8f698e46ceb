"""Choosing between rows that share a key, where most keys occur once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.session import checkpointed

# Hashes of repeated keys that are sent to all executors at most: about 200 MB.
REPEATED_KEYS = 4_000_000


def settle_repeats(rows: DataFrame, key: list[str], settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``settle(rows)``, where ``settle`` leaves one row per ``key`` and keeps single rows as
    they are.

    Only rows whose key occurs again are settled; the others are neither moved nor sorted.
    They are told apart by a hash, so a few single rows may be settled, too. With more
    than REPEATED_KEYS repeated keys, all rows are."""
    code = F.xxhash64(*key).alias("_code")
    again = checkpointed(rows.groupBy(code).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_code"))
    if again.count() > REPEATED_KEYS:
        return settle(rows)
    coded, again = rows.select("*", code), F.broadcast(again)
    single, repeated = (coded.join(again, "_code", how).drop("_code") for how in ("left_anti", "left_semi"))
    settled = settle(repeated)
    return single.select(*settled.columns).unionByName(settled)
