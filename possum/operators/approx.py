"""Bounded-error summaries and sampling for very large inputs.

* Distinct receipts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
  each task keeps a fixed-size sketch per group, so memory does not grow with
  a group's size. For small groups the sketch still holds individual hashed
  values and its estimate is the exact count.
* Payment percentiles use ``percentile_approx`` with a rank error far below
  the one percent allowed.
* Heavy-hitter products are counted exactly per product after partial
  aggregation, which is already bounded by the catalogue size.
* Receipt samples choose whole receipts by a seeded hash of the receipt key,
  so the choice is reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.columns import first_arrivals, sale_date
from possum.operators.baskets import FIRST_ARRIVAL_LINES_SQL
from possum.operators.receipts import receipt_payments_by_location
from possum.schema import SALE_COLUMNS
from possum.session import checkpointed

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8%
# relative standard error, so the 5% bound holds with a wide margin.
HLL_LG_CONFIG_K = 14
PERCENTILE_ACCURACY = 10_000


def approx_receipts_by_date_hour_location(lines: DataFrame) -> DataFrame:
    """Estimated distinct receipt numbers per sale date, hour and location."""
    return lines.groupBy(sale_date().alias("sale_date"), "hour", "location").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("receipt_id", HLL_LG_CONFIG_K)).alias("receipts_est")
    )


def approx_payment_percentiles(lines: DataFrame) -> DataFrame:
    """Receipt count and estimated 50th, 90th and 99th percentile payment per
    location; each estimate is a real receipt's payment."""
    payments = receipt_payments_by_location(lines)
    quantiles = F.percentile_approx("payment", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return payments.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), quantiles.alias("q")
    ).select(
        "location",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all distinct lines, with their
    line counts (each line once, as first loaded)."""
    per_product = first_arrivals(lines, "jan_code").groupBy("jan_code").agg(F.count(F.lit(1)).alias("lines_est"))
    per_product = checkpointed(per_product)
    total = per_product.agg(F.sum("lines_est").alias("n")).first().n or 0
    return per_product.where(F.col("jan_code").isNotNull() & (F.col("lines_est") >= F.lit(min_share * total)))


def receipt_chosen(fraction: float, seed: int):
    """True for receipts (receipt_id, location) picked with probability
    ``fraction``: a seeded 64-bit hash mapped to [0, 1)."""
    buckets = 1 << 40
    draw = F.pmod(F.xxhash64(F.col("receipt_id"), F.col("location"), F.lit(seed)), F.lit(buckets))
    return draw < F.lit(int(fraction * buckets))


def sample_receipts_by_location(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every line (once, as first loaded) of a reproducible ``fraction`` sample
    of whole receipts; each receipt is chosen independently.

    Copies of a line share its receipt, so the choice comes before the first
    arrivals are looked for, and only chosen rows are shuffled."""
    return first_arrivals(lines.where(receipt_chosen(fraction, seed)), *SALE_COLUMNS)


# Reference SQL (DuckDB): exact counts, which the estimates must equal for
# small groups and approach within the stated error for large ones.
EXACT_RECEIPTS_BY_DATE_HOUR_LOCATION_SQL = """
SELECT make_date(year, month, day) AS sale_date, hour, location,
       count(DISTINCT receipt_id) AS receipts
FROM receipt_lines GROUP BY 1, 2, 3
"""
EXACT_PRODUCT_LINES_SQL = f"""
SELECT jan_code, count(*) AS lines, (SELECT count(DISTINCT line_id) FROM receipt_lines) AS n
FROM ({FIRST_ARRIVAL_LINES_SQL}) WHERE jan_code IS NOT NULL GROUP BY 1
"""
RECEIPT_PAYMENTS_BY_LOCATION_SQL = f"""
SELECT receipt_id, location, CAST(sum(quantity * unit_price) AS BIGINT) AS payment
FROM ({FIRST_ARRIVAL_LINES_SQL}) GROUP BY 1, 2 HAVING sum(quantity * unit_price) IS NOT NULL
"""
