"""Approximate summaries and sampling, checked against exact brute-force
answers from DuckDB and against the laws each one promises."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from possum.functions.columns import first_arrivals
from possum.operators import approx
from possum.plans import analytics
from possum.schema import SALE_COLUMNS
from tests.conftest import duck, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_receipt_estimates_within_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r[0], r[1], r[2]): r[3] for r in rows_of(analytics.approx_receipts_by_date_hour_location(spark, tables))}
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in duck(tables).execute(approx.EXACT_RECEIPTS_BY_DATE_HOUR_LOCATION_SQL).fetchall()
    }
    assert set(got) == set(exact)
    for key, count in exact.items():
        if count <= 100:
            assert got[key] == count, key
        else:
            assert abs(got[key] - count) <= round(0.05 * count), key


def test_sketch_is_exact_for_small_and_close_for_large_groups(spark):
    # Groups of 1 to 100 distinct ids must be exact; a group of 50,000 close.
    ids = spark.range(0, 50_000).select(
        F.when(F.col("id") < 5050, F.floor((F.sqrt(8 * F.col("id") + 1) - 1) / 2)).otherwise(F.lit(-1)).alias("g"),
        F.col("id").cast("string").alias("receipt_id"),
    )
    est = ids.groupBy("g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("receipt_id", approx.HLL_LG_CONFIG_K)).alias("e"),
        F.countDistinct("receipt_id").alias("c"),
    ).collect()
    for row in est:
        if row.c <= 100:
            assert row.e == row.c
        else:
            assert abs(row.e - row.c) <= 0.05 * row.c


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_percentiles_are_real_payments_near_their_rank(spark, request, which):
    tables = request.getfixturevalue(which)
    got = rows_of(analytics.approx_payment_percentiles(spark, tables))
    payments: dict[str, list[int]] = {}
    for _, location, payment in duck(tables).execute(approx.RECEIPT_PAYMENTS_BY_LOCATION_SQL).fetchall():
        payments.setdefault(location, []).append(payment)
    assert {r[0] for r in got} == set(payments)
    for location, n, *quantiles in got:
        values = sorted(payments[location])
        assert n == len(values)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters(spark, request, which):
    tables = request.getfixturevalue(which)
    got = dict((r[0], r[1]) for r in rows_of(analytics.approx_top_products(spark, tables)))
    exact = duck(tables).execute(approx.EXACT_PRODUCT_LINES_SQL).fetchall()
    n = exact[0][2]
    for jan, lines, _ in exact:
        if lines >= 0.01 * n:
            assert jan in got
        if lines < 0.009 * n:
            assert jan not in got
        if jan in got:
            assert abs(got[jan] - lines) <= 0.001 * n


@pytest.mark.parametrize("seed", [1, 42])
def test_sample_rows_are_first_arrivals_of_chosen_receipts(spark, odd, seed):
    lines = spark.read.parquet(f"{odd}/receipt_lines.parquet")
    got = approx.sample_receipts_by_location(lines, fraction=0.05, seed=seed)
    brute = (
        first_arrivals(lines, *SALE_COLUMNS)
        .where(approx.receipt_chosen(0.05, seed))
        .select("line_id", *SALE_COLUMNS)
    )
    assert rows_of(got) == rows_of(brute)


def test_sample_takes_whole_receipts_at_the_right_rate(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/receipt_lines.parquet")
    sample = approx.sample_receipts_by_location(lines, fraction=0.01, seed=7)
    chosen = sample.select("receipt_id", "location").distinct()
    unique = lines.dropDuplicates(["line_id"])
    # Whole receipts: every line of a chosen receipt is in the sample.
    expected_lines = unique.join(chosen, ["receipt_id", "location"]).select("line_id").distinct().count()
    assert sample.count() == expected_lines
    assert sample.select("line_id").distinct().count() == sample.count()
    per_location = {r.location: r.n for r in unique.groupBy("location").agg(
        F.countDistinct("receipt_id").alias("n")).collect()}
    picked = {r.location: r["count"] for r in chosen.groupBy("location").count().collect()}
    for location, receipts in per_location.items():
        k = picked.get(location, 0)
        assert abs(k - 0.01 * receipts) <= 4 * math.sqrt(0.0099 * receipts) + 1e-9
    again = approx.sample_receipts_by_location(lines, fraction=0.01, seed=7)
    assert rows_of(again) == rows_of(sample)
    other = approx.sample_receipts_by_location(lines, fraction=0.01, seed=8)
    assert rows_of(other) != rows_of(sample)
