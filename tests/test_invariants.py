"""Identities that tie the reports together, and the shape of their plans:
no Python in the plan, pruned Parquet reads, pushed filters, a semi-join."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from possum.functions.segments import FlavorRules, SegmentRules
from possum.operators import baskets, reshape, sales, spend, timing
from possum.plans import analytics, reports
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "receipt_lines.parquet"))
    rules = SegmentRules.from_frame(spark.read.parquet(os.path.join(sf001, "segment_rules.parquet")))
    flavors = FlavorRules.from_frame(spark.read.parquet(os.path.join(sf001, "flavor_rules.parquet")))
    return lines, rules, flavors


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_child_goods_never_exceed_sweets_per_cell(inputs):
    lines, rules, _ = inputs
    sweets = {(r.day, r.hour): r.receipts for r in timing.sweets_by_day_hour(lines, rules).collect()}
    for r in timing.child_goods_by_day_hour(lines, rules).collect():
        assert r.receipts <= sweets[(r.day, r.hour)]


def test_revenue_and_payments_add_up_to_the_same_money(inputs):
    lines, _, _ = inputs
    revenue = sales.revenue_by_date(lines).agg(F.sum("revenue")).first()[0]
    payments = sales.receipt_payments(lines).agg(F.sum("payment")).first()[0]
    assert revenue == payments


def test_flavor_units_add_up_to_all_rice_balls(inputs):
    lines, rules, flavors = inputs
    total = sales.onigiri_units(lines, rules).first().units
    assert sales.onigiri_units_by_flavor(lines, rules, flavors).agg(F.sum("units")).first()[0] == total


def test_receipt_reports_share_keys_and_ids(inputs):
    lines, rules, _ = inputs
    keys = [
        rows_of(report(lines, rules).select("receipt_id", "location"))
        for report in (spend.sweets_spend_by_receipt, spend.sweets_avg_price_by_receipt,
                       spend.sweets_price_sum_by_receipt)
    ]
    assert keys[0] == keys[1] == keys[2]
    assert sorted({k[0] for k in keys[0]}) == [r[0] for r in rows_of(baskets.sweets_receipt_ids(lines, rules))]


def test_heatmap_cells_add_up_to_the_report(inputs):
    lines, rules, _ = inputs
    report = timing.new_goods_by_holiday_hour(lines, rules)
    heat = reshape.hourly_heatmap(report, "day_of_week")
    cells = heat.select(sum(F.col(c) for c in reshape.HOUR_COLUMNS).alias("s")).agg(F.sum("s")).first()[0]
    assert cells == report.where(F.col("hour").isNotNull()).agg(F.sum("receipts")).first()[0]


NAMES = sorted(reports.REPORTS)


@pytest.mark.parametrize("name", NAMES)
def test_report_plans_have_no_python(spark, sf001, name):
    text = plan_text(reports.report(spark, sf001, name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_timing_report_reads_only_its_columns_and_pushes_its_filter(spark, sf001):
    text = plan_text(reports.report(spark, sf001, "sweets_by_day_hour"))
    assert "ReadSchema: struct<receipt_id:string,day:int,hour:int,category_code:string>" in text
    assert "StringStartsWith(category_code,061)" in text


def test_holiday_filter_reaches_the_reader(spark, sf001):
    text = plan_text(reports.report(spark, sf001, "new_goods_by_holiday"))
    assert "In(day_of_week, [6,7])" in text and "StringContains(category_code,900000)" in text


def test_first_arrival_queries_still_read_only_their_columns(spark, sf001):
    text = plan_text(analytics.daily_revenue_by_location(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    read = scans[0].split("FileScan parquet [", 1)[1].split("]", 1)[0]
    columns = sorted(c.split("#")[0] for c in read.split(","))
    assert columns == sorted(
        ["line_id", "ingested_at", "location", "receipt_id", "year", "month", "day", "unit_price", "quantity"]
    )


def test_drink_report_uses_a_semi_join(spark, sf001):
    text = plan_text(reports.report(spark, sf001, "drinks_with_sweets"))
    assert "LeftSemi" in text
