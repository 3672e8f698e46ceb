"""Product suggestions against a brute-force count, and the order forecast against its bound."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from possum.operators import orders, suggestions
from possum.plans import models
from possum.sources.tables import read_receipt_lines, read_table
from tests.conftest import assert_same_rows, data_root, duck, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hit_rates_match_a_brute_force_count(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(models.basket_recommendation_hit_rate(spark, tables), duck(tables), suggestions.BASKET_RECOMMENDATION_HIT_RATE_SQL)


def test_without_receipts_there_are_nine_rows(spark, odd):
    rows = suggestions.basket_recommendation_hit_rate(read_receipt_lines(spark, odd).limit(0)).collect()
    assert [(r.trials, r.hits, r.hit_rate) for r in rows] == [(0, 0, None)] * 9


def test_orders_beat_the_plain_mean_and_ignore_the_test_days(spark):
    tables, out = os.path.join(data_root(), "sf0.1"), tempfile.mkdtemp(prefix="possum-orders-")
    rows = models.rice_ball_order_forecast(spark, tables, out).collect()
    lines = read_receipt_lines(spark, tables)
    daily = orders.daily_units(lines, read_table(spark, tables, "receipt_sites")).collect()
    last = max(r.sale_date for r in rows)
    first = min(r[0] for r in lines.select(F.make_date("year", "month", "day")).distinct().collect())
    days = (last - first).days + 1 - orders.TEST_DAYS
    sold, own = {}, {}
    for r in daily:
        sold[r.site, r.jan_code, r.sale_date] = r.units
        if (last - r.sale_date).days >= orders.TEST_DAYS:
            own[r.site, r.jan_code] = own.get((r.site, r.jan_code), 0) + r.units
    assert len(rows) == len(own) * orders.TEST_DAYS > 5_000
    assert all(r.units == sold.get((r.site, r.jan_code, r.sale_date), 0) for r in rows)
    plain = sum((own[r.site, r.jan_code] / days - r.units) ** 2 for r in rows)
    assert sum((r.expected_units - r.units) ** 2 for r in rows) <= plain
    assert spark.read.parquet(os.path.join(out, "next_days")).select("sale_date").distinct().count() == 7
    assert spark.read.parquet(os.path.join(out, "backtest")).count() == len(orders.PULLS)


def test_a_small_table_gives_a_forecast_too(spark, odd):
    assert rows_of(models.rice_ball_order_forecast(spark, odd)) == rows_of(models.rice_ball_order_forecast(spark, odd))
