"""The 22 sales reports and their heatmaps against independently written
DuckDB SQL, on the sf0.01 tables and on the small table with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from possum.operators import baskets, sales, spend, timing
from possum.plans import reports
from tests.conftest import assert_same_rows, duck

CASES = [
    ("sweets_by_day_hour", timing.SWEETS_BY_DAY_HOUR_SQL),
    ("sweets_by_weekday", timing.SWEETS_BY_WEEKDAY_SQL),
    ("sweets_by_weekday_hour", timing.SWEETS_BY_WEEKDAY_HOUR_SQL),
    ("sweets_by_holiday", timing.SWEETS_BY_HOLIDAY_SQL),
    ("sweets_by_holiday_hour", timing.SWEETS_BY_HOLIDAY_HOUR_SQL),
    ("new_goods_by_day_hour", timing.NEW_GOODS_BY_DAY_HOUR_SQL),
    ("new_goods_by_weekday", timing.NEW_GOODS_BY_WEEKDAY_SQL),
    ("new_goods_by_weekday_hour", timing.NEW_GOODS_BY_WEEKDAY_HOUR_SQL),
    ("new_goods_by_holiday", timing.NEW_GOODS_BY_HOLIDAY_SQL),
    ("new_goods_by_holiday_hour", timing.NEW_GOODS_BY_HOLIDAY_HOUR_SQL),
    ("child_goods_by_day_hour", timing.CHILD_GOODS_BY_DAY_HOUR_SQL),
    ("sweets_spend_by_receipt", spend.SWEETS_SPEND_BY_RECEIPT_SQL),
    ("sweets_avg_price_by_receipt", spend.SWEETS_AVG_PRICE_BY_RECEIPT_SQL),
    ("sweets_price_sum_by_receipt", spend.SWEETS_PRICE_SUM_BY_RECEIPT_SQL),
    ("sweets_avg_price_by_category", spend.SWEETS_AVG_PRICE_BY_CATEGORY_SQL),
    ("onigiri_units", sales.ONIGIRI_UNITS_SQL),
    ("revenue_by_date", sales.REVENUE_BY_DATE_SQL),
    ("onigiri_units_by_flavor", sales.ONIGIRI_UNITS_BY_FLAVOR_SQL),
    ("receipt_payments", sales.RECEIPT_PAYMENTS_SQL),
    ("avg_payment_by_sex", sales.AVG_PAYMENT_BY_SEX_SQL),
    ("sweets_receipt_ids", baskets.SWEETS_RECEIPT_IDS_SQL),
    ("drinks_with_sweets", baskets.DRINKS_WITH_SWEETS_SQL),
]

HEATMAP_CASES = [
    ("sweets_day_hour_heatmap", reports.SWEETS_DAY_HOUR_HEATMAP_SQL),
    ("sweets_weekday_heatmap", reports.SWEETS_WEEKDAY_HEATMAP_SQL),
    ("sweets_holiday_heatmap", reports.SWEETS_HOLIDAY_HEATMAP_SQL),
    ("new_goods_day_hour_heatmap", reports.NEW_GOODS_DAY_HOUR_HEATMAP_SQL),
    ("new_goods_weekday_heatmap", reports.NEW_GOODS_WEEKDAY_HEATMAP_SQL),
    ("new_goods_holiday_heatmap", reports.NEW_GOODS_HOLIDAY_HEATMAP_SQL),
    ("child_goods_day_hour_heatmap", reports.CHILD_GOODS_DAY_HOUR_HEATMAP_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(reports.report(spark, tables, name), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", HEATMAP_CASES, ids=[c[0] for c in HEATMAP_CASES])
def test_heatmap_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(reports.heatmap(spark, tables, name), duck(tables), sql)
