"""Edge cases of the report definitions on small lines built here. All lines
are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from possum.functions.segments import SegmentRules, filter_holidays, filter_weekdays
from possum.operators import sales, spend, timing
from possum.sources import text
from tests.conftest import rows_of

SWEETS = ["061", "062", "163001", "163002", "163003", "163004", "191", "192", "193", "195",
          "196", "198", "205", "261", "262"]
CHILD = ["061", "062", "196"]
DRINKS = [f"{n:03d}" for n in range(71, 86)]


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return SegmentRules.from_frame(spark.read.parquet(os.path.join(sf001, "segment_rules.parquet")))


def export_line(**fields) -> str:
    base = {
        "location": "office", "receipt_id": "000000000001", "year": "2015", "month": "06",
        "day": "02", "day_of_week": "2", "holiday_flag": "0", "hour": "08", "minute": "00",
        "second": "00", "buyer_sex": "1", "buyer_age": "3", "item_name": "item",
        "jan_code": "4900000000001", "unit_price": "100", "quantity": "1", "line_total": "100",
        "maker": "M1", "category_code": "061001", "category_name": "cat",
    }
    base.update(fields)
    return ",".join(base.values())


def read_lines(spark, lines: list[str], **options):
    path = os.path.join(tempfile.mkdtemp(prefix="possum-edge-"), "pos.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return text.read_pos_csv(spark, path, **options)


def codes_kept(spark, rules, segment, codes):
    df = spark.createDataFrame([(c, "x") for c in codes], "category_code STRING, category_name STRING")
    return sorted(r.category_code for r in rules.filter(df, segment).collect())


def test_every_prefix_is_kept_by_its_filter(spark, rules):
    for segment, prefixes in (("sweets", SWEETS), ("child_goods", CHILD), ("drinks", DRINKS)):
        codes = [p + "001" for p in prefixes]
        assert codes_kept(spark, rules, segment, codes) == sorted(codes), segment


def test_near_miss_codes_are_in_no_segment(spark, rules):
    codes = ["163", "163005", "194001", "197001", "61001", "106100", "070001", "086001"]
    for segment in ("sweets", "child_goods", "drinks"):
        assert codes_kept(spark, rules, segment, codes) == [], segment


def test_padded_and_unpadded_hours_are_one_group(spark, rules):
    pos = read_lines(spark, [
        export_line(receipt_id="000000000001", hour="8"),
        export_line(receipt_id="000000000002", hour="08"),
    ])
    assert rows_of(timing.sweets_by_day_hour(pos, rules)) == [(2, 8, 2)]


def test_identical_payments_stay_as_two_rows(spark):
    pos = read_lines(spark, [
        export_line(receipt_id="000000000001"),
        export_line(receipt_id="000000000002"),
    ])
    assert rows_of(sales.receipt_payments(pos)) == [("male", 100), ("male", 100)]


def test_distinct_receipts_do_not_roll_up_across_hours(spark, rules):
    pos = read_lines(spark, [
        export_line(receipt_id="000000000001", hour="08"),
        export_line(receipt_id="000000000001", hour="09"),
    ])
    assert rows_of(timing.sweets_by_weekday_hour(pos, rules)) == [(2, 8, 1), (2, 9, 1)]
    assert rows_of(timing.sweets_by_weekday(pos, rules)) == [(2, 1)]


def test_empty_holiday_flag_on_a_tuesday_is_a_working_day(spark):
    pos = read_lines(spark, [export_line(holiday_flag="")])
    assert pos.first().holiday_flag == ""
    assert filter_weekdays(pos).count() == 1
    assert filter_holidays(pos).count() == 0


def test_unknown_day_of_week_is_in_neither_set_unless_flagged(spark):
    pos = read_lines(spark, [
        export_line(receipt_id="000000000001", day_of_week=""),
        export_line(receipt_id="000000000002", day_of_week="", holiday_flag="1"),
    ])
    assert [r.receipt_id for r in filter_holidays(pos).collect()] == ["000000000002"]
    assert filter_weekdays(pos).count() == 0


def test_flagged_monday_is_a_holiday(spark):
    pos = read_lines(spark, [export_line(day_of_week="1", holiday_flag="1")])
    assert filter_holidays(pos).count() == 1 and filter_weekdays(pos).count() == 0


def test_leading_quote_is_text(spark):
    pos = read_lines(spark, [export_line(item_name='"quoted name')])
    row = pos.first()
    assert row.item_name == '"quoted name' and row.unit_price == 100 and row.category_code == "061001"


def test_leading_zeros_survive(spark):
    pos = read_lines(spark, [export_line(receipt_id="000000000042", category_code="061001")])
    row = pos.first()
    assert row.receipt_id == "000000000042" and row.category_code == "061001"


@pytest.mark.parametrize(
    "bad",
    [
        export_line().rsplit(",", 1)[0],          # 19 fields
        export_line(item_name="a,b"),             # 21 fields
        export_line(unit_price="12x"),            # not a number
    ],
)
def test_malformed_lines_fail_when_all_columns_are_read(spark, bad):
    pos = read_lines(spark, [export_line(), bad])
    with pytest.raises(Exception):
        pos.collect()


def test_truncated_mean_of_negative_prices(spark, rules):
    pos = read_lines(spark, [
        export_line(unit_price="-3", line_total="-3", category_code="205001"),
        export_line(unit_price="-4", line_total="-4", category_code="205001"),
    ])
    assert rows_of(spend.sweets_avg_price_by_receipt(pos, rules)) == [("000000000001", "office", -3)]


def test_mean_ignores_quantity(spark, rules):
    pos = read_lines(spark, [
        export_line(unit_price="120", quantity="2", line_total="240"),
        export_line(unit_price="301", quantity="1", line_total="280", category_code="191001"),
    ])
    assert rows_of(spend.sweets_avg_price_by_receipt(pos, rules)) == [("000000000001", "office", 210)]
    assert rows_of(spend.sweets_spend_by_receipt(pos, rules)) == [("000000000001", "office", 520)]


def test_repartitioning_changes_no_report(spark, sf001, rules):
    lines = spark.read.parquet(os.path.join(sf001, "receipt_lines.parquet"))
    for report in (timing.sweets_by_day_hour, timing.new_goods_by_holiday_hour):
        assert rows_of(report(lines, rules)) == rows_of(report(lines.repartition(13, "hour"), rules))


def test_repeating_a_sweets_line_changes_no_timing_report(spark, sf001, rules):
    lines = spark.read.parquet(os.path.join(sf001, "receipt_lines.parquet"))
    repeated = lines.unionByName(rules.filter(lines, "sweets").limit(50))
    for report in (timing.sweets_by_day_hour, timing.sweets_by_weekday, timing.child_goods_by_day_hour):
        assert rows_of(report(lines, rules)) == rows_of(report(repeated, rules))


def test_weekday_and_holiday_sets_split_lines_with_a_known_day(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "receipt_lines.parquet"))
    known = lines.where(F.col("day_of_week").isNotNull())
    assert filter_weekdays(known).count() + filter_holidays(known).count() == known.count()
