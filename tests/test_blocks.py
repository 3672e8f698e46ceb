"""Building blocks: sources and sinks as round trips, filters, derived
columns, the semi-join, the heatmap and ordering; plus the hand-written
fixture of twenty export lines with the results worked out by hand."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from possum.functions.segments import FlavorRules, SegmentRules
from possum.operators import baskets, reshape, sales, spend, timing
from possum.plans import blocks
from possum.sources import text
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    ("write_result_tsv", blocks.WRITE_RESULT_TSV_SQL),
    ("read_result_tsv", sales.RECEIPT_PAYMENTS_SQL),
    ("write_heatmap_csv", blocks.WRITE_HEATMAP_CSV_SQL),
    ("filter_sweets", blocks.FILTER_SWEETS_SQL),
    ("filter_child_goods", blocks.FILTER_CHILD_GOODS_SQL),
    ("filter_drinks", blocks.FILTER_DRINKS_SQL),
    ("filter_new_goods", blocks.FILTER_NEW_GOODS_SQL),
    ("filter_holidays", blocks.FILTER_HOLIDAYS_SQL),
    ("filter_weekdays", blocks.FILTER_WEEKDAYS_SQL),
    ("filter_onigiri", blocks.FILTER_ONIGIRI_SQL),
    ("with_amount", blocks.WITH_AMOUNT_SQL),
    ("with_sales_date", blocks.WITH_SALES_DATE_SQL),
    ("with_sex", blocks.WITH_SEX_SQL),
    ("with_flavor", blocks.WITH_FLAVOR_SQL),
    ("with_category_group", blocks.WITH_CATEGORY_GROUP_SQL),
    ("lines_on_receipts", blocks.LINES_ON_RECEIPTS_SQL),
    ("hourly_heatmap", blocks.HOURLY_HEATMAP_SQL),
    ("sort_result", blocks.SORT_RESULT_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_block_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(blocks, name)(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_text_round_trip(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(blocks.read_pos_csv(spark, tables), duck(tables), blocks.READ_POS_CSV_SQL)


def test_heatmap_file_is_ordered_and_has_no_key(spark, sf001):
    path = tempfile.mkdtemp(prefix="possum-heat-")
    out = os.path.join(path, "heat")
    report = timing.sweets_by_day_hour(
        spark.read.parquet(f"{sf001}/receipt_lines.parquet"),
        SegmentRules.from_frame(spark.read.parquet(f"{sf001}/segment_rules.parquet")),
    )
    heat = reshape.hourly_heatmap(report, "day")
    text.write_heatmap_csv(heat, "day", out)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == ",".join(str(h) for h in range(24))
    expected = [r for r in heat.orderBy(F.col("day").asc_nulls_last()).collect()]
    assert len(lines) == len(expected) + 1
    for line, row in zip(lines[1:], expected):
        assert line == ",".join(str(row[str(h)]) for h in range(24))


def test_a_target_that_holds_the_input_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="possum-guard-")
    for target in (folder, os.path.join(folder, "in"), f"file://{folder}/"):
        with pytest.raises(ValueError):
            text.refuse_overwrite(spark, target, os.path.join(folder, "in"))
    text.refuse_overwrite(spark, os.path.join(folder, "in-2"), os.path.join(folder, "in"))


def test_result_writer_keeps_text_exactly(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="possum-tsv-"), "out")
    df = spark.createDataFrame([(" spaced ", 1), ('"quoted', 2), ("", 3)], "k STRING, v BIGINT")
    text.write_result_tsv(df, path)
    raw = sorted(open(f).read() for f in glob.glob(os.path.join(path, "part-*")))
    assert sorted(line for chunk in raw for line in chunk.splitlines()) == sorted(
        [" spaced \t1", '"quoted\t2', "\t3"]
    )
    assert rows_of(text.read_result_tsv(spark, path, df.schema)) == rows_of(df)


# Twenty made-up export lines with results worked out by hand from the report
# definitions (not output of any other system).
FIXTURE = """\
office,T1,2015,06,01,1,0,08,05,00,1,3,プリン,0490001,120,2,240,M1,061001,デザート
office,T1,2015,06,01,1,0,08,05,00,1,3,ケーキ,0490002,301,1,280,M1,191001,洋菓子
office,T1,2015,06,01,1,0,08,05,00,1,3,緑茶,0490003,130,2,260,M2,071001,茶
office,T1,2015,06,01,1,0,08,05,00,1,3,うめおにぎり,0490004,110,1,110,M3,011001,おにぎり・おむすび
office,T2,2015,06,01,1,0,08,40,00,2,2,ゼリー,0490005,125,1,125,M1,061002,デザート
office,T2,2015,06,01,1,0,08,40,00,2,2,鮭と梅,0490006,140,2,280,M3,011001,おにぎり・おむすび
office,T2,2015,06,01,1,0,08,40,00,2,2,新作コーヒー,0490007,150,3,450,M2,072900000,コーヒー
station,T3,2015,06,06,6,0,23,10,00,2,1,新作アイス,0490008,200,1,200,M1,196900000,アイス
station,T3,2015,06,06,6,0,23,10,00,2,1,紅茶,0490009,140,1,140,M2,071002,茶
station,T4,2015,07,20,1,1,12,00,00,0,4,大福,0490010,100,3,300,M1,163004,和菓子
station,T4,2015,07,20,1,1,12,00,00,0,4,さけおにぎり,0490011,130,1,130,M3,011001,おにぎり・おむすび
station,T4,2015,07,20,1,1,12,00,00,0,4,新作パン,0490012,163,1,163,M3,900000,パン
office,T5,2015,07,01,3,0,08,15,00,1,3,プリン,0490001,120,1,120,M1,061001,デザート
station,T6,2015,06,07,7,0,00,30,00,1,2,せんべい,0490013,90,1,90,M1,163005,米菓
station,T6,2015,06,07,7,0,00,30,00,1,2,ガム,0490014,100,1,100,M1,194001,ガム
station,T6,2015,06,07,7,0,00,30,00,1,2,水,0490015,100,5,500,M2,085001,水
station,T6,2015,06,07,7,0,00,30,00,1,2,ツナマヨ,0490016,115,4,460,M3,011900000,おにぎり・おむすび
station,T1,2015,06,02,2,0,19,00,00,1,3,水,0490015,100,1,100,M2,085001,水
office,T7,2015,06,02,2,0,19,20,00,2,2,値引A,0490017,-3,1,-3,M1,205001,値引
office,T7,2015,06,02,2,0,19,20,00,2,2,値引B,0490018,-4,1,-4,M1,205001,値引
"""


@pytest.fixture(scope="module")
def fixture_lines(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="possum-fixture-"), "pos.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(FIXTURE)
    rules = SegmentRules.from_frame(spark.read.parquet(f"{sf001}/segment_rules.parquet"))
    flavors = FlavorRules.from_frame(spark.read.parquet(f"{sf001}/flavor_rules.parquet"))
    return text.read_pos_csv(spark, path), rules, flavors


def test_fixture_reports(spark, fixture_lines):
    pos, rules, flavors = fixture_lines
    expect = {
        timing.sweets_by_day_hour: [(1, 8, 3), (2, 19, 1), (6, 23, 1), (20, 12, 1)],
        timing.sweets_by_weekday: [(1, 2), (2, 1), (3, 1)],
        timing.sweets_by_weekday_hour: [(1, 8, 2), (2, 19, 1), (3, 8, 1)],
        timing.sweets_by_holiday: [(1, 1), (6, 1)],
        timing.sweets_by_holiday_hour: [(1, 12, 1), (6, 23, 1)],
        timing.new_goods_by_day_hour: [(1, 8, 1), (6, 23, 1), (7, 0, 1), (20, 12, 1)],
        timing.new_goods_by_weekday: [(1, 1)],
        timing.new_goods_by_weekday_hour: [(1, 8, 1)],
        timing.new_goods_by_holiday: [(1, 1), (6, 1), (7, 1)],
        timing.new_goods_by_holiday_hour: [(1, 12, 1), (6, 23, 1), (7, 0, 1)],
        timing.child_goods_by_day_hour: [(1, 8, 3), (6, 23, 1)],
        spend.sweets_spend_by_receipt: [
            ("T1", "office", 520), ("T2", "office", 125), ("T3", "station", 200),
            ("T4", "station", 300), ("T5", "office", 120), ("T7", "office", -7),
        ],
        spend.sweets_avg_price_by_receipt: [
            ("T1", "office", 210), ("T2", "office", 125), ("T3", "station", 200),
            ("T4", "station", 100), ("T5", "office", 120), ("T7", "office", -3),
        ],
        spend.sweets_price_sum_by_receipt: [
            ("T1", "office", 421), ("T2", "office", 125), ("T3", "station", 200),
            ("T4", "station", 100), ("T5", "office", 120), ("T7", "office", -7),
        ],
        spend.sweets_avg_price_by_category: [
            ("デザート", "office", 121), ("洋菓子", "office", 301), ("アイス", "station", 200),
            ("和菓子", "station", 100), ("値引", "office", -3),
        ],
        sales.onigiri_units: [("onigiri", 8)],
        baskets.sweets_receipt_ids: [("T1",), ("T2",), ("T3",), ("T4",), ("T5",), ("T7",)],
        baskets.drinks_with_sweets: [("071", 3), ("072", 3), ("085", 1)],
    }
    for report, rows in expect.items():
        assert rows_of(report(pos, rules)) == sorted(rows, key=lambda r: tuple(map(str, r))) or sorted(
            rows_of(report(pos, rules))
        ) == sorted(rows), report.__name__
    assert sorted(rows_of(sales.revenue_by_date(pos))) == [
        ("2015/06/01", 1766), ("2015/06/02", 93), ("2015/06/06", 340),
        ("2015/06/07", 1150), ("2015/07/01", 120), ("2015/07/20", 593),
    ]
    assert sorted(rows_of(sales.onigiri_units_by_flavor(pos, rules, flavors))) == [
        ("うめ", 3), ("さけ", 1), ("ツナマヨ", 4)
    ]
    assert sorted(rows_of(sales.receipt_payments(pos))) == sorted([
        ("male", 1011), ("male", 120), ("male", 1150),
        ("female", 855), ("female", 340), ("female", 593), ("female", -7),
    ])
    assert sorted(rows_of(sales.avg_payment_by_sex(sales.receipt_payments(pos)))) == [
        ("female", 445), ("male", 760)
    ]


def test_fixture_filters_keep_the_right_lines(spark, fixture_lines):
    pos, rules, _ = fixture_lines
    numbered = pos.withColumn("n", F.monotonically_increasing_id() + 1).coalesce(1)
    kept = {
        "sweets": [1, 2, 5, 8, 10, 13, 19, 20],
        "child_goods": [1, 5, 8, 13],
        "drinks": [3, 7, 9, 16, 18],
        "new_goods": [7, 8, 12, 17],
        "onigiri": [4, 6, 11, 17],
    }
    ordered = [r.n for r in numbered.orderBy("n").collect()]
    assert ordered == list(range(1, 21))
    for segment, lines in kept.items():
        got = sorted(r.n for r in rules.filter(numbered, segment).collect())
        assert got == lines, segment


def test_empty_selection_gives_no_rice_ball_row(spark, fixture_lines):
    pos, rules, _ = fixture_lines
    assert sales.onigiri_units(pos.where("false"), rules).count() == 0


def test_large_amounts_do_not_wrap(spark):
    # Made-up line with a price and quantity whose product exceeds 32 bits.
    df = spark.createDataFrame(
        [(2015, 6, 1, 50_000, 50_000)], "year INT, month INT, day INT, unit_price BIGINT, quantity BIGINT"
    )
    assert sales.revenue_by_date(df).first().revenue == 2_500_000_000
