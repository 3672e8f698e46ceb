"""The all-reports batch: every report folder it writes holds exactly the
rows of the stand-alone report, and the output guard protects the input."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from possum.operators import feed, timing
from possum.functions.segments import SegmentRules
from possum.plans import reports
from possum.sources import text
from possum.sources.tables import read_pos_feed
from tests.conftest import rows_of

TSV_SCHEMAS = {
    "sweets_avg_price_by_category": "category_name STRING, location STRING, avg_price BIGINT",
    "sweets_by_day_hour": "day INT, hour INT, receipts BIGINT",
    "sweets_by_weekday": "day_of_week INT, receipts BIGINT",
    "sweets_by_weekday_hour": "day_of_week INT, hour INT, receipts BIGINT",
    "sweets_by_holiday": "day_of_week INT, receipts BIGINT",
    "sweets_by_holiday_hour": "day_of_week INT, hour INT, receipts BIGINT",
    "new_goods_by_day_hour": "day INT, hour INT, receipts BIGINT",
    "new_goods_by_weekday": "day_of_week INT, receipts BIGINT",
    "new_goods_by_weekday_hour": "day_of_week INT, hour INT, receipts BIGINT",
    "new_goods_by_holiday": "day_of_week INT, receipts BIGINT",
    "new_goods_by_holiday_hour": "day_of_week INT, hour INT, receipts BIGINT",
    "child_goods_by_day_hour": "day INT, hour INT, receipts BIGINT",
    "sweets_spend_by_receipt": "receipt_id STRING, location STRING, spend BIGINT",
    "sweets_avg_price_by_receipt": "receipt_id STRING, location STRING, avg_price BIGINT",
    "sweets_price_sum_by_receipt": "receipt_id STRING, location STRING, price_sum BIGINT",
    "onigiri_units": "item STRING, units BIGINT",
    "revenue_by_date": "sales_date STRING, revenue BIGINT",
    "onigiri_units_by_flavor": "flavor STRING, units BIGINT",
    "receipt_payments": "sex STRING, payment BIGINT",
    "avg_payment_by_sex": "sex STRING, avg_payment BIGINT",
    "drinks_with_sweets": "category_group STRING, units BIGINT",
}


@pytest.fixture(scope="module")
def batch(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="possum-batch-"), "out")
    counts = {r.report: r.rows for r in reports.all_reports_batch(spark, sf001, out).collect()}
    return out, counts


def test_batch_folders_hold_the_reports(spark, sf001, batch):
    out, counts = batch
    assert set(counts) == set(reports.REPORTS)
    for name, schema in TSV_SCHEMAS.items():
        written = text.read_result_tsv(spark, os.path.join(out, name), schema)
        expected = reports.report(spark, sf001, name)
        assert rows_of(written) == rows_of(expected), name
        assert counts[name] == expected.count(), name
    ids = text.read_lines(spark, os.path.join(out, "sweets_receipt_ids"), "receipt_id")
    assert rows_of(ids) == rows_of(reports.report(spark, sf001, "sweets_receipt_ids"))


def test_drink_report_file_is_in_category_order(batch):
    out, _ = batch
    lines = []
    for part in sorted(os.listdir(os.path.join(out, "drinks_with_sweets"))):
        if part.startswith("part-"):
            lines += open(os.path.join(out, "drinks_with_sweets", part), encoding="utf-8").read().splitlines()
    groups = [line.split("\t")[0] for line in lines]
    assert groups == sorted(groups) and groups


def test_shared_base_gives_each_timing_report(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "receipt_lines.parquet"))
    rules = SegmentRules.from_frame(spark.read.parquet(os.path.join(odd, "segment_rules.parquet")))
    base = timing.timing_base(lines, rules)
    for name in timing.TIMING_REPORTS:
        direct = getattr(timing, name)(lines, rules)
        assert rows_of(timing.timing_report_from_base(base, name)) == rows_of(direct), name


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_each_report_job_writes_its_folder_once(spark, odd, name):
    out = tempfile.mkdtemp(prefix="possum-one-")
    job = getattr(reports, name)
    job(spark, odd, out)
    result = job(spark, odd, out)
    if name == "sweets_receipt_ids":
        written = text.read_lines(spark, os.path.join(out, name), "receipt_id")
    else:
        written = text.read_result_tsv(spark, os.path.join(out, name), TSV_SCHEMAS[name])
    expected = rows_of(reports.report(spark, odd, name))
    assert rows_of(result) == expected
    assert rows_of(written) == rows_of(result.fillna(""))
    assert os.path.isdir(os.path.join(out, reports.HAND_OVERS.get(name, name)))


def heatmap_file(folder: str) -> list[str]:
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    return open(os.path.join(folder, files[0]), encoding="utf-8").read().splitlines()


@pytest.mark.parametrize("name", sorted(reports.HEATMAPS))
def test_each_heatmap_job_writes_one_file(spark, odd, name):
    out = tempfile.mkdtemp(prefix="possum-heat-")
    getattr(reports, name)(spark, odd, out)
    heat = getattr(reports, name)(spark, odd, out)
    key = reports.HEATMAPS[name][1]
    rows = heat.orderBy(F.col(key).asc_nulls_last()).drop(key).collect()
    assert heatmap_file(os.path.join(out, name)) == [
        ",".join(map(str, range(24))), *(",".join(map(str, r)) for r in rows)
    ]


def test_heatmaps_drawn_from_saved_reports(spark, odd):
    out = tempfile.mkdtemp(prefix="possum-heat-")
    drawn = reports.heatmaps_from_saved_reports(spark, odd, out)
    for name, (source, key) in reports.HEATMAPS.items():
        own = drawn.where(F.col("report") == source).drop("report").withColumnRenamed("row_key", key)
        assert rows_of(own) == rows_of(reports.heatmap(spark, odd, name)), name
        assert len(heatmap_file(os.path.join(out, name))) == own.count() + 1


def test_reports_on_export_text_match_those_on_loaded_lines(spark, odd):
    folder = tempfile.mkdtemp(prefix="possum-exports-")
    raw = feed.latest_deliveries(read_pos_feed(spark, odd))
    raw.select("line").write.option("lineSep", "\n").text(os.path.join(folder, "in"))
    got = reports.reports_from_exports(spark, os.path.join(folder, "in"), odd, os.path.join(folder, "out"))
    inputs = reports.ReportInputs.load(spark, odd, feed.load_pos_feed(read_pos_feed(spark, odd)))
    for name, compute in reports.REPORTS.items():
        lines = sorted("\t".join("" if v is None else str(v) for v in row) for row in compute(inputs).collect())
        assert sorted(r.line for r in got.where(F.col("report") == name).collect()) == lines, name
    assert spark.read.parquet(os.path.join(folder, "out", "quarantine")).count() == feed.quarantine_pos_feed(raw).count()


def test_a_failed_report_takes_its_follow_up_along(spark, odd, monkeypatch):
    def broken(inputs):
        raise RuntimeError("no payments")

    out = tempfile.mkdtemp(prefix="possum-fail-")
    monkeypatch.setitem(reports.REPORTS, "receipt_payments", broken)
    with pytest.raises(RuntimeError, match="2 report.*avg_payment_by_sex: receipt_payments failed"):
        reports.all_reports_batch(spark, odd, out)
    assert not os.path.exists(os.path.join(out, "avg_payment_by_sex"))


def test_batch_refuses_an_output_folder_holding_the_input(spark, sf001):
    folder = tempfile.mkdtemp(prefix="possum-guard-")
    for table in ("receipt_lines", "segment_rules", "flavor_rules"):
        shutil.copy(os.path.join(sf001, f"{table}.parquet"), folder)
    with pytest.raises(ValueError):
        reports.all_reports_batch(spark, folder, folder)
    assert os.path.exists(os.path.join(folder, "receipt_lines.parquet"))
