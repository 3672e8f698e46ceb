"""The 22 sales reports and their heatmaps as jobs over a folder of tables.

Each ``name(spark, tables_dir, out_dir)`` computes one report, writes it as the
tab-separated folder ``out_dir/name`` and returns it. The average payment report
reads the payments folder, and the drink report the folder of sweets receipt ids,
as written by the report before. ``all_reports_batch`` writes all 22 from shared
scans. The reports run on the table ``receipt_lines`` or straight on export text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.segments import FlavorRules, SegmentRules
from possum.operators import baskets, feed, reshape, sales, spend, timing
from possum.schema import SALE_COLUMNS
from possum.session import run_dir, shared_dir
from possum.sources.tables import (
    read_flavor_rules,
    read_receipt_lines,
    read_segment_rules,
)
from possum.sources.text import (
    read_lines,
    read_result_tsv,
    refuse_overwrite,
    write_heatmap_csv,
    write_lines,
    write_result_tsv,
)


@dataclass
class ReportInputs:
    """The receipt lines and rules of a folder of tables; the flavor rules are
    read only by the reports that fold flavors."""

    spark: SparkSession
    tables_dir: str
    lines: DataFrame
    rules: SegmentRules

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> "ReportInputs":
        """``lines`` take the place of the table ``receipt_lines``."""
        return cls(
            spark,
            tables_dir,
            read_receipt_lines(spark, tables_dir) if lines is None else lines,
            SegmentRules.from_frame(read_segment_rules(spark, tables_dir)),
        )

    @cached_property
    def flavors(self) -> FlavorRules:
        return FlavorRules.from_frame(read_flavor_rules(self.spark, self.tables_dir))


# Report name -> computation from the loaded inputs, in the order they run.
REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "sweets_by_day_hour": lambda i: timing.sweets_by_day_hour(i.lines, i.rules),
    "sweets_by_weekday": lambda i: timing.sweets_by_weekday(i.lines, i.rules),
    "sweets_by_weekday_hour": lambda i: timing.sweets_by_weekday_hour(i.lines, i.rules),
    "sweets_by_holiday": lambda i: timing.sweets_by_holiday(i.lines, i.rules),
    "sweets_by_holiday_hour": lambda i: timing.sweets_by_holiday_hour(i.lines, i.rules),
    "new_goods_by_day_hour": lambda i: timing.new_goods_by_day_hour(i.lines, i.rules),
    "new_goods_by_weekday": lambda i: timing.new_goods_by_weekday(i.lines, i.rules),
    "new_goods_by_weekday_hour": lambda i: timing.new_goods_by_weekday_hour(i.lines, i.rules),
    "new_goods_by_holiday": lambda i: timing.new_goods_by_holiday(i.lines, i.rules),
    "new_goods_by_holiday_hour": lambda i: timing.new_goods_by_holiday_hour(i.lines, i.rules),
    "child_goods_by_day_hour": lambda i: timing.child_goods_by_day_hour(i.lines, i.rules),
    "sweets_spend_by_receipt": lambda i: spend.sweets_spend_by_receipt(i.lines, i.rules),
    "sweets_avg_price_by_receipt": lambda i: spend.sweets_avg_price_by_receipt(i.lines, i.rules),
    "sweets_price_sum_by_receipt": lambda i: spend.sweets_price_sum_by_receipt(i.lines, i.rules),
    "sweets_avg_price_by_category": lambda i: spend.sweets_avg_price_by_category(i.lines, i.rules),
    "onigiri_units": lambda i: sales.onigiri_units(i.lines, i.rules),
    "revenue_by_date": lambda i: sales.revenue_by_date(i.lines),
    "onigiri_units_by_flavor": lambda i: sales.onigiri_units_by_flavor(i.lines, i.rules, i.flavors),
    "receipt_payments": lambda i: sales.receipt_payments(i.lines),
    "avg_payment_by_sex": lambda i: sales.avg_payment_by_sex(sales.receipt_payments(i.lines)),
    "sweets_receipt_ids": lambda i: baskets.sweets_receipt_ids(i.lines, i.rules),
    "drinks_with_sweets": lambda i: reshape.sort_result(
        baskets.drinks_with_sweets(i.lines, i.rules), "category_group"
    ),
}

# Heatmap name -> (hourly report it pivots, row key).
HEATMAPS: dict[str, tuple[str, str]] = {
    "sweets_day_hour_heatmap": ("sweets_by_day_hour", "day"),
    "sweets_weekday_heatmap": ("sweets_by_weekday_hour", "day_of_week"),
    "sweets_holiday_heatmap": ("sweets_by_holiday_hour", "day_of_week"),
    "new_goods_day_hour_heatmap": ("new_goods_by_day_hour", "day"),
    "new_goods_weekday_heatmap": ("new_goods_by_weekday_hour", "day_of_week"),
    "new_goods_holiday_heatmap": ("new_goods_by_holiday_hour", "day_of_week"),
    "child_goods_day_hour_heatmap": ("child_goods_by_day_hour", "day"),
}

# Report -> the earlier report whose folder it reads.
HAND_OVERS = {"avg_payment_by_sex": "receipt_payments", "drinks_with_sweets": "sweets_receipt_ids"}
PAYMENTS_SCHEMA = "sex STRING, payment BIGINT"


def report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the 22 reports, by name, over the tables in ``tables_dir``."""
    return REPORTS[name](ReportInputs.load(spark, tables_dir))


def heatmap(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the hourly heatmaps, by name."""
    source, row_key = HEATMAPS[name]
    return reshape.hourly_heatmap(report(spark, tables_dir, source), row_key)


def save_report(df: DataFrame, name: str, out_dir: str) -> None:
    """Write a report to ``out_dir/name``, replacing earlier output: tab-separated,
    the sweets receipt ids one per line."""
    write = write_lines if name == "sweets_receipt_ids" else write_result_tsv
    write(df, os.path.join(out_dir, name))


def follow_up(inputs: ReportInputs, name: str, out_dir: str) -> DataFrame:
    """One of the two reports that read an earlier report's folder in ``out_dir``."""
    path = os.path.join(out_dir, HAND_OVERS[name])
    if name == "avg_payment_by_sex":
        return sales.avg_payment_by_sex(read_result_tsv(inputs.spark, path, PAYMENTS_SCHEMA))
    ids = read_lines(inputs.spark, path, "receipt_id")
    drinks = baskets.drinks_with_sweets(inputs.lines, inputs.rules, ids)
    return reshape.sort_result(drinks, "category_group")


def run_report(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Compute one report, write it to ``out_dir/name`` (by default in a new
    folder), replacing earlier output, and return it. A report that follows up on
    another one writes that one first."""
    out_dir = out_dir or run_dir(spark, "reports")
    refuse_overwrite(spark, out_dir, tables_dir)
    shared_dir(spark)  # checkpoint() below writes to the shared folder
    if name in HAND_OVERS:
        run_report(spark, tables_dir, HAND_OVERS[name], out_dir)
        result = follow_up(ReportInputs.load(spark, tables_dir), name, out_dir)
    else:
        result = report(spark, tables_dir, name)
    result = result.checkpoint()
    save_report(result, name, out_dir)
    return result


def run_heatmap(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Compute one heatmap, write it to ``out_dir/name`` as a single ordered CSV
    file, and return it."""
    out_dir = out_dir or run_dir(spark, "heatmaps")
    refuse_overwrite(spark, out_dir, tables_dir)
    shared_dir(spark)  # checkpoint() below writes to the shared folder
    result = heatmap(spark, tables_dir, name).checkpoint()
    write_heatmap_csv(result, HEATMAPS[name][1], os.path.join(out_dir, name))
    return result


def heatmaps_from_saved_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the seven hourly reports, then draw all heatmaps from the saved
    folders alone: one CSV file each, and together one row per report and key."""
    out_dir = out_dir or run_dir(spark, "heatmaps")
    drawn = []
    for name, (source, row_key) in HEATMAPS.items():
        run_report(spark, tables_dir, source, out_dir)
        saved = read_result_tsv(spark, os.path.join(out_dir, source), f"{row_key} INT, hour INT, receipts BIGINT")
        heat = reshape.hourly_heatmap(saved.where("hour BETWEEN 0 AND 23"), row_key)
        write_heatmap_csv(heat, row_key, os.path.join(out_dir, name))
        drawn.append(heat.withColumnRenamed(row_key, "row_key").select(F.lit(source).alias("report"), "*"))
    return reduce(DataFrame.unionByName, drawn)


def all_reports_batch(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all 22 reports on the receipt lines in ``tables_dir`` and write each
    to ``out_dir/<report>``, replacing earlier output.

    The average payment report reads the payments folder, and the drink report
    reads the sweets receipt id folder, written earlier in the same run. An
    output folder that holds the input is refused before anything is written.
    Every report is attempted; the run fails at the end if any failed.
    Returns one row per report with the number of rows it wrote.
    """
    out_dir = out_dir or run_dir(spark, "reports")
    refuse_overwrite(spark, out_dir, tables_dir)
    counts = write_all_reports(ReportInputs.load(spark, tables_dir), out_dir)
    return spark.createDataFrame(list(counts.items()), "report STRING, rows BIGINT")


def write_all_reports(inputs: ReportInputs, out_dir: str) -> dict[str, int]:
    """Write each report to its folder in ``out_dir``; the rows of each.

    The eleven timing reports and the three per-receipt sweets reports each come
    from one narrow table, checkpointed to the shared folder."""
    spark = inputs.spark
    shared_dir(spark)
    base = timing.timing_base(inputs.lines, inputs.rules).checkpoint(eager=True)
    per_receipt = spend.receipt_reports_from_measures(
        spend.sweets_receipt_measures(inputs.lines, inputs.rules).checkpoint(eager=True)
    )
    counts: dict[str, int] = {}
    failures: dict[str, Exception | str] = {}
    for name, compute in REPORTS.items():
        try:
            if HAND_OVERS.get(name) in failures:
                failures[name] = f"{HAND_OVERS[name]} failed"
                continue
            if name in timing.TIMING_REPORTS:
                df = timing.timing_report_from_base(base, name)
            elif name in per_receipt:
                df = per_receipt[name]
            elif name in HAND_OVERS:
                df = follow_up(inputs, name, out_dir)
            else:
                df = compute(inputs)
            save_report(df, name, out_dir)
            # Counted from the written folder: one line per row. (An observed
            # metric would leave the session unable to ship fitted ML models
            # to tasks afterwards.)
            counts[name] = read_lines(spark, os.path.join(out_dir, name), "line").count()
        except Exception as error:  # every report is attempted before failing
            failures[name] = error
    if failures:
        detail = "; ".join(f"{k}: {v}" for k, v in failures.items())
        raise RuntimeError(f"{len(failures)} report(s) failed: {detail}")
    return counts


def reports_from_exports(
    spark: SparkSession, exports_dir: str, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all 22 reports on the export files in ``exports_dir``, with the rules
    of ``tables_dir``. Malformed lines go to ``out_dir/quarantine`` with a reason.
    Returns the written text: ``report`` and ``line``."""
    out_dir = out_dir or run_dir(spark, "reports")
    refuse_overwrite(spark, out_dir, exports_dir, tables_dir)
    shared_dir(spark)  # the reports write checkpoints to the shared folder
    typed = [F.when(F.col("status") == "loaded", c).alias(n) for n, c in zip(SALE_COLUMNS, feed.typed_fields())]
    text = feed.classify_text(read_lines(spark, exports_dir, "line"))
    text = text.select("status", "reason", F.when(F.col("status") == "quarantined", F.col("line")).alias("line"), *typed)
    # Parsed once, into columns, of which each report reads only its own.
    parsed_path = run_dir(spark, "export-lines")
    text.write.parquet(parsed_path)
    parsed = spark.read.schema(text.schema).parquet(parsed_path)
    bad = parsed.where("status = 'quarantined'").select("line", "reason")
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    good = parsed.where("status = 'loaded'").select(*SALE_COLUMNS)
    counts = write_all_reports(ReportInputs.load(spark, tables_dir, good), out_dir)
    texts = [
        read_lines(spark, os.path.join(out_dir, name), "line").select(F.lit(name).alias("report"), "line")
        for name in counts
    ]
    return reduce(DataFrame.unionByName, texts)


PURPOSES = {
    "sweets_by_day_hour": "Receipts with sweets per day of month and hour.",
    "sweets_by_weekday": "Receipts with sweets on working days, per day of week.",
    "sweets_by_weekday_hour": "Receipts with sweets on working days, per day of week and hour.",
    "sweets_by_holiday": "Receipts with sweets on weekends and holidays, per day of week.",
    "sweets_by_holiday_hour": "Receipts with sweets on weekends and holidays, per day of week and hour.",
    "new_goods_by_day_hour": "Receipts with new goods per day of month and hour.",
    "new_goods_by_weekday": "Receipts with new goods on working days, per day of week.",
    "new_goods_by_weekday_hour": "Receipts with new goods on working days, per day of week and hour.",
    "new_goods_by_holiday": "Receipts with new goods on weekends and holidays, per day of week.",
    "new_goods_by_holiday_hour": "Receipts with new goods on weekends and holidays, per day of week and hour.",
    "child_goods_by_day_hour": "Receipts with child-segment goods per day of month and hour.",
    "sweets_spend_by_receipt": "Recorded line totals of a receipt's sweets, per receipt and location.",
    "sweets_avg_price_by_receipt": "Truncated mean unit price of a receipt's sweets lines.",
    "sweets_price_sum_by_receipt": "Sum of a receipt's sweets unit prices, quantities ignored.",
    "sweets_avg_price_by_category": "Truncated mean sweets unit price per category name and location.",
    "onigiri_units": "Total rice balls sold, one row under the key 'onigiri' (none if no sale).",
    "revenue_by_date": "Quantity-times-price revenue of all products per 'YYYY/MM/DD' date.",
    "onigiri_units_by_flavor": "Rice-ball units per folded flavor.",
    "receipt_payments": "One (sex, payment) row per sex label and receipt number, repeats kept.",
    "avg_payment_by_sex": "Truncated mean payment per sex label.",
    "sweets_receipt_ids": "Distinct receipt numbers holding sweets.",
    "drinks_with_sweets": "Drink units per three-character category on receipts with sweets.",
    "sweets_day_hour_heatmap": "Day-of-month by hour heatmap of receipts with sweets.",
    "sweets_weekday_heatmap": "Weekday by hour heatmap of receipts with sweets on working days.",
    "sweets_holiday_heatmap": "Weekday by hour heatmap of receipts with sweets on weekends and holidays.",
    "new_goods_day_hour_heatmap": "Day-of-month by hour heatmap of receipts with new goods.",
    "new_goods_weekday_heatmap": "Weekday by hour heatmap of receipts with new goods on working days.",
    "new_goods_holiday_heatmap": "Weekday by hour heatmap of receipts with new goods on weekends and holidays.",
    "child_goods_day_hour_heatmap": "Day-of-month by hour heatmap of receipts with child-segment goods.",
}


def _job(name: str, run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
        return run(spark, tables_dir, name, out_dir)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = PURPOSES[name]
    return job


def _report_job(name: str) -> Callable[..., DataFrame]:
    return _job(name, run_report)


def _heatmap_job(name: str) -> Callable[..., DataFrame]:
    return _job(name, run_heatmap)


sweets_by_day_hour = _report_job("sweets_by_day_hour")
sweets_by_weekday = _report_job("sweets_by_weekday")
sweets_by_weekday_hour = _report_job("sweets_by_weekday_hour")
sweets_by_holiday = _report_job("sweets_by_holiday")
sweets_by_holiday_hour = _report_job("sweets_by_holiday_hour")
new_goods_by_day_hour = _report_job("new_goods_by_day_hour")
new_goods_by_weekday = _report_job("new_goods_by_weekday")
new_goods_by_weekday_hour = _report_job("new_goods_by_weekday_hour")
new_goods_by_holiday = _report_job("new_goods_by_holiday")
new_goods_by_holiday_hour = _report_job("new_goods_by_holiday_hour")
child_goods_by_day_hour = _report_job("child_goods_by_day_hour")
sweets_spend_by_receipt = _report_job("sweets_spend_by_receipt")
sweets_avg_price_by_receipt = _report_job("sweets_avg_price_by_receipt")
sweets_price_sum_by_receipt = _report_job("sweets_price_sum_by_receipt")
sweets_avg_price_by_category = _report_job("sweets_avg_price_by_category")
onigiri_units = _report_job("onigiri_units")
revenue_by_date = _report_job("revenue_by_date")
onigiri_units_by_flavor = _report_job("onigiri_units_by_flavor")
receipt_payments = _report_job("receipt_payments")
avg_payment_by_sex = _report_job("avg_payment_by_sex")
sweets_receipt_ids = _report_job("sweets_receipt_ids")
drinks_with_sweets = _report_job("drinks_with_sweets")

sweets_day_hour_heatmap = _heatmap_job("sweets_day_hour_heatmap")
sweets_weekday_heatmap = _heatmap_job("sweets_weekday_heatmap")
sweets_holiday_heatmap = _heatmap_job("sweets_holiday_heatmap")
new_goods_day_hour_heatmap = _heatmap_job("new_goods_day_hour_heatmap")
new_goods_weekday_heatmap = _heatmap_job("new_goods_weekday_heatmap")
new_goods_holiday_heatmap = _heatmap_job("new_goods_holiday_heatmap")
child_goods_day_hour_heatmap = _heatmap_job("child_goods_day_hour_heatmap")

# Reference SQL (DuckDB) for the heatmaps, pivoting the report SQL.
SWEETS_DAY_HOUR_HEATMAP_SQL = reshape.heatmap_sql(timing.SWEETS_BY_DAY_HOUR_SQL, "day")
SWEETS_WEEKDAY_HEATMAP_SQL = reshape.heatmap_sql(timing.SWEETS_BY_WEEKDAY_HOUR_SQL, "day_of_week")
SWEETS_HOLIDAY_HEATMAP_SQL = reshape.heatmap_sql(timing.SWEETS_BY_HOLIDAY_HOUR_SQL, "day_of_week")
NEW_GOODS_DAY_HOUR_HEATMAP_SQL = reshape.heatmap_sql(timing.NEW_GOODS_BY_DAY_HOUR_SQL, "day")
NEW_GOODS_WEEKDAY_HEATMAP_SQL = reshape.heatmap_sql(
    timing.NEW_GOODS_BY_WEEKDAY_HOUR_SQL, "day_of_week"
)
NEW_GOODS_HOLIDAY_HEATMAP_SQL = reshape.heatmap_sql(
    timing.NEW_GOODS_BY_HOLIDAY_HOUR_SQL, "day_of_week"
)
CHILD_GOODS_DAY_HOUR_HEATMAP_SQL = reshape.heatmap_sql(timing.CHILD_GOODS_BY_DAY_HOUR_SQL, "day")
