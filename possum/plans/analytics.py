"""Analyses beyond the 22 reports, as jobs over a folder of tables.

Each function takes (spark, tables_dir), reads the tables it needs with their
fixed schema and returns the result DataFrame. "Each line once" means a line's
first arrival; re-sent copies are dropped (see ``first_arrivals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from possum.operators import approx, baskets, daily, products, quality, receipts, sales_times, store_gaps, stores
from possum.plans.inputs import flavor_rules as _flavors
from possum.plans.inputs import lines as _lines
from possum.plans.inputs import segment_rules as _rules
from possum.sources.tables import read_table

# ------------------------------------------------------------ time and place


def daily_revenue_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct receipts and units per sale date and location, each line once."""
    return daily.daily_revenue_by_location(_lines(spark, tables_dir))


def rolling_7day_revenue_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's daily revenue and its trailing seven-calendar-day sum."""
    return daily.rolling_7day_revenue_by_location(_lines(spark, tables_dir))


def revenue_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's daily revenue against the calendar day before."""
    return daily.revenue_day_over_day(_lines(spark, tables_dir))


def month_to_date_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's daily revenue and its running month-to-date total."""
    return daily.month_to_date_revenue(_lines(spark, tables_dir))


def hourly_sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hours more than three standard deviations from the location's
    usual revenue for that hour of day."""
    return daily.hourly_sales_anomalies(_lines(spark, tables_dir))


def category_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per location and category group, with location subtotals and a total."""
    return daily.category_revenue_rollup(_lines(spark, tables_dir))


def category_rank_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category groups ranked by revenue within each location."""
    return daily.category_rank_by_location(_lines(spark, tables_dir))


def location_hour_revenue_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location by hour-of-day revenue matrix for charting."""
    return daily.location_hour_revenue_heatmap(_lines(spark, tables_dir))


# ------------------------------------------------------------ receipts


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many receipts have one line, two lines, and so on."""
    return receipts.basket_size_distribution(_lines(spark, tables_dir))


def avg_basket_by_sex_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean receipt amount and size per buyer-sex label and location."""
    return receipts.avg_basket_by_sex_location(_lines(spark, tables_dir))


def spend_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, receipts and truncated mean payment per buyer age band."""
    return receipts.spend_by_age_band(_lines(spark, tables_dir))


def receipt_payment_stats_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean and median receipt payment per location."""
    return receipts.receipt_payment_stats_by_location(_lines(spark, tables_dir))


def receipts_by_hour_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store traffic: distinct receipts per location, day type and hour."""
    return receipts.receipts_by_hour_location(_lines(spark, tables_dir))


def segment_receipt_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of receipts holding sweets per location and hour."""
    return receipts.segment_receipt_share_by_hour(_lines(spark, tables_dir), _rules(spark, tables_dir))


def weekday_holiday_segment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each segment is bought on working days versus holidays."""
    return receipts.weekday_holiday_segment_share(
        spark, _lines(spark, tables_dir), _rules(spark, tables_dir)
    )


def segment_daily_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily receipts and units of each product segment."""
    return receipts.segment_daily_receipts(_lines(spark, tables_dir), _rules(spark, tables_dir))


# ------------------------------------------------------------ baskets


def category_pair_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts holding both groups, for every pair of category groups."""
    return baskets.category_pair_receipts(_lines(spark, tables_dir))


def drink_sweets_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of each drink category with sweets."""
    return baskets.drink_sweets_lift(_lines(spark, tables_dir), _rules(spark, tables_dir))


def drinks_with_sweets_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drink units and receipts with sweets per location and drink category."""
    return baskets.drinks_with_sweets_by_location(_lines(spark, tables_dir), _rules(spark, tables_dir))


# ------------------------------------------------------------ products


def top_items_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-selling products by units at each location."""
    return products.top_items_by_location(_lines(spark, tables_dir))


def top_sweets_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three sweets on the most receipts in each hour."""
    return products.top_sweets_by_hour(_lines(spark, tables_dir), _rules(spark, tables_dir))


def hot_product_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each location's lines and units taken by each product."""
    return products.hot_product_share(_lines(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit price of each product with the period it was seen."""
    return products.price_history(_lines(spark, tables_dir))


def new_goods_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launch curve of each new product: first and last sale, units, first four weeks."""
    return products.new_goods_lifecycle(_lines(spark, tables_dir), _rules(spark, tables_dir))


def onigiri_flavor_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rice-ball units per folded flavor and hour of day."""
    return products.onigiri_flavor_by_hour(
        _lines(spark, tables_dir), _rules(spark, tables_dir), _flavors(spark, tables_dir)
    )


# ------------------------------------------------------------ quality


def line_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose recorded total differs from unit price times quantity."""
    return quality.line_total_mismatches(_lines(spark, tables_dir))


def discount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly discount lines and discount money per location."""
    return quality.discount_summary(_lines(spark, tables_dir))


def shared_receipt_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt numbers used at more than one location."""
    return quality.shared_receipt_ids(_lines(spark, tables_dir))


def late_arrival_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale date: lines arriving more than a day late, and the worst delay."""
    return quality.late_arrival_by_day(_lines(spark, tables_dir))


def line_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each of nine basic data-quality rules."""
    return quality.line_quality_checks(_lines(spark, tables_dir))


def source_file_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files with missing or repeated line numbers."""
    return quality.source_file_gaps(_lines(spark, tables_dir))


# ------------------------------------------------------------ approximate


def approx_receipts_by_date_hour_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct receipts per sale date, hour and location."""
    return approx.approx_receipts_by_date_hour_location(_lines(spark, tables_dir))


def approx_payment_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile receipt payment per location."""
    return approx.approx_payment_percentiles(_lines(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least one percent of all lines."""
    return approx.approx_top_products(_lines(spark, tables_dir))


def sample_receipts_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of whole receipts."""
    return approx.sample_receipts_by_location(_lines(spark, tables_dir))


def store_site_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, receipts and units of every single store."""
    return stores.store_site_reports(_lines(spark, tables_dir), read_table(spark, tables_dir, "receipt_sites"))


def weekly_segment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly receipts per product segment with the change from the week before."""
    return stores.weekly_segment_trend(_lines(spark, tables_dir), _rules(spark, tables_dir))


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per day before and after every price change of a product."""
    return stores.price_change_effect(_lines(spark, tables_dir))


def price_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price in force at every sale, and the sales at an outdated price."""
    return sales_times.price_at_sale(_lines(spark, tables_dir))


def receipt_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single visits behind receipt numbers that a store used again."""
    return sales_times.receipt_visits(_lines(spark, tables_dir), read_table(spark, tables_dir, "receipt_sites"))


def revenue_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's revenue grows as late lines arrive."""
    return sales_times.revenue_report_revisions(_lines(spark, tables_dir))


def store_category_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each store sells per category against stores of the same type."""
    return store_gaps.store_category_gaps(_lines(spark, tables_dir), read_table(spark, tables_dir, "receipt_sites"))


def delivery_delay_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each store's export files arrive, and how many never came."""
    return sales_times.delivery_delay_by_site(
        read_table(spark, tables_dir, "pos_feed"), read_table(spark, tables_dir, "feed_files")
    )
