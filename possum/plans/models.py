"""Mining and model jobs over a folder of tables.

Model jobs save the fitted pipeline (with all its training parameters) under
``out_dir/model`` and their test metric as a one-row JSON table under
``out_dir/metrics``; by default ``out_dir`` is a new folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.columns import sale_date
from possum.operators import learning, mining, orders, suggestions
from possum.plans.inputs import lines as _lines
from possum.plans.inputs import segment_rules as _rules
from possum.session import checkpointed, run_dir
from possum.sources.tables import read_table

log = logging.getLogger(__name__)


def _save(spark: SparkSession, model, out_dir: str, metric: str, value: float | None) -> None:
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    spark.createDataFrame([(metric, value)], "metric STRING, value DOUBLE").coalesce(1).write.mode(
        "overwrite"
    ).json(os.path.join(out_dir, "metrics"))
    log.info("%s = %s (model saved under %s)", metric, value, out_dir)


def frequent_category_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of category groups bought together on at least 1% of receipts."""
    return mining.frequent_category_sets(_lines(spark, tables_dir))


def category_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules "these groups, then that group" with support, confidence and lift."""
    return mining.category_association_rules(_lines(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five products to suggest for each product bought together with others."""
    return mining.product_recommendations(_lines(spark, tables_dir))


def basket_recommendation_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out hit rate of product suggestions per ranking and length of the list."""
    return suggestions.basket_recommendation_hit_rate(_lines(spark, tables_dir))


def rice_ball_order_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rice balls of each product that each store will sell per day, tried on the last 28 days.

    ``out_dir/next_days`` gets the forecast for the seven days after the latest sale, and
    ``out_dir/backtest`` the mean squared error of each setting tried on training days."""
    out_dir = out_dir or run_dir(spark, "rice_ball_orders")
    lines = _lines(spark, tables_dir)
    first, last = lines.agg(F.min(sale_date()), F.max(sale_date())).first()
    if first is None:
        return spark.createDataFrame([], "site STRING, jan_code STRING, sale_date DATE, units BIGINT, expected_units DOUBLE")
    daily = checkpointed(orders.daily_units(lines, read_table(spark, tables_dir, "receipt_sites")))
    ahead, _ = orders.forecast(daily, first, last, 7)
    ahead.write.mode("overwrite").parquet(os.path.join(out_dir, "next_days"))
    cut = last - timedelta(days=orders.TEST_DAYS)
    tested, errors = orders.forecast(daily.where(F.col("sale_date") <= F.lit(cut)), min(first, cut), cut, orders.TEST_DAYS)
    spark.createDataFrame(errors, "pull_days INT, squared_error DOUBLE").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "backtest")
    )
    sold = tested.join(daily, ["site", "jan_code", "sale_date"], "left")
    return sold.select("site", "jan_code", "sale_date", F.coalesce("units", F.lit(0)).alias("units"), "expected_units")


def buyer_sex_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on receipts ending 0-7, score those ending 8-9, save the model
    and the test accuracy."""
    out_dir = out_dir or run_dir(spark, "buyer_sex_classifier")
    model, features = learning.train_buyer_sex_classifier(_lines(spark, tables_dir))
    scored = checkpointed(learning.score_buyer_sex(model, features))
    _save(spark, model, out_dir, "test_accuracy", learning.accuracy(scored))
    return scored.drop("label_sex")


def sweets_purchase_propensity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on receipts ending 0-7, score those ending 8-9, save the model
    and the test area under the ROC curve."""
    out_dir = out_dir or run_dir(spark, "sweets_propensity")
    lines = _lines(spark, tables_dir)
    model, features = learning.train_sweets_propensity(lines, _rules(spark, tables_dir))
    scored = checkpointed(learning.score_sweets_propensity(model, features))
    _save(spark, model, out_dir, "test_area_under_roc", learning.area_under_roc(scored))
    return scored.drop("label")


def receipt_basket_clusters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster receipts into basket types; save the model and the cluster
    profiles; return each receipt's cluster."""
    out_dir = out_dir or run_dir(spark, "basket_clusters")
    model, assigned = learning.basket_clusters(_lines(spark, tables_dir))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    learning.cluster_profiles(assigned).write.mode("overwrite").parquet(os.path.join(out_dir, "profiles"))
    return assigned.drop("groups")


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's daily revenue forecast for the next four weeks, with an interval."""
    return learning.daily_revenue_forecast(_lines(spark, tables_dir))
