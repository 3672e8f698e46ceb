"""Daily unit forecasts for the rice balls of every store.

Most products sell less than once a day in a store, so a pair's own average is mostly
chance. It is drawn towards what the store and the product sell on the whole; how far is
settled by a trial on the last training days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.functions.columns import first_arrivals, sale_date

RICE_BALLS = "おにぎり・おむすび"
TEST_DAYS = 28
# Candidates for how many days of usual sales are mixed into a pair's own.
PULLS = [0, 7, 28, 91, 365]
PAIR = ["site", "jan_code"]


def daily_units(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Units sold per site, rice ball and day, each line counted once."""
    columns = ["source_file", "receipt_id", "year", "month", "day", "jan_code", "quantity", "category_name"]
    sold = first_arrivals(lines, *columns).where((F.col("category_name") == RICE_BALLS) & F.col("jan_code").isNotNull())
    placed = sold.join(sites, ["source_file", "receipt_id"])
    return placed.groupBy(*PAIR, sale_date().alias("sale_date")).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))


def pair_means(daily: DataFrame, days: int) -> DataFrame:
    """Per pair its units, and ``usual``, what the site's and the product's totals let expect
    over ``days`` days."""
    pairs = daily.groupBy(*PAIR).agg(F.sum("units").alias("own"))
    by_site = pairs.groupBy("site").agg(F.sum("own").alias("of_site"))
    by_product = pairs.groupBy("jan_code").agg(F.sum("own").alias("of_product"))
    total = pairs.agg(F.sum("own").alias("of_all"))
    usual = F.coalesce(F.try_divide(F.col("of_site") * F.col("of_product"), "of_all"), F.lit(0.0))
    joined = pairs.join(by_site, "site").join(by_product, "jan_code").join(F.broadcast(total))  # one row
    return joined.select(*PAIR, "own", usual.alias("usual"), F.lit(days).alias("days"))


def expected(pull: int | Column) -> Column:
    """Units per day when ``pull`` days of usual sales are added to a pair's own."""
    pull = pull if isinstance(pull, Column) else F.lit(pull)
    return F.greatest(F.lit(0.0), (F.col("own") + pull * F.col("usual") / F.col("days")) / (F.col("days") + pull))


def choose_pull(training: DataFrame, first, last) -> tuple[int, list[tuple[int, float]]]:
    """The pull with the least squared error on the last TEST_DAYS of training, when learned
    from the days before them; and the error of each."""
    days = (last - first).days + 1
    trial = min(TEST_DAYS, days // 2)
    if not trial:
        return PULLS[-1], []
    cut = F.date_sub(F.lit(last), trial)
    means = pair_means(training.where(F.col("sale_date") <= cut), days - trial)
    seen = training.where(F.col("sale_date") > cut).groupBy(*PAIR).agg(
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares")
    )
    tried = means.join(seen, PAIR, "left").fillna(0, ["units", "squares"])
    # The squared errors of a constant forecast over the trial days, days without sales included.
    errors = [F.sum(F.col("squares") - 2 * expected(p) * F.col("units") + trial * expected(p) * expected(p)) for p in PULLS]
    sums = tried.agg(*errors, F.count(F.lit(1))).first()
    if not sums[-1]:
        return PULLS[-1], []
    found = [(pull, error / sums[-1] / trial) for pull, error in zip(PULLS, sums)]
    return min(found, key=lambda x: x[1])[0], found


def forecast(training: DataFrame, first, last, horizon: int) -> tuple[DataFrame, list[tuple[int, float]]]:
    """(site, jan_code, sale_date, expected_units) for the ``horizon`` days after ``last``, from
    the daily units ``training`` of the days from ``first`` to ``last``; and the trial's errors."""
    pull, errors = choose_pull(training, first, last)
    means = pair_means(training, (last - first).days + 1)
    ahead = F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))).alias("sale_date")
    return means.select(*PAIR, ahead, expected(pull).alias("expected_units")), errors
