"""Models over receipts: buyer-sex classifier, sweets propensity, basket
clusters and a daily revenue forecast.

Receipt features are built with one aggregation keyed by (receipt_id,
location) over each line's first arrival; models are Spark ML pipelines, so
training and scoring run distributed. The train/test split is by the last
digit of the receipt number (0-7 train, 8-9 test), which is reproducible and
independent of partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.functions.columns import amount, category_group, first_arrivals, sale_date
from possum.functions.segments import SWEETS, SegmentRules
from possum.session import checkpointed

RECEIPT = ["receipt_id", "location"]


def is_test_receipt():
    return F.substring(F.col("receipt_id"), -1, 1).isin("8", "9")


def is_train_receipt():
    return F.substring(F.col("receipt_id"), -1, 1).isin(*[str(d) for d in range(8)])


def _categorical(columns: list[str], prefix: str) -> list:
    """Index and one-hot encode several columns, each stage in one pass over
    the data for all columns."""
    indexed = [f"{prefix}{c}_idx" for c in columns]
    return [
        StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=[f"{prefix}{c}_vec" for c in columns], handleInvalid="keep"),
    ]


# ------------------------------------------------------------ buyer sex


def receipt_basket_features(lines: DataFrame) -> DataFrame:
    """Per receipt: the set of its category groups (bounded by the catalogue,
    however many lines the receipt has), size, units, log amount, hour, day
    of week and location, plus the buyer-sex label ('1' or '2' when every
    line agrees, else null)."""
    unique = first_arrivals(
        lines, *RECEIPT, "category_code", "quantity", "unit_price", "hour", "day_of_week", "buyer_sex"
    )
    return unique.groupBy(*RECEIPT).agg(
        F.collect_set(category_group()).alias("groups"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
        F.log1p(F.greatest(F.coalesce(F.sum(amount()), F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        F.coalesce(F.min("hour"), F.lit(-1)).cast("string").alias("hour"),
        F.coalesce(F.min("day_of_week"), F.lit(0)).cast("string").alias("dow"),
        F.when(F.count(F.when(F.col("buyer_sex") == "1", 1)) == F.count(F.lit(1)), F.lit("1"))
        .when(F.count(F.when(F.col("buyer_sex") == "2", 1)) == F.count(F.lit(1)), F.lit("2"))
        .alias("label_sex"),
    )


def buyer_sex_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            CountVectorizer(inputCol="groups", outputCol="group_counts", minDF=1.0, binary=True),
            *_categorical(["hour", "dow", "location"], "f_"),
            StringIndexer(inputCol="label_sex", outputCol="label", stringOrderType="alphabetAsc"),
            VectorAssembler(
                inputCols=["group_counts", "f_hour_vec", "f_dow_vec", "f_location_vec", "lines", "units", "log_amount"],
                outputCol="features",
            ),
            LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0, standardization=True),
        ]
    )


def train_buyer_sex_classifier(lines: DataFrame):
    """Fit the classifier on training receipts; returns (model, features)."""
    features = checkpointed(receipt_basket_features(lines).where(F.col("label_sex").isNotNull()))
    model = buyer_sex_pipeline().fit(features.where(is_train_receipt()))
    return model, features


def score_buyer_sex(model, features: DataFrame) -> DataFrame:
    """Predicted sex ('1' male, '2' female) and probability of male for the
    test receipts. Label index 0 is '1' (alphabetical order)."""
    scored = model.transform(features.where(is_test_receipt()))
    p_male = vector_to_array("probability")[0]
    return scored.select(
        *RECEIPT,
        F.when(p_male >= 0.5, F.lit("1")).otherwise(F.lit("2")).alias("predicted"),
        p_male.alias("probability_male"),
        "label_sex",
    )


def accuracy(scored: DataFrame) -> float | None:
    row = scored.agg(F.avg((F.col("predicted") == F.col("label_sex")).cast("double")).alias("a")).first()
    return row.a


# ------------------------------------------------------------ sweets propensity


def receipt_profile_features(lines: DataFrame, rules: SegmentRules) -> DataFrame:
    """Per receipt: time, store and buyer fields (never items or prices) and
    whether it holds sweets."""
    fields = ["year", "month", "day", "day_of_week", "holiday_flag", "hour", "buyer_sex", "buyer_age"]

    def level(c: str):
        # Feature levels need a non-empty name: unknown and empty get their own.
        value = F.min(c).cast("string")
        return F.when(value == "", F.lit("(empty)")).otherwise(F.coalesce(value, F.lit("(unknown)")))

    return lines.groupBy(*RECEIPT).agg(
        *[level(c).alias(c) for c in fields],
        F.max(rules.predicate(SWEETS).cast("double")).alias("label"),
    )


def propensity_pipeline() -> Pipeline:
    cats = ["location", "month", "day_of_week", "holiday_flag", "hour", "buyer_sex", "buyer_age"]
    return Pipeline(
        stages=[
            *_categorical(cats, "p_"),
            VectorAssembler(inputCols=[f"p_{c}_vec" for c in cats], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )


def train_sweets_propensity(lines: DataFrame, rules: SegmentRules):
    features = checkpointed(receipt_profile_features(lines, rules))
    model = propensity_pipeline().fit(features.where(is_train_receipt()))
    return model, features


def score_sweets_propensity(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features.where(is_test_receipt()))
    return scored.select(*RECEIPT, vector_to_array("probability")[1].alias("probability"), "label")


def area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)


# ------------------------------------------------------------ basket clusters


def basket_mix_features(lines: DataFrame) -> DataFrame:
    """Per receipt: which category groups it holds, its size and the hour of
    day on a circle, so breakfast, lunch and snack runs separate."""
    unique = first_arrivals(lines, *RECEIPT, "category_code", "hour")
    per_receipt = unique.groupBy(*RECEIPT).agg(
        F.collect_set(category_group()).alias("groups"),
        F.count(F.lit(1)).alias("lines"),
        F.min("hour").alias("hour"),
    )
    angle = F.coalesce(F.col("hour"), F.lit(12)) * F.lit(2 * math.pi / 24)
    return per_receipt.withColumn("hour_sin", F.sin(angle)).withColumn("hour_cos", F.cos(angle))


def basket_clusters(lines: DataFrame, k: int = 6, seed: int = 42) -> tuple:
    """K-means basket types over category mix and time of day; returns
    (model, assignments, profiles)."""
    features = checkpointed(basket_mix_features(lines))
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="groups", outputCol="group_counts", binary=True),
            VectorAssembler(inputCols=["group_counts", "hour_sin", "hour_cos"], outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(features)
    assigned = model.transform(features).select(*RECEIPT, "hour", "lines", F.col("cluster").cast("int"), "groups")
    return model, assigned


def cluster_profiles(assigned: DataFrame) -> DataFrame:
    """Per cluster: receipts, mean lines, mean hour and its most common
    category groups."""
    sizes = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("lines").alias("avg_lines"),
        F.avg("hour").alias("avg_hour"),
    )
    groups = (
        assigned.select("cluster", F.explode("groups").alias("group"))
        .groupBy("cluster", "group")
        .count()
    )
    top = groups.groupBy("cluster").agg(
        F.slice(F.sort_array(F.collect_list(F.struct(F.col("count"), F.col("group"))), asc=False), 1, 3).alias("top")
    ).select("cluster", F.col("top.group").alias("top_groups"))
    return sizes.join(top, "cluster")


# ------------------------------------------------------------ revenue forecast


def location_daily_history(lines: DataFrame) -> DataFrame:
    unique = first_arrivals(lines, "location", "year", "month", "day", "quantity", "unit_price")
    return unique.groupBy("location", sale_date().alias("sale_date")).agg(
        F.coalesce(F.sum(amount()), F.lit(0)).alias("revenue")
    ).where(F.col("sale_date").isNotNull())


def daily_revenue_forecast(lines: DataFrame, horizon_days: int = 28, half_life_days: int = 28) -> DataFrame:
    """Each location's daily revenue for the ``horizon_days`` after its last sales day,
    from its whole history.

    The forecast is the weighted mean of the same weekday, where a day counts half as
    much as one ``half_life_days`` later, with an interval of two weighted standard
    deviations. A weekday without sales takes the location's mean over all days."""
    history = location_daily_history(lines)
    last = history.groupBy("location").agg(F.max("sale_date").alias("last_date"))
    age = F.date_diff("last_date", "sale_date")
    weighted = history.join(last, "location").withColumn("weight", F.pow(F.lit(0.5), age / half_life_days))
    weighted = weighted.withColumn("dow", F.dayofweek("sale_date"))

    def level(*keys: str) -> DataFrame:
        weight = F.sum("weight")
        mean = F.sum(F.col("weight") * F.col("revenue")) / weight
        square = F.sum(F.col("weight") * F.col("revenue") * F.col("revenue").cast("double")) / weight
        return weighted.groupBy(*keys).agg(
            mean.alias("level"), F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("spread")
        )

    overall = level("location").select("location", F.struct("level", "spread").alias("overall"))
    weekday = level("location", "dow").select("location", "dow", F.struct("level", "spread").alias("weekday"))
    days = F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))
    future = last.select("location", F.explode(days).alias("forecast_date")).withColumn(
        "dow", F.dayofweek("forecast_date")
    )
    known = future.join(weekday, ["location", "dow"], "left").join(overall, "location")
    used = F.coalesce("weekday", "overall")
    return known.select(
        "location",
        "forecast_date",
        used["level"].alias("forecast_revenue"),
        F.greatest(used["level"] - 2 * used["spread"], F.lit(0.0)).alias("lower"),
        (used["level"] + 2 * used["spread"]).alias("upper"),
    )
