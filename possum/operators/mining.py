"""Basket mining with Spark ML's parallel FP-growth.

Baskets are the distinct category groups (or products) of a receipt, a
(receipt_id, location) pair. FP-growth finds every itemset contained in at
least a minimum number of baskets without enumerating candidate sets or pairs
per basket; Spark distributes the conditional trees by item.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.columns import first_arrivals
from possum.operators.baskets import basket_groups
from possum.session import checkpointed


def _min_support(baskets: int, share: float) -> float:
    """FP-growth support giving exactly the integer threshold
    ceil(share * baskets), free of floating-point rounding at the boundary."""
    needed = max(1, -(-round(share * 1_000_000) * baskets // 1_000_000))
    return (needed - 0.5) / baskets


def _fit(baskets: DataFrame, share: float, confidence: float):
    n = baskets.count()
    if n == 0:
        return None, 0
    model = FPGrowth(
        itemsCol="items", minSupport=_min_support(n, share), minConfidence=confidence
    ).fit(baskets)
    return model, n


def frequent_category_sets(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every set of category groups contained in the baskets of at least
    ``min_share`` of all receipts, with its receipt count and support."""
    baskets = checkpointed(basket_groups(lines).select("items"))
    model, n = _fit(baskets, min_share, 1.0)
    if model is None:
        return baskets.sparkSession.createDataFrame([], "items ARRAY<STRING>, size INT, receipts BIGINT, support DOUBLE")
    sets = model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("receipts"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )
    return sets


def category_association_rules(
    lines: DataFrame, min_share: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Rules "baskets with these groups also hold that group" whose full set is
    frequent and whose confidence reaches ``min_confidence``."""
    baskets = checkpointed(basket_groups(lines).select("items"))
    model, _ = _fit(baskets, min_share, min_confidence)
    if model is None:
        return baskets.sparkSession.createDataFrame(
            [], "antecedent ARRAY<STRING>, consequent STRING, support DOUBLE, confidence DOUBLE, lift DOUBLE"
        )
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support",
        "confidence",
        "lift",
    )


def product_baskets(lines: DataFrame) -> DataFrame:
    """Per (receipt_id, location): the distinct product codes, each line
    counted once as first loaded."""
    unique = first_arrivals(lines, "receipt_id", "location", "jan_code")
    return (
        unique.where(F.col("jan_code").isNotNull())
        .groupBy("receipt_id", "location")
        .agg(F.array_sort(F.collect_set("jan_code")).alias("items"))
    )


def product_recommendations(lines: DataFrame, per_product: int = 5, damping: float = 3.0) -> DataFrame:
    """Up to ``per_product`` products to suggest for every product that was ever
    bought together with another.

    ``receipts`` hold both. They are ranked by damped lift: those receipts over the
    number expected if the two were bought independently plus ``damping``, so that
    neither everyday products nor chance pairs lead. Pairs are counted within each
    receipt, whose size the shop bounds, and added up before the shuffle."""
    baskets = checkpointed(product_baskets(lines))
    total = baskets.count()
    bought = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.where(F.size("items") > 1)
        .select("items", F.explode("items").alias("product"))
        .select("product", F.explode("items").alias("suggestion"))
        .where("product != suggestion")
        .groupBy("product", "suggestion").agg(F.count(F.lit(1)).alias("receipts"))
    )
    other = bought.select(F.col("product").alias("suggestion"), F.col("n").alias("other"))
    measured = pairs.join(bought, "product").join(other, "suggestion")
    expected = F.col("n") * F.col("other") / float(max(total, 1))
    order = Window.partitionBy("product").orderBy(F.col("score").desc(), F.col("receipts").desc(), "suggestion")
    return (
        measured.select(
            "product", "suggestion", "receipts",
            (F.col("receipts") / F.col("n")).alias("confidence"),
            (F.col("receipts") / expected).alias("lift"),
            (F.col("receipts") / (expected + damping)).alias("score"),
        )
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_product)
    )
