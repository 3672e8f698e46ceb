"""How often product suggestions come true on receipts that they were not made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.session import checkpointed

RANKINGS = ["count", "cosine", "lift"]
LENGTHS = [1, 5, 10]
RECEIPT = ["receipt_id", "location"]


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct products of each receipt number and location, and whether it is held out."""
    bought = lines.where("jan_code IS NOT NULL").groupBy(*RECEIPT).agg(F.collect_set("jan_code").alias("items"))
    return bought.select("items", F.substring("receipt_id", -1, 1).isin("8", "9").alias("held_out"))


def exact_ratio(top: Column, bottom: Column, most: int) -> list[Column]:
    """Two whole numbers that order fractions with divisors up to ``most`` exactly: the whole
    part, and the rest in steps finer than two such fractions can lie apart."""
    rest = (top % bottom).cast("decimal(20,0)") * F.lit(most * most).cast("decimal(18,0)")
    return [F.call_function("div", top, bottom), F.call_function("div", rest, bottom.cast("decimal(20,0)"))]


def suggestions(train: DataFrame) -> DataFrame:
    """Per product, its first suggestions under each ranking, best first, as arrays.

    Equal baskets are folded first, then each gives its pairs once."""
    folded = train.groupBy(F.array_sort("items").alias("items")).agg(F.count(F.lit(1)).alias("n"))
    bought = checkpointed(folded.select("n", F.explode("items").alias("other")).groupBy("other").agg(F.sum("n").alias("n_other")))
    most = bought.agg(F.max("n_other")).first()[0] or 1
    pairs = (
        folded.where(F.size("items") > 1)
        .select("items", "n", F.explode("items").alias("product"))
        .select("product", "n", F.explode("items").alias("other"))
        .where("product <> other")
        .groupBy("product", "other").agg(F.sum("n").alias("both"))
        .join(bought, "other")
    )
    both, n = F.col("both"), F.col("n_other")
    order = {"count": [both], "cosine": exact_ratio(both * both, n, most), "lift": exact_ratio(both, n, most)}
    ranks = [
        F.row_number().over(Window.partitionBy("product").orderBy(*[k.desc() for k in order[r]], "other")).alias(r)
        for r in RANKINGS
    ]
    best = [
        F.transform(F.array_sort(F.collect_list(F.when(F.col(r) <= max(LENGTHS), F.struct(r, "other")))), lambda x: x["other"]).alias(r)
        for r in RANKINGS
    ]
    return pairs.select("product", "other", *ranks).groupBy("product").agg(*best)


def basket_recommendation_hit_rate(lines: DataFrame) -> DataFrame:
    """Trials, hits and hit rate per ranking and length of the list.

    Suggestions come from receipts whose number doesn't end in 8 or 9. Each product of the
    others, bought with at least one more, is a trial; it is a hit when the receipt also
    holds one of the product's suggestions."""
    receipts = checkpointed(baskets(lines))
    held_out = receipts.where("held_out AND size(items) > 1").select("items", F.explode("items").alias("product"))
    tried = held_out.join(suggestions(receipts.where("NOT held_out")), "product", "left")
    hits = [
        F.struct(
            F.lit(r).alias("ranking"), F.lit(k).alias("k"), F.count(F.lit(1)).alias("trials"),
            F.count_if(F.arrays_overlap(F.slice(r, 1, k), "items")).alias("hits"),
        )
        for r in RANKINGS for k in LENGTHS
    ]
    rows = tried.agg(F.array(*hits).alias("rows")).select(F.inline("rows"))
    return rows.withColumn("hit_rate", F.try_divide("hits", "trials"))


# Reference SQL (DuckDB): a brute-force count.

BASKET_RECOMMENDATION_HIT_RATE_SQL = """
WITH items AS (
  SELECT DISTINCT receipt_id, location, jan_code AS p, right(receipt_id, 1) IN ('8', '9') AS held
  FROM receipt_lines WHERE jan_code IS NOT NULL
), n AS (SELECT p, count(*) AS n FROM items WHERE NOT held GROUP BY p),
pairs AS (
  SELECT a.p AS a, b.p AS b, CAST(count(*) AS HUGEINT) AS ab
  FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.location = b.location AND a.p <> b.p
  WHERE NOT a.held GROUP BY ALL
), scaled AS (
  SELECT a, b, ab, (ab * ab * 1000000000000) // n AS cosine, (ab * 1000000000000) // n AS lift FROM pairs JOIN n ON n.p = b
), ranked AS (
  SELECT a, b, 'count' AS ranking, row_number() OVER (PARTITION BY a ORDER BY ab DESC, b) AS r FROM scaled
  UNION ALL SELECT a, b, 'cosine', row_number() OVER (PARTITION BY a ORDER BY cosine DESC, b) FROM scaled
  UNION ALL SELECT a, b, 'lift', row_number() OVER (PARTITION BY a ORDER BY lift DESC, b) FROM scaled
), trials AS (
  SELECT receipt_id, location, p FROM items WHERE held
  QUALIFY count(*) OVER (PARTITION BY receipt_id, location) > 1
), first_hit AS (
  SELECT ranking, t.receipt_id, t.location, t.p, min(r) AS r
  FROM trials t JOIN ranked ON a = t.p JOIN items o ON o.receipt_id = t.receipt_id AND o.location = t.location AND o.p = b
  GROUP BY ALL
)
SELECT *, hits / nullif(trials, 0) AS hit_rate FROM (
  SELECT ranking, CAST(k AS INT) AS k, (SELECT count(*) FROM trials) AS trials,
         (SELECT count(*) FROM first_hit f WHERE f.ranking = g.ranking AND f.r <= k) AS hits
  FROM (SELECT unnest(['count', 'cosine', 'lift']) AS ranking) g, (SELECT unnest([1, 5, 10]) AS k)
)
"""
