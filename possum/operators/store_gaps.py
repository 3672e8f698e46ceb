"""Stores compared with others of their type, per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.functions.columns import category_group, first_arrivals


def store_category_gaps(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Per store and category group, the units sold and those expected from the store's total
    and the mix of all other stores of its type. Groups that only those others sell count as 0.

    A store's type is the location on most of its lines. All but the first sum runs on one
    row per store and group."""
    unique = first_arrivals(lines, "source_file", "receipt_id", "location", "category_code", "quantity")
    placed = unique.join(sites.distinct(), ["source_file", "receipt_id"])
    cells = placed.groupBy("site", "location", category_group().alias("category_group")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units")
    )
    usual = F.min(F.struct((-F.col("n")).alias("n"), "location"))["location"].alias("site_type")
    types = cells.groupBy("site", "location").agg(F.sum("n").alias("n")).groupBy("site").agg(usual)
    own = cells.groupBy("site", "category_group").agg(F.sum("units").alias("units"))
    groups = own.join(types, "site").groupBy("site_type", "category_group").agg(F.sum("units").alias("of_group"))
    filled = types.join(groups, "site_type").join(own, ["site", "category_group"], "left").fillna(0, ["units"])
    site, kind = Window.partitionBy("site"), Window.partitionBy("site_type")
    sized = filled.withColumn("of_site", F.sum("units").over(site)).withColumn("of_type", F.sum("units").over(kind))
    peers = F.min("site").over(kind) < F.max("site").over(kind)
    mix = F.try_divide(F.col("of_site") * (F.col("of_group") - F.col("units")), F.col("of_type") - F.col("of_site"))
    return sized.select("site", "category_group", "site_type", "units", F.when(peers, mix).alias("expected_units"))


# Reference SQL (DuckDB).

STORE_CATEGORY_GAPS_SQL = """
WITH u AS (
  SELECT s.site, l.location, substring(l.category_code, 1, 3) AS g, coalesce(l.quantity, 0) AS q
  FROM (SELECT * FROM receipt_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1) l
  JOIN (SELECT DISTINCT * FROM receipt_sites) s ON s.source_file = l.source_file AND s.receipt_id = l.receipt_id
), t AS (
  SELECT site, location AS site_type FROM u GROUP BY site, location
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, location) = 1
), x AS (SELECT u.site, site_type, g, q FROM u JOIN t ON t.site = u.site),
cells AS (SELECT t.site, t.site_type, g FROM t JOIN (SELECT DISTINCT site_type, g FROM x) USING (site_type))
SELECT c.site, c.g AS category_group, c.site_type,
       CAST(coalesce((SELECT sum(q) FROM x WHERE x.site = c.site AND x.g = c.g), 0) AS BIGINT) AS units,
       (SELECT sum(q) FROM x WHERE x.site = c.site)
         * coalesce((SELECT sum(q) FROM x WHERE x.site <> c.site AND x.site_type = c.site_type AND x.g = c.g), 0)
         / nullif((SELECT sum(q) FROM x WHERE x.site <> c.site AND x.site_type = c.site_type), 0) AS expected_units
FROM cells c
"""
