"""House prices estimated from comparable sales close by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.nearest import nearest_points
from rillet.session import checkpoint_dir
from rillet.sources.tables import read_table


def comparable_sales(deals: DataFrame, k: int = 5) -> DataFrame:
    """(deal_id, price_per_area, comparables, reach, estimate) from the k nearest other deals.

    Repeated deals count once.  Deals without a finite price or a position on the globe are left out.
    """
    checkpoint_dir(deals.sparkSession)
    price = F.col("price_per_area")
    deals = (deals.where((F.abs(price) < float("inf")) & F.col("latitude").between(-90, 90)
                         & F.col("longitude").between(-180, 180))
             .select("deal_id", "latitude", "longitude", "price_per_area").dropDuplicates(["deal_id"]).checkpoint())
    # A deal is among the nearest to its own position, or k others at that position come before it.
    near = nearest_points(deals, "deal_id", k + 1)
    others = F.slice(F.filter("near", lambda x: x["deal_id"] != F.col("deal_id")), 1, k)
    listed = deals.join(near, ["latitude", "longitude"]).select("deal_id", "price_per_area", others.alias("others"))
    prices = deals.select(F.col("deal_id").alias("other_id"), F.col("price_per_area").alias("other_price"))
    estimates = (listed.select("deal_id", F.explode("others.deal_id").alias("other_id")).join(prices, "other_id")
                 .groupBy("deal_id").agg(F.avg("other_price").alias("estimate")))
    return listed.join(estimates, "deal_id", "left").select(
        "deal_id", "price_per_area", F.col("others.deal_id").alias("comparables"),
        F.try_element_at("others", F.lit(-1))["metres"].alias("reach"), "estimate")


def run_comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    return comparable_sales(read_table(spark, root, "property_deals"))


COMPARABLE_SALES_SQL = """
WITH d AS (SELECT DISTINCT deal_id, price_per_area, radians(latitude) AS a, radians(longitude) AS o
           FROM property_deals WHERE isfinite(price_per_area) AND latitude BETWEEN -90 AND 90
                                 AND longitude BETWEEN -180 AND 180),
p AS (SELECT d.deal_id, e.deal_id AS other, e.price_per_area AS price,
             2 * 6371000 * asin(least(1, sqrt(sin((d.a - e.a) / 2) ** 2
                                              + cos(d.a) * cos(e.a) * sin((d.o - e.o) / 2) ** 2))) AS metres
      FROM d JOIN d e ON d.deal_id <> e.deal_id),
r AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY round(metres, 3), other) AS place FROM p),
n AS (SELECT deal_id, list(other ORDER BY place) AS comparables, arg_max(metres, place) AS reach,
             avg(price) AS estimate
      FROM r WHERE place <= 5 GROUP BY deal_id)
SELECT d.deal_id, d.price_per_area, coalesce(comparables, []) AS comparables, reach, estimate
FROM d LEFT JOIN n ON n.deal_id = d.deal_id
"""
