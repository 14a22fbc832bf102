"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component): the smallest id each linked id can reach; ids without links are left out.

    Alternates two steps until nothing changes: link each vertex's larger neighbours
    to its smallest neighbour, then do the same for its smaller neighbours and itself.
    Both keep the components, and the links end as one star per component.  A vertex
    with very many links costs no task its whole list: minima are combined before the
    shuffle, and joins on such a vertex can be split.
    """
    checkpoint_dir(links.sparkSession)
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        links = small.where("u != v").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
