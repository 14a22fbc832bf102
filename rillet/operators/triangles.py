"""Triangles of an undirected graph, without pairing all neighbours of a hub."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import checkpoint_dir


def undirected(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Each linked pair of different vertices once, as (a, b) with a < b."""
    return (links.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def neighbour_triangles(pairs: DataFrame, groups: int | None = None) -> DataFrame:
    """(id, neighbours, triangles) of every vertex that ``pairs`` (a, b), each pair once, links.

    Each pair is pointed from the vertex with fewer neighbours to the one with more.  Then no
    vertex points to more than the square root of twice the number of pairs, however many
    neighbours it has, and every triangle is met once, at the corner that points to both others.

    There are far more corners than pairs, so corners aren't shuffled.  Vertices are dealt into
    ``groups``, and a task joins the pairs between three of them: from the first to the second and
    the third, and from the second to the third.  In each of these three places a pair is sent
    once for every group that the triangle's other vertex can be in.
    """
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.checkpoint()
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    degrees = ends.groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()
    groups = groups or _groups(degrees)
    place = lambda end: degrees.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"_{end}"))
    pointed = (pairs.join(place("a"), "a").join(place("b"), "b")
               .select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high"))
               .select(F.col("low.id").alias("low"), "high").checkpoint())
    pointed = pointed.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other"))
    start, end, other = _group("low", groups), _group("high.id", groups), F.col("other")
    middles = _deal(pointed, groups, start, end, other).select("cell", "low", F.col("high").alias("middle"))
    highs = _deal(pointed, groups, start, other, end).select("cell", "low", "high")
    closing = _deal(pointed, groups, other, start, end).select("cell", F.col("low").alias("_from"), F.col("high.id").alias("_to"))
    corners = middles.join(highs, ["cell", "low"]).where("middle < high").select(
        "cell", "low", F.col("middle.id").alias("_from"), F.col("high.id").alias("_to"))
    # The closing pairs of a task fit into memory, so its corners are looked up without being sorted.
    found = corners.join(closing.hint("shuffle_hash"), ["cell", "_from", "_to"], "left_semi")
    counts = (found.select(F.explode(F.array("low", "_from", "_to")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return degrees.join(counts, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def _groups(degrees: DataFrame, most: int = 1_000_000) -> int:
    """So many groups of vertices that about ``most`` pairs link two of them, and three at least.

    A vertex with very many neighbours links its group to each other one that often, too.
    """
    ends, hub = degrees.agg(F.sum("neighbours"), F.max("neighbours")).first()
    return max(3, math.ceil(math.sqrt((ends or 0) / 2 / most)), math.ceil((hub or 0) / most))


def _group(vertex: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(vertex), F.lit(groups)).cast("int")


def _deal(rows: DataFrame, groups: int, first: Column, second: Column, third: Column) -> DataFrame:
    """The rows with their ``cell``, one for each three groups, which is a partition of its own."""
    cell = (first * groups + second) * groups + third
    return rows.withColumn("cell", cell).repartitionById(groups ** 3, F.col("cell"))
