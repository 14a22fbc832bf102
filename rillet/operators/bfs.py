"""Multi-source breadth-first search, one join per level, with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.lookup import join_checked
from rillet.session import checkpoint_dir

_REACHED = ["source", "vertex_id"]


def bfs_distances(links: DataFrame, sources: DataFrame, max_hops: int = 10,
                  targets: DataFrame | None = None) -> DataFrame:
    """(source, vertex_id, distance) for every vertex within ``max_hops`` links of each source.

    ``links`` holds distinct directed (src, dst) pairs; ``sources`` one column
    ``source``.  The links are written once to the checkpoint folder.  Each level
    joins the frontier to them, drops vertices already reached from the same
    source, and checkpoints the new level to the session's reliable folder, so the
    plan stays one level deep and a lost executor only recomputes one level.  A
    frontier that a count shows to be small is broadcast: the links are then scanned
    where they lie, a hub's links by as many tasks as hold them, and only the visited
    vertices that the level meets are compared with it.  A larger one is joined by a
    shuffle that splits skewed keys.  The search stops early when the
    frontier is empty or, given ``targets`` (source, target), when every target
    has been reached.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    links = links.select("src", "dst").checkpoint()
    level = sources.select("source", F.col("source").alias("vertex_id"),
                           F.lit(0).alias("distance")).distinct().checkpoint()
    reached = [level]
    visited = level
    pending = targets
    if pending is not None:
        pending = pending.join(level.withColumnRenamed("vertex_id", "target"),
                               ["source", "target"], "left_anti").checkpoint()
    for hop in range(1, max_hops + 1):
        if level.isEmpty() or (pending is not None and pending.isEmpty()):
            break
        frontier = level.select("source", F.col("vertex_id").alias("src"))
        step = (join_checked(links, frontier, "src")
                .select("source", F.col("dst").alias("vertex_id")).distinct().checkpoint())
        seen = join_checked(visited.select(*_REACHED), step, _REACHED, "left_semi")
        level = step.join(seen, _REACHED, "left_anti").withColumn("distance", F.lit(hop)).checkpoint()
        reached.append(level)
        visited = visited.unionByName(level)
        if pending is not None:
            pending = pending.join(level.withColumnRenamed("vertex_id", "target"),
                                   ["source", "target"], "left_anti").checkpoint()
    out = reached[0]
    for part in reached[1:]:
        out = out.unionByName(part)
    return out


def arrivals(edge_rows: DataFrame, distances: DataFrame, pairs: DataFrame) -> DataFrame:
    """(source, target, distance, arrivals) for each (source, target) of ``pairs``, a short
    list such as the pairs of twenty vertices.

    ``distance`` comes from ``distances`` (null when unreached); ``arrivals``
    counts edge rows, repeats included, from a vertex at distance - 1 into the
    target, and is 0 when the distance is 0 or null.
    """
    # The pair list is short: narrow the distances to it with a broadcast before the
    # outer join, which could otherwise only build on (and so shuffle) all distances.
    keys = F.broadcast(pairs.select("source", "target").distinct())
    reached = distances.withColumnRenamed("vertex_id", "target").join(keys, ["source", "target"])
    d = pairs.join(reached.select("source", "target", "distance"), ["source", "target"], "left")
    into = edge_rows.where(F.col("dst").isNotNull()).select(F.col("src"), F.col("dst").alias("target"))
    wanted = into.join(F.broadcast(pairs.select("target").distinct()), "target", "left_semi")
    prev = distances.select("source", F.col("vertex_id").alias("src"), F.col("distance").alias("_d_src"))
    hits = (wanted.join(F.broadcast(d.where(F.col("distance") > 0)
                                    .select("source", "target", "distance")), "target")
            .join(prev, ["source", "src"])
            .where(F.col("_d_src") == F.col("distance") - 1)
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("arrivals")))
    return (d.join(hits, ["source", "target"], "left")
            .select("source", "target", F.col("distance").cast("int").alias("distance"),
                    F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("arrivals")))
