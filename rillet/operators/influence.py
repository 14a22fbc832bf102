"""Influence scores: the fixed point of passing scores along weighted links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import checkpoint_dir

_STEPS = 4  # between two checkpoints
_BROADCAST_ROWS = 1_000_000


def influence(links: DataFrame, vertices: DataFrame, damping: float = 0.85, tolerance: float = 5e-6) -> DataFrame:
    """(id, score) of every vertex; scores are positive and sum to 1.

    ``links`` holds (src, dst, weight), each pair of vertices once, and ``vertices`` each ``id`` once.
    A vertex hands ``damping`` of its score to those it links to, in proportion to the weights;
    all that is not handed on, also by vertices without links, is spread evenly.

    The even part is the same for all, so the solution is a multiple of the x that solves
    x = 1 + damping * (what x hands on), and a step needs no total over all vertices.  Every few
    steps x is written, and scaled so that its total agrees with the equation, which removes the
    error that fades slowest.  The search ends when a step changes no score by more than
    ``tolerance`` of its value; errors shrink by ``damping`` or faster, so about six times that is left.
    Scores of up to a million vertices are broadcast, so that the links stay where they are.
    """
    checkpoint_dir(links.sparkSession)
    leaving = links.groupBy("src").agg(F.sum("weight").alias("_all"))
    handed = links.join(leaving, "src").select(
        F.col("src").alias("id"), "dst", (damping * F.col("weight") / F.col("_all")).alias("share"),
        F.lit(0.0).alias("own"), F.lit(0.0).alias("kept"))
    # A vertex's row to itself carries its 1, its score before the step, and the part that it does not hand on.
    own = vertices.select("id").join(leaving.select(F.col("src").alias("id"), "_all"), "id", "left").select(
        "id", F.col("id").alias("dst"), F.lit(0.0).alias("share"), F.lit(1.0).alias("own"),
        F.when(F.col("_all").isNull(), 1.0).otherwise(1 - damping).alias("kept"))
    flows = handed.union(own).checkpoint()
    n = flows.where("own = 1").count()
    state = flows.where("own = 1").select("id", F.lit(1.0).alias("x"))
    while n:
        for _ in range(_STEPS):
            side = F.broadcast(state.select("id", "x")) if n <= _BROADCAST_ROWS else state.select("id", "x")
            state = flows.join(side, "id").groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("share") * F.col("x") + F.col("own")).alias("x"),
                F.sum(F.col("own") * F.col("x")).alias("before"), F.sum("kept").alias("kept"))
        state = state.checkpoint()
        change, spread, total = state.agg(F.max(F.abs(F.col("x") - F.col("before")) / F.col("x")),
                                          F.sum(F.col("kept") * F.col("x")), F.sum("x")).first()
        if change <= tolerance:
            return state.select("id", (F.col("x") / F.lit(total)).alias("score"))
        state = state.withColumn("x", F.col("x") * F.lit(n / spread))
    return state.select("id", F.col("x").alias("score"))
