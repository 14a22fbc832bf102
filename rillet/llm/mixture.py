"""Mixing sources to target weights by repeating and thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.arrays import WORD
from rillet.operators.lookup import join_checked
from rillet.operators.ranking import with_row_index
from rillet.session import checkpoint_dir


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Give each source (source, source_size) its weight and its target size.

    Sources in code-point order, null last, take the weights in turn.  The targets
    add up to ``share`` times all sizes.  None is above ``most`` times its source's
    size; what such a source leaves is shared again by weight among the others.
    """
    if not 0 < share <= most:
        raise ValueError("share must be positive and at most `most`")
    order = [F.col("source").asc_nulls_last()]
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (with_row_index(sizes, order, "place")
              .withColumn("weight", F.get(turn, (F.col("place") % len(weights)).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(most))).checkpoint())
    wanted = share * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    # All sources below their limit get the same amount per unit of weight, the level.  It only
    # rises from round to round, and it stays once no further source reaches its limit.
    level, full = 0.0, -1
    while True:
        at_limit = F.col("limit") <= F.col("weight") * F.lit(level)
        taken, weight, n = ranked.agg(F.sum(F.when(at_limit, F.col("limit"))), F.sum(F.when(~at_limit, F.col("weight"))),
                                      F.count(F.when(at_limit, 1))).first()
        if n == full or not weight:
            break
        level, full = (wanted - (taken or 0.0)) / weight, n
    target = F.least("limit", F.col("weight") * F.lit(level))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def cuts_between_draws(sizes: DataFrame) -> DataFrame:
    """(source, cut) from the sizes per source and draw: take the documents whose draw is below the cut.

    The cut is where the sizes so far come nearest to ``wanted``.  With draws in random order a document
    is taken with the probability that ``wanted`` has in the source's size.
    """
    sums = sizes.withColumn("so_far", F.sum("size").over(Window.partitionBy("source").orderBy("draw")))
    off = lambda sum_: F.abs(sum_ - F.col("wanted"))
    before = F.struct(off(F.col("so_far") - F.col("size")).alias("off"), F.col("draw").alias("at"))
    after = F.struct(off(F.col("so_far")).alias("off"), (F.col("draw") + 1).alias("at"))
    return sums.groupBy("source").agg(F.least(F.min(before), F.min(after)).alias("nearest")).select(
        "source", F.col("nearest.at").alias("cut"))


def copies_to_take(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                   seed: int = 17, size: Column | None = None, draws: int = 1 << 14) -> DataFrame:
    """Add to each document its size, its source's size and target, and how many copies the mix takes.

    A source's repetition rate is its target over its size.  A document is taken
    floor(rate) times, and once more with the rate's fraction as probability.  That is
    decided by a draw, one of ``draws`` numbers that a hash of the seed, its id and its text gives.  In
    the order of draws, documents are taken until their sizes come nearest to the fraction of the
    source's size, so a source misses its target by about half a document, or by
    one part in ``draws`` if it is large.  Reruns agree.

    Size is the number of words unless given as a column.  A null text has size 0; a
    source without any words is left out of the mix.  Repeated rows are documents of
    their own that share one decision.  Columns named like the added ones are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)) if size is None else size, F.lit(0)).cast("long")
    added = ("size", "source_size", "weight", "target", "copies")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(draws)).cast("int")
    sized = docs.drop(*added).withColumns({"size": size, "_draw": draw})
    sizes = sized.groupBy("source", F.col("_draw").alias("draw")).agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate")).checkpoint()
    same = F.col("source").eqNullSafe(F.col("_source"))
    wanted = (F.col("_rate") - F.floor("_rate")) * F.col("source_size")
    cuts = cuts_between_draws(join_checked(sizes, targets, same).select("source", "draw", "size", wanted.alias("wanted")))
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).drop("source").checkpoint()
    copies = F.floor("_rate") + (F.col("_draw") < F.col("cut")).cast("long")
    return join_checked(sized, plan, same).withColumn("copies", copies).drop("_source", "_draw", "_rate", "cut")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row as often as ``copies_to_take`` says, with its own columns."""
    # The row travels as one column, so none of its own can clash with those that are added.
    packed = docs.select("doc_id", "source", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))
    each = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    mixed = copies_to_take(packed, **options).withColumn("_copy", each)
    return mixed.select(*[F.col(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return copies_to_take(docs).select("doc_id", "size", "source_size", "target",
                                       (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
