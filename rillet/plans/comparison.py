"""Recommenders side by side: what each finds of the well-rated movies that were held back."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.lookup import join_checked
from rillet.operators.ranking import top_k_per_group, with_row_index
from rillet.plans.ratings import batch_summary
from rillet.plans.recommend import fit_factorisation, neighbour_recommendations
from rillet.plans.similarity import movie_neighbours, movie_similarity
from rillet.plans.splits import holdout_assign, split_input
from rillet.session import checkpoint_dir
from rillet.sources.tables import read_table

PAIR = ["user_id", "movie_id"]


def popular_unseen(base: DataFrame, viewers: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Each viewer's k most-rated movies that they haven't seen.

    ``viewers`` have ``n_seen``, the number of movies seen: the first n_seen + k places of
    the ranking hold enough others, so work grows with the ratings, not with viewers x movies.
    """
    counts = base.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranking = with_row_index(counts, [F.desc("n"), F.asc("movie_id")], "place").select("place", "movie_id")
    places = viewers.select("user_id", F.explode(F.sequence(F.lit(0), F.col("n_seen") + k - 1)).alias("place"))
    unseen = join_checked(places, ranking, "place").join(seen, PAIR, "left_anti")
    return top_k_per_group(unseen, ["user_id"], [F.asc("place")], k).select(*PAIR)


def compare_recommenders(ratings: DataFrame, k: int = 10, min_score: float = 0.97, min_support: int = 50) -> DataFrame:
    """(method, viewers, recommended, hits, recall) of popularity, similar movies and factorisation.

    Each viewer's first ten ratings are held back; the methods learn from the others.  A viewer
    wants the movies that they rate 4 or 5 there and have not rated otherwise.  Recall is the
    mean, over viewers who want any, of the share of wanted movies among k recommendations.
    """
    spark = ratings.sparkSession
    checkpoint_dir(spark)
    split = holdout_assign(split_input(ratings), {"ua": (1, 10)}).checkpoint()
    base = split.where("side = 'base'").drop("variant", "side")
    seen = base.select(*PAIR).distinct().checkpoint()
    wanted = split.where("side = 'test' AND rating >= 4").select(*PAIR).distinct().join(seen, PAIR, "left_anti")
    viewers = (wanted.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_wanted"))
               .join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen")), "user_id").checkpoint())

    latest = batch_summary(base).select(*PAIR, F.col("latest.rating").alias("rating"))
    neighbours = movie_neighbours(movie_similarity(base, min_support), min_score, min_support)
    methods = {
        "popularity": popular_unseen(base, viewers, seen, k),
        "neighbours": neighbour_recommendations(latest.join(viewers, "user_id", "left_semi"), neighbours, k).select(*PAIR),
        "factorisation": fit_factorisation(base).recommend(viewers, k, seen).select(*PAIR),
    }
    found = functools.reduce(DataFrame.unionByName, [
        recommended.withColumn("method", F.lit(method)) for method, recommended in methods.items()])
    per_viewer = (found.join(wanted.withColumn("hit", F.lit(1)), PAIR, "left").groupBy("method", "user_id")
                  .agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits")))
    totals = (per_viewer.join(viewers, "user_id").groupBy("method")
              .agg(F.sum("recommended").alias("recommended"), F.sum("hits").alias("hits"),
                   F.sum(F.col("hits") / F.col("n_wanted")).alias("shares")).checkpoint())
    judged = F.lit(viewers.count())
    total = lambda c: F.coalesce(F.col(c), F.lit(0))
    return spark.createDataFrame([(method,) for method in methods], "method string").join(totals, "method", "left").select(
        "method", judged.alias("viewers"), total("recommended").alias("recommended"), total("hits").alias("hits"),
        F.try_divide(total("shares").cast("double"), judged).alias("recall"))


def run_recommender_comparison(spark: SparkSession, root: str) -> DataFrame:
    return compare_recommenders(read_table(spark, root, "ratings"))
