"""Explicit-feedback matrix factorisation (alternating least squares) for viewers.

MLlib's ALS takes 32-bit ids, while ids in the tables are longs.  Both id sets are
therefore mapped to dense 0-based indexes by a distributed row numbering and mapped
back after scoring, so ids of any size work and all of them the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.lookup import attach_labels
from rillet.operators.products import best_products
from rillet.operators.ranking import top_k_per_group, with_row_index
from rillet.plans.ratings import batch_summary
from rillet.plans.similarity import movie_neighbours, movie_similarity
from rillet.plans.splits import holdout_assign, kfold_assign, split_input
from rillet.session import checkpoint_dir, output
from rillet.sources.files import write_table
from rillet.sources.ingest import rating_is_valid
from rillet.sources.tables import read_table


def dense_index(ids: DataFrame, col: str, index: str) -> DataFrame:
    """(col, index) with index 0..n-1 in id order; fails if n does not fit 32 bits."""
    distinct = ids.select(col).distinct()
    numbered = with_row_index(distinct, [F.col(col)], "_i")
    return numbered.select(col, F.col("_i").cast("int").alias(index))


RECOMMENDATION_SCHEMA = "user_id bigint, rank int, movie_id bigint, predicted float"
FACTOR_SCHEMA = "kind string, id bigint, features array<float>"


class Factorisation:
    """A fitted ALS model and the (id, index) maps to its 32-bit indexes.

    ``model`` is None when there was nothing to train on, and every result is then empty.
    """

    def __init__(self, spark: SparkSession, model: ALSModel | None, users: DataFrame, items: DataFrame):
        self.spark, self.model, self.users, self.items = spark, model, users, items

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def recommend(self, users: DataFrame | None, k: int = 10, seen: DataFrame | None = None) -> DataFrame:
        """(user_id, rank, movie_id, predicted) for the given users (all users when None).

        Given ``seen`` (user_id, movie_id), a user gets other movies only.
        """
        if self.model is None:
            return self._empty(RECOMMENDATION_SCHEMA)
        asked = self.model.userFactors.withColumnRenamed("id", "u")
        if users is not None:
            asked = asked.join(users.join(self.users, "user_id"), "u", "left_semi")
        if seen is not None:
            seen = seen.join(self.users, "user_id").join(self.items, "movie_id").select("u", "i")
        best = best_products(asked, self.model.itemFactors.withColumnRenamed("id", "i"), k, seen)
        return best.join(self.users, "u").join(self.items, "i").select("user_id", "rank", "movie_id", "predicted")

    def factors(self) -> DataFrame:
        """(kind, id, features) for users and movies."""
        if self.model is None:
            return self._empty(FACTOR_SCHEMA)
        u = self.model.userFactors.withColumnRenamed("id", "u").join(self.users, "u")
        i = self.model.itemFactors.withColumnRenamed("id", "i").join(self.items, "i")
        return (u.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features")
                .unionByName(i.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "features")))

    def predict(self, rows: DataFrame) -> DataFrame:
        """rows with a ``prediction`` column; rows with an unknown user or movie are dropped."""
        if self.model is None:
            return rows.where(F.lit(False)).withColumn("prediction", F.lit(None).cast("float"))
        if not {"u", "i"} <= set(rows.columns):
            rows = indexed_ratings(rows, (self.users, self.items))
        return self.model.transform(rows).drop("u", "i")


IDS_PER_BLOCK = 200_000
RATINGS_PER_BLOCK = 5_000_000


def factor_blocks(ids: int, ratings: int) -> int:
    """Factor blocks of one side, so that a block's factors and its ratings fit a task.

    The number follows the data alone: the same ratings and seed give the same factors on
    any cluster.
    """
    return max(10, -(-ids // IDS_PER_BLOCK), -(-ratings // RATINGS_PER_BLOCK))


def id_maps(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (user_id, u) and (movie_id, i) maps of some ratings.

    They build the training set and map results back; the reliable checkpoint folder keeps
    them without holding executor memory between jobs.
    """
    checkpoint_dir(ratings.sparkSession)
    known = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return dense_index(known, "user_id", "u").checkpoint(), dense_index(known, "movie_id", "i").checkpoint()


def indexed_ratings(ratings: DataFrame, maps: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The ratings with ``u`` and ``i``, the indexes of their known users and movies."""
    return ratings.join(maps[0], "user_id").join(maps[1], "movie_id")


def fit_factorisation(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 42,
                      maps: tuple[DataFrame, DataFrame] | None = None) -> Factorisation:
    """ALS on ratings 1..5 (repeats are separate observations).

    ``maps`` from :func:`id_maps` over these or more ratings spares making them again, and
    ratings that have their indexes already aren't joined with them.
    """
    train = ratings.where(rating_is_valid())
    users, items = maps or id_maps(train)
    if not {"u", "i"} <= set(train.columns):
        train = indexed_ratings(train, (users, items))
    data = train.select("u", "i", F.col("rating").cast("float").alias("rating"))
    n = data.count()
    if not n:
        return Factorisation(ratings.sparkSession, None, users, items)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="u", itemCol="i",
              ratingCol="rating", implicitPrefs=False, coldStartStrategy="drop", nonnegative=False,
              numUserBlocks=factor_blocks(users.count(), n), numItemBlocks=factor_blocks(items.count(), n))
    return Factorisation(ratings.sparkSession, als.fit(data), users, items)


def most_active_user(ratings: DataFrame) -> DataFrame:
    """One row: the user with the most rating rows, the smaller id on ties."""
    return (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc("user_id")).limit(1).select("user_id"))


def als_recommendations(spark: SparkSession, ratings: DataFrame, movies: DataFrame,
                        users: list[int] | None = None, k: int = 10) -> DataFrame:
    fit = fit_factorisation(ratings)
    wanted = (spark.createDataFrame([(int(u),) for u in users], "user_id bigint") if users is not None
              else most_active_user(ratings))
    recs = fit.recommend(wanted, k)
    return (attach_labels(recs, movies, "movie_id", ["title"])
            .select("user_id", "rank", "movie_id", "title", "predicted").orderBy("user_id", "rank"))


def holdout_rmse(ratings: DataFrame) -> DataFrame:
    """Fit on the ua base side, score ua test rows known to the model, compare with the mean."""
    checkpoint_dir(ratings.sparkSession)
    split = holdout_assign(split_input(ratings), {"ua": (1, 10)}).checkpoint()
    base = split.where(F.col("side") == "base").drop("variant", "side")
    test = split.where(F.col("side") == "test").drop("variant", "side")
    fit = fit_factorisation(base)
    mean = base.agg(F.avg("rating")).first()[0]
    scored = fit.predict(test)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction").cast("double") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean).cast("double") - F.col("rating"), 2))).alias("mean_rmse"),
    )


CROSS_VALIDATION_SCHEMA = ("reg_param double, fold int, n_test bigint, rmse double, mean_rmse double, "
                           "chosen boolean")


def cross_validate(folds: DataFrame, regs: Sequence[float] = (0.01, 0.1, 1.0),
                   k: int | None = None) -> tuple[DataFrame, float]:
    """Held-out error of each regularisation on each fold, and the one with the least mean error.

    ``folds`` are ratings with their ``fold``.  Each fold is predicted by a model of all
    others, as far as that knows the user and the movie, and by their mean rating.  Ties
    go to the smaller regularisation, and so does a choice without any error to go by.
    Given ``k``, folds 1 to k are listed even if they have no ratings, with null errors.
    """
    checkpoint_dir(folds.sparkSession)
    folds = folds.checkpoint()
    maps = id_maps(folds)
    indexed = indexed_ratings(folds.select("user_id", "movie_id", "rating", "fold"), maps).select(
        "u", "i", "rating", "fold").checkpoint()
    rows, errors = [], {reg: [] for reg in regs}
    for fold in range(1, k + 1) if k else sorted(r.fold for r in folds.select("fold").distinct().collect()):
        train, test = indexed.where(F.col("fold") != fold), indexed.where(F.col("fold") == fold)
        mean = F.lit(folds.where(F.col("fold") != fold).agg(F.avg("rating")).first()[0]).cast("double")
        for reg in regs:
            error = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("rating"), 2)))
            found = fit_factorisation(train, reg=reg, maps=maps).predict(test).agg(
                F.count(F.lit(1)), error(F.col("prediction").cast("double")), error(mean)).first()
            rows.append((float(reg), fold, *found))
            if found[1] is not None:
                errors[reg].append(found[1])
    means = {reg: sum(e) / len(e) for reg, e in errors.items() if e}
    best = min(sorted(means or regs), key=lambda reg: means.get(reg, 0.0))
    return folds.sparkSession.createDataFrame([(*r, r[0] == best) for r in rows], CROSS_VALIDATION_SCHEMA), best


def neighbour_recommendations(ratings: DataFrame, neighbours: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, predicted, based_on): each viewer's k best unseen movies.

    ``ratings`` holds one rating per viewer and movie.  A candidate is a neighbour of a movie
    that the viewer rated; its prediction is the mean of those ratings, weighted by similarity.
    """
    lists = neighbours.select("movie_id", "other_id", "score")
    seen = ratings.select("user_id", F.col("movie_id").alias("other_id"))
    found = (ratings.join(lists, "movie_id").groupBy("user_id", "other_id")
             .agg((F.sum(F.col("score") * F.col("rating")) / F.sum("score")).alias("predicted"),
                  F.count(F.lit(1)).alias("based_on"))
             .join(seen, ["user_id", "other_id"], "left_anti").withColumnRenamed("other_id", "movie_id"))
    order = [F.desc(F.round("predicted", 6)), F.desc("based_on"), F.asc("movie_id")]
    return top_k_per_group(found, ["user_id"], order, k).select(
        "user_id", F.col("rank").cast("int"), "movie_id", "predicted", "based_on")


def run_als_recommendations(spark: SparkSession, root: str, users: list[int] | None = None) -> DataFrame:
    """Job taking user ids; by default the most active user."""
    return als_recommendations(spark, read_table(spark, root, "ratings"), read_table(spark, root, "movies"), users)


def run_als_recommendations_all_users(spark: SparkSession, root: str, k: int = 10,
                                      out: str | None = None) -> DataFrame:
    """Write ten recommendations for every trained user and return the table as written."""
    fit = fit_factorisation(read_table(spark, root, "ratings"))
    recs = attach_labels(fit.recommend(None, k), read_table(spark, root, "movies"), "movie_id", ["title"])
    table = recs.select("user_id", "rank", "movie_id", "title", "predicted")
    path, mode = output(spark, out, "als_recommendations")
    return write_table(table, path, mode=mode)


def run_als_model_factors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save user and movie factor tables; return them as written."""
    fit = fit_factorisation(read_table(spark, root, "ratings"))
    path, mode = output(spark, out, "als_factors")
    table = write_table(fit.factors(), path, ["kind"], mode=mode)
    return table.select("kind", "id", "features")


def run_als_holdout_rmse(spark: SparkSession, root: str) -> DataFrame:
    return holdout_rmse(read_table(spark, root, "ratings"))


def run_als_cross_validation(spark: SparkSession, root: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Choose the regularisation by cross-validation, save a model of all ratings with it, return the errors."""
    ratings = split_input(read_table(spark, root, "ratings"))
    errors, best = cross_validate(kfold_assign(ratings, k), k=k)
    path, mode = output(spark, out, "als_chosen_factors")
    write_table(fit_factorisation(ratings, reg=best).factors(), path, ["kind"], mode=mode)
    return errors


def run_viewer_recommendations_from_neighbours(spark: SparkSession, root: str, k: int = 10,
                                               out: str | None = None) -> DataFrame:
    """Write every viewer's recommendations from similar movies and return the table as written."""
    ratings = read_table(spark, root, "ratings")
    latest = batch_summary(ratings).select("user_id", "movie_id", F.col("latest.rating").alias("rating"))
    found = neighbour_recommendations(latest, movie_neighbours(movie_similarity(ratings, 50)), k)
    table = attach_labels(found, read_table(spark, root, "movies"), "movie_id", ["title"]).select(
        "user_id", "rank", "movie_id", "title", "predicted", "based_on")
    path, mode = output(spark, out, "neighbour_recommendations")
    return write_table(table, path, mode=mode)
