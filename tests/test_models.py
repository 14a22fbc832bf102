"""Jobs whose output has no fixed value, checked by their laws: factorisation,
regressions, random and hash splits, distinct-word estimates."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rillet.plans import recommend, regression, splits, words
from rillet.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


# ---- factorisation ------------------------------------------------------------------

@pytest.fixture(scope="module")
def fitted(spark, small):
    ratings = read_table(spark, small, "ratings")
    return ratings, recommend.fit_factorisation(ratings)


def test_recommendations_are_ranked_distinct_and_trained(spark, fitted):
    ratings, fit = fitted
    recs = fit.recommend(None, 10).cache()
    trained_users = ratings.where("rating BETWEEN 1 AND 5").select("user_id").distinct()
    assert recs.select("user_id").distinct().count() == trained_users.count()
    per_user = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("movie_id").alias("d"),
        F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per_user.where("n != d OR lo != 1 OR hi != n OR n > 10").count() == 0
    trained_movies = ratings.where("rating BETWEEN 1 AND 5").select("movie_id").distinct()
    assert recs.join(trained_movies, "movie_id", "left_anti").count() == 0
    pairs = [(r.user_id, r.rank, r.predicted) for r in recs.collect()]
    by_user = {}
    for u, rank, p in pairs:
        by_user.setdefault(u, {})[rank] = p
    for ranks in by_user.values():
        values = [ranks[k] for k in sorted(ranks)]
        assert all(a >= b for a, b in zip(values, values[1:]))


def test_predicted_is_the_factor_dot_product(spark, fitted):
    _, fit = fitted
    recs = fit.recommend(None, 10)
    factors = fit.factors()
    u = factors.where("kind = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("fu"))
    m = factors.where("kind = 'movie'").select(F.col("id").alias("movie_id"), F.col("features").alias("fm"))
    rows = recs.join(u, "user_id").join(m, "movie_id").limit(200).collect()
    assert rows
    for r in rows:
        dot = sum(a * b for a, b in zip(r.fu, r.fm))
        assert math.isclose(r.predicted, dot, rel_tol=1e-4, abs_tol=1e-4)


def test_requested_users_match_the_batch_table_and_unknown_users_get_nothing(spark, fitted):
    ratings, fit = fitted
    some = [r.user_id for r in ratings.select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    unknown = 10 ** 15
    wanted = spark.createDataFrame([(u,) for u in [*some, unknown]], "user_id bigint")
    one = fit.recommend(wanted, 10)
    everyone = fit.recommend(None, 10).where(F.col("user_id").isin(some))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, everyone.collect()))
    assert one.where(F.col("user_id") == unknown).count() == 0


def test_movies_seen_are_left_out_and_others_take_their_places(spark, fitted):
    ratings, fit = fitted
    users = ratings.select("user_id").distinct().orderBy("user_id").limit(3)
    seen = fit.recommend(users, 15).where("rank % 2 = 1").select("user_id", "movie_id")
    left = fit.recommend(users, 15).where("rank % 2 = 0").select("user_id", "rank", "movie_id").collect()
    got = fit.recommend(users, 7, seen).collect()
    assert len(got) == 21
    assert {(r.user_id, r.rank, r.movie_id) for r in got} == {(r.user_id, r.rank // 2, r.movie_id) for r in left}


def test_ids_beyond_32_bits_work(spark):
    big = 1 << 40
    # Made-up ratings with 64-bit ids.
    rows = [(big + u, big * 2 + m, 1 + (u * m) % 5) for u in range(12) for m in range(8) if (u + m) % 3]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int")
    fit = recommend.fit_factorisation(df)
    recs = fit.recommend(None, 3)
    assert recs.where(F.col("user_id") < big).count() == 0
    assert recs.where(F.col("movie_id") < 2 * big).count() == 0
    assert recs.select("user_id").distinct().count() == 12


def test_holdout_rmse_is_finite_and_model_free_parts_are_stable(spark, small):
    first = recommend.run_als_holdout_rmse(spark, small).first()
    assert first.n_test > 0
    assert math.isfinite(first.rmse) and first.rmse >= 0
    assert math.isfinite(first.mean_rmse)


# ---- regressions --------------------------------------------------------------------

def test_linear_predictions_follow_the_closed_form_of_the_train_rows(spark, small):
    points = read_table(spark, small, "points")
    pred, train = regression.linear_predictions(points)
    line = regression.elastic_net_line(train.join(points, ["point_id", "label"])).first()
    rows = pred.join(points.select("point_id", "x"), "point_id").collect()
    assert rows
    for r in rows:
        expected = line.intercept + line.slope * r.x
        assert math.isclose(r.prediction, expected, rel_tol=1e-6, abs_tol=1e-6)


def _planted_deals(spark, n=600):
    """Made-up house sales whose price follows the features, plus odd rows."""
    rows = []
    for i in range(1, n + 1):
        age = float((i * 7) % 45)
        dist = float(50 + (i * 131) % 5000)
        stores = (i * 3) % 11
        noise = ((i * 37) % 11 - 5) / 5.0
        price = 70.0 - 0.4 * age - 0.008 * dist + 1.5 * stores + noise
        rows.append((i, 2013.0, age, dist, stores, 24.9, 121.5, price))
    rows.append(rows[10])                                        # an exact repeat
    rows.append((n + 1, 2013.0, None, 300.0, 2, 24.9, 121.5, 40.0))  # null age
    return spark.createDataFrame(
        rows, "deal_id bigint, transaction_date double, house_age double, distance_to_station double, "
              "convenience_stores int, latitude double, longitude double, price_per_area double")


def _planted_points(spark, n=800):
    """Made-up points with label linear in x, plus a null x."""
    rows = [(i, 3.0 * ((i * 17) % 100) / 100 - 1.0 + ((i * 29) % 13 - 6) / 40.0, ((i * 17) % 100) / 100)
            for i in range(1, n + 1)]
    rows.append((n + 1, 0.5, None))
    return spark.createDataFrame(rows, "point_id bigint, label double, x double")


def test_tree_predictions_are_leaf_means_of_the_train_range(spark, small):
    deals = read_table(spark, small, "property_deals")
    pred, train = regression.tree_predictions(deals)
    values = {r.prediction for r in pred.select("prediction").distinct().collect()}
    assert 0 < len(values) <= 32
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert all(lo - 1e-9 <= v <= hi + 1e-9 for v in values)


def test_each_leaf_predicts_its_train_mean(spark):
    data = regression.deal_features(_planted_deals(spark))
    model = regression.fit_tree(data)
    leaves = (model.transform(data).groupBy("prediction")
              .agg(F.avg("price_per_area").alias("mean"), F.count(F.lit(1)).alias("rows")))
    rows = leaves.collect()
    assert len(rows) <= 32
    for r in rows:
        assert math.isclose(r.prediction, r.mean, rel_tol=1e-9, abs_tol=1e-9)


def test_held_out_error_beats_the_mean_baseline_on_planted_structure(spark):
    lin_pred, lin_train = regression.linear_predictions(_planted_points(spark))
    tree_pred, tree_train = regression.tree_predictions(_planted_deals(spark))
    lin = regression.held_out_error("linear", lin_pred, "label", lin_train).first()
    tree = regression.held_out_error("tree", tree_pred, "price_per_area", tree_train).first()
    for r in (lin, tree):
        assert r.n_test > 0
        assert r.rmse < r.baseline_rmse
    assert lin.n_test == lin_pred.count()
    assert tree.n_test == tree_pred.count()


def test_regression_error_report_counts_the_predictions(spark, small):
    out = {r.model: r for r in regression.run_regression_test_error(spark, small).collect()}
    assert set(out) == {"linear", "tree"}
    assert out["linear"].n_test == regression.run_linear_regression_predictions(spark, small).count()
    assert out["tree"].n_test == regression.run_tree_regression_predictions(spark, small).count()
    assert out["linear"].rmse < out["linear"].baseline_rmse
    for r in out.values():
        assert math.isfinite(r.rmse) and math.isfinite(r.baseline_rmse)


# ---- splits -------------------------------------------------------------------------

def test_hash_split_is_balanced_and_independent_of_partitioning(spark, small):
    points = read_table(spark, small, "points")
    a = splits.train_test_split(points, "point_id").select("point_id", "side")
    shuffled = points.repartition(7, "label").orderBy(F.rand(3))
    b = splits.train_test_split(shuffled, "point_id").select("point_id", "side")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = points.count()
    test = a.where("side = 'test'").count()
    assert abs(test - n / 2) <= 2 * math.sqrt(n) + 1


def test_kfold_blocks_are_contiguous_and_balanced(spark, small):
    folds = splits.kfold_assign(splits.split_input(read_table(spark, small, "ratings")))
    sizes = {r.fold: r.n for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sorted(sizes) == [1, 2, 3, 4, 5]
    assert max(sizes.values()) - min(sizes.values()) <= 1
    bounds = folds.groupBy("fold").agg(F.min("rated_at").alias("lo"), F.max("rated_at").alias("hi"))
    ordered = sorted((r.fold, r.lo, r.hi) for r in bounds.collect())
    assert all(prev[2] <= cur[1] for prev, cur in zip(ordered, ordered[1:]))


def test_kfold_blocks_on_tiny_inputs(spark):
    base = 1_700_000_000
    for n in [1, 3, 5, 7, 11]:
        # Made-up ratings with distinct times.
        rows = [(1, m, 3, base + m) for m in range(n)]
        df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, s long").select(
            "user_id", "movie_id", "rating", F.timestamp_seconds("s").alias("rated_at"))
        got = [r.fold for r in splits.kfold_assign(df).orderBy("rated_at").collect()]
        q, r = divmod(n, 5)
        expected = [b + 1 for b in range(5) for _ in range(q + 1 if b < r else q)]
        assert got == expected


def test_holdouts_split_repeated_rows_by_position(spark):
    # Made-up ratings of one viewer: twelve events, the second one delivered three times.
    base = 1_700_000_000
    events = [(7, m, 4, base + m) for m in range(12)] + [(7, 1, 4, base + 1)] * 2
    df = spark.createDataFrame(events, "user_id bigint, movie_id bigint, rating int, s long").select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("s").alias("rated_at"))
    out = splits.holdout_assign(df)
    counts = {(r.variant, r.side): r.n for r in
              out.groupBy("variant", "side").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {("ua", "test"): 10, ("ua", "base"): 4, ("ub", "test"): 4, ("ub", "base"): 10}
    ua_test = sorted(r.movie_id for r in out.where("variant = 'ua' AND side = 'test'").collect())
    assert ua_test == [0, 1, 1, 1, 2, 3, 4, 5, 6, 7]


# ---- estimates ----------------------------------------------------------------------

def test_distinct_word_estimates_are_within_five_percent(spark, small):
    lines = read_table(spark, small, "book_lines")
    est = {r.book_id: r.distinct_words for r in words.approx_distinct_words(lines).collect()}
    exact = {r.book_id: r.d for r in
             words.word_count_by_book(lines).groupBy("book_id").agg(F.count(F.lit(1)).alias("d")).collect()}
    exact[None] = words.word_count_unicode(lines).count()
    assert set(est) == set(exact)
    for book, d in exact.items():
        assert abs(est[book] - d) <= 0.05 * d


def _part_files(path):
    local = path.removeprefix("file:")
    for root, _, files in os.walk(local):
        for name in files:
            if name.startswith("part-"):
                yield os.path.join(root, name)


def test_fold_and_holdout_files_are_sorted_by_user_then_movie(spark, small):
    from rillet.session import workspace
    folds = splits.run_kfold_splits(spark, small)
    holdouts = splits.run_holdout_splits(spark, small)
    for folder, expected in [(workspace(spark, "kfold", "test"), folds.count()),
                             (workspace(spark, "kfold", "train"), 4 * folds.count()),
                             (workspace(spark, "holdout"), holdouts.count())]:
        total = 0
        for part in _part_files(folder):
            with open(part, encoding="utf-8") as fh:
                keys = [tuple(int(v) for v in line.split("\t")[:2]) for line in fh if line.strip()]
            assert keys == sorted(keys)
            total += len(keys)
        assert total == expected
