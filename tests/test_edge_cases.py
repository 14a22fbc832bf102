"""Hand-made edge cases with known answers: words, extremes, temperatures, cosine
scores, searches and models on tiny inputs."""

import datetime as dt
import math

from pyspark.sql import functions as F

from rillet.plans import graph, recommend, regression, weather, words


def _lines(spark, texts):
    return spark.createDataFrame([(i, 1, i, t) for i, t in enumerate(texts, start=1)],
                                 "line_id bigint, book_id bigint, line_no int, text string")


def test_three_tokenizers_on_cafe(spark):
    lines = _lines(spark, ["Café café CAFE"])
    raw = {r.word: r.n for r in words.word_count_whitespace(lines).collect()}
    uni = {r.word: r.n for r in words.word_count_unicode(lines).collect()}
    asc = {r.word: r.n for r in words.word_count_ascii(lines).collect()}
    assert raw == {"Café": 1, "café": 1, "CAFE": 1}
    assert uni == {"café": 2, "cafe": 1}
    assert asc == {"caf": 2, "cafe": 1}


def test_word_extremes_break_ties_by_code_point(spark):
    row = words.word_extremes(words.word_count_unicode(_lines(spark, ["a b b"]))).first()
    assert (row.most_word, row.most_n, row.least_word, row.least_n) == ("b", 2, "a", 1)
    row = words.word_extremes(words.word_count_unicode(_lines(spark, ["z y x"]))).first()
    assert (row.most_word, row.least_word) == ("x", "x")


def test_temperatures_convert_and_keep_a_missing_side_null(spark):
    # Made-up observations.
    rows = [("S1", 20260101, "TMIN", -400.0), ("S1", 20260102, "TMAX", 1000.0),
            ("S2", 20260101, "TMIN", 0.0), ("S2", 20260102, "tmax", 500.0)]
    df = spark.createDataFrame([(*r, None, None, "X", None) for r in rows],
                               "station_id string, obs_date int, kind string, value float, m_flag string, "
                               "q_flag string, s_flag string, obs_time string")
    got = {r.station_id: (r.min_f, r.max_f) for r in weather.station_extremes(df).collect()}
    assert got == {"S1": (-40.0, 212.0), "S2": (32.0, None)}


def _ratings(spark, rows):
    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(u, m, r, base) for u, m, r in rows],
                                 "user_id bigint, movie_id bigint, rating int, rated_at timestamp")


def _chain_edges(spark, lines):
    return graph.parse_adjacency(spark.createDataFrame(list(enumerate(lines, start=1)), "line_id bigint, line string"))[0]


def test_diamond_and_chains(spark):
    diamond = _chain_edges(spark, ["1 2 3", "2 4", "3 4"])
    row = graph.degrees_of_separation(diamond, 1, 4).first()
    assert (row.distance, row.arrivals) == (2, 2)
    # Made-up chains: 100 -> 101 -> ... -> 111, eleven links long.
    chain = _chain_edges(spark, [f"{v} {v + 1}" for v in range(100, 111)])
    ten = graph.degrees_of_separation(chain, 100, 110).first()
    eleven = graph.degrees_of_separation(chain, 100, 111).first()
    assert (ten.distance, ten.arrivals) == (10, 1)
    assert (eleven.distance, eleven.arrivals) == (None, 0)
    one_way = graph.degrees_of_separation(diamond, 4, 1).first()
    assert (one_way.distance, one_way.arrivals) == (None, 0)


def test_fewer_movies_than_k_gives_fewer_recommendations(spark):
    rows = [(u, m, 1 + (u * m) % 5) for u in range(1, 7) for m in (1, 2, 3)]
    fit = recommend.fit_factorisation(_ratings(spark, rows))
    recs = fit.recommend(None, 10).collect()
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append(r.movie_id)
    assert set(per_user) == set(range(1, 7))
    assert all(sorted(v) == [1, 2, 3] for v in per_user.values())


def test_constant_label_gives_a_flat_line(spark):
    points = spark.createDataFrame([(i, 2.5, float(i % 7)) for i in range(1, 60)], "point_id bigint, label double, x double")
    line = regression.elastic_net_line(points).first()
    assert line.slope == 0.0 and math.isclose(line.intercept, 2.5)
    pred, _ = regression.linear_predictions(points)
    assert all(math.isclose(r.prediction, 2.5, abs_tol=1e-9) for r in pred.collect())
    assert pred.where(F.col("prediction").isNull()).count() == 0
