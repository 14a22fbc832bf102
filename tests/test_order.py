"""Queries that promise an order return their rows in it; the SQL comparisons ignore order."""

import os

import pytest

from rillet.plans import graph, movies, people, purchases, weather, words


def _none_first(v):
    return (v is not None, v if v is not None else 0)


CASES = [
    ("station_min_temperature", weather.run_station_min_temperature, lambda r: (r.min_f, r.station_id)),
    ("station_max_temperature", weather.run_station_max_temperature, lambda r: (-r.max_f, r.station_id)),
    ("customer_spend", purchases.run_customer_spend, lambda r: (r.total, r.customer_id)),
    ("word_count_ascii", words.run_word_count_ascii, lambda r: (r.n, r.word)),
    ("word_count_stripped", words.run_word_count_stripped, lambda r: (r.n, r.word)),
    ("friends_by_age", people.run_friends_by_age, lambda r: r.age),
    ("friends_by_age_rounded", people.run_friends_by_age_rounded, lambda r: -r.age),
    ("people_per_age", people.run_people_per_age, lambda r: _none_first(r.age)),
    ("rating_histogram", movies.run_rating_histogram, lambda r: _none_first(r.rating)),
    ("popular_movies", movies.run_popular_movies, lambda r: (-r.n, r.movie_id)),
    ("most_connected_heroes", graph.run_most_connected_heroes, lambda r: (-r.degree, r.vertex_id)),
    ("hero_degree_histogram", graph.run_hero_degree_histogram, lambda r: r.degree),
    ("people_preview", people.run_people_preview, lambda r: r.person_id),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_rows_come_in_the_promised_order(spark, data_root, folder, name, job, key):
    rows = job(spark, os.path.join(data_root, folder)).collect()
    assert rows
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
