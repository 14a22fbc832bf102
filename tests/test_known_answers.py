"""Jobs on a few hand-made rows, with answers worked out by hand."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from rillet.plans import logs, movies, people, purchases, recommend, words
from rillet.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 3, 1)


def at(hours=0, minutes=0, seconds=0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes, seconds=seconds)


def request(host, when, path="/a", status=200, size="10", received=None, file="f1"):
    """A made-up request line and when it was received."""
    line = f'{host} - - [{when:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" {status} {size}'
    return file, received or when + dt.timedelta(seconds=1), line


TABLES = {
    "people": [(1, "Ann", 20, 4), (2, "Bo", 20, 5), (3, "Cy", 19, 2), (4, "Di", 13, None), (5, "Ed", None, 9), (6, "Fi", 20, 5)],
    "purchases": [(1, 1, 10.1), (1, 1, 0.2), (2, 2, -5.0), (2, 3, None), (3, 4, 2.5)],
    "ratings": [(1, 10, 5, at()), (1, 10, 5, at()), (1, 11, 3, at(1)), (2, 10, 4, at(2)), (2, 11, 4, at(3)), (3, 12, 9, at(4)),
                (3, 10, None, at(5))],
    "movies": [(10, "Ten (2010)", None, None, None, []), (11, "Elf é (2011)", None, None, None, [])],
    "book_lines": [(1, 1, 1, "Sea sea SEA wind"), (2, 2, 1, "wind hill"), (3, 3, 1, "hill hill wind")],
    "access_log": [
        request("a", at(0, 0)), request("a", at(0, 30), "/b"), request("a", at(0, 30), "/b"), request("a", at(1, 0, 1), "/b", 304, "-"),
        request("a", at(23, 50), "/c", 500), request("a", at(24, 10), "/c", received=at(30)), request("b", at(5), "/a", 404, "7"),
        ("f1", at(6), "not a request")],
}


@pytest.fixture(scope="module")
def root(spark):
    path = tempfile.mkdtemp(prefix="rillet-known-")
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame(TABLES.get(name, []), ddl).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def same(a, b):
    return len(a) == len(b) and all(
        x == pytest.approx(y) if isinstance(y, float) else x == y for x, y in zip(a, b))


def test_late_rows_of_a_replayed_log(spark, root):
    log = spark.createDataFrame([(at(0), "/a", at(0, 1)), (at(5), "/b", at(5, 1)), (at(4, 49, 40), "/a", at(5, 2)),
                                 (at(4, 49, 35), "/a", at(5, 1))], "event_time timestamp, endpoint string, received_at timestamp")
    got = sorted((r.window_start, r.endpoint, r.late) for r in logs.late_window_rows(log).collect())
    # The watermark is 4:50:00, so the windows ending at 4:49:50 and 4:50:00 are over, the one to 4:50:10 is not.
    assert got == [(at(4, 49, 20), "/a", 1), (at(4, 49, 30), "/a", 1)]


def test_neighbours_predict_unseen_movies(spark):
    ratings = spark.createDataFrame([(1, 10, 5), (1, 11, 1), (2, 12, 4)], "user_id bigint, movie_id bigint, rating int")
    near = spark.createDataFrame([(10, 12, 0.9), (11, 12, 0.3), (10, 11, 0.8), (12, 10, 0.5)],
                                 "movie_id bigint, other_id bigint, score double")
    got = [tuple(r) for r in recommend.neighbour_recommendations(ratings, near).orderBy("user_id").collect()]
    assert got == [(1, 1, 12, pytest.approx((4.5 + 0.3) / 1.2), 2), (2, 1, 10, 4.0, 1)]


def test_factor_blocks_follow_the_data_alone():
    assert recommend.factor_blocks(1_000, 1_000_000) == 10
    assert recommend.factor_blocks(4_000_000, 60_000_000) == 20
    assert recommend.factor_blocks(1_000, 60_000_000) == 12


def test_cross_validation_prefers_the_least_error(spark):
    rows = [(u, m, 1 + (u * m) % 5, 1 + (u + m) % 3) for u in range(12) for m in range(9)]
    folds = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, fold int")
    errors, best = recommend.cross_validate(folds, (0.1, 1.0))
    found = errors.collect()
    means = {reg: sum(r.rmse for r in found if r.reg_param == reg) / 3 for reg in (0.1, 1.0)}
    assert best == min(means, key=means.get) and {r.reg_param for r in found if r.chosen} == {best}
    assert len(found) == 6 and all(r.n_test == 36 for r in found)
    assert len({(r.fold, round(r.mean_rmse, 9)) for r in found}) == 3


def test_cross_validation_indexes_the_ratings_once(spark, monkeypatch):
    calls, index = [], recommend.indexed_ratings
    monkeypatch.setattr(recommend, "indexed_ratings", lambda *args: calls.append(args) or index(*args))
    rows = [(u, m, 1 + (u * m) % 5, 1 + (u + m) % 2) for u in range(6) for m in range(5)]
    folds = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, fold int")
    errors, _ = recommend.cross_validate(folds, (0.1, 1.0))
    assert len(calls) == 1 and all(r.n_test == 15 for r in errors.collect())


def test_text_logs_are_counted_over_several_stops(spark):
    from rillet.sources.files import escape_line
    from rillet.streaming.logs import count_text_log_statuses
    base = tempfile.mkdtemp(prefix="rillet-text-log-")
    lines = [r[2] for r in TABLES["access_log"]] + ["", "two\nlines", "100%0A", "a\r\nb"]
    for part in (lines[:3], lines[3:9], lines[9:], []):
        frame = spark.createDataFrame([(x,) for x in part], "line string")
        frame.select(escape_line("line")).write.mode("append").text(f"{base}/files")
        got = count_text_log_statuses(spark, f"{base}/files", f"{base}/out", "part-*", 1, escaped=True)
    assert {r.status: r.n for r in got.collect()} == {200: 4, 304: 1, 500: 1, 404: 1, None: 5}
