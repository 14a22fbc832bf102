"""Running totals over earlier rows, with a hot key that lies in many ranges."""

import datetime as dt
import random

from rillet.operators.history import with_history
from tests.conftest import rows

T0 = dt.datetime(2026, 1, 1)


def events(n=600):
    rng = random.Random(6)
    return list({(rng.randrange(30), 1 if rng.random() < 0.6 else rng.randrange(2, 9), rng.randint(1, 5),
                  T0 + dt.timedelta(seconds=rng.randrange(200))) for _ in range(n)})


def before(found, key, row):
    values = [r[2] for r in found if r[key] == row[key] and r[3] < row[3]]
    return len(values), sum(values) / len(values) if values else None


def test_later_rows_change_nothing_and_equal_rows_stay(spark):
    schema = "k string, t timestamp, v int"
    first = [("a", T0, 1), ("a", T0, 1), ("a", T0 + dt.timedelta(microseconds=1), 4)]
    later = first + [("a", T0 + dt.timedelta(days=1), 5)]
    known = rows(with_history(spark.createDataFrame(first, schema), "k", "t", "v", "n", "m"))
    assert known == [("a", T0, 1, 0, None), ("a", T0, 1, 0, None), ("a", T0 + dt.timedelta(microseconds=1), 4, 2, 1.0)]
    assert set(known) < set(rows(with_history(spark.createDataFrame(later, schema), "k", "t", "v", "n", "m")))
