"""Property tests on random small inputs: search, folds, pair moments and the hash
split hold their laws for any input, not only for the tables at hand."""

import collections
import datetime as dt
import itertools
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rillet.plans import graph, splits

FEW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

vertex = st.integers(min_value=1, max_value=12)
adjacency = st.lists(st.tuples(vertex, st.lists(vertex, max_size=5)), min_size=1, max_size=12)


@FEW
@given(lines=adjacency, sources=st.lists(vertex, min_size=1, max_size=3), hops=st.integers(1, 4))
def test_search_equals_a_plain_breadth_first_search(spark, lines, sources, hops):
    rows = [(i, " ".join(str(v) for v in [src, *nbrs])) for i, (src, nbrs) in enumerate(lines)]
    edges = graph.parse_adjacency(spark.createDataFrame(rows, "line_id bigint, line string"))[0]
    links = collections.defaultdict(set)
    for src, nbrs in lines:
        links[src].update(nbrs)
    present = set(links) | {w for ws in links.values() for w in ws}
    expected = {}
    for s in set(sources) & present:
        dist, frontier = {s: 0}, [s]
        for hop in range(1, hops + 1):
            reached = {w for v in frontier for w in links.get(v, ()) if w not in dist}
            dist.update((w, hop) for w in reached)
            frontier = list(reached)
        expected.update({(s, v): d for v, d in dist.items()})
    got = {(r.source, r.vertex_id): r.distance for r in graph.search(edges, sources, hops).collect()}
    assert got == expected


times = st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=40)


@FEW
@given(stamps=times, k=st.integers(1, 6))
def test_folds_are_contiguous_disjoint_and_balanced(spark, stamps, k):
    base = dt.datetime(2026, 1, 1)
    rows = [(i % 3, i, 1 + i % 5, base + dt.timedelta(minutes=t)) for i, t in enumerate(stamps)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at timestamp")
    got = splits.kfold_assign(df, k).collect()
    assert len(got) == len(rows)
    assert sorted((r.user_id, r.movie_id) for r in got) == sorted((u, m) for u, m, _, _ in rows)
    sizes = collections.Counter(r.fold for r in got)
    n = len(rows)
    assert all(sizes[b] == n // k + (1 if b <= n % k else 0) for b in range(1, k + 1))
    ordered = sorted(got, key=lambda r: (r.rated_at, r.user_id, r.movie_id, r.rating))
    assert [r.fold for r in ordered] == sorted(r.fold for r in ordered)


ratings = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 7), st.one_of(st.none(), st.integers(1, 5))),
                   min_size=1, max_size=40)


@FEW
@given(ids=st.sets(st.integers(1, 10 ** 12), min_size=1, max_size=60), parts=st.integers(1, 7))
def test_hash_split_ignores_partitioning_and_order(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "point_id bigint")
    a = {r.point_id: r.side for r in splits.train_test_split(df, "point_id").collect()}
    b = {r.point_id: r.side for r in
         splits.train_test_split(df.repartition(parts).orderBy(F.desc("point_id")), "point_id").collect()}
    assert a == b and set(a) == set(ids)
    test = sum(1 for s in a.values() if s == "test")
    assert abs(test - len(ids) / 2) <= 2 * math.sqrt(len(ids)) + 1


events = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.one_of(st.none(), st.integers(0, 6)),
                            st.one_of(st.none(), st.integers(0, 4))), min_size=1, max_size=25)


@FEW
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6), st.integers(1, 5), st.integers(0, 30)),
                     min_size=1, max_size=45))
def test_holdouts_number_each_viewers_rows_in_time_order(spark, rows):
    base = dt.datetime(2026, 1, 1)
    data = [(u, m, r, base + dt.timedelta(hours=h)) for u, m, r, h in rows]
    df = spark.createDataFrame(data, "user_id bigint, movie_id bigint, rating int, rated_at timestamp")
    got = collections.Counter(tuple(r) for r in splits.holdout_assign(df).collect())
    expected = collections.Counter()
    for user in {u for u, *_ in data}:
        mine = sorted((r for r in data if r[0] == user), key=lambda r: (r[3], r[1], r[2]))
        for pos, row in enumerate(mine, start=1):
            expected[(*row, "ua", "test" if pos <= 10 else "base")] += 1
            expected[(*row, "ub", "test" if 11 <= pos <= 20 else "base")] += 1
    assert got == expected


def test_a_huge_group_of_identical_rows_is_split_and_numbered(spark):
    # Made-up ratings: one event delivered 300 times next to a few others.
    base = dt.datetime(2026, 1, 1)
    data = [(1, 5, 4, base)] * 300 + [(1, m, 3, base + dt.timedelta(hours=m)) for m in range(6, 12)]
    df = spark.createDataFrame(data, "user_id bigint, movie_id bigint, rating int, rated_at timestamp")
    sizes = collections.Counter(r.fold for r in splits.kfold_assign(df, 5).collect())
    assert sorted(sizes.values()) == [61, 61, 61, 61, 62]
    sides = collections.Counter((r.variant, r.side, r.movie_id) for r in splits.holdout_assign(df).collect())
    assert sides[("ua", "test", 5)] == 10 and sides[("ub", "test", 5)] == 10
    assert sides[("ua", "base", 5)] == 290 and sum(v for (var, _, _), v in sides.items() if var == "ua") == 306
