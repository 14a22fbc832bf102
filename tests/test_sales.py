"""Comparable sales against a comparison of all pairs of deals."""

import os

import duckdb
import pytest

from rillet.plans.sales import COMPARABLE_SALES_SQL, comparable_sales, run_comparable_sales
from rillet.sources.tables import PROPERTY_DEALS_SCHEMA


def check(got, expected):
    got, expected = (sorted(map(tuple, rows)) for rows in (got, expected))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    for a, b in zip(got, expected):
        assert a[3:] == pytest.approx(b[3:], rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_all_pairs(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    property_deals = duckdb.read_parquet(f"{path}/property_deals.parquet")
    check(run_comparable_sales(spark, path).collect(), duckdb.sql(COMPARABLE_SALES_SQL).fetchall())


def deals(spark, places):
    rows = [(i, None, None, None, None, lat, lon, price) for i, lat, lon, price in places]
    return spark.createDataFrame(rows, PROPERTY_DEALS_SCHEMA)


def test_date_line_poles_crowds_and_unusable_rows(spark):
    crowd = [(100 + i, 25.0, 121.5, float(i)) for i in range(30)]
    places = crowd + crowd[:3] + [
        (1, 10.0, 180.0, 5.0), (2, 10.0, -180.0, 6.0), (3, 10.0, -179.9999, 7.0), (4, 10.0, 179.9999, 8.0),
        (5, 90.0, 0.0, 1.0), (6, 90.0, 77.0, 2.0), (7, -90.0, 0.0, 3.0), (8, -25.0, -58.5, 4.0), (9, 25.00001, 121.5, 9.0),
        (10, None, 1.0, 1.0), (11, 1.0, 1.0, None), (12, 1.0, 1.0, float("nan")), (13, 1.0, 1.0, float("inf")),
        (14, 91.0, 0.0, 1.0), (15, 0.0, float("nan"), 1.0)]
    got = {r.deal_id: r for r in comparable_sales(deals(spark, places)).collect()}
    assert set(got) == {i for i, *_ in crowd} | set(range(1, 10))
    assert got[102].comparables == [100, 101, 103, 104, 105] and got[102].reach == 0
    assert got[129].comparables == [100, 101, 102, 103, 104] and got[129].estimate == 2
    assert got[9].comparables == [100, 101, 102, 103, 104] and got[9].reach == pytest.approx(1.112, abs=1e-3)
    assert got[1].comparables[:3] == [2, 3, 4] and got[5].comparables[0] == 6


def test_few_deals(spark):
    assert comparable_sales(deals(spark, [])).collect() == []
    assert [tuple(r) for r in comparable_sales(deals(spark, [(1, 0.0, 0.0, 5.0)])).collect()] == [(1, 5.0, [], None, None)]
    got = comparable_sales(deals(spark, [(1, 0.0, 0.0, 5.0), (2, 0.0, 180.0, 7.0)])).orderBy("deal_id").collect()
    assert [(r.comparables, r.estimate) for r in got] == [([2], 7.0), ([1], 5.0)]
    assert got[0].reach == pytest.approx(3.141592653589793 * 6371000)
