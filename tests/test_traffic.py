"""Merged traffic tables: files in any order and number of runs, late rows, and weeks."""

import datetime as dt
import random

from rillet.operators.merging import MergedTable
from rillet.plans.traffic import daily_traffic, distinct_hosts, merge_log_files, sketch_table, traffic_table
from rillet.sources.tables import ACCESS_LOG_SCHEMA
from tests.conftest import rows

MONDAY = dt.datetime(2026, 3, 2)


def log_rows():
    """Made-up requests of two weeks in four files, with late rows, repeats and lines that don't parse."""
    rng, out = random.Random(2), []
    for i in range(600):
        day = rng.randrange(14)
        at = MONDAY + dt.timedelta(days=day, seconds=rng.randrange(86_400))
        status, size = rng.choice([(200, "10"), (500, "3"), (599, "-"), (404, "1")])
        received = at + dt.timedelta(hours=rng.choice([0, 0, 5]), seconds=1)
        line = f'h{rng.randrange(40)} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET /a HTTP/1.1" {status} {size}'
        out.append((f"log.{day // 4}", received, line))
    return out + out[:50] + [("log.0", MONDAY, "junk")]


def expected(found):
    """Per day: requests, hosts, errors, bytes and the last receipt."""
    days = {}
    for _, received, line in set(found):
        if line != "junk":
            day = dt.datetime.strptime(line.split("[")[1][:11], "%d/%b/%Y").date()
            days.setdefault(day, []).append((line.split()[0], int(line.split()[-2]), line.split()[-1], received))
    return sorted((day, len(r), len({x[0] for x in r}), sum(x[1] >= 500 for x in r),
                   sum(int(x[2]) for x in r if x[2] != "-"), max(x[3] for x in r)) for day, r in days.items())


def merged(spark, table: MergedTable, runs, compact=False):
    for run in runs:
        merge_log_files(table, spark.createDataFrame(run, ACCESS_LOG_SCHEMA))
        if compact:
            table.compact(spark)
    return table


def runs_of(found):
    """The files in order, in another order with repeats, and all at once."""
    files = [[r for r in found if r[0] == f"log.{i}"] for i in range(4)]
    return files, [files[3] + files[1], files[0], files[1], files[2] + files[0]], [found]


def test_any_order_of_files_gives_the_same_days(spark, scratch):
    found = log_rows()
    for i, runs in enumerate(runs_of(found)):
        table = merged(spark, traffic_table(f"{scratch}/{i}"), runs, compact=i == 1)
        assert rows(daily_traffic(spark, table), ["day"]) == expected(found)


def test_a_file_that_has_grown_replaces_what_it_held(spark, scratch):
    found = log_rows()
    part = [r for r in found if r[0] == "log.1"][:20]
    table = merged(spark, traffic_table(scratch + "/t"), [part, found, part])
    assert rows(daily_traffic(spark, table), ["day"]) == expected(found)
    assert not merge_log_files(table, spark.createDataFrame(part, ACCESS_LOG_SCHEMA))


def test_weeks_count_a_host_once(spark, scratch):
    found = log_rows()
    hosts = {}
    for _, _, line in found:
        if line != "junk":
            day = dt.datetime.strptime(line.split("[")[1][:11], "%d/%b/%Y").date()
            for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday()))):
                hosts.setdefault(key, set()).add(line.split()[0])
    for i, runs in enumerate(runs_of(found)):
        table = merged(spark, sketch_table(f"{scratch}/{i}"), runs, compact=i == 0)
        counts = {(r.period, r.period_start): r.hosts for r in distinct_hosts(spark, table).collect()}
        assert counts.keys() == hosts.keys()
        assert all(abs(counts[k] - len(hosts[k])) <= 0.05 * len(hosts[k]) for k in hosts)


def test_many_hosts_are_estimated_within_five_percent(spark, scratch):
    log = [(f"f{i % 3}", MONDAY, f'host{i} - - [{MONDAY + dt.timedelta(days=i % 2):%d/%b/%Y:%H:%M:%S} +0000] "GET /a" 200 1')
           for i in range(30_000)]
    table = merged(spark, sketch_table(scratch + "/t"), [log])
    for r in distinct_hosts(spark, table).collect():
        assert abs(r.hosts / (30_000 if r.period == "week" else 15_000) - 1) < 0.05
