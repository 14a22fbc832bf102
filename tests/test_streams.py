"""Streaming log jobs and the current-ratings merge: restarts, batch splits and late rows.

Log lines here are made up for the tests; they follow the access-log format and
include lines that do not parse.
"""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F
from rillet.sources.ingest import parse_access_log
from rillet.sources.tables import ACCESS_LOG_SCHEMA
from rillet.streaming import logs as stream_logs
from rillet.streaming import sessions

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)


def _line(host, at, path, status=200, size="512", proto=" HTTP/1.1"):
    stamp = at.strftime("%d/%b/%Y:%H:%M:%S") + " +0000"
    return f'{host} - - [{stamp}] "GET {path}{proto}" {status} {size}'


def _write_log(spark, folder, name, rows):
    """One Parquet file ``name`` in ``folder``, as a log shipper would drop it."""
    table = pa.table({
        "source_file": pa.array([r[0] for r in rows], pa.string()),
        "received_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "line": pa.array([r[2] for r in rows], pa.string()),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    return path


def _arrive_in_order(paths):
    """Give files increasing modification times, the order a file stream takes them in."""
    for i, path in enumerate(paths):
        os.utime(path, (1_000_000 + i * 60, 1_000_000 + i * 60))


def _batch(seconds_from, n, late=False):
    rows = []
    for i in range(n):
        at = T0 + dt.timedelta(seconds=seconds_from + i)
        received = at + (dt.timedelta(hours=2) if late else dt.timedelta(seconds=1))
        rows.append(("access.log.1", received, _line("10.0.0.%d" % (i % 3), at, f"/p{i % 4}")))
    return rows


ODD = [
    ("access.log.1", T0, ""),
    ("access.log.1", T0, 'localhost - - [01/Mar/2026:12:00:00 +0000] "GET /x"'),
    ("access.log.1", T0, _line("h", T0, "/index.html", 304, "-", proto="")),
]


def test_parse_sink_survives_a_restart_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="rillet-stream-src-")
    out = tempfile.mkdtemp(prefix="rillet-stream-out-")
    sink, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    _write_log(spark, root, "part-a.parquet", _batch(0, 20) + ODD)
    stream_logs.await_stream(stream_logs.start_parse_sink(
        stream_logs.log_stream(spark, root, "*.parquet", files_per_batch=1), sink, ckpt))
    _write_log(spark, root, "part-b.parquet", _batch(100, 15) + ODD[:1])
    stream_logs.await_stream(stream_logs.start_parse_sink(
        stream_logs.log_stream(spark, root, "*.parquet", files_per_batch=1), sink, ckpt))
    got = spark.read.parquet(sink).select(*stream_logs.STREAM_COLUMNS)
    raw = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(os.path.join(root, "*.parquet"))
    expected = parse_access_log(raw).select(*stream_logs.STREAM_COLUMNS)
    assert got.count() == 20 + 3 + 15 + 1
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    assert got.where(F.col("host").isNull()).count() == 3
    assert got.where(F.col("protocol").isNull() & F.col("host").isNotNull()).count() == 1


def test_status_counts_resume_from_their_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="rillet-stream-src-")
    out = tempfile.mkdtemp(prefix="rillet-stream-out-")
    sink, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    for name, rows in [("a.parquet", _batch(0, 10) + ODD), ("b.parquet", _batch(50, 7))]:
        _write_log(spark, root, name, rows)
        result = stream_logs.status_counts(stream_logs.parsed_stream(
            stream_logs.log_stream(spark, root, "*.parquet", files_per_batch=1)))
        stream_logs.await_stream(stream_logs.start_complete(result, f"status_{name[0]}", sink, ckpt))
    got = {r.status: r.n for r in stream_logs.latest_epoch(spark, sink, result.schema).collect()}
    assert got == {200: 17, 304: 1, None: 2}


def test_window_counts_put_each_row_in_three_windows(spark):
    root = tempfile.mkdtemp(prefix="rillet-stream-src-")
    _write_log(spark, root, "a.parquet", _batch(25, 12) + ODD)
    parsed = stream_logs.parsed_stream(spark.read.schema(ACCESS_LOG_SCHEMA).parquet(root))
    counts = stream_logs.window_endpoint_counts(parsed).collect()
    assert sum(r.n for r in counts) == 3 * 13
    starts_of_second_30 = sorted(r.window_start for r in counts
                                 if r.endpoint == "/p1" and r.window_start <= dt.datetime(2026, 3, 1, 12, 0, 30)
                                 and r.window_end > dt.datetime(2026, 3, 1, 12, 0, 30))
    assert [s.second for s in starts_of_second_30] == [10, 20, 30]


def test_processing_time_windows_count_every_parsed_row_three_times(spark):
    root = tempfile.mkdtemp(prefix="rillet-stream-src-")
    _write_log(spark, root, "access_log.parquet", _batch(0, 30) + ODD)
    got = stream_logs.run_stream_top_endpoints_ingest_time(spark, root)
    assert sum(r.n for r in got.collect()) == 3 * 31
    ranks = [r["rank"] for r in got.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_watermark_drops_rows_later_than_the_delay(spark):
    root = tempfile.mkdtemp(prefix="rillet-stream-src-")
    out = tempfile.mkdtemp(prefix="rillet-stream-out-")
    sink, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    # First file: events at minute 0; the next two: events an hour later, which move the
    # watermark past the early windows (Spark treats rows as late against the watermark of
    # the previous batch); last: a row from minute 0 again, far behind the watermark.
    _arrive_in_order([_write_log(spark, root, "a.parquet", _batch(0, 5)),
                      _write_log(spark, root, "b.parquet", _batch(3600, 5)),
                      _write_log(spark, root, "c.parquet", _batch(3610, 2)),
                      _write_log(spark, root, "d.parquet", _batch(1, 1, late=True))])
    parsed = stream_logs.parsed_stream(
        stream_logs.log_stream(spark, root, "*.parquet", files_per_batch=1)).withWatermark("event_time", "10 minutes")
    result = stream_logs.window_endpoint_counts(parsed)
    query = (result.writeStream.format("parquet").outputMode("append").option("path", sink)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    stream_logs.await_stream(query)
    early = spark.read.parquet(sink).where(F.col("window_start") < dt.datetime(2026, 3, 1, 12, 30))
    assert sum(r.n for r in early.collect()) == 3 * 5


def test_a_stream_with_a_named_output_resumes_without_counting_twice(spark):
    root = tempfile.mkdtemp(prefix="rillet-stream-src-")
    out = os.path.join(tempfile.mkdtemp(prefix="rillet-stream-out-"), "status")
    _write_log(spark, root, "access_log.parquet", _batch(0, 12) + ODD)
    first = sorted((tuple(r) for r in stream_logs.run_stream_status_counts(spark, root, out=out).collect()), key=repr)
    again = sorted((tuple(r) for r in stream_logs.run_stream_status_counts(spark, root, out=out).collect()), key=repr)
    assert first == again == sorted([(200, 12), (304, 1), (None, 2)], key=repr)
    assert os.path.isdir(os.path.join(out, "checkpoint")) and os.path.isdir(os.path.join(out, "table"))


def test_stream_jobs_read_a_folder_of_rotated_log_files(spark):
    root = tempfile.mkdtemp(prefix="rillet-stream-src-")
    _write_log(spark, root, "access.log.1.parquet", _batch(0, 5))
    _write_log(spark, root, "access.log.2.parquet", _batch(100, 4) + ODD[:1])
    got = {r.status: r.n for r in stream_logs.run_stream_status_counts(spark, root, glob="access.log.*.parquet").collect()}
    assert got == {200: 9, None: 1}


def _sessions(rows, gap=1_800, delay=21_600):
    """Closed sessions of made-up log rows, read at once."""
    newest, hosts = max(r[1] for r in rows), {}
    for _, received, line in set(rows):
        if " - - [" in line:
            at = dt.datetime.strptime(line.split("[")[1][:26], "%d/%b/%Y:%H:%M:%S %z")
            if (received - at).total_seconds() <= delay:
                hosts.setdefault(line.split()[0], []).append((at, line.split()[6]))
    out = []
    for host, found in hosts.items():
        visit = []
        for request in [*sorted(found), None]:
            if visit and (request is None or (request[0] - visit[-1][0]).total_seconds() > gap):
                if (newest - visit[-1][0]).total_seconds() > gap + delay:
                    naive = [t.replace(tzinfo=None) for t in (visit[0][0], visit[-1][0])]
                    out.append((host, *naive, len(visit), len({path for _, path in visit}), 512 * len(visit)))
                visit = []
            visit.append(request)
    return sorted(out)


def test_live_sessions_are_written_once_when_they_are_over(spark):
    rng = random.Random(3)
    found = []
    for _ in range(500):  # many pauses of exactly the gap, and rows just on time and just late
        at = T0 + dt.timedelta(seconds=rng.choice([600, 900, 1_800]) * rng.randrange(300))
        received = at + dt.timedelta(seconds=rng.choice([0, 1, 1, 5, 600, 21_600, 21_601, 30_000]))
        found.append(("access.log", received, _line(rng.choice("abcd"), at, rng.choice(["/a", "/b"]))))
    found = sorted(found, key=lambda r: r[1:]) + [("access.log", T0 + dt.timedelta(days=3), "junk")]
    root, out = tempfile.mkdtemp(prefix="rillet-live-"), tempfile.mkdtemp(prefix="rillet-live-out-")
    cuts, paths = [0, 150, 300, 420, len(found)], []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        # Each file delivers some rows of the one before again.
        paths.append(_write_log(spark, root, f"log.{i}.parquet", found[max(0, a - 40):b]))
        _arrive_in_order(paths)
        if i % 2:
            got = sessions.run_stream_host_sessions(spark, root, out=out, glob="log.*.parquet", files_per_batch=1)
            assert sorted(map(tuple, got.collect())) == _sessions(found[:b])
    _write_log(spark, root, "log.9.parquet", found[:200])
    again = sessions.run_stream_host_sessions(spark, root, out=out, glob="log.*.parquet")
    assert sorted(map(tuple, again.collect())) == _sessions(found) != []
