"""Reports over the cleaned access-log table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.ranking import top_k_per_group
from rillet.session import checkpoint_dir
from rillet.sources.ingest import INGEST_ACCESS_LOGS_SQL, PARSED_ACCESS_LOG_SQL, ingest_access_logs, parse_access_log
from rillet.sources.tables import read_table


def clean_log(spark: SparkSession, root: str) -> DataFrame:
    return ingest_access_logs(read_table(spark, root, "access_log"))[0]


def endpoint_status_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("endpoint", "status").agg(F.count(F.lit(1)).alias("n"))


def host_traffic(log: DataFrame) -> DataFrame:
    return log.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("content_size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.countDistinct("endpoint").alias("endpoints"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def window_endpoint_counts(log: DataFrame, time: Column | str = "event_time", size: str = "30 seconds",
                           slide: str = "10 seconds") -> DataFrame:
    """Rows per sliding window (aligned to the epoch) and endpoint; rows without a time
    or an endpoint are left out.  Works on a table and on a stream alike."""
    t = F.col(time) if isinstance(time, str) else time
    return (log.where(t.isNotNull() & F.col("endpoint").isNotNull())
            .groupBy(F.window(t, size, slide).alias("w"), "endpoint")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "endpoint", "n"))


def top_endpoints_per_window(log: DataFrame, size: str = "3 hours", slide: str = "1 hour", k: int = 5) -> DataFrame:
    counts = window_endpoint_counts(log, "event_time", size, slide)
    ranked = top_k_per_group(counts, ["window_start"], [F.desc("n"), F.asc("endpoint")], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "endpoint", "n")


def host_sessions(log: DataFrame, gap: int = 1_800) -> DataFrame:
    """Each host's requests grouped into visits that more than ``gap`` seconds without a request end.

    A host's rows are handled hour by hour, so a very busy host is spread over many tasks.
    What an hour needs from earlier ones, the last request and the last start of a visit, is
    taken from one summary row per hour.  A pause of exactly ``gap`` continues the visit.
    """
    hour = ["host", "_hour"]
    checkpoint_dir(log.sparkSession)
    # Read three times below, so these columns are kept rather than parsed anew each time.
    rows = log.where(F.col("event_time").isNotNull()).select(
        "host", "event_time", "endpoint", "content_size",
        F.floor(F.unix_seconds("event_time") / 3600).alias("_hour")).checkpoint()
    in_hour, hours = Window.partitionBy(*hour).orderBy("event_time"), Window.partitionBy("host").orderBy("_hour")
    last = rows.groupBy(*hour).agg(F.max("event_time").alias("_last")).select(
        *hour, F.lag("_last").over(hours).alias("_before"))
    before = F.coalesce(F.lag("event_time").over(in_hour), "_before")
    pause = F.unix_micros("event_time") - F.unix_micros(before)
    rows = rows.join(last, hour).withColumn(
        "_start", F.when(before.isNull() | (pause > gap * 1_000_000), F.col("event_time")))
    starts = rows.groupBy(*hour).agg(F.max("_start").alias("_last")).select(
        *hour, F.max("_last").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("_open"))
    rows = rows.join(starts, hour).withColumn("session_start", F.coalesce(F.max("_start").over(in_hour), "_open"))
    return rows.groupBy("host", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("requests"),
        F.countDistinct("endpoint").alias("endpoints"),
        F.coalesce(F.sum("content_size"), F.lit(0)).cast("bigint").alias("bytes"))


def late_window_rows(log: DataFrame, delay: int = 600, size: int = 30, slide: int = 10) -> DataFrame:
    """(window_start, window_end, endpoint, late): rows that a stream replayed in arrival order drops.

    When a row arrives, the watermark is the greatest event time that arrived before it, less
    ``delay`` seconds, and the row is dropped from windows that end at or before it.  The
    greatest event time so far is found within ten-minute slices of arrivals and carried on by
    one summary row per slice.
    """
    rows = log.where(F.col("event_time").isNotNull()).select(
        "event_time", "endpoint", "received_at", F.floor(F.unix_seconds("received_at") / 600).alias("_slice"))
    newest = rows.where(F.col("endpoint").isNotNull()).groupBy("_slice", "received_at").agg(F.max("event_time").alias("_t"))
    before = lambda window: F.max("_t").over(window.rowsBetween(Window.unboundedPreceding, -1))
    slices = newest.groupBy("_slice").agg(F.max("_t").alias("_t")).select(
        "_slice", before(Window.orderBy("_slice")).alias("_carried"))
    marks = (newest.withColumn("_within", before(Window.partitionBy("_slice").orderBy("received_at")))
             .join(slices, "_slice").select("_slice", "received_at", F.greatest("_within", "_carried").alias("_newest")))
    windows = rows.where(F.col("endpoint").isNotNull()).join(marks, ["_slice", "received_at"]).where(
        F.col("_newest").isNotNull()).withColumn("w", F.window("event_time", f"{size} seconds", f"{slide} seconds"))
    return (windows.where(F.unix_micros("w.end") <= F.unix_micros("_newest") - delay * 1_000_000)
            .groupBy("w", "endpoint").agg(F.count(F.lit(1)).alias("late"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "endpoint", "late"))


def run_endpoint_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return endpoint_status_counts(clean_log(spark, root))


def run_host_traffic(spark: SparkSession, root: str) -> DataFrame:
    return host_traffic(clean_log(spark, root))


def run_top_endpoints_per_window(spark: SparkSession, root: str) -> DataFrame:
    return top_endpoints_per_window(clean_log(spark, root))


def run_host_sessions(spark: SparkSession, root: str) -> DataFrame:
    return host_sessions(clean_log(spark, root))


def run_stream_window_late_rows(spark: SparkSession, root: str, delay: int = 600) -> DataFrame:
    return late_window_rows(parse_access_log(read_table(spark, root, "access_log")), delay)


def window_counts_sql(rows: str, slide_s: int, size_s: int) -> str:
    k = size_s // slide_s
    return f"""
SELECT to_timestamp(b - j * {slide_s}) AS window_start, to_timestamp(b - j * {slide_s} + {size_s}) AS window_end,
       endpoint, count(*) AS n
FROM (SELECT endpoint, floor(epoch(event_time) / {slide_s}) * {slide_s} AS b FROM ({rows})
      WHERE event_time IS NOT NULL AND endpoint IS NOT NULL) r, range(0, {k}) w(j)
GROUP BY ALL
"""


def host_sessions_sql(rows: str) -> str:
    return f"""
WITH r AS (SELECT * FROM ({rows}) WHERE event_time IS NOT NULL),
p AS (SELECT *, lag(event_time) OVER (PARTITION BY host ORDER BY event_time) AS before FROM r),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR event_time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY host ORDER BY event_time) AS visit FROM p)
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       count(DISTINCT endpoint) AS endpoints, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes
FROM s GROUP BY host, visit
"""


ENDPOINT_STATUS_COUNTS_SQL = f"""
SELECT endpoint, status, count(*) AS n FROM ({INGEST_ACCESS_LOGS_SQL}) GROUP BY endpoint, status
"""

HOST_TRAFFIC_SQL = f"""
SELECT host, count(*) AS requests, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes,
       count(DISTINCT endpoint) AS endpoints, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({INGEST_ACCESS_LOGS_SQL}) GROUP BY host
"""

TOP_ENDPOINTS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, endpoint, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, endpoint) AS rank
  FROM ({window_counts_sql(INGEST_ACCESS_LOGS_SQL, 3600, 10800)})
) WHERE rank <= 5
"""

HOST_SESSIONS_SQL = host_sessions_sql(INGEST_ACCESS_LOGS_SQL)

STREAM_WINDOW_LATE_ROWS_SQL = f"""
WITH r AS (SELECT received_at, event_time, endpoint FROM ({PARSED_ACCESS_LOG_SQL})
           WHERE event_time IS NOT NULL AND endpoint IS NOT NULL),
m AS (SELECT received_at, max(max(event_time)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 10 MINUTE AS mark FROM r GROUP BY received_at),
w AS (SELECT endpoint, mark, floor(epoch(event_time) / 10) * 10 - j * 10 AS b
      FROM r JOIN m ON r.received_at = m.received_at, range(0, 3) w(j))
SELECT to_timestamp(b) AS window_start, to_timestamp(b + 30) AS window_end, endpoint, count(*) AS late
FROM w WHERE to_timestamp(b + 30) <= mark GROUP BY b, endpoint
"""
