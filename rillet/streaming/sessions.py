"""Visits of each client host, reported from the live log once they are certainly over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.logs import host_sessions_sql
from rillet.sources.ingest import INGEST_ACCESS_LOGS_SQL, parse_access_log
from rillet.streaming.logs import await_stream, log_stream, read_sink, stream_paths

SESSION_COLUMNS = ["host", "session_start", "session_end", "requests", "endpoints", "bytes"]


def closed_sessions(raw: DataFrame, gap: int = 1_800, delay: int = 21_600) -> DataFrame:
    """Sessions of a stream of log rows (source_file, received_at, line) that arrive in order of received_at.

    A session ends when its host makes no request for more than ``gap`` seconds.  Rows received
    more than ``delay`` seconds after their event are left out.  A session is given out once
    rows arrive that were received more than ``gap`` plus ``delay`` after its last request, since
    only late rows could then still belong to it.  Repeated deliveries count once: they either
    meet the row they repeat in the state, which reaches back ``delay``, or are late themselves.

    The watermark has to follow the time of receipt, while sessions are made of event times.
    Each row is therefore doubled: its twin carries the time of receipt in the column that the
    watermark reads, and goes no further.
    """
    twins = F.inline(F.array(F.struct(F.col("event_time").alias("at"), F.col("received_at").alias("arrived")),
                             F.struct(F.col("received_at").alias("at"), F.lit(None).cast("timestamp").alias("arrived"))))
    rows = (parse_access_log(raw).select("source_file", "line", "host", "endpoint", "content_size", twins)
            .where(F.col("at").isNotNull()).withWatermark("at", f"{delay} seconds 1 millisecond"))
    # A condition on the twin alone would be applied before the watermark is taken, so it is one with lateness.
    waited = F.coalesce(F.unix_micros("arrived") - F.unix_micros("at"), F.lit((delay + 1) * 1_000_000))
    requests = rows.where(waited <= delay * 1_000_000).dropDuplicates(["source_file", "arrived", "line", "at"])
    return (requests.groupBy("host", F.session_window("at", f"{gap} seconds").alias("w"))
            .agg(F.max("at").alias("session_end"), F.count(F.lit(1)).alias("requests"),
                 F.size(F.collect_set("endpoint")).cast("long").alias("endpoints"),
                 F.coalesce(F.sum("content_size"), F.lit(0)).alias("bytes"))
            .withColumn("session_start", F.col("w.start")).select(*SESSION_COLUMNS))


def run_stream_host_sessions(spark: SparkSession, root: str, gap: int = 1_800, delay: int = 21_600, out: str | None = None,
                             glob: str = "access_log.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Follow the log files that have arrived in ``root``, and return all sessions closed so far.

    With ``out``, a later call goes on where this one stopped.
    """
    sink, ckpt = stream_paths(spark, "host_sessions", root, out)
    sessions = closed_sessions(log_stream(spark, root, glob, files_per_batch), gap, delay)
    await_stream(sessions.writeStream.format("parquet").outputMode("append").option("path", sink)
                 .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    return read_sink(spark, sink, sessions.schema).select(*SESSION_COLUMNS)


# The log read at once: sessions of the rows that were not late, as far as they are closed.
STREAM_HOST_SESSIONS_SQL = f"""
SELECT s.* FROM ({host_sessions_sql(f"SELECT * FROM ({INGEST_ACCESS_LOGS_SQL}) WHERE received_at <= event_time + INTERVAL 6 HOUR")}) s
WHERE session_end + INTERVAL 390 MINUTE < (SELECT max(received_at) FROM access_log)
"""
