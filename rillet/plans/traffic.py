"""Daily traffic tables that late log files correct.

Each rotated log file is a batch that is merged into a stored summary as a whole.  A day's
figures are put together from the summaries of all files, so a file that arrives late, with
requests of earlier days, corrects them without the other files being read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.merging import MergedTable
from rillet.session import workspace
from rillet.sources.ingest import INGEST_ACCESS_LOGS_SQL, ingest_access_logs
from rillet.sources.tables import read_table

HOST_DAYS_SCHEMA = ("day date, host string, requests bigint, errors bigint, bytes bigint, last_received timestamp")
HOST_SKETCHES_SCHEMA = "day date, hosts binary"
SKETCH_BITS = 14  # 2**14 registers of a byte: a standard error of 0.8 percent


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def parsed_days(rows: DataFrame) -> DataFrame:
    """The distinct requests of some log files with their UTC ``day``; the file is the ``batch_id``."""
    log = ingest_access_logs(rows)[0].where(F.col("event_time").isNotNull())
    return log.withColumns({"day": utc_day("event_time"), "batch_id": F.col("source_file")})


def host_days(rows: DataFrame, by: list[str]) -> DataFrame:
    """One row per file, day and host, so that distinct hosts can be counted exactly after any merge."""
    return parsed_days(rows).groupBy("day", "host", *by).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("errors"),
        F.coalesce(F.sum("content_size"), F.lit(0)).alias("bytes"), F.max("received_at").alias("last_received"))


def combine_host_days(summaries: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("requests", "errors", "bytes")]
    return summaries.groupBy("day", "host").agg(*sums, F.max("last_received").alias("last_received"))


def host_sketches(rows: DataFrame, by: list[str]) -> DataFrame:
    """One sketch of the distinct hosts per file and day."""
    return parsed_days(rows).groupBy("day", *by).agg(F.hll_sketch_agg("host", SKETCH_BITS).alias("hosts"))


def combine_sketches(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day").agg(F.hll_union_agg("hosts").alias("hosts"))


def traffic_table(path: str) -> MergedTable:
    return MergedTable(path, HOST_DAYS_SCHEMA, host_days, combine_host_days)


def sketch_table(path: str) -> MergedTable:
    return MergedTable(path, HOST_SKETCHES_SCHEMA, host_sketches, combine_sketches)


def merge_log_files(table: MergedTable, log: DataFrame) -> bool:
    """Merge the log files whose rows (source_file, received_at, line) are given; False if nothing was new.

    A file has to be delivered whole.  One that was merged before counts again only if it now has
    more rows, and then takes the place of what it held.
    """
    files = log.groupBy("source_file").agg(F.lpad(F.count(F.lit(1)).cast("string"), 20, "0").alias("version"))
    return table.merge(log.join(files, "source_file").withColumn("batch_id", F.col("source_file")))


def daily_traffic(spark: SparkSession, table: MergedTable) -> DataFrame:
    """(day, requests, hosts, errors, bytes, last_received) over all merged files."""
    return combine_host_days(table.live(spark)).groupBy("day").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("hosts"), F.sum("errors").alias("errors"),
        F.sum("bytes").alias("bytes"), F.max("last_received").alias("last_received"))


def distinct_hosts(spark: SparkSession, table: MergedTable) -> DataFrame:
    """(period, period_start, hosts): estimates for each day and for each week from Monday to Sunday.

    Weeks unite the sketches of their days, so a host seen on several days counts once.
    """
    start = F.when(F.col("period") == "week", F.trunc("day", "week")).otherwise(F.col("day"))
    return (combine_sketches(table.live(spark)).withColumn("period", F.explode(F.array(F.lit("day"), F.lit("week"))))
            .groupBy("period", start.alias("period_start"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts")))


def _table_path(spark: SparkSession, name: str, root: str, table: str | None) -> str:
    return table or workspace(spark, name, hashlib.sha1(root.encode()).hexdigest()[:16])


def run_daily_traffic_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge new log files of ``root`` into the daily traffic at ``table`` (by default one per source
    folder in the workspace) and return all days."""
    merged = traffic_table(_table_path(spark, "daily_traffic", root, table))
    merge_log_files(merged, read_table(spark, root, "access_log"))
    return daily_traffic(spark, merged)


def run_merged_daily_hosts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge new log files of ``root`` into the host sketches at ``table`` (by default one per source
    folder in the workspace) and return the estimates of all days and weeks."""
    merged = sketch_table(_table_path(spark, "daily_hosts", root, table))
    merge_log_files(merged, read_table(spark, root, "access_log"))
    return distinct_hosts(spark, merged)


DAILY_TRAFFIC_TABLE_SQL = f"""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) FILTER (status BETWEEN 500 AND 599) AS errors, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes,
       max(received_at) AS last_received
FROM ({INGEST_ACCESS_LOGS_SQL}) WHERE event_time IS NOT NULL GROUP BY day
"""
