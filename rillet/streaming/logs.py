"""Streaming access-log analytics: parsed append sink, running status counts and
sliding-window endpoint counts, each resumable from its checkpoint.

Complete-mode results are written by ``foreachBatch`` into a Parquet table
partitioned by (epoch, attempt), each followed by a commit record; the latest
committed epoch is the current result.  A batch replayed after a restart writes
a new attempt of the same epoch with the same content, so nothing is deleted,
nothing is counted twice, and a half-written attempt is never read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillet.functions.logs import PARSED_FIELDS, with_parsed_line
from rillet.operators.ranking import with_row_index
from rillet.plans.logs import window_counts_sql, window_endpoint_counts
from rillet.session import workspace
from rillet.sources.files import read_parquet_if_any, unescape_line
from rillet.sources.ingest import PARSED_ACCESS_LOG_SQL, parse_access_log
from rillet.sources.tables import ACCESS_LOG_SCHEMA

STREAM_COLUMNS = [*PARSED_FIELDS, "received_at", "line"]
RANKED_WINDOWS_SCHEMA = "rank bigint, window_start timestamp, window_end timestamp, endpoint string, n bigint"


def log_stream(spark: SparkSession, folder: str, glob: str = "access_log.parquet",
               files_per_batch: int | None = None) -> DataFrame:
    """Raw log rows of the Parquet files in ``folder`` matching ``glob``, as a stream."""
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def text_log_stream(spark: SparkSession, folder: str, glob: str = "*", files_per_batch: int | None = None,
                    escaped: bool = False) -> DataFrame:
    """The lines of the plain text log files in ``folder`` matching ``glob``, as a stream.

    ``escaped`` says that the files were written with :func:`rillet.sources.files.escape_line`.
    """
    reader = spark.readStream.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    line = F.col("value")
    return reader.text(folder).select((unescape_line(line) if escaped else line).alias("line"))


def parsed_stream(raw: DataFrame) -> DataFrame:
    """Every row with its parsed fields; unparsable lines keep null fields."""
    return parse_access_log(raw).select(*STREAM_COLUMNS)


def stamp_ingest_time(rows: DataFrame, name: str = "ingested_at") -> DataFrame:
    """Stamp each row with the time it is processed (the micro-batch's time in a stream)."""
    return rows.withColumn(name, F.current_timestamp())


def status_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


# ---- sinks --------------------------------------------------------------------------

COMMIT_SCHEMA = "epoch bigint, attempt string"


def epoch_table_writer(path: str, transform=None):
    """foreachBatch function writing each complete result as a new (epoch, attempt) partition
    of ``path``/results, then a commit record (epoch, attempt) to ``path``/commits."""
    attempt = uuid.uuid4().hex

    def write(batch: DataFrame, epoch: int) -> None:
        out = transform(batch) if transform else batch
        (out.withColumn("_epoch", F.lit(epoch)).withColumn("_attempt", F.lit(attempt))
         .write.mode("append").partitionBy("_epoch", "_attempt").parquet(f"{path}/results"))
        (batch.sparkSession.createDataFrame([(epoch, attempt)], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{path}/commits"))

    return write


def latest_epoch(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The most recent committed complete result written by :func:`epoch_table_writer`.

    The newest committed (epoch, attempt) is one value read from the small
    commit log; filtering the results on it is a static partition filter, so
    only that partition's files are read, however many epochs the table holds.
    An attempt that failed before its commit is never read.  A stream that has
    not completed a batch yet has no result, and it is empty (``schema``).
    """
    commits = read_parquet_if_any(spark, f"{path}/commits", COMMIT_SCHEMA)
    last = commits.agg(F.max(F.struct("epoch", "attempt")).alias("m")).first().m
    if last is None:
        return spark.createDataFrame([], schema)
    table = spark.read.parquet(f"{path}/results")
    chosen = (F.col("_epoch") == F.lit(last["epoch"])) & (F.col("_attempt") == F.lit(last["attempt"]))
    return table.where(chosen).drop("_epoch", "_attempt")


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows an append-mode file sink has committed, empty before its first batch."""
    return read_parquet_if_any(spark, path, schema)


def rank_windows(batch: DataFrame) -> DataFrame:
    """All windows ranked together by n desc, window_start, endpoint, without a one-task sort."""
    order = [F.desc("n"), F.asc("window_start"), F.asc("endpoint")]
    ranked = with_row_index(batch, order, "_i")
    return ranked.select((F.col("_i") + 1).alias("rank"), "window_start", "window_end", "endpoint", "n")


def await_stream(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def start_parse_sink(raw: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return (parsed_stream(raw).writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_complete(result: DataFrame, name: str, sink: str, checkpoint: str, transform=None) -> StreamingQuery:
    return (result.writeStream.outputMode("complete").queryName(name)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(epoch_table_writer(sink, transform))
            .trigger(availableNow=True).start())


# ---- jobs ---------------------------------------------------------------------------

def stream_paths(spark: SparkSession, name: str, root: str, out: str | None = None) -> tuple[str, str]:
    """Sink and checkpoint of a stream job over ``root``.

    Under ``out`` they are stable, so a stream stopped in one process resumes in
    the next; nothing there is ever deleted, only appended to.  Without ``out``
    they sit in this process's workspace, where a second run over the same
    folder resumes from the checkpoint instead of starting again.
    """
    if out:
        return f"{out.rstrip('/')}/table", f"{out.rstrip('/')}/checkpoint"
    source = hashlib.sha1(root.encode()).hexdigest()[:16]
    return (workspace(spark, "streams", name, source, "table"),
            workspace(spark, "streams", name, source, "checkpoint"))


def run_stream_access_log_parse(spark: SparkSession, root: str, out: str | None = None,
                                glob: str = "access_log.parquet") -> DataFrame:
    sink, ckpt = stream_paths(spark, "access_log_parsed", root, out)
    raw = log_stream(spark, root, glob)
    await_stream(start_parse_sink(raw, sink, ckpt))
    return read_sink(spark, sink, parsed_stream(raw).schema).select(*STREAM_COLUMNS)


def run_stream_status_counts(spark: SparkSession, root: str, out: str | None = None,
                             glob: str = "access_log.parquet") -> DataFrame:
    sink, ckpt = stream_paths(spark, "status_counts", root, out)
    result = status_counts(parsed_stream(log_stream(spark, root, glob)))
    await_stream(start_complete(result, "status_counts", sink, ckpt))
    return latest_epoch(spark, sink, result.schema)


def count_text_log_statuses(spark: SparkSession, folder: str, out: str, glob: str = "*",
                            files_per_batch: int | None = None, escaped: bool = False) -> DataFrame:
    """Count the statuses of all text log files that have arrived in ``folder``, and stop.

    The sink and the checkpoint lie under ``out``: a later call counts only the files that
    arrived since, and returns the result over all of them.
    """
    sink, ckpt = stream_paths(spark, "text_status_counts", folder, out)
    lines = with_parsed_line(text_log_stream(spark, folder, glob, files_per_batch, escaped))
    result = status_counts(lines.select(F.col("_p.status").alias("status")))
    await_stream(start_complete(result, "text_status_counts", sink, ckpt))
    return latest_epoch(spark, sink, result.schema)


def run_stream_endpoint_windows(spark: SparkSession, root: str, out: str | None = None,
                                glob: str = "access_log.parquet") -> DataFrame:
    sink, ckpt = stream_paths(spark, "endpoint_windows", root, out)
    result = window_endpoint_counts(parsed_stream(log_stream(spark, root, glob)))
    await_stream(start_complete(result, "endpoint_windows", sink, ckpt))
    return latest_epoch(spark, sink, result.schema)


def run_stream_top_endpoints(spark: SparkSession, root: str, out: str | None = None,
                             glob: str = "access_log.parquet") -> DataFrame:
    sink, ckpt = stream_paths(spark, "top_endpoints", root, out)
    counts = window_endpoint_counts(parsed_stream(log_stream(spark, root, glob)))
    await_stream(start_complete(counts, "top_endpoints", sink, ckpt, rank_windows))
    return latest_epoch(spark, sink, RANKED_WINDOWS_SCHEMA)


def run_stream_top_endpoints_ingest_time(spark: SparkSession, root: str, out: str | None = None,
                                         glob: str = "access_log.parquet") -> DataFrame:
    """Windows over the time each row is processed, not the time in the line."""
    sink, ckpt = stream_paths(spark, "top_endpoints_ingest_time", root, out)
    stamped = stamp_ingest_time(parsed_stream(log_stream(spark, root, glob)))
    counts = window_endpoint_counts(stamped, "ingested_at")
    await_stream(start_complete(counts, "top_endpoints_ingest_time", sink, ckpt, rank_windows))
    return latest_epoch(spark, sink, RANKED_WINDOWS_SCHEMA)


def run_stream_endpoint_windows_watermarked(spark: SparkSession, root: str, delay: str = "10 minutes",
                                            size: str = "30 seconds", slide: str = "10 seconds",
                                            out: str | None = None, glob: str = "access_log.parquet") -> DataFrame:
    """Append finished windows; rows later than ``delay`` behind the newest event are dropped."""
    sink, ckpt = stream_paths(spark, "endpoint_windows_watermarked", root, out)
    parsed = parsed_stream(log_stream(spark, root, glob)).withWatermark("event_time", delay)
    result = window_endpoint_counts(parsed, "event_time", size, slide)
    query = (result.writeStream.format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
    await_stream(query)
    return read_sink(spark, sink, result.schema).select("window_start", "window_end", "endpoint", "n")


# ---- result SQL (DuckDB) over the table read at once ---------------------------------

STREAM_ACCESS_LOG_PARSE_SQL = f"""
SELECT host, event_time, method, endpoint, protocol, status, content_size, received_at, line
FROM ({PARSED_ACCESS_LOG_SQL})
"""

STREAM_STATUS_COUNTS_SQL = f"SELECT status, count(*) AS n FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY status"

STREAM_ENDPOINT_WINDOWS_SQL = window_counts_sql(PARSED_ACCESS_LOG_SQL, 10, 30)

STREAM_TOP_ENDPOINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, window_start, endpoint) AS rank, window_start, window_end, endpoint, n
FROM ({STREAM_ENDPOINT_WINDOWS_SQL})
"""
