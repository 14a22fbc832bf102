"""Lines of log files that are still being written, collected as they are completed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.sources.log_files import BLOCK_LINES_SCHEMA, GrowingLogs, with_line_numbers
from rillet.streaming.logs import await_stream, read_sink, stream_paths


def follow_log_lines(spark: SparkSession, folder: str, out: str | None = None, block_bytes: int = 64 << 20) -> DataFrame:
    """Collect the lines completed since the last call, and return all collected so far.

    The rows are those of :func:`rillet.sources.log_files.read_log_lines` over the same files.
    With ``out``, a later process goes on at the first unread line.
    """
    spark.dataSource.register(GrowingLogs)
    sink, ckpt = stream_paths(spark, "log_lines", folder, out)
    lines = spark.readStream.format("growing_logs").option("block_bytes", block_bytes).load(folder)
    await_stream(lines.writeStream.format("parquet").outputMode("append").option("path", sink)
                 .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    return with_line_numbers(read_sink(spark, sink, BLOCK_LINES_SCHEMA))
