"""Log files that are still being written, as a table or as a stream of lines.

A line is delivered once its line feed is there.  Only a line feed ends a line; all other
characters stay, and bytes that aren't UTF-8 become replacement characters.  Files may only
grow, and a name isn't used again for another file.

Large files are cut into blocks of bytes that tasks read side by side, and small files share a
task.  A line belongs to the block that holds its first byte, and is numbered within it;
:func:`with_line_numbers` turns that into its number within the file.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

BLOCK_LINES_SCHEMA = "source_file string, block bigint, line_in_block bigint, line string"
ARROW_SCHEMA = pa.schema([("source_file", pa.string()), ("block", pa.int64()), ("line_in_block", pa.int64()),
                          ("line", pa.string())])
BATCH_LINES, BATCH_BYTES = 10_000, 8 << 20


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder)


def complete_bytes(file: pa.NativeFile, size: int, step: int = 1 << 16) -> int:
    """Bytes of the file up to and including its last line feed, looked for from the end."""
    while size > 0:
        start = max(0, size - step)
        file.seek(start)
        found = file.read(size - start).rfind(b"\n")
        if found >= 0:
            return start + found + 1
        size = start
    return 0


def block_lines(file: io.BufferedIOBase, start: int, end: int) -> Iterator[bytes]:
    """The lines whose first byte lies in [start, end), without their line feeds."""
    at = start
    if start:  # the byte before tells whether a line begins here; otherwise it belongs to an earlier block
        file.seek(start - 1)
        skipped = file.readline(end - start + 1)
        at = start - 1 + len(skipped) if skipped.endswith(b"\n") else end
    while at < end:
        line = file.readline()
        at += len(line)
        yield line[:-1]


class LogFiles:
    """What the table and the stream share: finding complete lines, dealing blocks, reading them."""

    def __init__(self, folder: str, block_bytes: int):
        self.folder, self.block_bytes, self.known = folder, block_bytes, {}

    def ends(self) -> dict[str, int]:
        """Complete bytes of every file under the folder, by its path from there."""
        system, base = open_folder(self.folder)
        found = system.get_file_info(FileSelector(base, recursive=True))
        sizes = {f.path[len(base):].lstrip("/"): (f.path, f.size) for f in found if f.type == FileType.File}

        def end(name: str) -> int:
            path, size = sizes[name]
            seen, complete = self.known.get(name, (-1, 0))
            if seen != size:
                with system.open_input_file(path) as file:
                    complete = complete_bytes(file, size)
                self.known[name] = size, complete
            return complete

        names = sorted(sizes)
        with ThreadPoolExecutor(16) as pool:
            return dict(zip(names, pool.map(end, names)))

    def deal(self, start: dict[str, int], end: dict[str, int]) -> list[InputPartition]:
        """Tasks of about ``block_bytes`` each, as lists of (file, first byte, end)."""
        tasks, room = [[]], self.block_bytes
        for name, last in end.items():
            first = start.get(name, 0)
            if last < first:
                raise ValueError(f"{name} is shorter than what was already read of it")
            for at in range(first, last, self.block_bytes):
                stop = min(last, at + self.block_bytes)
                if stop - at > room:
                    tasks.append([])
                    room = self.block_bytes
                tasks[-1].append((name, at, stop))
                room -= stop - at
        return [InputPartition(task) for task in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(self.folder)
        rows, size = [], 0
        for name, start, end in partition.value:
            with system.open_input_file(f"{base.rstrip('/')}/{name}") as raw, io.BufferedReader(raw, 1 << 20) as file:
                for number, line in enumerate(block_lines(file, start, end), 1):
                    rows.append((name, start, number, line.decode("utf-8", "replace")))
                    size += len(line)
                    if len(rows) >= BATCH_LINES or size >= BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
        if rows:
            yield as_batch(rows)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_SCHEMA)], schema=ARROW_SCHEMA)


class LogFilesTable(LogFiles, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.deal({}, self.ends())


class LogFilesStream(LogFiles, DataSourceStreamReader):
    """The offset holds the bytes read of each file, so it grows with the number of files."""

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.ends()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.deal(start, end)


class GrowingLogs(DataSource):
    """Format ``growing_logs``; options: path, and block_bytes (64 MB), the bytes that a task reads."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return BLOCK_LINES_SCHEMA

    def settings(self) -> tuple[str, int]:
        return self.options["path"], int(self.options.get("block_bytes", 64 << 20))

    def reader(self, schema) -> DataSourceReader:
        return LogFilesTable(*self.settings())

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LogFilesStream(*self.settings())


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, line) of all lines read so far, numbered from 1 within each file.

    Only the blocks' counts of lines are put in order, one row for each block.
    """
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("source_file", "block").agg(F.count(F.lit(1)).alias("_n"))
              .select("source_file", "block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (lines.join(blocks, ["source_file", "block"])
            .select("source_file", (F.col("_before") + F.col("line_in_block")).alias("line_no"), "line"))


def read_log_lines(spark: SparkSession, folder: str, block_bytes: int = 64 << 20) -> DataFrame:
    """Every complete line of the files under ``folder``, with its file and number."""
    spark.dataSource.register(GrowingLogs)
    return with_line_numbers(spark.read.format("growing_logs").option("block_bytes", block_bytes).load(folder))
