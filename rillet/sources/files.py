"""Text and delimited file readers and writers."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Writing keeps every space; the CSV writer trims by default.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table as written.

    The table is read back with the schema it was written with, so a table
    with no rows (and so no files to infer a schema from) reads as empty.
    """
    write_parquet(df, path, partition_by, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_if_any(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet rows at ``path``; empty if nothing has been written there yet.

    Only a missing path counts as that: any other failure to read is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def escape_line(text: Column | str) -> Column:
    """Text that fits one line: line breaks and percent signs as %0A, %0D and %25."""
    out = F.replace(text, F.lit("%"), F.lit("%25"))
    return F.replace(F.replace(out, F.lit("\n"), F.lit("%0A")), F.lit("\r"), F.lit("%0D"))


def unescape_line(text: Column | str) -> Column:
    """The text that :func:`escape_line` was given."""
    out = F.replace(F.replace(text, F.lit("%0A"), F.lit("\n")), F.lit("%0D"), F.lit("\r"))
    return F.replace(out, F.lit("%25"), F.lit("%"))


def parse_records(lines: DataFrame, sep: str, schema: str, column: str = "value") -> DataFrame:
    """Split each text line on the literal separator ``sep`` and cast the fields, by
    position, to the declared ``schema`` ("name type, ...").  A missing or
    unparsable field is null; fields beyond the schema are ignored."""
    parts = F.split(F.col(column), re.escape(sep))
    fields = StructType.fromDDL(schema).fields
    return lines.select(*[F.get(parts, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])


def write_lines(lines: Column, df: DataFrame, path: str, mode: str = "errorifexists", line_sep: str = "\n",
                compression: str = "none") -> str:
    """Write one text line per row; lines are UTF-8 part files, compressed if asked."""
    df.select(lines.alias("value")).write.mode(mode).text(path, compression=compression, lineSep=line_sep)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    encoding: str = "UTF-8", quote: str | None = '"', quote_all: bool = False,
                    line_sep: str = "\n", mode: str = "errorifexists") -> str:
    """Write delimited text; nulls are empty fields, spaces are kept.

    ``quote=None`` writes fields as they are, with no quoting at all.
    """
    writer = (df.write.mode(mode).options(**_KEEP_SPACES)
              .option("sep", sep).option("header", str(header).lower())
              .option("encoding", encoding).option("lineSep", line_sep)
              .option("quote", "\u0000" if quote is None else quote)
              .option("escape", "\\" if quote is None else quote).option("quoteAll", str(quote_all).lower()))
    writer.csv(path)
    return path


def scan_delimited(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
                   header: bool = False, infer: bool = False, encoding: str = "UTF-8",
                   quote: str | None = '"', null_value: str = "", multiline: bool = False) -> DataFrame:
    """Read delimited text with a declared schema (possibly covering only the leading
    fields) or with names from the header and inferred types.  Malformed rows keep
    their parsable fields (permissive mode); ``quote=None`` turns quoting off, as a
    multi-character separator such as "::" needs, and ``multiline`` lets quoted fields hold
    line breaks.  A quote within a quoted field is doubled."""
    reader = (spark.read.options(**_KEEP_SPACES).option("sep", sep)
              .option("header", str(header).lower()).option("encoding", encoding)
              .option("mode", "PERMISSIVE").option("quote", "" if quote is None else quote)
              .option("escape", '"').option("multiLine", str(multiline).lower())
              .option("nullValue", null_value))
    if schema:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
