"""Parsing of Common Log Format lines (with an optional combined-format suffix)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English three-letter month names, as they appear in log time stamps.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# A whole line: host ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD path[ PROTOCOL]" status size[ anything]
ACCESS_LINE_PATTERN = (
    r"(?s)^(\S+) (\S+) (\S+) "
    r"\[(\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] "
    r"\"(\S+) (\S+)(?: (\S+))?\" "
    r"(\d{3}) (\d+|-)"
    r"(?: .*)?\z"
)

# The captured groups, rewritten as one space-separated record.  No group can
# hold a space, so splitting that record on single spaces recovers them; an
# absent protocol leaves an empty field.
_RECORD = "$1 $4 $5 $6 $7 $8 $9 $10"

PARSED_FIELDS = ["host", "event_time", "method", "endpoint", "protocol", "status", "content_size"]


def parse_access_line(line: str | Column) -> Column:
    """Struct of the parsed request fields, or null when the line does not parse.

    A single rewrite both matches the line and extracts every field, instead
    of one regular-expression pass per field.  A matching line always becomes
    a strictly shorter record (its ident, user, brackets and quotes are
    dropped), so "the record differs from the line" means "the line matched".
    A line parses when the whole line matches, the stamp is a real time and
    the size fits a long.
    """
    line = F.col(line) if isinstance(line, str) else line
    record = F.regexp_replace(line, ACCESS_LINE_PATTERN, _RECORD)
    parts = F.split(record, " ")
    event_time = F.try_to_timestamp(
        F.concat_ws(" ", F.get(parts, 1), F.get(parts, 2)), F.lit("dd/MMM/yyyy:HH:mm:ss Z")
    )
    size_text = F.get(parts, 7)
    size = F.when(size_text == "-", F.lit(None).cast("bigint")).otherwise(size_text.try_cast("bigint"))
    fields = F.struct(
        F.get(parts, 0).alias("host"),
        event_time.alias("event_time"),
        F.get(parts, 3).alias("method"),
        F.get(parts, 4).alias("endpoint"),
        F.nullif(F.get(parts, 5), F.lit("")).alias("protocol"),
        F.get(parts, 6).try_cast("int").alias("status"),
        size.alias("content_size"),
    )
    ok = (record != line) & event_time.isNotNull() & ((size_text == "-") | size.isNotNull())
    return F.when(ok, fields)


def with_parsed_line(df: DataFrame, line: str = "line", name: str = "_p") -> DataFrame:
    """``df`` with the parsed struct of ``line`` as column ``name`` (null when the line
    does not parse), computed once per row.

    The struct is built in a projection, where Spark evaluates the shared
    regular-expression rewrite once for all fields.  It is then passed through
    a one-element generator: the optimizer treats a generator's output as a new
    column, so a later filter on the parsed fields stays above it instead of
    being pushed down as a fresh copy of the whole parse.
    """
    staged = f"{name}_staged"
    return (df.select("*", parse_access_line(line).alias(staged))
            .select("*", F.explode(F.array(F.col(staged))).alias(name)).drop(staged))
