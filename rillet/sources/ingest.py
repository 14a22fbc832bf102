"""Ingestion jobs: validate raw rows, quarantine the bad ones with a reason, drop
repeated deliveries and write clean tables.

Every ``ingest_*`` function returns ``(clean, quarantine)`` DataFrames for use in
other plans.  The ``run_*`` jobs read each raw table once: :func:`triage` marks
every row clean or quarantined in a single pass, and both sides are written as
one table partitioned by ``outcome``, so a large raw table is not scanned a
second time for its few bad rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.adjacency import adjacency_tokens, all_integer_tokens
from rillet.functions.logs import PARSED_FIELDS, parse_access_line, with_parsed_line
from rillet.functions.numeric import to_cents
from rillet.session import output
from rillet.sources.files import write_table
from rillet.sources.tables import read_table

READING_KINDS = ["TMAX", "TMIN", "PRCP", "SNOW"]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Name of the first failed check, null when all pass."""
    reason = None
    for ok, name in checks:
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return reason


class Rules:
    """How a raw table is ingested: the reason a row is rejected (null when it passes),
    the clean columns computed from a passing row (name to expression, in output
    order), and whether exact repeats of passing rows collapse to one."""

    def __init__(self, reason: Column, clean: dict[str, Column], dedupe: bool):
        self.reason, self.clean, self.dedupe = reason, clean, dedupe

    @property
    def clean_names(self) -> list[str]:
        return list(self.clean)

    def clean_columns(self) -> list[Column]:
        return [c.alias(name) for name, c in self.clean.items()]


def _same(*names: str) -> dict[str, Column]:
    """Clean columns copied unchanged from the raw row."""
    return {n: F.col(n) for n in names}


def _split(raw: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    tagged = raw.withColumn("reason", rules.reason)
    clean = tagged.where(F.col("reason").isNull()).select(*rules.clean_columns())
    quarantine = tagged.where(F.col("reason").isNotNull())
    return (clean.dropDuplicates() if rules.dedupe else clean), quarantine


def triage(raw: DataFrame, rules: Rules) -> DataFrame:
    """Every raw row marked ``clean`` or ``quarantine`` in ``outcome``, from one read.

    Clean rows carry the clean columns; with ``rules.dedupe`` exact repeats of
    them collapse to one row.  Quarantined rows carry ``reason`` and the
    delivered row in the struct column ``raw``, once for every time it was
    delivered.  ``copies`` counts the delivered rows each output row stands for, so
    the copies of all rows add up to the input row count.  With ``rules.dedupe``
    repeats are found by one hash aggregate over the raw columns, which combines
    copies before the shuffle; a row number keeps bad rows apart in it, so a bad row
    repeated a great many times is spread over all tasks.
    """
    cols = raw.columns
    tagged = raw.select(*cols, rules.reason.alias("reason"))
    if rules.dedupe:
        apart = F.when(F.col("reason").isNotNull(), F.monotonically_increasing_id())
        tagged = tagged.withColumn("_apart", apart).groupBy(*cols, "reason", "_apart").agg(
            F.count(F.lit(1)).alias("copies"))
    else:
        tagged = tagged.withColumn("copies", F.lit(1).cast("bigint"))
    bad = F.col("reason").isNotNull()
    clean = [F.when(~bad, c).alias(name) for name, c in rules.clean.items()]
    return tagged.select(
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")).alias("outcome"),
        *clean, "reason",
        F.when(bad, F.struct(*[F.col(c) for c in cols])).alias("raw"),
        "copies",
    )


# ---- ratings ------------------------------------------------------------------------

def rating_is_valid(rating: str = "rating") -> Column:
    return F.coalesce(F.col(rating).between(1, 5), F.lit(False))


def rating_rules() -> Rules:
    """Valid: ids present, rating an integer in 1..5, rated_at present.

    Exact repeats collapse; re-ratings stay separate rows.
    """
    return Rules(_first_failure([
        (F.col("user_id").isNotNull(), "user_id missing"),
        (F.col("movie_id").isNotNull(), "movie_id missing"),
        (rating_is_valid(), "rating not in 1..5"),
        (F.col("rated_at").isNotNull(), "rated_at missing"),
    ]), _same("user_id", "movie_id", "rating", "rated_at"), dedupe=True)


def ingest_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split(raw, rating_rules())


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Rows that pass the ingestion checks, repeats kept."""
    return raw.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                     & rating_is_valid() & F.col("rated_at").isNotNull())


# ---- people -------------------------------------------------------------------------

def people_rules() -> Rules:
    return Rules(_first_failure([(F.col("person_id").isNotNull(), "person_id missing")]),
                 _same("person_id", "name", "age", "friends"), dedupe=True)


def ingest_people(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split(raw, people_rules())


# ---- purchases ----------------------------------------------------------------------

def purchase_rules() -> Rules:
    """Amounts become exact cents; repeated lines are kept, as they may be real."""
    return Rules(_first_failure([(F.col("amount").isNotNull(), "amount missing")]),
                 {**_same("customer_id", "order_id"), "amount": to_cents("amount")}, dedupe=False)


def ingest_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split(raw, purchase_rules())


# ---- weather readings ---------------------------------------------------------------

def observation_date(obs_date: str = "obs_date") -> Column:
    """yyyymmdd as a date, null unless it is a real calendar date."""
    text = F.col(obs_date).cast("string")
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(F.date_format(parsed, "yyyyMMdd") == text, parsed)


def reading_rules() -> Rules:
    date = observation_date()
    return Rules(_first_failure([
        (F.coalesce(F.col("kind").isin(READING_KINDS), F.lit(False)), "kind not an element code"),
        (date.isNotNull(), "obs_date not a calendar date"),
        (F.col("value").isNotNull(), "value missing"),
    ]), {**_same("station_id"), "obs_date": date,
         **_same("kind", "value", "m_flag", "q_flag", "s_flag", "obs_time")}, dedupe=True)


def ingest_weather_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split(raw, reading_rules())


# ---- access logs --------------------------------------------------------------------

def parse_access_log(raw: DataFrame) -> DataFrame:
    """Every row with its parsed fields; unparsable lines keep nulls."""
    parsed = with_parsed_line(raw, "line", "_p")
    return parsed.select(*[F.col(f"_p.{f}").alias(f) for f in PARSED_FIELDS],
                         "received_at", "source_file", "line")


def ingest_access_logs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed requests, one per distinct delivery (source_file, received_at, line).

    A delivery is the whole raw row, so repeats are dropped on the raw columns
    with a keys-only hash aggregate before any parsing; unparsable rows go to
    the quarantine as delivered.
    """
    deliveries = raw.select("source_file", "received_at", "line").distinct()
    clean = (with_parsed_line(deliveries, "line", "_p").where(F.col("_p").isNotNull())
             .select(*[F.col(f"_p.{f}").alias(f) for f in PARSED_FIELDS], "received_at", "source_file"))
    quarantine = (with_parsed_line(raw, "line", "_p").where(F.col("_p").isNull())
                  .select("source_file", "received_at", "line"))
    return clean, quarantine


def triage_access_log(raw: DataFrame) -> DataFrame:
    """Every raw row parsed once and marked ``clean`` or ``quarantine`` in ``outcome``.

    Repeated deliveries (same source_file, received_at and line) collapse to
    one row; ``copies`` counts the deliveries it stands for.  A line that does
    not parse keeps its raw text in ``line``; parsed rows carry no raw line.
    Parsing runs after the de-duplicating aggregate, in one projection, so each
    distinct line is matched once.  ``event_date`` is the UTC date of the event.
    """
    deliveries = raw.groupBy("source_file", "received_at", "line").agg(F.count(F.lit(1)).alias("copies"))
    parsed = deliveries.select("source_file", "received_at", "line", "copies",
                               parse_access_line("line").alias("_p"))
    bad = F.col("_p").isNull()
    return parsed.select(
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")).alias("outcome"),
        *[F.col(f"_p.{f}").alias(f) for f in PARSED_FIELDS],
        "received_at", "source_file",
        F.when(bad, F.col("line")).alias("line"),
        F.date_from_unix_date(F.floor(F.unix_seconds("_p.event_time") / 86_400).cast("int")).alias("event_date"),
        "copies",
    )


# ---- adjacency lines ----------------------------------------------------------------

def parse_adjacency(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(src, dst, line_id) per neighbour token; a line without neighbours gives dst null.

    Lines that are empty or hold a token that is not a long integer go to the
    quarantine.
    """
    tok = lines.withColumn("_t", adjacency_tokens("line"))
    ok = all_integer_tokens(F.col("_t"), "line")
    edges = tok.where(ok).select(
        F.col("_t")[0].cast("bigint").alias("src"),
        F.explode_outer(F.slice(F.col("_t"), 2, F.greatest(F.size("_t") - 1, F.lit(0)))).alias("_d"),
        "line_id",
    ).select("src", F.col("_d").cast("bigint").alias("dst"), "line_id")
    quarantine = tok.where(~ok).select("line_id", "line")
    return edges, quarantine


def triage_adjacency(lines: DataFrame) -> DataFrame:
    """Edge rows and quarantined lines in one pass, marked by ``outcome``.

    ``clean`` rows are the edge rows of :func:`parse_adjacency`; a quarantined
    line gives one row with ``raw`` = (line_id, line) and null src and dst.
    Lines are unique by line_id, so nothing is collapsed.
    """
    # The check is computed once, in its own projection, and then read as a column.
    tok = (lines.withColumn("_t", adjacency_tokens("line"))
           .withColumn("_ok", all_integer_tokens(F.col("_t"), "line")))
    ok = F.col("_ok")
    neighbours = F.when(ok, F.slice(F.col("_t"), 2, F.greatest(F.size("_t") - 1, F.lit(0))))
    return tok.select(
        F.when(ok, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.when(ok, F.col("_t")[0].cast("bigint")).alias("src"),
        F.explode_outer(neighbours).alias("_d"),
        "line_id",
        F.when(~ok, F.struct("line_id", "line")).alias("raw"),
    ).select("outcome", "src", F.col("_d").cast("bigint").alias("dst"), "line_id", "raw")


# ---- jobs ---------------------------------------------------------------------------

def _run(spark: SparkSession, name: str, raw: DataFrame, rules: Rules, out: str | None = None) -> DataFrame:
    """Write the triaged table (partitioned by outcome) to ``out`` or the workspace folder
    ``name``; return its clean rows."""
    path, mode = output(spark, out, name)
    table = write_table(triage(raw, rules), path, ["outcome"], mode=mode)
    return table.where(F.col("outcome") == "clean").select(*rules.clean_names)


def run_ingest_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, "ratings", read_table(spark, root, "ratings"), rating_rules(), out)


def run_ingest_people(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, "people", read_table(spark, root, "people"), people_rules(), out)


def run_ingest_purchases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, "purchases", read_table(spark, root, "purchases"), purchase_rules(), out)


def run_ingest_weather_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _run(spark, "readings", read_table(spark, root, "readings"), reading_rules(), out)


def run_ingest_access_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the log table and its quarantine in one pass; return the clean requests.

    The table is partitioned by outcome and event date: ``outcome=clean``
    holds one row per distinct delivery that parses, ``outcome=quarantine``
    one row per distinct delivery that does not, with its raw line and its
    number of copies.  A rebalance by the partition
    columns lets adaptive execution size the files of each date, instead of
    every task writing a small file for every date it saw.
    """
    triaged = triage_access_log(read_table(spark, root, "access_log")).hint("rebalance", "outcome", "event_date")
    path, mode = output(spark, out, "access_log")
    table = write_table(triaged, path, ["outcome", "event_date"], mode=mode)
    return table.where(F.col("outcome") == "clean").select(*PARSED_FIELDS, "received_at", "source_file")


def run_parse_adjacency_edges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the edge table with its quarantined lines (partitioned by outcome); return the edges."""
    triaged = triage_adjacency(read_table(spark, root, "graph_lines"))
    path, mode = output(spark, out, "edges")
    table = write_table(triaged, path, ["outcome"], mode=mode)
    return table.where(F.col("outcome") == "clean").select("src", "dst", "line_id")


# ---- result SQL (DuckDB) ------------------------------------------------------------

INGEST_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
"""

INGEST_PEOPLE_SQL = "SELECT DISTINCT person_id, name, age, friends FROM people WHERE person_id IS NOT NULL"

INGEST_PURCHASES_SQL = """
SELECT customer_id, order_id,
       CAST(round(CAST(CAST(amount AS DOUBLE) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS amount
FROM purchases WHERE amount IS NOT NULL
"""

INGEST_WEATHER_READINGS_SQL = """
SELECT DISTINCT station_id, CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS obs_date,
       kind, value, m_flag, q_flag, s_flag, obs_time
FROM readings
WHERE kind IN ('TMAX', 'TMIN', 'PRCP', 'SNOW') AND value IS NOT NULL
  AND strftime(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(obs_date AS VARCHAR)
"""

# Every access_log row with its parsed fields (null when the line does not parse).
PARSED_ACCESS_LOG_SQL = r"""
WITH g AS (
  SELECT source_file, received_at, line,
         regexp_matches(line, '(?s)^(\S+) (\S+) (\S+) \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] "(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)(?: .*)?$') AS m,
         regexp_extract(line, '(?s)^(\S+) (\S+) (\S+) \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] "(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)(?: .*)?$',
                        ['host', 'ident', 'usr', 'ts', 'off', 'method', 'endpoint', 'protocol', 'status', 'size']) AS f
  FROM access_log
), t AS (
  SELECT *, CAST(try_strptime(f.ts || ' ' || f.off, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMPTZ) AS et FROM g
), ok AS (
  SELECT *, m AND et IS NOT NULL AND (f.size = '-' OR TRY_CAST(f.size AS BIGINT) IS NOT NULL) AS parsed FROM t
)
SELECT CASE WHEN parsed THEN f.host END AS host,
       CASE WHEN parsed THEN et END AS event_time,
       CASE WHEN parsed THEN f.method END AS method,
       CASE WHEN parsed THEN f.endpoint END AS endpoint,
       CASE WHEN parsed THEN nullif(f.protocol, '') END AS protocol,
       CASE WHEN parsed THEN TRY_CAST(f.status AS INTEGER) END AS status,
       CASE WHEN parsed AND f.size <> '-' THEN TRY_CAST(f.size AS BIGINT) END AS content_size,
       received_at, source_file, line
FROM ok
"""

INGEST_ACCESS_LOGS_SQL = f"""
SELECT DISTINCT host, event_time, method, endpoint, protocol, status, content_size, received_at, source_file
FROM (SELECT DISTINCT ON (source_file, received_at, line) * FROM ({PARSED_ACCESS_LOG_SQL}) WHERE event_time IS NOT NULL)
"""
