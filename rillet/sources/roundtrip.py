"""Exports of the tables in the text formats older jobs consume, and their read-back.

Each export writes real part files, and each reader uses only what a consumer of
those files would know: a declared schema, a header, an encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.files import scan_delimited, write_delimited, write_lines

# Genre flags of the pipe-separated catalogue file, in column order.
CATALOGUE_GENRES = [
    "unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Noir", "Horror", "Musical", "Mystery",
    "Romance", "SciFi", "Thriller", "War", "Western",
]

# As the text that stands for null when reading, this keeps a quoted empty field apart from
# an empty one, which is always null.
NEVER = "\u0000"

RATINGS_TEXT_SCHEMA = "user_id bigint, movie_id bigint, rating int, seconds bigint"
CATALOGUE_TEXT_SCHEMA = "movie_id bigint, title string"
READINGS_TEXT_SCHEMA = "station_id string, obs_date int, kind string, value float"


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


# ---- ratings as "user::movie::rating::seconds" ------------------------------------

def write_ratings_double_colon(ratings: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """One line per rating; seconds are whole epoch seconds, nulls are empty fields."""
    seconds = F.expr("unix_micros(rated_at) div 1000000")
    line = F.concat_ws("::", _text(F.col("user_id")), _text(F.col("movie_id")),
                       _text(F.col("rating")), _text(seconds))
    return write_lines(line, ratings, path, mode)


def read_ratings_double_colon(spark: SparkSession, path: str) -> DataFrame:
    return scan_delimited(spark, path, RATINGS_TEXT_SCHEMA, sep="::", quote=None)


# ---- ratings as tab-separated "user movie rating seconds" ---------------------------

def write_ratings_tab(ratings: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """One tab-separated line per rating: user, movie, rating, whole epoch seconds; no header.

    This is the layout of the classic 100K ratings file; nulls are empty fields.
    """
    seconds = F.expr("unix_micros(rated_at) div 1000000")
    out = ratings.select("user_id", "movie_id", "rating", seconds.alias("seconds"))
    return write_delimited(out, path, sep="\t", quote=None, mode=mode)


def read_ratings_tab(spark: SparkSession, path: str) -> DataFrame:
    return scan_delimited(spark, path, RATINGS_TEXT_SCHEMA, sep="\t", quote=None)


# ---- catalogue as a pipe-separated Latin-1 file -------------------------------------

def latin1_safe(title: F.Column) -> F.Column:
    """True when a title can be written as one Latin-1 pipe-separated field."""
    return ~title.rlike(r"\||[^\x{00}-\x{FF}]")


def write_catalogue_latin1(movies: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """movie_id|title|dd-Mon-yyyy|url|19 genre flags, in ISO-8859-1.

    Titles that the format cannot carry (a pipe or a character outside Latin-1) are
    set aside and not written.  A title with a line break or a quote is quoted.
    """
    flags = [F.array_contains(F.col("genres"), g).cast("int").alias(f"g{i}")
             for i, g in enumerate(CATALOGUE_GENRES)]
    out = movies.where(latin1_safe(F.col("title"))).select(
        F.col("movie_id"), F.col("title"),
        F.date_format(F.col("released"), "dd-MMM-yyyy").alias("released"),
        F.col("url"), *flags)
    return write_delimited(out, path, sep="|", encoding="ISO-8859-1", mode=mode)


def read_catalogue_latin1(spark: SparkSession, path: str) -> DataFrame:
    """Only the leading id and title fields; later fields are ignored."""
    return scan_delimited(spark, path, CATALOGUE_TEXT_SCHEMA, sep="|", encoding="ISO-8859-1",
                          null_value=NEVER, multiline=True)


# ---- people as CSV with a header ------------------------------------------------------

def write_people_csv(people: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """person_id,name,age,friends with a header row and CRLF line ends; names are quoted,
    and a null is an empty field."""
    name = F.concat(F.lit('"'), F.replace("name", F.lit('"'), F.lit('""')), F.lit('"'))
    line = F.concat_ws(",", _text(F.col("person_id")), _text(name), _text(F.col("age")), _text(F.col("friends")))
    # A row's number within its part is in the low bits of its id: each part begins with the header.
    header, place = F.lit("person_id,name,age,friends"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    if people.isEmpty():
        return write_lines(header, people.sparkSession.range(1), path, mode)
    return write_lines(F.when(place == 0, F.concat_ws("\r\n", header, line)).otherwise(line), people, path, mode, "\r\n")


def read_people_csv(spark: SparkSession, path: str) -> DataFrame:
    """Names from the header, types inferred, then widened to the table's types."""
    raw = scan_delimited(spark, path, header=True, infer=True, null_value=NEVER, multiline=True)
    return raw.select(F.col("person_id").cast("bigint"), F.col("name").cast("string"),
                      F.col("age").cast("int"), F.col("friends").cast("int"))


# ---- readings as headerless CSV ----------------------------------------------------------

def write_readings_csv(readings: DataFrame, path: str, mode: str = "errorifexists") -> str:
    cols = ["station_id", "obs_date", "kind", "value", "m_flag", "q_flag", "s_flag", "obs_time"]
    return write_delimited(readings.select(*cols), path, mode=mode)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Only the four leading fields, with a declared schema."""
    return scan_delimited(spark, path, READINGS_TEXT_SCHEMA)


# ---- jobs over a folder of tables -----------------------------------------------------------

def _read(spark, root, name):
    from rillet.sources.tables import read_table
    return read_table(spark, root, name)


def run_ratings_delimited_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export ratings as '::' text and read the files back with the declared schema."""
    from rillet.session import workspace
    path = write_ratings_double_colon(_read(spark, root, "ratings"), workspace(spark, "ratings_dcolon"), "overwrite")
    return read_ratings_double_colon(spark, path)


def run_ratings_tab_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export ratings as tab-separated text and read the files back with the declared schema."""
    from rillet.session import workspace
    path = write_ratings_tab(_read(spark, root, "ratings"), workspace(spark, "ratings_tab"), "overwrite")
    return read_ratings_tab(spark, path)


def run_movie_titles_latin1_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the catalogue as Latin-1 pipe text and read back id and title."""
    from rillet.session import workspace
    path = write_catalogue_latin1(_read(spark, root, "movies"), workspace(spark, "catalogue_latin1"), "overwrite")
    return read_catalogue_latin1(spark, path)


def run_people_csv_header_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export people as CSV with a header and read it back inferring types."""
    from rillet.session import workspace
    path = write_people_csv(_read(spark, root, "people"), workspace(spark, "people_csv"), "overwrite")
    return read_people_csv(spark, path)


def run_readings_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export readings as headerless CSV and read back the four leading fields."""
    from rillet.session import workspace
    path = write_readings_csv(_read(spark, root, "readings"), workspace(spark, "readings_csv"), "overwrite")
    return read_readings_csv(spark, path)


# ---- result SQL (DuckDB): each round trip returns its input, projected -------------

RATINGS_DELIMITED_ROUNDTRIP_SQL = """
SELECT user_id, movie_id, rating, CAST(epoch_us(rated_at) // 1000000 AS BIGINT) AS seconds FROM ratings
"""

RATINGS_TAB_ROUNDTRIP_SQL = RATINGS_DELIMITED_ROUNDTRIP_SQL

MOVIE_TITLES_LATIN1_ROUNDTRIP_SQL = r"""
SELECT movie_id, title FROM movies WHERE NOT regexp_matches(title, '\||[^\x00-\xFF]')
"""

PEOPLE_CSV_HEADER_ROUNDTRIP_SQL = "SELECT person_id, name, age, friends FROM people"

READINGS_CSV_ROUNDTRIP_SQL = "SELECT station_id, obs_date, kind, value FROM readings"
