"""Rating and catalogue reports: popularity, averages, viewer activity, title lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import strip_non_ascii
from rillet.operators.lookup import attach_labels, rows_for_keys
from rillet.operators.udfs import lookup_udf
from rillet.sources.ingest import rating_is_valid
from rillet.sources.tables import read_table


def rating_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def most_rated(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with the most rating rows of any value; ties to the smaller id."""
    return rating_counts(ratings).orderBy(F.desc("n"), F.asc("movie_id")).limit(k)


def popular_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    top = most_rated(ratings, k)
    return (attach_labels(top, movies, "movie_id", ["title"], bounded=True)
            .select("movie_id", "title", "n").orderBy(F.desc("n"), F.asc("movie_id")))


def popular_movies_udf_titles(spark: SparkSession, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Same rows as popular_movies, titled by a Python lookup over a shipped id-to-title map.

    The map holds only the titles of the k winners, so what each executor
    receives is bounded by k, not by the catalogue.
    """
    top = most_rated(ratings, k).cache()
    titles = rows_for_keys(movies, "movie_id", top.select("movie_id")).select("movie_id", "title")
    mapping = {r.movie_id: r.title for r in titles.collect()}
    look_up = lookup_udf(spark, mapping)
    out = top.select("movie_id", look_up(F.col("movie_id")).alias("title"), "n")
    return out.orderBy(F.desc("n"), F.asc("movie_id"))


def movie_average_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    stats = (ratings.where(rating_is_valid()).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))
    return attach_labels(stats, movies, "movie_id", ["title"]).select("movie_id", "title", "n", "avg_rating")


def viewer_rating_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("movie_id").alias("movies"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.asc_nulls_first("rating")))


def titles_for_ids(movies: DataFrame, ids) -> DataFrame:
    """Titles of the catalogue ids among ``ids`` (a list or a one-column DataFrame)."""
    return rows_for_keys(movies, "movie_id", ids).select("movie_id", "title")


def ascii_titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", strip_non_ascii("title").alias("title"))


def _ratings(spark, root):
    return read_table(spark, root, "ratings")


def _movies(spark, root):
    return read_table(spark, root, "movies")


def run_popular_movies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return popular_movies(_ratings(spark, root), _movies(spark, root), k)


def run_popular_movies_udf_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return popular_movies_udf_titles(spark, _ratings(spark, root), _movies(spark, root), k)


def run_movie_average_ratings(spark: SparkSession, root: str) -> DataFrame:
    return movie_average_ratings(_ratings(spark, root), _movies(spark, root))


def run_viewer_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    return viewer_rating_counts(_ratings(spark, root))


def run_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rating_histogram(_ratings(spark, root))


def run_movie_titles_for_ids(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Titles for ``ids``; by default the ids of the ten most-rated movies, joined without a collect."""
    chosen = ids if ids is not None else most_rated(_ratings(spark, root)).select("movie_id")
    return titles_for_ids(_movies(spark, root), chosen)


def run_ascii_movie_titles(spark: SparkSession, root: str) -> DataFrame:
    return ascii_titles(_movies(spark, root))


POPULAR_MOVIES_SQL = """
SELECT c.movie_id, m.title, c.n FROM (
  SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id ORDER BY n DESC, movie_id LIMIT 10
) c LEFT JOIN movies m ON m.movie_id = c.movie_id ORDER BY c.n DESC, c.movie_id
"""

POPULAR_MOVIES_UDF_TITLES_SQL = POPULAR_MOVIES_SQL

MOVIE_AVERAGE_RATINGS_SQL = """
SELECT r.movie_id, m.title, count(*) AS n, avg(r.rating) AS avg_rating
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rating BETWEEN 1 AND 5 GROUP BY r.movie_id, m.title
"""

VIEWER_RATING_COUNTS_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS movies, min(rated_at) AS first_at,
       max(rated_at) AS last_at
FROM ratings GROUP BY user_id
"""

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST"

MOVIE_TITLES_FOR_IDS_SQL = """
SELECT movie_id, title FROM movies WHERE movie_id IN (
  SELECT movie_id FROM ratings GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 10)
"""

ASCII_MOVIE_TITLES_SQL = r"SELECT movie_id, regexp_replace(title, '[^\x00-\x7F]', '', 'g') AS title FROM movies"
