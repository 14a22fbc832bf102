"""Declared schemas of the raw tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw inputs, as DDL.
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at timestamp"
MOVIES_SCHEMA = (
    "movie_id bigint, title string, released date, video_released date, url string, "
    "genres array<string>"
)
PEOPLE_SCHEMA = "person_id bigint, name string, age int, friends int"
PURCHASES_SCHEMA = "customer_id bigint, order_id bigint, amount float"
READINGS_SCHEMA = (
    "station_id string, obs_date int, kind string, value float, m_flag string, "
    "q_flag string, s_flag string, obs_time string"
)
BOOK_LINES_SCHEMA = "line_id bigint, book_id bigint, line_no int, text string"
GRAPH_LINES_SCHEMA = "line_id bigint, line string"
GRAPH_NAMES_SCHEMA = "vertex_id bigint, name string"
ACCESS_LOG_SCHEMA = "source_file string, received_at timestamp, line string"
PROPERTY_DEALS_SCHEMA = (
    "deal_id bigint, transaction_date double, house_age double, distance_to_station double, "
    "convenience_stores int, latitude double, longitude double, price_per_area double"
)
POINTS_SCHEMA = "point_id bigint, label double, x double"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "readings": READINGS_SCHEMA,
    "book_lines": BOOK_LINES_SCHEMA,
    "graph_lines": GRAPH_LINES_SCHEMA,
    "graph_names": GRAPH_NAMES_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
    "property_deals": PROPERTY_DEALS_SCHEMA,
    "points": POINTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from folder ``root``, with its declared schema when known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
