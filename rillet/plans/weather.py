"""Station temperature extremes from daily observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numeric import to_fahrenheit
from rillet.sources.tables import read_table


def station_min_temperature(readings: DataFrame) -> DataFrame:
    """Lowest TMIN per station in Fahrenheit, coldest first (kind matched exactly)."""
    return (readings.where((F.col("kind") == "TMIN") & F.col("value").isNotNull())
            .groupBy("station_id").agg(F.min("value").alias("_m"))
            .select("station_id", to_fahrenheit("_m").alias("min_f"))
            .orderBy("min_f", "station_id"))


def station_max_temperature(readings: DataFrame) -> DataFrame:
    """Highest maximum temperature recorded at each station, in Fahrenheit, hottest first
    (kind matched exactly)."""
    return (readings.where((F.col("kind") == "TMAX") & F.col("value").isNotNull())
            .groupBy("station_id").agg(F.max("value").alias("_m"))
            .select("station_id", to_fahrenheit("_m").alias("max_f"))
            .orderBy(F.desc("max_f"), "station_id"))


def station_extremes(readings: DataFrame) -> DataFrame:
    """Lowest TMIN and highest TMAX of each station side by side, in one pass."""
    kind = F.col("kind")
    return (readings.where(kind.isin("TMIN", "TMAX") & F.col("value").isNotNull())
            .groupBy("station_id")
            .agg(F.min(F.when(kind == "TMIN", F.col("value"))).alias("_lo"),
                 F.max(F.when(kind == "TMAX", F.col("value"))).alias("_hi"))
            .select("station_id", to_fahrenheit("_lo").alias("min_f"), to_fahrenheit("_hi").alias("max_f")))


def readings_with_kind(readings: DataFrame, text: str = "TMIN") -> DataFrame:
    """Readings whose kind contains ``text``, case-sensitively."""
    return (readings.where(F.col("kind").contains(text))
            .select("station_id", "obs_date", "kind", "value"))


def run_station_min_temperature(spark: SparkSession, root: str) -> DataFrame:
    return station_min_temperature(read_table(spark, root, "readings"))


def run_station_max_temperature(spark: SparkSession, root: str) -> DataFrame:
    return station_max_temperature(read_table(spark, root, "readings"))


def run_station_extremes(spark: SparkSession, root: str) -> DataFrame:
    return station_extremes(read_table(spark, root, "readings"))


def run_readings_kind_substring(spark: SparkSession, root: str, text: str = "TMIN") -> DataFrame:
    return readings_with_kind(read_table(spark, root, "readings"), text)


# t * 0.1 * 9 / 5 + 32 on the double, its shortest decimal form rounded half away from zero.
def _fahrenheit_sql(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS DOUBLE) * 0.1 * 9.0 / 5.0 + 32.0 AS DECIMAL(38,10)), 2) AS DOUBLE)"


STATION_MIN_TEMPERATURE_SQL = f"""
SELECT station_id, {_fahrenheit_sql('min(value)')} AS min_f
FROM readings WHERE kind = 'TMIN' AND value IS NOT NULL GROUP BY station_id ORDER BY min_f, station_id
"""

STATION_MAX_TEMPERATURE_SQL = f"""
SELECT station_id, {_fahrenheit_sql('max(value)')} AS max_f
FROM readings WHERE kind = 'TMAX' AND value IS NOT NULL GROUP BY station_id ORDER BY max_f DESC, station_id
"""

STATION_EXTREMES_SQL = f"""
SELECT station_id,
       {_fahrenheit_sql("min(CASE WHEN kind = 'TMIN' THEN value END)")} AS min_f,
       {_fahrenheit_sql("max(CASE WHEN kind = 'TMAX' THEN value END)")} AS max_f
FROM readings WHERE kind IN ('TMIN', 'TMAX') AND value IS NOT NULL GROUP BY station_id
"""

READINGS_KIND_SUBSTRING_SQL = """
SELECT station_id, obs_date, kind, value FROM readings WHERE contains(kind, 'TMIN')
"""
