"""Social-network people: friends per age, age counts and simple selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numeric import exact_mean
from rillet.sources.tables import read_table


def friends_by_age(people: DataFrame) -> DataFrame:
    """Mean friends per age (null friends ignored), youngest first."""
    return (people.where(F.col("age").isNotNull()).groupBy("age")
            .agg(F.avg("friends").alias("avg_friends")).orderBy("age"))


def friends_by_age_rounded(people: DataFrame) -> DataFrame:
    """Exact mean friends per age, rounded half away from zero to 2 places, oldest first."""
    return (people.where(F.col("age").isNotNull()).groupBy("age")
            .agg(F.sum("friends").alias("_s"), F.count("friends").alias("_c"))
            .select("age", exact_mean("_s", "_c").alias("avg_friends"))
            .orderBy(F.desc("age")))


def people_per_age(people: DataFrame) -> DataFrame:
    return (people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.asc_nulls_first("age")))


def teen_people_sql(spark: SparkSession, people: DataFrame, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged lo..hi inclusive, by SQL text over a registered view."""
    people.createOrReplaceTempView("people_view")
    return spark.sql(
        "SELECT person_id, name, age, friends FROM people_view WHERE age BETWEEN :lo AND :hi",
        args={"lo": lo, "hi": hi})


def people_under(people: DataFrame, age: int = 21) -> DataFrame:
    return people.where(F.col("age") < age).select("name", "age")


def people_age_in_ten_years(people: DataFrame) -> DataFrame:
    return people.select("name", (F.col("age") + 10).alias("age_plus_10"))


def people_preview(people: DataFrame, n: int = 20) -> DataFrame:
    return people.orderBy("person_id").limit(n).select("person_id", "name", "age", "friends")


def run_friends_by_age(spark: SparkSession, root: str) -> DataFrame:
    return friends_by_age(read_table(spark, root, "people"))


def run_friends_by_age_rounded(spark: SparkSession, root: str) -> DataFrame:
    return friends_by_age_rounded(read_table(spark, root, "people"))


def run_people_per_age(spark: SparkSession, root: str) -> DataFrame:
    return people_per_age(read_table(spark, root, "people"))


def run_teen_people_sql(spark: SparkSession, root: str, lo: int = 13, hi: int = 19) -> DataFrame:
    return teen_people_sql(spark, read_table(spark, root, "people"), lo, hi)


def run_people_under_21(spark: SparkSession, root: str) -> DataFrame:
    return people_under(read_table(spark, root, "people"), 21)


def run_people_age_in_ten_years(spark: SparkSession, root: str) -> DataFrame:
    return people_age_in_ten_years(read_table(spark, root, "people"))


def run_people_preview(spark: SparkSession, root: str) -> DataFrame:
    return people_preview(read_table(spark, root, "people"))


FRIENDS_BY_AGE_SQL = """
SELECT age, avg(friends) AS avg_friends FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""

FRIENDS_BY_AGE_ROUNDED_SQL = """
SELECT age, CAST(round(CAST(sum(friends) AS DECIMAL(20,0)) / CAST(count(friends) AS DECIMAL(20,0)), 2)
                 AS DECIMAL(12,2)) AS avg_friends
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age DESC
"""

PEOPLE_PER_AGE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age ORDER BY age NULLS FIRST"

TEEN_PEOPLE_SQL = "SELECT person_id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19"

PEOPLE_UNDER_21_SQL = "SELECT name, age FROM people WHERE age < 21"

PEOPLE_AGE_IN_TEN_YEARS_SQL = "SELECT name, CAST(age + 10 AS INTEGER) AS age_plus_10 FROM people"

PEOPLE_PREVIEW_SQL = "SELECT person_id, name, age, friends FROM people ORDER BY person_id LIMIT 20"
