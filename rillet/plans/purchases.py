"""Customer spend from order lines, summed exactly in cents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numeric import money_text, to_cents
from rillet.sources.tables import read_table


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Exact total per customer (refunds and repeats count), smallest first."""
    return (purchases.where(F.col("amount").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum(to_cents("amount")).cast("decimal(18,2)").alias("total"))
            .orderBy("total", "customer_id"))


def customer_spend_report(purchases: DataFrame, width: int = 25) -> DataFrame:
    """Customer id padded to ``width`` columns followed by the total with two decimals."""
    spend = customer_spend(purchases)
    line = F.concat(F.rpad(F.col("customer_id").cast("string"), width, " "), money_text("total"))
    return spend.select("customer_id", line.alias("line"), "total").orderBy("total", "customer_id").drop("total")


def purchases_overview(purchases: DataFrame) -> DataFrame:
    cents = to_cents("amount")
    return purchases.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("amount").alias("n_amounts"),
        F.min(cents).alias("min_amount"),
        F.max(cents).alias("max_amount"),
        F.sum(cents).cast("decimal(18,2)").alias("total"),
    )


def run_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend(read_table(spark, root, "purchases"))


def run_customer_spend_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend_report(read_table(spark, root, "purchases"))


def run_purchases_overview(spark: SparkSession, root: str) -> DataFrame:
    return purchases_overview(read_table(spark, root, "purchases"))


# Cents of a 32-bit amount: its shortest decimal form rounded half away from zero.
_CENTS = "CAST(round(CAST(CAST(amount AS DOUBLE) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2))"

CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS total
FROM purchases WHERE amount IS NOT NULL GROUP BY customer_id ORDER BY total, customer_id
"""

CUSTOMER_SPEND_REPORT_SQL = f"""
SELECT customer_id, rpad(CAST(customer_id AS VARCHAR), 25, ' ') || CAST(total AS VARCHAR) AS line
FROM ({CUSTOMER_SPEND_SQL}) ORDER BY total, customer_id
"""

PURCHASES_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, count(amount) AS n_amounts, min({_CENTS}) AS min_amount,
       max({_CENTS}) AS max_amount, CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS total
FROM purchases
"""
