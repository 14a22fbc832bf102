"""What was known before each row: running totals per key over earlier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import checkpoint_dir


def with_history(df: DataFrame, key: str, time: str, value: str, count: str, mean: str) -> DataFrame:
    """Add the number and the mean ``value`` of the rows with the same key and a strictly earlier time.

    Rows of the same instant don't see each other.  Without earlier rows the number is 0 and
    the mean null.  Keys, times and values may not be null.

    The rows are cut into ranges of key and time, so the rows of a hot key lie in many ranges.
    Totals within a range are running sums, and what a key had in earlier ranges is added to them.
    Only a range's first key can have begun before, so there are fewer such totals than ranges.
    """
    checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input each time it runs, so its outcome is kept.
    ranged = df.repartitionByRange(parts, key, time).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
               .select(key, "_range", F.sum("_n").over(earlier).alias("_n"), F.sum("_s").over(earlier).alias("_s"))
               .where(F.col("_n").isNotNull()))
    before = (Window.partitionBy("_range", key).orderBy(F.unix_micros(time))
              .rangeBetween(Window.unboundedPreceding, -1))
    within = ranged.withColumns({count: F.count(F.lit(1)).over(before), mean: F.sum(value).over(before)})
    n = F.col(count) + F.coalesce("_n", F.lit(0))
    total = F.coalesce(mean, F.lit(0)) + F.coalesce("_s", F.lit(0))
    return within.join(F.broadcast(carried), [key, "_range"], "left").select(
        *df.columns, n.alias(count), F.when(n > 0, total / n).alias(mean))
