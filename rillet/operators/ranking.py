"""Top-k per group, and a row index over a total order without a one-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group.

    A row_number filter lets Spark cut every group to k rows before the
    shuffle, so a hot group costs k rows per map task, not all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def with_row_index(df: DataFrame, order: list[Column], name: str = "row_index",
                   total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order`` (and optionally the row count).

    The rows are range-partitioned; each partition counts its rows, and the
    running sum of those counts (one row per partition, broadcast) shifts the
    positions within the sorted partitions.  No step sees more than one
    partition of rows.  Ties in ``order`` are placed arbitrarily but
    consistently.

    Counting and numbering read the partitioned rows twice, and range
    partitioning samples its input anew each time it runs.  The partitioned rows
    are therefore checkpointed first, so both see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    parted = df.repartitionByRange(n, *order).checkpoint()
    counts = parted.groupBy(F.spark_partition_id().alias("_ri_part")).agg(F.count(F.lit(1)).alias("_ri_n"))
    before = Window.orderBy("_ri_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ri_part",
        F.coalesce(F.sum("_ri_n").over(before), F.lit(0)).alias("_ri_offset"),
        F.sum("_ri_n").over(Window.partitionBy()).alias("_ri_total"),
    )
    ordered = parted.sortWithinPartitions(*order).withColumn("_ri_rid", F.monotonically_increasing_id())
    ordered = (ordered.withColumn("_ri_part", F.shiftright(F.col("_ri_rid"), _POSITION_BITS).cast("int"))
               .withColumn("_ri_pos", F.col("_ri_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    out = ordered.join(F.broadcast(offsets), "_ri_part").withColumn(name, F.col("_ri_offset") + F.col("_ri_pos"))
    if total:
        out = out.withColumn(total, F.col("_ri_total"))
    return out.drop("_ri_rid", "_ri_part", "_ri_pos", "_ri_offset", "_ri_total")
