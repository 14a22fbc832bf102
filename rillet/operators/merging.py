"""A stored table that batches are merged into, in any order and any number of runs.

The table is a log of per-batch summaries.  A merge summarises its batches, writes them
under a fresh attempt of ``summaries``, and only then appends one row per batch to
``commits``.  Readers use one committed attempt per batch, so a write that failed half-way,
or the same batch merged twice at once, is never counted.  A batch is named by the caller,
since two deliveries may hold the same rows; one whose name and version are already
committed is skipped, and a newer version takes the place of the older one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import checkpoint_dir
from rillet.sources.files import read_parquet_if_any

COMMIT_SCHEMA = "batch_id string, version string, attempt string"  # one row per batch of a completed merge
ALL = "*"  # the batch that holds all compacted ones
FOLDED = "folded"  # what their own commits name as the attempt


class MergedTable(NamedTuple):
    """Summaries with the columns of ``schema`` in folder ``path``.

    ``summarise`` turns rows into summaries, grouped also by the columns it is given.  ``combine``
    turns summaries into fewer; the result may not depend on how rows were dealt to batches.
    """

    path: str
    schema: str
    summarise: Callable[[DataFrame, list[str]], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def commits(self, spark: SparkSession) -> DataFrame:
        """The newest committed version of each batch, with one attempt of it."""
        commits = read_parquet_if_any(spark, f"{self.path}/commits", COMMIT_SCHEMA)
        newest = F.max(F.struct("version", "attempt")).alias("c")
        return commits.groupBy("batch_id").agg(newest).select("batch_id", "c.version", "c.attempt")

    def live(self, spark: SparkSession) -> DataFrame:
        """The summaries that count."""
        summaries = read_parquet_if_any(spark, f"{self.path}/summaries", f"{self.schema}, batch_id string, attempt string")
        return summaries.join(self.commits(spark).drop("version"), ["batch_id", "attempt"], "left_semi")

    def _write(self, summaries: DataFrame, batches: DataFrame) -> None:
        """Write summaries (with batch_id) as a new attempt, then commit its ``batches`` (batch_id, version)."""
        attempt = uuid.uuid4().hex
        (summaries.withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("attempt").parquet(f"{self.path}/summaries"))
        (batches.select("batch_id", "version", F.coalesce("attempt", F.lit(attempt)).alias("attempt"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/commits"))

    def merge(self, rows: DataFrame) -> bool:
        """Merge rows that name their ``batch_id`` and its ``version``; False when all were merged before.

        Versions compare as text.  A batch that was compacted can't be replaced, and a newer
        version of it is an error.
        """
        spark = rows.sparkSession
        checkpoint_dir(spark)
        known = self.commits(spark).select("batch_id", F.col("version").alias("_version"), "attempt")
        new = (rows.select("batch_id", "version").distinct().join(known, "batch_id", "left")
               .where(F.col("_version").isNull() | (F.col("version") > F.col("_version"))).checkpoint())
        if new.isEmpty():
            return False
        if not new.where(F.col("attempt") == FOLDED).isEmpty():
            raise ValueError("a compacted batch was delivered again with other content")
        batches = new.select("batch_id", "version", F.lit(None).cast("string").alias("attempt"))
        fresh = rows.join(batches.drop("attempt"), ["batch_id", "version"], "left_semi")
        self._write(self.summarise(fresh, ["batch_id"]), batches)
        return True

    def compact(self, spark: SparkSession) -> None:
        """Fold all live summaries into one batch; the batches it holds stay known as merged.

        Run it while no merge is under way.
        """
        checkpoint_dir(spark)
        commits = self.commits(spark).checkpoint()
        folded = self.combine(self.live(spark)).withColumn("batch_id", F.lit(ALL))
        old = commits.where(F.col("batch_id") != ALL).select("batch_id", "version", F.lit(FOLDED).alias("attempt"))
        # The mark sorts after every hexadecimal attempt, and the count grows with each compaction.
        count = spark.createDataFrame([(ALL, f"{commits.count():020d}-{uuid.uuid4().hex}", None)], COMMIT_SCHEMA)
        self._write(folded, old.unionByName(count))
