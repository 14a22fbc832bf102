"""Train/test splits: contiguous k folds in time order, per-viewer holdouts, and a
repeatable hash split.  None of them uses a window over the whole table, and none
lets a group of identical rows become one unsplittable key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ranking import top_k_per_group, with_row_index
from rillet.session import checkpoint_dir, output
from rillet.sources.ingest import rating_is_valid
from rillet.sources.tables import read_table

RATING_COLS = ["user_id", "movie_id", "rating", "rated_at"]
FOLD_ORDER = ["rated_at", "user_id", "movie_id", "rating"]
HOLDOUT_ORDER = ["rated_at", "movie_id", "rating"]


def split_input(ratings: DataFrame) -> DataFrame:
    """Ratings 1..5 with a time, repeats kept."""
    return ratings.where(rating_is_valid() & F.col("rated_at").isNotNull()).select(*RATING_COLS)


def block_of(position: Column, total: Column, k: int) -> Column:
    """1-based block of a 0-based position when ``total`` rows are cut into k contiguous
    blocks, the first total mod k of them one row longer."""
    q = F.floor(total / k)
    r = total - q * k
    big = r * (q + 1)
    return (F.when(position < big, F.floor(position / (q + 1)))
            .otherwise(r + F.floor((position - big) / F.nullif(q, F.lit(0)))) + 1).cast("int")


def with_position(rows: DataFrame, name: str = "_pos_id") -> DataFrame:
    """Add a unique row position, used to tell exact repeats apart.

    ``monotonically_increasing_id`` depends only on the input partition and the
    row's place in it, so it is the same every time a file scan is evaluated.
    It keeps a key held by a great many identical rows from becoming one
    unsplittable key.
    """
    return rows.withColumn(name, F.monotonically_increasing_id())


def kfold_assign(rows: DataFrame, k: int = 5) -> DataFrame:
    """Add ``fold`` 1..k: contiguous blocks of the rows in time order.

    Exact repeats are interchangeable; a row position breaks their ties, so
    the range partitioning behind the row index can split even a very large
    group of identical rows.
    """
    order = [F.col(c) for c in FOLD_ORDER] + [F.col("_pos_id")]
    indexed = with_row_index(with_position(rows), order, "_pos", total="_n")
    return indexed.select(*RATING_COLS, block_of(F.col("_pos"), F.col("_n"), k).alias("fold"))


def fold_train_sets(folds: DataFrame, k: int = 5) -> DataFrame:
    """Each row once for every fold it is not in (train_for)."""
    others = F.array_remove(F.sequence(F.lit(1), F.lit(k)), F.col("fold"))
    return folds.select(*RATING_COLS, F.explode(others).alias("train_for"))


def holdout_assign(rows: DataFrame, variants: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """(rating columns, variant, side): per user, positions lo..hi in time order are test.

    Every row gets a unique position; each user's first ``max(hi)`` rows are
    ranked (Spark trims every group to that many rows before the shuffle) and
    their ranks are joined back on the position.  A very active user, or a row
    repeated a great many times, costs no more than any other, and no row is
    ever expanded from a count.
    """
    variants = variants or {"ua": (1, 10), "ub": (11, 20)}
    depth = max(hi for _, hi in variants.values())
    rows = with_position(rows)
    order = [F.col(c) for c in HOLDOUT_ORDER] + [F.col("_pos_id")]
    first = top_k_per_group(rows, ["user_id"], order, depth, "_r").select("_pos_id", "_r")
    placed = rows.join(first, "_pos_id", "left")
    sides = [F.struct(F.lit(name).alias("variant"),
                      F.when(F.col("_r").between(lo, hi), F.lit("test")).otherwise(F.lit("base")).alias("side"))
             for name, (lo, hi) in variants.items()]
    return (placed.select(*RATING_COLS, F.explode(F.array(*sides)).alias("_s"))
            .select(*RATING_COLS, F.col("_s.variant").alias("variant"), F.col("_s.side").alias("side")))


def hash_fraction(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the key and the seed alone."""
    return (F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))


def train_test_split(df: DataFrame, key: str, weights: tuple[float, float] = (0.5, 0.5),
                     seed: int = 42) -> DataFrame:
    """Add ``side`` (train or test); every row with the same key lands on the same side,
    whatever the partitioning or order of the input."""
    cut = weights[0] / (weights[0] + weights[1])
    return df.withColumn("side", F.when(hash_fraction(F.col(key), seed) < cut, "train").otherwise("test"))


def write_sorted_tsv(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists") -> str:
    """Tab-separated files per partition value, each file sorted by user then movie."""
    sorted_rows = df.sortWithinPartitions(*partition_by, "user_id", "movie_id")
    writer = (sorted_rows.write.mode(mode).partitionBy(*partition_by)
              .option("sep", "\t").option("header", "false"))
    writer.csv(path)
    return path


def run_kfold_splits(spark: SparkSession, root: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Assign folds, write each fold's test and training files, return the assignment."""
    checkpoint_dir(spark)
    folds = kfold_assign(split_input(read_table(spark, root, "ratings")), k).checkpoint()
    path, mode = output(spark, out, "kfold")
    write_sorted_tsv(folds, f"{path}/test", ["fold"], mode=mode)
    write_sorted_tsv(fold_train_sets(folds, k), f"{path}/train", ["train_for"], mode=mode)
    return folds


def run_fold_train_sets(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return fold_train_sets(kfold_assign(split_input(read_table(spark, root, "ratings")), k), k)


def run_holdout_splits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write test and base files per variant and return the assignment."""
    checkpoint_dir(spark)
    assigned = holdout_assign(split_input(read_table(spark, root, "ratings"))).checkpoint()
    path, mode = output(spark, out, "holdout")
    write_sorted_tsv(assigned, path, ["variant", "side"], mode=mode)
    return assigned


def run_train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return train_test_split(read_table(spark, root, "points"), "point_id", (0.5, 0.5), seed).select(
        "point_id", "side")


_SPLIT_INPUT_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
"""

KFOLD_SPLITS_SQL = f"""
WITH s AS ({_SPLIT_INPUT_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) - 1 AS pos,
             count(*) OVER () AS n FROM s),
q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM p)
SELECT user_id, movie_id, rating, rated_at,
       CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // q END + 1
            AS INTEGER) AS fold
FROM q
"""

FOLD_TRAIN_SETS_SQL = f"""
WITH f AS ({KFOLD_SPLITS_SQL})
SELECT f.user_id, f.movie_id, f.rating, f.rated_at, CAST(i.i AS INTEGER) AS train_for
FROM f JOIN range(1, 6) i(i) ON f.fold <> i.i
"""

HOLDOUT_SPLITS_SQL = f"""
WITH s AS ({_SPLIT_INPUT_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS pos FROM s)
SELECT user_id, movie_id, rating, rated_at, 'ua' AS variant,
       CASE WHEN pos BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS side FROM p
UNION ALL
SELECT user_id, movie_id, rating, rated_at, 'ub' AS variant,
       CASE WHEN pos BETWEEN 11 AND 20 THEN 'test' ELSE 'base' END AS side FROM p
"""
