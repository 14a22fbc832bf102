"""Phrase search over the books through a stored index of word positions.

The index has one row per word of the text with its place in the text as a whole.  A phrase is
found by joining the rows of its words by place, so the text itself isn't read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import unicode_words
from rillet.operators.lookup import join_checked
from rillet.operators.ranking import top_k_per_group
from rillet.session import checkpoint_dir, workspace
from rillet.sources.tables import read_table

INDEX_SCHEMA = "word string, position bigint, book_id bigint, line_id bigint, bucket int"
BUCKETS = 64


def _bucket(word: str | Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_positions(lines: DataFrame) -> DataFrame:
    """(word, position, book_id, line_id) of every word; positions count through all books in order.

    The lines are cut into ranges, so that a long book lies in many of them.  Words are counted
    within each range, and the sums over earlier ranges, one row for each, are added.
    """
    checkpoint_dir(lines.sparkSession)
    order = ["book_id", "line_no", "line_id"]
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = lines.select(*order, unicode_words("text").alias("words")).where(F.size("words") > 0)
    ranged = words.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = lambda window: F.coalesce(
        F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranged.groupBy("_range").agg(F.sum(F.size("words")).alias("_n")).select(
        "_range", earlier(Window.orderBy("_range")).alias("_first"))
    placed = ranged.withColumn("_n", F.size("words")).withColumn(
        "_in_range", earlier(Window.partitionBy("_range").orderBy(*order)))
    return (placed.join(F.broadcast(ranges), "_range")
            .select("book_id", "line_id", (F.col("_first") + F.col("_in_range")).alias("_start"),
                    F.posexplode("words").alias("_i", "word"))
            .select("word", (F.col("_start") + F.col("_i")).alias("position"), "book_id", "line_id"))


def write_index(lines: DataFrame, path: str) -> None:
    """Write the search index of some book lines to a new folder.

    It is partitioned by a hash of the word, so a search reads only the parts that its words are in.
    """
    index = word_positions(lines).withColumn("bucket", _bucket("word")).hint("rebalance", "bucket")
    index.sortWithinPartitions("bucket", "word", "position").write.partitionBy("bucket").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def search_phrases(index: DataFrame, phrases: list[str], k: int = 10) -> DataFrame:
    """(phrase, rank, book_id, hits, first_line): the k books that have each phrase most often.

    Phrases are split into words like the text, and equal ones count once; those without words
    give no rows.  Occurrences may overlap and run across lines.  Ties go to the smaller book_id.
    """
    spark = index.sparkSession
    checkpoint_dir(spark)
    asked = (spark.createDataFrame([(p,) for p in phrases], "phrase string")
             .select(unicode_words("phrase").alias("words")).where(F.size("words") > 0).distinct().checkpoint())
    needed = asked.select(F.explode("words").alias("word")).distinct().withColumn("bucket", _bucket("word"))
    buckets = [r.bucket for r in needed.select("bucket").distinct().collect()]
    places = join_checked(index.where(F.col("bucket").isin(buckets)), needed.select("word"), "word", "left_semi").checkpoint()
    longest = asked.agg(F.max(F.size("words"))).first()[0] or 0
    found = join_checked(places, asked.withColumn("word", F.get("words", F.lit(0))), "word").drop("word", "bucket")
    for i in range(1, longest):
        following = places.select("book_id", (F.col("position") - i).alias("position"), F.col("word").alias("_next"))
        ends = F.size("words") <= i
        found = (found.join(following, ["book_id", "position"], "left")
                 .where(ends | (F.col("_next") == F.get("words", F.lit(i)))).drop("_next"))
    counted = found.groupBy(F.array_join("words", " ").alias("phrase"), "book_id").agg(
        F.count(F.lit(1)).alias("hits"), F.min_by("line_id", "position").alias("first_line"))
    ranked = top_k_per_group(counted, ["phrase"], [F.desc("hits"), F.asc("book_id")], k)
    return ranked.select("phrase", F.col("rank").cast("int"), "book_id", "hits", "first_line")


def frequent_pairs(index: DataFrame, n: int = 10) -> list[str]:
    """All ordered pairs of the n most frequent words, each word also with itself."""
    counts = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(n).collect()]
    return [f"{a} {b}" for a in words for b in words]


def run_book_phrase_search(spark: SparkSession, root: str, phrases: list[str] | None = None,
                           index: str | None = None) -> DataFrame:
    """Index the books and search them for phrases, by default pairs of the most frequent words.

    The index is written to the new folder ``index``, where later searches can read it with
    :func:`read_index`, or else to the workspace.
    """
    path = index or workspace(spark, "phrase_index", uuid.uuid4().hex)
    write_index(read_table(spark, root, "book_lines"), path)
    stored = read_index(spark, path)
    return search_phrases(stored, frequent_pairs(stored) if phrases is None else phrases)


BOOK_PHRASE_SEARCH_SQL = r"""
WITH t AS (SELECT book_id, line_no, line_id,
                  list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+'), lambda x: x <> '') AS words
           FROM book_lines),
u AS (SELECT book_id, line_no, line_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM t),
p AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY line_no, line_id, i) AS place FROM u),
f AS (SELECT word FROM p GROUP BY word ORDER BY count(*) DESC, word LIMIT 10),
c AS (SELECT * FROM p WHERE word IN (SELECT word FROM f)),
h AS (SELECT a.word || ' ' || b.word AS phrase, a.book_id, count(*) AS hits, arg_min(a.line_id, a.place) AS first_line
      FROM c a JOIN c b ON a.book_id = b.book_id AND b.place = a.place + 1 GROUP BY a.word, b.word, a.book_id)
SELECT phrase, CAST(rank AS INTEGER) AS rank, book_id, hits, first_line FROM (
  SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY hits DESC, book_id) AS rank FROM h)
WHERE rank <= 10
"""
