"""Word frequencies of book text under three tokenizers.

Tokens are exploded and counted with Spark's partial aggregation, so frequent
words (the hot keys of a Zipf distribution) are combined inside each map task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import ascii_words, strip_non_ascii, unicode_words, whitespace_tokens
from rillet.operators.ranking import top_k_per_group
from rillet.sources.tables import read_table


def _count(lines: DataFrame, tokens: Column, by: list[str] | None = None) -> DataFrame:
    keys = by or []
    exploded = lines.select(*keys, F.explode(tokens).alias("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_whitespace(lines: DataFrame, text: str = "text") -> DataFrame:
    return _count(lines, whitespace_tokens(text))


def word_count_unicode(lines: DataFrame, text: str = "text") -> DataFrame:
    return _count(lines, unicode_words(text))


def word_count_ascii(lines: DataFrame, text: str = "text") -> DataFrame:
    """ASCII word counts, least frequent first."""
    return _count(lines, ascii_words(text)).orderBy("n", "word")


def word_count_by_book(lines: DataFrame, text: str = "text") -> DataFrame:
    return _count(lines, unicode_words(text), ["book_id"])


def word_count_stripped(counts: DataFrame) -> DataFrame:
    """Counted words shown without non-ASCII characters; words that vanish are skipped."""
    shown = strip_non_ascii("word")
    return (counts.select("word", shown.alias("shown"), "n")
            .where(F.col("shown") != "").orderBy("n", "word"))


def word_extremes(counts: DataFrame) -> DataFrame:
    """Most and least frequent word; ties go to the word first in code-point order."""
    most = F.min(F.struct((-F.col("n")).alias("k"), F.col("word").alias("w")))
    least = F.min(F.struct(F.col("n").alias("k"), F.col("word").alias("w")))
    agg = counts.agg(most.alias("m"), least.alias("l"))
    return agg.select(F.col("m.w").alias("most_word"), (-F.col("m.k")).alias("most_n"),
                      F.col("l.w").alias("least_word"), F.col("l.k").alias("least_n"))


def approx_distinct_words(lines: DataFrame, text: str = "text", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per book and (book_id null) overall."""
    words = lines.select("book_id", F.explode(unicode_words(text)).alias("word"))
    return (words.rollup("book_id")
            .agg(F.approx_count_distinct("word", rsd).alias("distinct_words")))


def distinctive_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """(book_id, rank, word, n, score): the k words that most set each book apart.

    A word's score is its count in the book times ln((books + 1) / (books with the word + 1)).
    Words that every book has are left out.
    """
    books = F.lit(counts.agg(F.countDistinct("book_id")).first()[0])
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_with"))
    scored = (counts.join(holders, "word").where(F.col("_with") < books)
              .withColumn("score", F.col("n") * F.log((books + 1) / (F.col("_with") + 1))))
    ranked = top_k_per_group(scored, ["book_id"], [F.desc(F.round("score", 6)), F.asc("word")], k)
    return ranked.select("book_id", F.col("rank").cast("int"), "word", "n", "score")


def _book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_lines")


def run_word_count_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return word_count_whitespace(_book(spark, root))


def run_word_count_unicode(spark: SparkSession, root: str) -> DataFrame:
    return word_count_unicode(_book(spark, root))


def run_word_count_ascii(spark: SparkSession, root: str) -> DataFrame:
    return word_count_ascii(_book(spark, root))


def run_word_count_stripped(spark: SparkSession, root: str) -> DataFrame:
    return word_count_stripped(word_count_unicode(_book(spark, root)))


def run_word_extremes(spark: SparkSession, root: str) -> DataFrame:
    return word_extremes(word_count_unicode(_book(spark, root)))


def run_word_count_by_book(spark: SparkSession, root: str) -> DataFrame:
    return word_count_by_book(_book(spark, root))


def run_book_distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    return distinctive_words(word_count_by_book(_book(spark, root)))


def run_approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_words(_book(spark, root))


WORD_COUNT_WHITESPACE_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS word FROM book_lines
) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_UNICODE_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+')) AS word FROM book_lines
) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_ASCII_SQL = r"""
SELECT lower(word) AS word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS word FROM book_lines
) WHERE word <> '' GROUP BY lower(word) ORDER BY n, word
"""

WORD_COUNT_BY_BOOK_SQL = r"""
SELECT book_id, word, count(*) AS n FROM (
  SELECT book_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+')) AS word FROM book_lines
) WHERE word <> '' GROUP BY book_id, word
"""

WORD_COUNT_STRIPPED_SQL = rf"""
SELECT word, regexp_replace(word, '[^\x00-\x7F]', '', 'g') AS shown, n
FROM ({WORD_COUNT_UNICODE_SQL}) WHERE regexp_replace(word, '[^\x00-\x7F]', '', 'g') <> '' ORDER BY n, word
"""

WORD_EXTREMES_SQL = rf"""
WITH c AS ({WORD_COUNT_UNICODE_SQL})
SELECT (SELECT word FROM c ORDER BY n DESC, word LIMIT 1) AS most_word,
       (SELECT n FROM c ORDER BY n DESC, word LIMIT 1) AS most_n,
       (SELECT word FROM c ORDER BY n, word LIMIT 1) AS least_word,
       (SELECT n FROM c ORDER BY n, word LIMIT 1) AS least_n
"""

BOOK_DISTINCTIVE_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_BOOK_SQL}), w AS (SELECT word, count(*) AS b FROM c GROUP BY word),
s AS (SELECT book_id, c.word, n, n * ln(((SELECT count(DISTINCT book_id) FROM c) + 1) / (b + 1)) AS score
      FROM c JOIN w ON c.word = w.word WHERE b < (SELECT count(DISTINCT book_id) FROM c))
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, n, score FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word) AS rank FROM s)
WHERE rank <= 10
"""
