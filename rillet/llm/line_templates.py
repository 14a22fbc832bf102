"""Removal of boilerplate lines by a log-template tree of fixed depth.

A line is parsed down the tree by its number of words and its leading words, to a
leaf that holds its template: the line with its variable fields open.  Words with a
digit are open in all but the shortest lines.  Other fields are found in two ways:

- A quarter of the words behind the leading ones can be open, whatever else is in the leaf.
- Within a leaf, the words that are rare at their place are open, at several levels of
  rarity.  Any number of fields can differ then, as long as most words are the same.

The template's path is hashed to one number, and counting documents by that number finds
the templates that recur.  The words of a leaf are counted in the same way, so no leaf's
lines are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import hash_spans, mix, spans_of_texts, text_bytes, word_spans
from rillet.session import checkpoint_dir

_PLACE = np.uint64(0xD6E8FEB86659FD93)
_PASSAGE = np.uint64(1)  # the lowest bit of a template says whether it is a passage, word for word


_BITS = 27  # size of a map of hashes: 16 MB, however many there are
_LINES = "template bigint, doc_id {}, _key bigint, line int, length bigint, size bigint, new int"


class Lines(NamedTuple):
    """The lines with words of some texts: text, number within it, bytes, and where its words begin and how many they are.

    ``exact`` and ``open`` are running sums of a hash of each word and its place, the
    latter with words with a digit open.
    """

    text: np.ndarray
    line: np.ndarray
    length: np.ndarray
    begin: np.ndarray
    count: np.ndarray
    exact: np.ndarray | None
    open: np.ndarray


def read_lines(data: np.ndarray, offsets: np.ndarray, shortest: int, exact: bool = True) -> Lines:
    """Split texts into lines and hash their words; lines of fewer than ``shortest`` words have no open ones."""
    breaks = np.flatnonzero(data == 10) + 1
    lines = np.union1d(offsets, breaks)
    starts, stops = word_spans(data, lines)
    words = hash_spans(data, starts, stops)
    digit = np.zeros(len(words), bool)
    digit[np.searchsorted(starts, np.flatnonzero(data - np.uint8(48) < 10), "right") - 1] = True
    first = np.searchsorted(starts, lines)
    sizes = np.diff(first)
    varies = digit & (np.repeat(sizes, sizes) >= shortest)
    used = np.flatnonzero(sizes)
    place = (np.arange(len(words)) - np.repeat(first[:-1], sizes)).astype(np.uint64) * _PLACE
    sums = lambda words: np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place))])
    text = np.searchsorted(offsets, lines[used], "right") - 1
    return Lines(text, used - np.searchsorted(lines, offsets[text]), np.diff(lines)[used], first[used], sizes[used],
                 sums(words) if exact else None, sums(np.where(varies, np.uint64(0), words)))


def leaves_of(lines: Lines, leading: int) -> np.ndarray:
    """The leaf of each line: its number of words and its leading words."""
    last = lines.begin + np.minimum(lines.count, leading)
    return mix(lines.open[last] - lines.open[lines.begin] + lines.count.astype(np.uint64) * _PLACE)


def templates_of(lines: Lines, leading: int, fields: int, least_words: int,
                 passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line within it, its bytes, template) for each template that a line has by itself."""
    text, line, length, begin, count, exact, terms = lines
    word_for_word, whole = (x[begin + count] - x[begin] + count.astype(np.uint64) * _PLACE for x in (exact, terms))
    long = count >= passage
    out = [(text, line, length, mix(whole) & ~_PASSAGE),
           (text[long], line[long], length[long], mix(word_for_word[long]) | _PASSAGE)]
    long = count >= least_words
    begin, count = begin[long], count[long]
    for field in range(fields):
        low, high = (leading + (count - leading) * k // fields for k in (field, field + 1))
        rest = whole[long] - terms[begin + high] + terms[begin + low]
        out.append((text[long], line[long], length[long], mix(rest + np.uint64(field + 1)) & ~_PASSAGE))
    return tuple(np.concatenate(x) for x in zip(*out))


def map_of(hashes: DataFrame) -> np.ndarray:
    """One bit for each hash, so that tasks can leave out most rows that a join would drop."""
    found = (hashes.toDF("hash").groupBy(F.expr(f"shiftright(hash, 6) & {(1 << _BITS - 6) - 1}").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << _BITS - 6, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def may_have(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for most hashes that the map was made without, true for all others."""
    at = (hashes >> np.uint64(6) & np.uint64(len(bits) - 1)).astype(np.int64)
    return bits[at] >> (hashes & np.uint64(63)) & np.uint64(1) == 1


def _rows(ids: pa.Array, keys: pa.Array, size: np.ndarray, row: np.ndarray, line: np.ndarray, length: np.ndarray,
          template: np.ndarray) -> pa.RecordBatch:
    """Templates of lines, each with its document; a template's first line in a document counts the document."""
    order = np.lexsort((row, template))
    row, template = row[order], template[order]
    new = np.ones(len(order), bool)
    new[1:] = (row[1:] != row[:-1]) | (template[1:] != template[:-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(template.view(np.int64)), ids.take(pa.array(row)), keys.take(pa.array(row)),
         pa.array(line[order].astype(np.int32)), pa.array(length[order].astype(np.int64)),
         pa.array(size[row].astype(np.int64)), pa.array(new.astype(np.int32))],
        names=["template", "doc_id", "_key", "line", "length", "size", "new"])


def templates_by_leaf(docs: DataFrame, least_documents: int, shortest: int, leading: int, alike: int) -> DataFrame:
    """Templates of lines with the rare words of their leaf open, if ``alike`` percent of the words stay.

    A word's count is that of its leaf's lines with the word at that place.  Words below a
    count are open, for ``least_documents`` and each doubling of it.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    checkpoint_dir(spark)

    def read(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Lines, np.ndarray, np.ndarray]]:
        data, offsets = text_bytes(batch["text"])
        for first, last in spans_of_texts(offsets):
            lines = read_lines(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], shortest,
                               exact=False)
            yield first, np.diff(offsets), lines, leaves_of(lines, leading), lines.count >= shortest

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, lines, leaf, used in read(batch):
                _, once = np.unique(mix(leaf[used] + lines.text[used].astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(leaf[used][once].view(np.int64))], names=["leaf"])

    busy = map_of(docs.select("text").mapInArrow(leaves, "leaf bigint").groupBy("leaf").count()
                  .where(F.col("count") >= least_documents).select("leaf"))

    def words_of(lines: Lines, leaf: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lines in busy leaves, where the words of each begin, and a hash of every word with its leaf and place."""
        used = np.flatnonzero(used & may_have(busy, leaf))
        count = lines.count[used]
        ends = np.concatenate([[0], np.cumsum(count)])
        word = np.repeat(lines.begin[used] - ends[:-1], count) + np.arange(ends[-1])
        return used, ends, mix(lines.open[word + 1] - lines.open[word] + np.repeat(leaf[used], count))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, *found in read(batch):
                yield pa.RecordBatch.from_arrays([pa.array(words_of(*found)[2].view(np.int64))], names=["word"])

    common = (docs.select("text").mapInArrow(words, "word bigint").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= least_documents).checkpoint())
    shared = map_of(common.select("word"))

    def alike_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size, lines, leaf, used in read(batch):
                used, ends, word = words_of(lines, leaf, used)
                kept = may_have(shared, word)
                sums = np.concatenate([[0], np.cumsum(kept)])
                enough = 100 * np.diff(sums[ends]) >= alike * lines.count[used]
                kept &= np.repeat(enough, lines.count[used])
                line = np.repeat(used, lines.count[used])[kept]
                row = pa.array(lines.text[line] + first)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), batch["_key"].take(row), pa.array(size[lines.text[line] + first]),
                     pa.array(lines.line[line].astype(np.int32)), pa.array(lines.length[line]),
                     pa.array(lines.count[line]), pa.array(word[kept].view(np.int64))],
                    names=["doc_id", "_key", "size", "line", "length", "count", "word"])

    found = (docs.mapInArrow(alike_lines, f"doc_id {id_type}, _key bigint, size bigint, line int, length bigint, "
                                          "count bigint, word bigint")
             .join(common, "word").groupBy("doc_id", "_key", "size")
             .agg(F.collect_set(F.struct("line", "length", "count", "n", "word")).alias("words")))

    def open_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), batch["words"].value_lengths().to_numpy())
            line, length, count, n, word = (x.to_numpy() for x in batch["words"].flatten().flatten())
            order = np.lexsort((line, row))
            row, line, length, count, n, word = (x[order] for x in (row, line, length, count, n, word))
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
            start = np.flatnonzero(new)
            if not len(start):
                continue
            before, least, out = count[start], least_documents, []
            while least <= n.max():
                kept = n >= least
                fixed = np.add.reduceat(kept.astype(np.int64), start)
                path = np.add.reduceat(np.where(kept, word.view(np.uint64), np.uint64(0)), start)
                use = (fixed < before) & (100 * fixed >= alike * count[start])
                out.append((start[use], mix(path[use] + fixed[use].astype(np.uint64)) & ~_PASSAGE))
                before, least = fixed, 2 * least
            at, template = (np.concatenate(x) for x in zip(*out))
            yield _rows(batch["doc_id"], batch["_key"], batch["size"].to_numpy(), row[at], line[at], length[at], template)

    return found.mapInArrow(open_rare, _LINES.format(id_type)).checkpoint()


def drop_recurring_lines(docs: DataFrame, least_documents: int = 3, shortest: int = 4, leading: int = 2,
                         fields: int = 4, least_words: int = 8, passage: int = 50, alike: int = 60,
                         copy_share: float | None = 0.8, text: str = "text", dropped: str | None = None) -> DataFrame:
    """The documents without lines whose template occurs in ``least_documents`` or more of them.

    The document with the smallest doc_id keeps its lines of a template, so that no text is
    lost from all documents; null ids come last.

    Lines end at line feeds.  Those with fewer than ``shortest`` words have no open fields: they
    recur only word for word.  In others any words can differ if ``alike`` percent are the
    same, the ``leading`` ones among them.  One of ``passage`` words or more is no chance repeat: it
    recurs if two documents have it word for word.

    A copy loses only the lines that its original loses too, so that document-level
    de-duplication can still find it.  A document is a copy if recurring lines make up
    ``copy_share`` of it or more, and those that one earlier document has first make up more
    than half of both.  With None as ``copy_share``, copies are treated like all others.

    Each row is a document; the id column doc_id may be null or repeated.  A null text
    stays null.  ``dropped`` names an added column with the
    number of lines taken out.
    """
    # The other columns travel as one, so none of them can clash with those that are added.
    keyed = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("_row"), "doc_id",
                        F.col(text).alias("text"), F.xxhash64("doc_id", text).alias("_key"))

    def parse(known: np.ndarray | None = None):
        """Per batch: the templates of all lines, or only those that may be in a map."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = text_bytes(batch["text"])
                for first, last in spans_of_texts(offsets):
                    lines = read_lines(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], shortest)
                    found = templates_of(lines, leading, fields, least_words, passage)
                    if known is not None:
                        use = may_have(known, found[-1])
                        found = [x[use] for x in found]
                    row, line, length, template = found
                    yield _rows(batch["doc_id"], batch["_key"], np.diff(offsets), row + first, line, length, template)

        return run

    texts, schema = keyed.select("doc_id", "_key", "text"), _LINES.format(docs.schema["doc_id"].dataType.simpleString())
    by_leaf = templates_by_leaf(texts, least_documents, shortest, leading, alike)
    recurring = (texts.mapInArrow(parse(), schema).union(by_leaf).groupBy("template")
                 .agg(F.sum("new").alias("n"), F.min("doc_id").alias("_first"),
                      F.min_by("size", "doc_id").alias("_first_size"))
                 .where(F.col("n") >= F.when(F.col("template") % 2 == 0, least_documents).otherwise(2)).drop("n").checkpoint())
    lines = texts.mapInArrow(parse(map_of(recurring.select("template"))), schema).union(by_leaf)
    # A line's place and length as one number, since only sets of plain values are quick to make distinct.
    found = F.shiftleft(F.col("line").cast("long"), 32) + F.col("length")
    total = lambda found: F.aggregate(found, F.lit(0).cast("long"), lambda sum_, x: sum_ + x.bitwiseAND((1 << 32) - 1))
    by_first = (lines.join(recurring, "template").groupBy("doc_id", "_key", "size", "_first")
                .agg(F.collect_set(found).alias("found"), F.max("_first_size").alias("_first_size"))
                .withColumn("shared", total("found")))
    original = F.when(2 * F.col("shared") > F.greatest("size", "_first_size"), F.col("shared"))
    marked = by_first.groupBy(F.col("doc_id").alias("_id"), F.col("_key").alias("_marked"), "size").agg(
        F.collect_list(F.struct("_first", "found")).alias("groups"), F.max_by("_first", original).alias("original"))
    limit = F.col("_id")
    if copy_share is not None:
        is_copy = total(F.array_distinct(F.flatten("groups.found"))) >= copy_share * F.col("size")
        limit = F.coalesce(F.when(is_copy, F.col("original")), limit)
    later = F.filter("groups", lambda x: F.coalesce(x["_first"] < F.col("_limit"), x["_first"].isNotNull()))
    places = F.transform(F.array_distinct(F.flatten(F.transform(later, lambda x: x["found"]))), lambda x: F.shiftright(x, 32))
    marked = marked.withColumn("_limit", limit).select("_id", "_marked", F.array_sort(places).alias("_lines"))
    joined = keyed.join(marked, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_marked")), "left")
    # One flag for each line up to the last dropped one, so that a long text is read once.
    between = lambda place, i: F.array_repeat(F.lit(False), (place - F.coalesce(F.get("_lines", i - 1), F.lit(-1)) - 1).cast("int"))
    gone = F.flatten(F.transform("_lines", lambda place, i: F.concat(between(place, i), F.array(F.lit(True)))))
    kept = F.array_join(F.zip_with(F.split("text", "\n", -1), gone, lambda line, gone: F.when(
        F.coalesce(gone, F.lit(False)), F.lit(None)).otherwise(line)), "\n")  # nulls are left out
    changes = F.size("_lines") > 0
    columns = [F.when(changes, kept).otherwise(F.col("text")).alias(c) if c == text else F.col(f"_row.`{c}`")
               for c in docs.columns if c != dropped]
    if dropped:
        columns.append(F.when(changes, F.size("_lines")).otherwise(0).alias(dropped))
    return joined.select(*columns)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines, and how many lines were dropped."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs, copy_share=None, dropped="n_dropped")
