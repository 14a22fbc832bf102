"""How far the sources of each language differ in their words, and in which ones.

Every task folds its documents into one stripe per language and term: the number of
documents that have the term, and its count in each source.  When the stripes take too
much memory the task gives them out and starts anew.  A sort by language and term brings
a term's stripes together, and they are merged as they stream by.  The merged stripes then
give the divergences directly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import text_bytes
from rillet.operators.ranking import top_k_per_group
from rillet.session import checkpoint_dir

# A-Z to a-z, all other ASCII but a-z to a space.
_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_PIECE_BYTES = 4 << 20
_HELD_BYTES = 96 << 20
_ENTRY_BYTES = 120
_CELLS = 1 << 20
_SCALE_STEPS = 3  # shares are in units of 1 / 1000**3
_STRIPE = "lang int, term binary, docs bigint, sources array<int>, counts array<bigint>"
_STRIPE_TYPES = pa.schema([("lang", pa.int32()), ("term", pa.binary()), ("docs", pa.int64()),
                           ("sources", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
_FOUND = "lang int, source int, other int, term binary, value bigint"
_FOUND_TYPES = pa.schema([("lang", pa.int32()), ("source", pa.int32()), ("other", pa.int32()), ("term", pa.binary()),
                          ("value", pa.int64())])


class Stripes(NamedTuple):
    """Some terms in order, and the entries of all their stripes: which term, source and count."""

    lang: np.ndarray
    term: pa.Array
    docs: np.ndarray
    row: np.ndarray
    source: np.ndarray
    count: np.ndarray

    def table(self) -> pa.RecordBatch:
        offsets = pa.array(np.searchsorted(self.row, np.arange(len(self.lang) + 1)), pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array(self.lang, pa.int32()), self.term, pa.array(self.docs, pa.int64()),
            pa.ListArray.from_arrays(offsets, pa.array(self.source, pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(self.count, pa.int64()))], schema=_STRIPE_TYPES)


def letter_runs(text: bytes) -> Iterator[list[bytes]]:
    """The text's terms, runs of ASCII letters and non-ASCII characters, in lists of bounded size."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        stop = text.find(b" ", start + _PIECE_BYTES) if len(text) - start > _PIECE_BYTES else -1
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def fold_documents(batches: Iterator[pa.RecordBatch], held_bytes: int = _HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """Stripes of whole documents (text, lang, source); languages and sources are numbers."""
    docs: defaultdict[int, Counter] = defaultdict(Counter)
    counts: defaultdict[tuple[int, int], Counter] = defaultdict(Counter)
    held = 0

    def stripes() -> Iterator[pa.RecordBatch]:
        for lang, terms in docs.items():
            place = {term: i for i, term in enumerate(terms)}
            parts = [(source, found) for (of, source), found in counts.items() if of == lang]
            row = np.concatenate([np.fromiter(map(place.__getitem__, found), np.int64, len(found)) for _, found in parts])
            order = np.argsort(row, kind="stable")
            source = np.repeat(np.array([s for s, _ in parts], np.int32), [len(found) for _, found in parts])
            count = np.concatenate([np.fromiter(found.values(), np.int64, len(found)) for _, found in parts])
            yield Stripes(np.full(len(terms), lang), pa.array(terms, pa.binary()),
                          np.fromiter(terms.values(), np.int64, len(terms)), row[order], source[order], count[order]).table()
        docs.clear()
        counts.clear()

    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for i, (lang, source) in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())):
            seen, found, own = docs[lang], counts[lang, source], set()
            before = len(seen), len(found)
            for terms in letter_runs(data[offsets[i]:offsets[i + 1]].tobytes()):
                found.update(terms)
                own.update(terms)
            seen.update(own)
            new = len(seen) - before[0]
            held += sum(map(len, islice(reversed(seen), new))) + _ENTRY_BYTES * (new + len(found) - before[1])
            if held > held_bytes:
                yield from stripes()
                held = 0
    yield from stripes()


def merge_stripes(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """One stripe per term from rows sorted by language and term; rarer terms are left out."""
    rest = _STRIPE_TYPES.empty_table()

    def merged(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        lang, term = rows["lang"].to_numpy(), rows["term"].combine_chunks()
        new = starts_of(rows)
        group = np.cumsum(new) - 1
        docs = np.add.reduceat(rows["docs"].to_numpy(), np.flatnonzero(new))
        kept = docs >= least_docs
        place = np.cumsum(kept) - 1
        sources, counts = (rows[c].combine_chunks() for c in ("sources", "counts"))
        of = np.repeat(group, np.diff(sources.offsets.to_numpy()))
        source, count = sources.flatten().to_numpy(), counts.flatten().to_numpy()
        use = kept[of]
        key, entry = np.unique(place[of[use]] << 32 | source[use], return_inverse=True)
        sums = np.zeros(len(key), np.int64)
        np.add.at(sums, entry, count[use])
        at = np.flatnonzero(new)[kept]
        return Stripes(lang[at], term.take(pa.array(at)), docs[kept], key >> 32, key & 0xFFFFFFFF, sums).table()

    for batch in batches:
        rest = pa.concat_tables([rest, pa.table(batch.columns, schema=_STRIPE_TYPES)])
        last = int(np.flatnonzero(starts_of(rest))[-1]) if rest.num_rows else 0
        if last:  # the last term may go on in the next batch
            yield merged(rest.slice(0, last))
            rest = rest.slice(last)
    if rest.num_rows:
        yield merged(rest)


def starts_of(rows: pa.Table) -> np.ndarray:
    """True where a row's language or term differs from the row before."""
    new = np.ones(rows.num_rows, bool)
    lang, term = rows["lang"].combine_chunks(), rows["term"].combine_chunks()
    if isinstance(term, pa.ChunkedArray):
        term = pa.concat_arrays(term.chunks)
    if rows.num_rows > 1:
        same = pc.and_(pc.equal(lang.slice(1), lang.slice(0, len(lang) - 1)),
                       pc.equal(term.slice(1), term.slice(0, len(term) - 1)))
        new[1:] = ~same.to_numpy(zero_copy_only=False)
    return new


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), by long division so that no product overflows."""
    whole, rest = np.divmod(counts + 2, total + 2 * terms)
    for _ in range(_SCALE_STEPS):
        digits, rest = np.divmod(rest * 1000, total + 2 * terms)
        whole = whole * 1000 + digits
    return whole + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / (p + q)), one term's part in the divergence of two distributions."""
    return (p - q) ** 2 // (p + q)


def compare_sources(batches: Iterator[pa.RecordBatch], totals: dict[int, tuple[int, np.ndarray]],
                    top: int) -> Iterator[pa.RecordBatch]:
    """From merged stripes: sums over terms for each two sources, and each source's most typical terms.

    ``totals`` has each language's number of terms and its sources' total counts.  Sums are in
    rows without a term, for the source with the smaller number first.
    """
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        langs, term = batch["lang"].to_numpy(), batch["term"]
        offsets = batch["sources"].offsets.to_numpy()
        source, count = batch["sources"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        for lang in np.unique(langs).tolist():
            kept, total = totals[lang]
            both = sums.setdefault(lang, np.zeros((len(total), len(total)), np.int64))
            first, last = np.searchsorted(langs, [lang, lang + 1])
            step = max(1, _CELLS // len(total))
            for i in range(first, last, step):
                j = min(i + step, last)
                table = np.zeros((len(total), j - i), np.int64)
                inside = slice(offsets[i] - offsets[0], offsets[j] - offsets[0])
                table[source[inside], np.repeat(np.arange(j - i), np.diff(offsets[i:j + 1]))] = count[inside]
                p = shares(table, total[:, None], kept)
                for a in range(len(total) - 1):
                    both[a, a + 1:] += gap(p[a], p[a + 1:]).sum(axis=1)
                q = shares(table.sum(axis=0), int(total.sum()), kept)
                typical = np.where((table > 0) & (p > q), gap(p, q), -1)
                best = np.argsort(-typical, axis=1, kind="stable")[:, :top]  # terms are sorted, so ties are too
                s, k = np.nonzero(np.take_along_axis(typical, best, 1) >= 0)
                at = best[s, k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(s), lang), pa.int32()), pa.array(s, pa.int32()), pa.nulls(len(s), pa.int32()),
                     term.take(pa.array(at + i)), pa.array(typical[s, at])], schema=_FOUND_TYPES)
    for lang, both in sums.items():
        a, b = np.triu_indices(len(both), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(a), lang), pa.int32()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
             pa.nulls(len(a), pa.binary()), pa.array(both[a, b])], schema=_FOUND_TYPES)


def source_divergences(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language in ``docs``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z in lower case; a language
    keeps those in at least ``least_docs`` of its documents.  A distribution gives each kept
    term its share, smoothed by two more occurrences, in whole billionths.  Part ``pair`` lists
    all other sources by their divergence, the sum of ``gap`` over the terms.  Part ``term`` lists
    the ``top`` terms that the source has more often than its language, by their ``gap``.  Ranks
    begin at 1; equal values stand in the order of their items.  All arithmetic is in whole
    numbers, so the result does not depend on how rows are dealt.

    Null texts, languages and sources count as empty.  Repeated rows count each time.  Without
    kept terms all divergences are 0.  The list of languages and sources goes to all tasks, and
    a task holds a number for each two sources of a language; the result has as many rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    names: dict[str, list[str]] = {}
    for r in docs.select("lang", "source").distinct().orderBy("lang", "source").collect():
        names.setdefault(r.lang, []).append(r.source)
    groups = spark.createDataFrame([(i, lang, j, source) for i, lang in enumerate(names)
                                    for j, source in enumerate(names[lang])],
                                   "lang_no int, lang string, source_no int, source string")
    numbered = docs.join(F.broadcast(groups), ["lang", "source"]).select(
        "text", F.col("lang_no").alias("lang"), F.col("source_no").alias("source"))
    kept = (numbered.mapInArrow(fold_documents, _STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(lambda batches: merge_stripes(batches, least_docs), _STRIPE).checkpoint())
    sizes = [len(sources) for sources in names.values()]
    totals = {lang: (0, np.zeros(size, np.int64)) for lang, size in enumerate(sizes)}
    for r in kept.groupBy("lang").count().collect():
        totals[r.lang] = r["count"], totals[r.lang][1]
    for r in kept.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", "sources").agg(
            F.sum("counts").alias("n")).collect():
        totals[r.lang][1][r.sources] = r.n
    found = kept.mapInArrow(lambda batches: compare_sources(batches, totals, top), _FOUND)
    if not names:
        return found.select(*[F.lit("").alias(c) for c in ("lang", "source", "part", "item")], "value",
                            F.lit(0).alias("rank"))

    named = groups.select(F.col("lang_no").alias("lang"), F.col("source_no").alias("source"),
                          F.struct("lang", "source").alias("name"))
    other = named.select("lang", F.col("source").alias("other"), F.col("name.source").alias("item"))
    sums = found.where("term is null").select("lang", "source", "other", "value")
    none = named.join(other, "lang").where("source != other").select("lang", "source", "other", F.lit(0).alias("value"))
    pairs = (sums.union(sums.select("lang", F.col("other"), F.col("source"), "value")).union(none)
             .groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
             .join(F.broadcast(other), ["lang", "other"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    terms = found.where("term is not null").select("lang", "source", F.lit("term").alias("part"),
                                                   F.col("term").cast("string").alias("item"), "value")
    order = [F.desc("value"), F.asc("item")]
    ranked = top_k_per_group(terms, ["lang", "source", "part"], order, top).union(
        top_k_per_group(pairs, ["lang", "source", "part"], order, max(sizes)))
    return ranked.join(F.broadcast(named), ["lang", "source"]).select("name.*", "part", "item", "value", "rank")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences and typical terms of all sources of the folder's documents."""
    return source_divergences(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source"))
