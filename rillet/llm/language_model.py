"""Scoring documents by how much more they resemble a target corpus than the whole corpus.

Two bigram models, one of the target documents and one of all documents, share one
vocabulary and one way of smoothing.  A document's score is the mean difference of
their losses over its words; the lower it is, the closer the document is to the target.

The counts grow with the corpus, so no task holds them all.  Documents are dealt into
blocks.  A block sends each of its distinct n-grams once, with its counts, to the task
that adds up that part of all n-grams, and gets the totals back in the same order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import LOWER, mix, pack, text_bytes, unpack, word_hashes
from rillet.llm.toxicity import is_held_out

# Lists of numbers travel packed.  In a bucket below zero, ``ids`` are the block's target documents.
_COUNTS = "block int, bucket int, grams binary, target binary, every binary, ids array<bigint>"
_TOTALS = "block int, bucket int, size int, at binary, target binary, every binary, ids array<bigint>"
_TOTAL = np.uint64(1)  # counts all words
# A gram's name in its bucket has 40 bits, so that even among billions of grams next to none share one.
_NAME_BITS = 40
_NAME_BYTES, _COUNT_BYTES, _SUM_BYTES = 5, 4, 6
_STRETCH = 1 << 19  # grams that are added up at once
_SCORES = "doc_id bigint, n_words bigint, target_loss double, background_loss double, difference double"


class Block(NamedTuple):
    """The n-grams of a block's documents.

    ``grams`` are the distinct ones: words, the start of a text, and pairs of a word with
    what stands before it.  ``word``, ``before`` and ``both`` name the grams of each word's
    use, and the three rows of ``own`` say how often the document has them.
    """

    grams: np.ndarray
    word: np.ndarray
    before: np.ndarray
    both: np.ndarray
    own: np.ndarray
    n_words: np.ndarray
    target: np.ndarray
    every: np.ndarray


def read_block(texts: pa.ChunkedArray, wanted: np.ndarray) -> Block:
    """Count the n-grams of some texts, apart for those that are in the target."""
    data, offsets = text_bytes(texts)
    words, starts = word_hashes(data, offsets, LOWER)
    n_words = np.diff(starts)
    text = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(words)) + text + 1  # of each word when every text begins with its start
    tokens = np.zeros(len(words) + len(n_words), np.uint64)
    tokens[place] = words
    uses = np.concatenate([mix(tokens + np.uint64(2)), mix(mix(tokens[place - 1] + np.uint64(5)) + words)])
    owner = np.concatenate([np.repeat(np.arange(len(n_words)), n_words + 1), text])
    order = np.argsort(uses, kind="stable")
    # Uses of a gram stay in the order of the texts, so those of one text are neighbours too.
    sorted_, by = uses[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_[1:] != sorted_[:-1]
    new_text = new.copy()
    new_text[1:] |= by[1:] != by[:-1]
    gram, pair = np.cumsum(new) - 1, np.cumsum(new_text) - 1
    of, own = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    of[order], own[order] = gram, np.bincount(pair)[pair] if len(order) else 0
    size = int(new.sum())
    at = place, place - 1, len(tokens) + np.arange(len(words))
    return Block(np.append(sorted_[new], _TOTAL), *(of[i] for i in at), np.stack([own[i] for i in at]), n_words,
                 np.append(np.bincount(gram, wanted[by], size), n_words[wanted].sum()).astype(np.int64),
                 np.append(np.bincount(gram, minlength=size), n_words.sum()).astype(np.int64))


def losses(block: Block, wanted: np.ndarray, target: np.ndarray, every: np.ndarray,
           weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Each word's loss under the two models, given the totals of the block's n-grams.

    The document's own counts are taken off first, so no document is judged by a model
    that has seen it.  A bigram's share is smoothed by the word's share, and the word's
    share in the target by its share in all documents.
    """
    text = np.repeat(np.arange(len(block.n_words)), block.n_words)
    uses = np.stack([block.word, block.before, block.both])
    seen = [(total[uses] - block.own * mine, total[-1] - block.n_words[text] * mine)
            for total, mine in ((target, wanted[text]), (every, np.ones(len(text), bool)))]
    base = np.maximum(seen[1][0][0], 1) / np.maximum(seen[1][1], 1)
    out = []
    for ((word, before, both), size), smooth in zip(seen, (weight, 0.0)):
        share = (word + smooth * base) / (size + smooth) if smooth else base
        out.append(-np.log((both + weight * share) / (before + weight)))
    return out[0], out[1]


def _table(schema: str, columns: list) -> pa.Table:
    """A table with the columns that a schema names, in its types."""
    kinds = {"int": pa.int32(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    names, types = zip(*(field.split(" ") for field in schema.split(", ")))
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, kinds[kind])
                     for c, kind in zip(columns, types)], names=names)


def score_against_target(docs: DataFrame, target: DataFrame, weight: float = 50.0) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, difference) of every document.

    ``target`` holds the doc_id of the target documents; the background is all documents.
    Losses are means per word in nats, and A-Z count as lower case.  doc_id is an integer.  Null
    texts and texts without words have null losses.  Rows that repeat an id are scored
    one by one; null ids are never in the target.  Without target documents the target
    model is the background's word shares alone.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(4 * parts)).cast("int").alias("block")
    texts = docs.select(block, F.col("doc_id").cast("long").alias("doc_id"), "text").groupBy("block")
    chosen = target.where("doc_id is not null").select(
        block, F.col("doc_id").cast("long").alias("target_id")).groupBy("block")

    def by_bucket(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grams in the order of their buckets and names."""
        bucket = (grams % np.uint64(parts)).astype(np.int64)
        short = (grams // np.uint64(parts) % np.uint64(1 << _NAME_BITS)).astype(np.int64)
        order = np.argsort(bucket << _NAME_BITS | short, kind="stable")
        return order, bucket[order], short[order]

    def count(key: tuple, rows: pa.Table, ids: pa.Table) -> pa.Table:
        """The block's grams with their counts, by bucket; and the target's ids in a bucket below zero."""
        wanted = np.unique(ids["target_id"].to_numpy()) if ids.num_rows else np.zeros(0, np.int64)
        if not rows.num_rows:
            return _table(_COUNTS, [[], [], [], [], [], []])
        found = read_block(rows["text"], np.isin(rows["doc_id"].to_numpy(), wanted))
        order, bucket, short = by_bucket(found.grams)
        names, at = np.unique(bucket, return_index=True)
        ends = [*at[1:].tolist(), len(order)]
        lists = [[pack(x[i:j], _COUNT_BYTES) for i, j in zip(at.tolist(), ends)] for x in (found.target[order], found.every[order])]
        lists.insert(0, [pack(np.diff(short[i:j], prepend=0), _NAME_BYTES) for i, j in zip(at.tolist(), ends)])
        block = key[0].as_py()
        return pa.concat_tables([
            _table(_COUNTS, [[block], [-1 - block], [None], [None], [None], [wanted]]),
            _table(_COUNTS, [np.full(len(names), block), names, *lists, [None] * len(names)])])

    def add_up(rows: pa.Table) -> pa.Table:
        """What other blocks add to each block's counts; most grams occur in no other and are left out."""
        rows = rows.combine_chunks()
        n = rows.num_rows
        if rows["bucket"][0].as_py() < 0:
            return _table(_TOTALS, [rows["block"], rows["bucket"], [0] * n, *[[None] * n] * 3, rows["ids"]])
        grams = [np.cumsum(unpack(x.as_py(), _NAME_BYTES)) for x in rows["grams"]]
        own = [[unpack(x.as_py(), _COUNT_BYTES).astype(np.uint32) for x in rows[name]] for name in ("target", "every")]
        # Names are spread evenly, so each stretch of names has about as many grams as the others.
        stretches = 1 + sum(map(len, grams)) // _STRETCH
        edges = np.linspace(0, 1 << _NAME_BITS, stretches + 1).astype(np.int64)
        cuts = np.stack([np.searchsorted(g, edges) for g in grams])
        found: list[list[list[np.ndarray]]] = [[[], [], []] for _ in grams]
        for left, right in zip(cuts.T[:-1], cuts.T[1:]):
            ends = np.cumsum([0, *(right - left)])
            _, gram = np.unique(np.concatenate([g[i:j] for g, i, j in zip(grams, left, right)]), return_inverse=True)
            more = []
            for counts in own:
                mine = np.concatenate([c[i:j] for c, i, j in zip(counts, left, right)]).astype(np.int64)
                more.append(np.bincount(gram, mine, 1 + gram.max(initial=-1)).astype(np.int64)[gram] - mine)
            for out, first, i, j in zip(found, left, ends[:-1], ends[1:]):
                some = np.flatnonzero(more[1][i:j])
                for part, x in zip(out, (some + first, more[0][i:j][some], more[1][i:j][some])):
                    part.append(x)
        lists: list[list[bytes]] = [[], [], []]
        for at, target, every in (map(np.concatenate, parts) for parts in found):
            for out, x in zip(lists, (np.diff(at, prepend=0), target, every)):
                out.append(pack(x, _SUM_BYTES))
        return _table(_TOTALS, [rows["block"], rows["bucket"], [len(g) for g in grams], *lists, [None] * n])

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        names = ["doc_id", "n_words", "target_loss", "background_loss", "difference"]
        if not rows.num_rows:
            return pa.table([pa.array([], pa.int64())] * 2 + [pa.array([], pa.float64())] * 3, names=names)
        totals = totals.sort_by("bucket").combine_chunks()
        wanted = np.isin(rows["doc_id"].to_numpy(), totals["ids"].chunk(0).flatten().to_numpy())
        found = read_block(rows["text"], wanted)
        order, _, _ = by_bucket(found.grams)
        target, every, first = found.target.copy(), found.every.copy(), 0
        for total in totals.select(["size", "at", "target", "every"]).to_pylist():
            if total["size"]:
                at = order[first + np.cumsum(unpack(total["at"], _SUM_BYTES))]
                target[at] += unpack(total["target"], _SUM_BYTES)
                every[at] += unpack(total["every"], _SUM_BYTES)
                first += total["size"]
        text = np.repeat(np.arange(rows.num_rows), found.n_words)
        means = [np.bincount(text, loss, rows.num_rows) / np.maximum(found.n_words, 1)
                 for loss in losses(found, wanted, target, every, weight)]
        empty = found.n_words == 0
        return pa.table([rows["doc_id"], pa.array(found.n_words),
                         *(pa.array(x, mask=empty) for x in (*means, means[0] - means[1]))], names=names)

    totals = texts.cogroup(chosen).applyInArrow(count, _COUNTS).groupBy("bucket").applyInArrow(add_up, _TOTALS)
    return texts.cogroup(totals.groupBy("block")).applyInArrow(score, _SCORES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cross-entropy difference, the target being those labelled as good.

    A fixed quarter of the labels is left out of the target, so that they can measure the score.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where((F.col("quality") == 1) & ~is_held_out("doc_id"))
    return score_against_target(docs, labels.select("doc_id"))
