"""Removal of every byte that lies in a string which an earlier document has too.

Texts are compared as bytes.  A string counts if it has a given length and also starts
in a document with a smaller id.

1. Of all short substrings of a string of that length, the one with the least hash is
   its anchor, wherever the string occurs.  Only anchors that several documents have can
   belong to repeated strings.
2. The text around each such anchor goes to the task that its hash names, so all
   occurrences of a string meet in one place.  Equal pieces of one batch meet before
   that, and only the one with the smallest id is sent, so that a passage in very many
   documents does not fill a task.
   A document that equals an earlier one is removed without that.
3. There, suffix arrays find the smallest document that has each string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.arrays import hash_spans, mix, pack, powers, spans_of_texts, text_bytes, unpack
from rillet.llm.suffix_arrays import least_owner

_CHUNK = 1 << 18
_PIECES = ("bucket int, doc_id array<bigint>, text_key array<int>, start array<int>, size array<int>, "
           "anchor array<int>, bytes binary")
_SPAN = ["doc_id", "text_key", "start", "size"]


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    n = 1
    while 2 * n <= width:
        values = choose(values[:-n], values[n:])
        n *= 2
    return choose(values[:len(values) - (width - n)], values[width - n:]) if width > n else values


def anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the ``gram``-byte strings with the least hash in some string of ``length`` bytes."""
    width = length - gram + 1
    up, down = powers(_CHUNK), powers(_CHUNK, inverse=True)
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    # Chunks overlap so that each string of the length, with all others that hold its anchor, is in one.
    for first in range(0, max(1, len(data) - 2 * length), _CHUNK - 2 * length):
        part = data[first:first + _CHUNK]
        if len(part) < length:
            break
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=running[1:])
        value = mix((running[gram:] - running[:-gram]) * down[:len(part) - gram + 1] + np.uint64(gram))  # as hash_spans
        least = _slide(value, width, np.minimum)
        # A position is an anchor if its hash is the least of one of the strings that hold it.
        edge = np.zeros(width - 1, np.uint64)
        best = _slide(np.concatenate([edge, least, edge]), width, np.maximum)
        at = np.flatnonzero(value == best)
        places.append(at + first)
        hashes.append(value[at])
    place, index = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[index]


def _owned(place: np.ndarray, value: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the strings in which each anchor has the least hash, the leftmost of equal ones."""
    low, high = place - width + 1, place.copy()
    for step in range(1, width):
        near = np.flatnonzero(place[step:] - place[:-step] < width)
        if not len(near):
            break
        left, right = near, near + step
        wins = value[left] <= value[right]
        np.maximum.at(low, right[wins], place[left[wins]] + 1)
        np.minimum.at(high, left[~wins], place[right[~wins]] - width)
    return low, high


def _lists(bucket: np.ndarray, columns: list[np.ndarray]) -> tuple[pa.Array, list[pa.Array], np.ndarray, np.ndarray]:
    """One row per bucket: the columns' values as lists; also the order of the values and where each list ends."""
    order = np.argsort(bucket, kind="stable")
    found, at = np.unique(bucket[order], return_index=True)
    at = np.append(at, len(order)).astype(np.int32)
    return pa.array(found.astype(np.int32)), [pa.ListArray.from_arrays(at, pa.array(c[order])) for c in columns], order, at


def _flat(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].combine_chunks().flatten().to_numpy()


def drop_shared_passages(docs: DataFrame, length: int = 50, gram: int = 22, kept: str = "kept") -> DataFrame:
    """Replace the text by ``kept``, the bytes left of it, and add n_bytes, n_removed and n_spans.

    A byte is removed if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller doc_id, judged on the whole input.  ``kept`` is binary, since a
    cut can fall within a character; n_spans counts the removed runs.  doc_id is an integer.
    Null texts count as empty.  Rows with a null id stay whole and count for no others; rows
    that repeat an id don't count for each other.  Columns named like the new ones are
    replaced.
    """
    added = (kept, "n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*added).withColumn("text_key", F.hash("text"))  # tells repeated ids apart
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = length - gram + 1
    others = [c for c in docs.columns if c not in ("text", "text_key")]
    docs = docs.select("text", "text_key", *others)
    narrow = docs.select("text", "text_key", F.col("doc_id").cast("long").alias("doc_id"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids = batch["doc_id"].to_numpy()
            for first, last in spans_of_texts(offsets):
                place, value = anchors(data[offsets[first]:offsets[last]], length, gram)
                text = np.searchsorted(offsets, place + offsets[first], "right") - 1
                inside = place + offsets[first] + gram <= offsets[text + 1]  # not across the end of a text
                place, value, text = place[inside], value[inside], text[inside]
                bucket = (value % np.uint64(buckets)).astype(np.int32)
                order = np.lexsort((place, ids[text], bucket))
                names, at = np.unique(bucket[order], return_index=True)
                cuts = list(zip(at.tolist(), [*at[1:].tolist(), len(order)]))
                # 24 bits and the bucket tell anchors apart well enough to look for company.
                short = (value // np.uint64(buckets) & np.uint64(0xFFFFFF)).astype(np.int64)[order]
                where, own = (place + offsets[first] - offsets[text])[order], ids[text][order]
                least = own[at] if len(order) else own
                lists = [[pack(x[i:j]) for i, j in cuts] for x in (short, where)]
                lists.append([pack(np.diff(own[i:j], prepend=own[i])) for i, j in cuts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(least), *(pa.array(x, pa.binary()) for x in lists)],
                    names=["bucket", "least", "anchor", "place", "step"])

    def shared(rows: pa.Table) -> pa.Table:
        rows = rows.to_pydict()
        anchor, place = (np.concatenate([unpack(x) for x in rows[c]]) for c in ("anchor", "place"))
        ids = np.concatenate([least + np.cumsum(unpack(x)) for least, x in zip(rows["least"], rows["step"])])
        order = np.argsort(anchor, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = anchor[order[1:]] != anchor[order[:-1]]
        first = np.flatnonzero(new)
        several = np.minimum.reduceat(ids[order], first) != np.maximum.reduceat(ids[order], first)
        at = order[several[np.cumsum(new) - 1]]
        return pa.table([ids[at], place[at].astype(np.int32)], names=["doc_id", "place"])

    # An id is marked by a place below zero if all its texts equal a text of a smaller id.
    digests = narrow.where("doc_id is not null").select("doc_id", F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = (digests.join(first, "digest").groupBy("doc_id").agg(F.max("first").alias("first"))
              .where("doc_id > first").select("doc_id", F.lit(-1).alias("place")))
    places = (narrow.where("doc_id is not null").mapInArrow(
        find, "bucket int, least bigint, anchor binary, place binary, step binary")
        .groupBy("bucket").applyInArrow(shared, "doc_id bigint, place int").union(copies)
        .groupBy("doc_id").agg(F.collect_list("place").alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["places"]))
            data, offsets = text_bytes(batch["text"])
            ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for first, last in spans_of_texts(offsets, 2 << 20):
                lists = batch["places"].slice(first, last - first)
                marked, row = np.zeros(last - first, bool), np.repeat(np.arange(last - first), np.diff(lists.offsets.to_numpy()))
                marked[row[lists.flatten().to_numpy() < 0]] = True
                copy = first + np.flatnonzero(marked & (np.diff(offsets)[first:last] >= length))
                if len(copy):
                    row, columns, _, _ = _lists(-1 - copy % buckets, [
                        ids[copy], keys[copy], np.zeros(len(copy), np.int32), np.diff(offsets)[copy].astype(np.int32),
                        np.zeros(len(copy), np.int32)])
                    yield pa.RecordBatch.from_arrays([row, *columns, pa.array([b""] * len(row), pa.binary())],
                                                     names=["bucket", *_SPAN, "anchor", "bytes"])
                text = np.repeat(np.arange(first, last), np.diff(lists.offsets.to_numpy()))
                place = lists.flatten().to_numpy()
                place = np.unique((place + offsets[text])[~marked[text - first] & (place < np.diff(offsets)[text])])
                text = np.searchsorted(offsets, place, "right") - 1
                inside = place + gram <= offsets[text + 1]  # places of another text with the same id may not fit
                place, text = place[inside], text[inside]
                value = hash_spans(data, place, place + gram)
                low, high = _owned(place, value, width)
                low, high = np.maximum(low, offsets[text]), np.minimum(high, offsets[text + 1] - length)
                some = low <= high
                low, high, text, value, place = low[some], high[some] + length, text[some], value[some], place[some]
                if not len(low):
                    continue
                content = hash_spans(data, low, high)
                # Of equal pieces in this batch, all but the smallest id's are covered by that one.
                order = np.lexsort((ids[text], content))
                new = np.ones(len(order), bool)
                new[1:] = content[order[1:]] != content[order[:-1]]
                least = ids[text][order[np.flatnonzero(new)]][np.cumsum(new) - 1]
                covered = np.zeros(len(order), bool)
                covered[order] = ids[text][order] > least
                bucket = np.where(covered, -1 - (text % buckets), (value % np.uint64(buckets)).astype(np.int64))
                row, columns, order, at = _lists(bucket, [ids[text], keys[text], (low - offsets[text]).astype(np.int32),
                                                          (high - low).astype(np.int32), (place - low).astype(np.int32)])
                low, size = low[order], np.where(bucket[order] < 0, 0, (high - low)[order])
                ends = np.concatenate([[0], np.cumsum(size)])
                pieces = data[np.repeat(low - ends[:-1], size) + np.arange(ends[-1])].tobytes()
                blobs = [pieces[i:j] for i, j in zip(ends[at[:-1]], ends[at[1:]])]
                yield pa.RecordBatch.from_arrays([row, *columns, pa.array(blobs, pa.binary())],
                                                 names=["bucket", *_SPAN, "anchor", "bytes"])

    def resolve(rows: pa.Table) -> pa.Table:
        ids, keys, start, size = (_flat(rows, c) for c in _SPAN)
        if rows["bucket"][0].as_py() < 0:
            return pa.table([ids, keys, start, size], names=_SPAN)
        data, ends = text_bytes(rows["bytes"])[0], np.cumsum(size.astype(np.int64))
        content = hash_spans(data, ends - size, ends)
        order = np.lexsort((ids, content))
        new = np.ones(len(order), bool)
        new[1:] = content[order[1:]] != content[order[:-1]]
        group, piece = np.cumsum(new) - 1, order[np.flatnonzero(new)]  # each distinct piece once, with its smallest id
        covered = ids[order] > ids[piece][group]
        # A piece whose anchor no other distinct piece has shares no string with any other.
        anchor = (ends - size + _flat(rows, "anchor"))[piece]
        by_place = np.argsort(anchor)
        grams = np.empty(len(piece), np.uint64)
        grams[by_place] = hash_spans(data, anchor[by_place], anchor[by_place] + gram)
        _, same, times = np.unique(grams, return_inverse=True, return_counts=True)
        contested = times[same] > 1
        offsets = np.concatenate([[0], np.cumsum(size[piece].astype(np.int64))])
        within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size[piece])
        texts = data[np.repeat(ends[piece] - size[piece], size[piece]) + within]
        inside = np.repeat(contested, size[piece])
        earlier = np.zeros(len(texts), bool)
        earlier[inside] = least_owner(
            texts[inside], np.concatenate([[0], np.cumsum(size[piece][contested].astype(np.int64))]), ids[piece][contested],
            length) < np.repeat(ids[piece][contested], size[piece][contested])
        # Runs of starts with an earlier document; none reaches the end of a piece, so runs don't cross pieces.
        edge = np.diff(np.concatenate([[0], earlier.astype(np.int8), [0]]))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        runs = np.searchsorted(begin, offsets)
        # They hold for each place where the smallest id has the piece.
        own, of = order[~covered], group[~covered]
        n = np.diff(runs)[of]
        run = np.repeat(runs[of] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        own, covered = np.repeat(own, n), order[covered]
        at = (start[own] + within[begin[run]]).astype(np.int32)
        return pa.table([np.concatenate(x) for x in (
            (ids[covered], ids[own]), (keys[covered], keys[own]), (start[covered], at),
            (size[covered], (end[run] - begin[run] + length - 1).astype(np.int32)))], names=_SPAN)

    spans = (narrow.join(places, "doc_id", "left").mapInArrow(cut, _PIECES)
             .groupBy("bucket").applyInArrow(resolve, "doc_id bigint, text_key int, start int, size int")
             .groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "start", "size")).alias("_spans")))
    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(kept, T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in added[1:])])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in spans_of_texts(text_bytes(batch["text"])[1], 2 << 20):
                part = batch.slice(first, last - first)
                data, offsets = text_bytes(part["text"])
                lists = part["_spans"].fill_null([])
                text = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                span = lists.flatten()
                mine = span.field("text_key").to_numpy() == part["text_key"].to_numpy()[text]
                text, span = text[mine], span.filter(pa.array(mine))
                start = offsets[text] + span.field("start").to_numpy()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + span.field("size").to_numpy(), -1)
                stays = np.cumsum(change)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(stays)])[offsets]
                begins = ~stays
                begins[1:] &= stays[:-1] | np.isin(np.arange(1, len(data)), offsets)
                n_spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])
                bytes_ = data[stays].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in others), pa.array([bytes_[i:j] for i, j in zip(left[:-1], left[1:])], pa.binary()),
                     pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(left)), pa.array(n_spans)],
                    names=[*others, *added])

    return docs.join(spans, "doc_id", "left").select(*others, "text_key", "text", "_spans").mapInArrow(remove, schema)


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those removed and in how many runs, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return drop_shared_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                             F.sha2("kept", 256).alias("kept_sha256"))
