"""Array helpers for tasks: a batch's texts as bytes, and hashes of their words.

Texts are read from Arrow's own buffers, so no Python string is made per word.
White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
#: Byte tables for word_hashes: fold A-Z to a-z, or also read all other ASCII but digits and a-z as white space.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BARE = LOWER.copy()
BARE[[b for b in range(128) if not chr(b).isalnum()]] = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK = 1 << 16  # running sums of this many bytes stay in a core's cache


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the offsets at which each begins (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans_of_texts(offsets: np.ndarray, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of at most ``most`` bytes together; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers, from 0, of the rolling hash's odd base (or its inverse) modulo 2**64."""
    out = np.full(n, _BASE_INVERSE if inverse else _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; no word crosses from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = (data != 32) & (data - np.uint8(9) > 4)  # bytes below 9 wrap round to high values
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; starts and stops are both in ascending order.

    It is a difference of running polynomial sums, shifted back to the span's start,
    so it depends on the span's bytes alone.
    """
    out = np.empty(len(starts), np.uint64)
    up, down = powers(_CHUNK), powers(_CHUNK, inverse=True)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, at + _CHUNK, "right")))
        size = int(stops[last - 1] - at)
        if size > len(up):
            up, down = powers(size), powers(size, inverse=True)
        part = data[at:at + size].astype(np.uint64)
        part += np.uint64(1)
        part *= up[:size]
        running = np.zeros(size + 1, np.uint64)
        np.cumsum(part, out=running[1:])
        s, e = starts[first:last] - at, stops[first:last] - at
        out[first:last] = mix((running[e] - running[s]) * down[s] + (e - s).astype(np.uint64))
        first = last
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, in order, and each text's offset into them.

    ``fold`` is a table that replaces each byte first.
    """
    if fold is not None:
        data = fold[data]
    starts, stops = word_spans(data, offsets)
    return hash_spans(data, starts, stops), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of n words within a text, and each text's offset into them.

    A text with 1 to n - 1 words has one shingle, its whole sequence of words.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(offsets[:-1] - out_offsets[:-1], sizes) + np.arange(out_offsets[-1])
    length = np.repeat(np.minimum(counts, n), sizes)
    out = length.astype(np.uint64)
    for k in range(n):
        taken = k < length
        out[taken] = mix(out[taken] * _BASE + words[first[taken] + k])
    return out, out_offsets


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """Whole numbers of up to ``width`` bytes as bytes that compress well: all lowest bytes first, then the next ones."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, width: int = 8) -> np.ndarray:
    """The numbers that ``pack`` was given with this width."""
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel().astype(np.int64)
