"""Suffix arrays in numpy, and the strings of a given length that several texts share."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number, so that numbers compare as the strings do."""
    return np.ndarray(len(text) - 7, ">u8", text.tobytes(), strides=(1,)).astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by Larsson-Sadakane refinement.

    Suffixes are first sorted by eight bytes.  Each round then doubles the sorted depth,
    ordering every group of still equal suffixes by the ranks that lie a depth further;
    groups of one are left alone.
    """
    n = len(text)
    first = _words(np.concatenate([text, np.zeros(7, np.uint8)]))
    order = np.argsort(first)
    new = np.ones(n, bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    starts = np.flatnonzero(new)
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n))) + 1
    # A group's slots in the order, as long as it has more than one suffix.
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    depth = 8
    while len(open_):
        suffix = order[open_]
        # A suffix that ends within the depth comes before longer ones, and the shorter the earlier.
        group, further = rank[suffix], np.where(suffix + depth < n, rank[np.minimum(suffix + depth, n)], -suffix)
        sorted_ = np.argsort(group * (2 * n + 2) + further)
        suffix, group, further = suffix[sorted_], group[sorted_], further[sorted_]
        order[open_] = suffix
        new = np.ones(len(open_), bool)
        new[1:] = (group[1:] != group[:-1]) | (further[1:] != further[:-1])
        starts = np.flatnonzero(new)
        rank[suffix] = np.repeat(open_[starts], np.diff(np.append(starts, len(open_)))) + 1
        open_ = open_[~(new & np.append(new[1:], True))]
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in the order.

    By Kasai's observation a prefix shrinks by one from a position to the next if the two
    suffixes were preceded by the same byte.  Only the other positions are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    compared = (before <= 0) | (at == 0)
    rest = np.flatnonzero(~compared)
    compared[rest] = text[rest - 1] != text[before[rest] - 1]
    compared |= np.concatenate([[True], before[:-1] < 0])
    start = np.flatnonzero(compared)
    length = np.zeros(n, np.int64)
    # Two zero-padded suffixes differ within the text, as one is shorter: the padding ends with distinct bytes.
    words = _words(np.concatenate([text, np.zeros(15, np.uint8)]))
    active = start[before[start] >= 0]
    while len(active):
        a, b = active + length[active], before[active] + length[active]
        limit = n - np.maximum(a, b)
        difference = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = sum((difference < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8)) + (difference == 0)
        length[active] += np.minimum(same, limit)
        active = active[(difference == 0) & (limit > 8)]
    last = np.maximum.accumulate(np.where(compared, at, 0))
    return np.maximum(length[last] - (at - last), 0)[order]


def least_owner(texts: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int,
                shard_bytes: int = 2 << 20) -> np.ndarray:
    """For each position, the smallest owner of a text that has the same ``length`` bytes; the largest number if none.

    Positions with fewer bytes left in their text have none.  The texts are cut into
    shards with a suffix array each.  The shards' distinct strings, which are sorted
    already, are then looked up in one another by binary search.
    """
    none = np.iinfo(np.int64).max
    out = np.full(len(texts), none)
    shards: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + shard_bytes, "right")) - 1)
        size = np.diff(offsets[first:last + 1])
        # Bytes grow by one, which UTF-8 leaves room for, and a zero ends each text.
        place = np.arange(offsets[first], offsets[last]) - offsets[first] + np.repeat(np.arange(last - first), size)
        text = np.zeros(place[-1] + 2 if len(place) else 1, np.uint8)
        text[place] = texts[offsets[first]:offsets[last]] + 1
        left = np.zeros(len(text), np.int64)
        left[place] = np.repeat(offsets[first + 1:last + 1], size) - np.arange(offsets[first], offsets[last])
        owner = np.full(len(text), none)
        owner[place] = np.repeat(owners[first:last], size)
        source = np.zeros(len(text), np.int64)
        source[place] = np.arange(offsets[first], offsets[last])
        order = suffix_array(text)
        prefix = common_prefixes(text, order)
        usable = left[order] >= length
        # A usable suffix has no end of text within the length, so equal strings are all usable.
        new = (prefix < length)[usable]
        order = order[usable]
        if len(order):
            new[0] = True
            starts = np.flatnonzero(new)
            keys = np.ndarray(len(text), f"S{length}", np.concatenate([text, np.zeros(length, np.uint8)]).tobytes(),
                              strides=(1,))[order[starts]]
            shards.append((keys, np.minimum.reduceat(owner[order], starts), source[order], np.cumsum(new) - 1))
        first = last
    merged = [least.copy() for _, least, _, _ in shards]
    for i, (keys, _, _, _) in enumerate(shards):
        for j, (others, least, _, _) in enumerate(shards):
            if i != j:
                at = np.searchsorted(others, keys).clip(max=len(others) - 1)
                np.minimum(merged[i], np.where(others[at] == keys, least[at], none), out=merged[i])
    for (_, _, source, group), least in zip(shards, merged):
        out[source] = least[group]
    return out
