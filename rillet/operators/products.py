"""The items with the highest inner products with each user, over all items.

Users and items are dealt into blocks, and a task compares one block of each.  Products are
made tile by tile, longest items first; only those that can still be among a user's best
are looked at, and a user is done when no item left is long enough.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ranking import top_k_per_group
from rillet.session import checkpoint_dir

USERS_PER_BLOCK = 50_000
ITEMS_PER_BLOCK = 250_000
STEP = 1024  # items at a time, so that the products stay in the processor's cache


def _vectors(rows: pa.Table) -> np.ndarray:
    return rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _merge(best: list[np.ndarray], more: list[tuple], k: int) -> list[np.ndarray]:
    """Of (user's place, item, product), the k best of each user."""
    place, item, product = (np.concatenate(c) for c in zip(best, *more))
    order = np.lexsort((item, -product, place))
    keep = np.ones(len(order), bool)
    keep[k:] = place[order[k:]] != place[order[:-k]]
    return [c[order[keep]] for c in (place, item, product)]


def _best_of_tile(users: np.ndarray, items: np.ndarray, ids: np.ndarray, length: np.ndarray, seen: np.ndarray,
                  k: int) -> list[np.ndarray]:
    """(user's place, item, product): the k best items of each user; ``items`` come longest first.

    ``seen`` holds place << 32 | item, sorted, for the items that a user doesn't want.
    """
    reach = np.sqrt((users.astype(np.float64) ** 2).sum(axis=1))
    least = np.full(len(users), -np.inf)
    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)]
    waiting, n_waiting = [], 0
    space = np.empty(len(users) * STEP, np.float32)
    first, size = 0, STEP // 4
    while first < len(items):
        longest = reach * length[first]
        bound = least - longest * (items.shape[1] + 2) * 2.0 ** -22  # products are rounded
        open_ = np.flatnonzero(longest >= bound)
        if not len(open_):
            break
        some = items[first:first + size]
        rough = np.matmul(users[open_], some.T, out=space[:len(open_) * len(some)].reshape(len(open_), len(some)))
        hit = np.flatnonzero(rough.max(axis=1) >= bound[open_])
        at, column = np.nonzero(rough[hit] >= bound[open_[hit], None])
        at, column = open_[hit[at]], column + first
        if len(seen):
            key = at << 32 | ids[column]
            new = seen[np.minimum(np.searchsorted(seen, key), len(seen) - 1)] != key
            at, column = at[new], column[new]
        exact = np.zeros(len(at), np.float32)  # summed in one order, whatever the tile
        for axis in range(items.shape[1]):
            exact += users[at, axis] * items[column, axis]
        waiting.append((at, ids[column], exact))
        n_waiting += len(at)
        first, size = first + size, STEP
        if n_waiting >= 4 * len(users) or first >= len(items):
            best = _merge(best, waiting, k)
            place, _, product = best
            full = np.flatnonzero(place[k - 1:] == place[:max(0, len(place) - k + 1)])
            least[place[full]] = product[full + k - 1]
            waiting, n_waiting = [], 0
    return _merge(best, waiting, k)


def _compare_blocks(k: int, tile: int):
    def run(rows: pa.Table) -> pa.Table:
        is_user = rows["is_user"].combine_chunks()
        users, items = rows.filter(is_user), rows.filter(pa.array(~is_user.to_numpy(zero_copy_only=False)))
        found = []
        if len(users) and len(items):
            vectors, ids = _vectors(items), items["id"].to_numpy().astype(np.int64)
            length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
            order = np.argsort(-length, kind="stable")
            vectors, ids, length = vectors[order], ids[order], length[order]
            for first in range(0, len(users), tile):
                part = users.slice(first, tile)
                lists = part["seen"].combine_chunks()
                places = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                seen = np.sort(places << 32 | lists.flatten().to_numpy().astype(np.int64))
                place, item, product = _best_of_tile(_vectors(part), vectors, ids, length, seen, k)
                found.append((part["id"].to_numpy()[place], item.astype(np.int32), product))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, t) for t in (np.int32, np.int32, np.float32)]
        return pa.table(columns, names=["u", "i", "predicted"])

    return run


def best_products(users: DataFrame, items: DataFrame, k: int, seen: DataFrame | None = None,
                  user_blocks: int | None = None, item_blocks: int | None = None, tile: int = 1024) -> DataFrame:
    """(u, rank, i, predicted): the k items with the highest products for each user, ties to the smaller item.

    ``users`` (u, features) and ``items`` (i, features) have unique 32-bit ids and vectors of floats,
    without nulls.  Given ``seen`` (u, i), a user gets none of the items seen.
    """
    checkpoint_dir(users.sparkSession)
    n = users.count()
    user_blocks = user_blocks or max(1, min(24, math.ceil(n / 2_000)), math.ceil(n / USERS_PER_BLOCK))
    item_blocks = item_blocks or max(1, math.ceil(items.count() / ITEMS_PER_BLOCK))
    block = lambda c, blocks: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = users.select("u", "features", every(item_blocks).alias("_b"))
    if seen is None:
        asked = asked.withColumn("seen", F.array().cast("array<int>"))
    else:
        lists = seen.groupBy("u", block("i", item_blocks).alias("_b")).agg(F.collect_list("i").alias("seen"))
        asked = asked.join(lists, ["u", "_b"], "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<int>")))
    cell = lambda user_block, item_block: (user_block * item_blocks + item_block).alias("cell")
    sides = asked.select(cell(block("u", user_blocks), F.col("_b")), F.lit(True).alias("is_user"),
                         F.col("u").alias("id"), "features", "seen").unionByName(
        items.withColumn("_b", every(user_blocks)).select(
            cell(F.col("_b"), block("i", item_blocks)), F.lit(False).alias("is_user"),
            F.col("i").alias("id"), "features", F.array().cast("array<int>").alias("seen")))
    best = (sides.repartitionById(user_blocks * item_blocks, F.col("cell")).groupBy("cell")
            .applyInArrow(_compare_blocks(k, tile), "u int, i int, predicted float"))
    ranked = top_k_per_group(best, ["u"], [F.desc("predicted"), F.asc("i")], k)
    return ranked.select("u", F.col("rank").cast("int"), "i", "predicted").checkpoint()
