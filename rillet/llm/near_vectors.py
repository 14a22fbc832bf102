"""Near-duplicate vectors by an inverted multi-index.

The two halves of a unit vector have a codebook each, and the pairs of codes form
the cells of a product grid.  A vector lives in the cell of its nearest codes.  To
find its neighbours it visits cells in order of the least squared distance that
any vector there can have.  It stops at a sum beyond which, measured on neighbours
made for the purpose, fewer remain than the target recall allows.  Every vector met
is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.vectors import is_finite, matrix, one_row_per_id
from rillet.session import checkpoint_dir

_LINKED = "vec_id bigint, n_links bigint, root bigint"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; dividing by the largest component first keeps the squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, codes: int, seed: int = 5, rounds: int = 12) -> np.ndarray:
    """Centres of the points by Lloyd's iteration; at most one per distinct point."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:codes]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)).clip(0)


def cell_bounds(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest code, and the least squared distance to points whose nearest code is each code.

    To have code c nearest, a point must lie beyond the plane halfway between c and
    any other centre, so the distance to the farthest of those planes is a lower bound.
    """
    distances = squared_distances(points, centres)
    between = np.sqrt(squared_distances(centres, centres))
    bounds = np.zeros_like(distances)
    for other in range(len(centres)):
        with np.errstate(divide="ignore", invalid="ignore"):
            plane = (distances - distances[:, [other]]) / (2 * between[other])
        plane[:, other] = 0
        np.maximum(bounds, plane, out=bounds)
    return distances.argmin(axis=1), bounds ** 2


def visited_cells(vectors: np.ndarray, books: list[np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's own cell, and (vector, cell) for all cells it visits.

    Going through the cells by growing sum of both halves' bounds and stopping at
    ``reach`` visits exactly those whose sum is within it.
    """
    middle = books[0].shape[1]
    (a, first), (b, second) = (cell_bounds(v, c) for v, c in zip((vectors[:, :middle], vectors[:, middle:]), books))
    row, i, j = np.nonzero(first[:, :, None] + second[:, None, :] <= reach)
    return a * len(books[1]) + b, row, i * len(books[1]) + j


def reach_for(vectors: np.ndarray, books: list[np.ndarray], cosine: float, recall: float, seed: int = 7) -> float:
    """The sum of bounds within which a neighbour's cell lies with probability ``recall``.

    The neighbours are made, so that data without duplicates give the same answer: each
    vector is turned towards another one until their cosine is just ``cosine``, the
    farthest that still links.
    """
    other = vectors[np.random.default_rng(seed).permutation(len(vectors))]
    away = other - (other * vectors).sum(axis=1, keepdims=True) * vectors
    length = np.linalg.norm(away, axis=1, keepdims=True)
    away = np.divide(away, length, out=np.zeros_like(away), where=length > 1e-9)
    near = cosine * vectors + np.sqrt(1 - cosine ** 2) * away
    middle, every = books[0].shape[1], np.arange(len(vectors))
    needed = sum(cell_bounds(v, book)[1][every, squared_distances(n, book).argmin(axis=1)] for v, n, book in (
        (vectors[:, :middle], near[:, :middle], books[0]), (vectors[:, middle:], near[:, middle:], books[1])))
    return float(np.quantile(needed, recall)) + 1e-9


def links_in_cell(rows: pa.Table, cosine: float) -> pa.Table:
    """Verified links between the vectors that visit a cell and those that live there.

    Per linked vector: how many vectors it links to here, and the smallest id that links
    within this group of rows connect it to.  That is enough to join components, so a
    dense cell gives one row per vector and not one per pair.
    """
    asks, lives = rows.filter(pc.field("asks")), rows.filter(~pc.field("asks"))
    ask_ids, live_ids = asks["vec_id"].to_numpy(), lives["vec_id"].to_numpy()
    out = pa.table([np.zeros(0, np.int64)] * 3, names=["vec_id", "n_links", "root"])
    if not len(ask_ids) or not len(live_ids):
        return out
    left, right, copies = matrix(asks["vector"]), matrix(lives["vector"]), lives["copies"].to_numpy()
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    linked = np.empty((len(left), len(right)), bool)
    for first in range(0, len(left), 512):
        linked[first:first + 512] = left[first:first + 512] @ right.T >= cosine
    linked &= ask_ids[:, None] != live_ids
    some, met = linked.any(axis=1), linked.any(axis=0)
    linked, ask_ids, live_ids, copies = linked[some][:, met], ask_ids[some], live_ids[met], copies[met]
    if not len(ask_ids):
        return out
    far = np.iinfo(np.int64).max
    n_links = linked @ copies
    ask_root, live_root, changed = ask_ids, live_ids, True
    while changed:
        new_ask, new_live = ask_root.copy(), live_root.copy()
        for first in range(0, len(ask_ids), 512):
            part = slice(first, first + 512)
            new_ask[part] = np.minimum(ask_root[part], np.where(linked[part], new_live, far).min(axis=1))
            np.minimum(new_live, np.where(linked[part], new_ask[part, None], far).min(axis=0), out=new_live)
        changed = (new_ask != ask_root).any() or (new_live != live_root).any()
        ask_root, live_root = new_ask, new_live
    return pa.table([np.concatenate(x) for x in (
        (ask_ids, live_ids), (n_links, np.zeros(len(live_ids), np.int64)), (ask_root, live_root))],
        names=["vec_id", "n_links", "root"])


def near_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.998, codes: int | None = None,
                 sample: int = 20_000, cell_rows: int = 4_096) -> DataFrame:
    """One row per vector: how many others it links to, its component, and whether it is kept.

    ``vectors`` holds vec_id, embedding and label.  Two vectors link if their labels
    are equal and their cosine is at least ``cosine``.  Vectors that are null, all
    zero, or hold null or non-finite components, and those with a null label, link with
    nothing.  Rows with a null id are left out, and repeated ids count once.

    No link below ``cosine`` is reported; of those above, at least the share ``recall``
    is expected to be found.  Only the codebooks and the reach of a search come from a
    sample, of at most ``sample`` vectors; all vectors are indexed.  Unless given, the
    number of codes grows with the square root of the number of vectors.  Equal vectors
    are compared once.  Crowded cells are split into groups of about ``cell_rows``.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    all_rows = one_row_per_id(vectors, "vec_id", "embedding", "label").checkpoint()
    fit = all_rows.where(F.col("label").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0))
    groups = fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    chosen = groups.select("embedding").orderBy(F.xxhash64("first")).limit(sample).toArrow()
    if not chosen.num_rows:
        return all_rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                               F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    points = unit(matrix(chosen["embedding"]))
    width = points.shape[1]
    middle = (width + 1) // 2
    codes = codes or min(256, max(8, int(2 * (all_rows.count() / cell_rows) ** 0.5)))
    books = [fit_codebook(points[:, :middle], codes), fit_codebook(points[:, middle:], codes)]
    reach = reach_for(points, books, cosine, recall)
    step = max(1, (1 << 21) // codes ** 2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                rows = unit(matrix(part["embedding"]))
                known = np.zeros((len(rows), width))  # components beyond the sample's longest vector only verify
                known[:, :min(width, rows.shape[1])] = rows[:, :width]
                home, row, cell = visited_cells(known, books, reach)
                row = np.concatenate([np.arange(len(rows)), row])
                flat = pa.array(rows[row].ravel())
                vector = pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * rows.shape[1], flat)
                yield pa.RecordBatch.from_arrays(
                    [part["label"].take(pa.array(row)), pa.array(np.concatenate([home, cell]), pa.int64()),
                     pa.array(np.arange(len(row)) >= len(rows)), part["first"].take(pa.array(row)),
                     part["copies"].take(pa.array(row)), vector],
                    names=["label", "cell", "asks", "vec_id", "copies", "vector"])

    label = fit.schema["label"].dataType.simpleString()
    placed = groups.select("label", "first", "copies", "embedding").mapInArrow(
        place, f"label {label}, cell bigint, asks boolean, vec_id bigint, copies bigint, vector array<double>").checkpoint()
    parts = placed.groupBy("label", "cell").agg(
        *[F.ceil(F.count(F.when(F.col("asks") == side, 1)) / cell_rows).alias(name)
          for name, side in (("ask_parts", True), ("live_parts", False))]).where("live_parts > 0")
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.array(F.pmod(F.xxhash64("vec_id"), F.col(n)))
    spread = (placed.join(parts, ["label", "cell"])
              .withColumn("ask_part", F.explode(F.when(F.col("asks"), own("ask_parts")).otherwise(every("ask_parts"))))
              .withColumn("live_part", F.explode(F.when(F.col("asks"), every("live_parts")).otherwise(own("live_parts")))))
    linked = spread.select("label", "cell", "ask_part", "live_part", "asks", "vec_id", "copies", "vector").groupBy(
        "label", "cell", "ask_part", "live_part").applyInArrow(
        lambda rows: links_in_cell(rows, cosine), _LINKED).checkpoint()
    component = connected_components(linked, "vec_id", "root").withColumnRenamed("id", "first")
    counts = linked.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    found = (groups.join(counts, "first", "left").join(component, "first", "left")
             .select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    member = fit.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (all_rows.select("vec_id").join(member, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings with the same label."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
