"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

The join finds groups of linked documents and never lists the pairs of a group.

1. Every text becomes a set of n-gram hashes.  Equal sets are one set from here on.
   In the order of the hashes, a set that reaches the similarity with another one
   shares most of its first elements with it.  Sets for which that cannot be are done.
2. The others are gathered into clusters by two elements that follow each other in both
   sets.  Elements that many sets have come last in that order, so that a passage common
   to unlike texts doesn't chain them into one cluster.
3. Within a cluster, an inverted index lists the sets of each element by size.  A set
   looks only at the stretch of each list where sizes can match, and it takes its counts
   from those of a highly similar set that was counted before: only the lists of elements
   in which the two differ are read.
4. The links found join sets into components.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.arrays import LOWER, mix, shingle_hashes, spans_of_texts, text_bytes, word_hashes
from rillet.llm.components import connected_components
from rillet.operators.lookup import join_checked
from rillet.session import checkpoint_dir, workspace


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, their offsets, and a hash of each whole set."""
    words, starts = word_hashes(data, offsets, LOWER)
    shingles, starts = shingle_hashes(words, starts, n)
    for first, last in zip(starts[:-1], starts[1:]):
        shingles[first:last].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[starts[:-1][starts[:-1] < len(shingles)]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    shingles, starts = shingles[new], kept[starts]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    return shingles, starts, mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64))


def may_miss(size: np.ndarray, percent: int) -> np.ndarray:
    """How many elements of a set of this size can be missing from a set that reaches the similarity."""
    return size - -(-size * percent // 100)


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every two of the sets with a similarity of at least ``percent``, a tree per component."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, sets = ids[order], sizes[order], [sets[i] for i in order]
    m = len(sets)
    elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    codes = [codes[end - size:end] for end, size in zip(ends, sizes)]
    lists = np.sort(np.concatenate([c * m + i for i, c in enumerate(codes)]))  # by element, then by place in size order

    def count(of: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the elements each set from low to high has; other parts of the lists are skipped."""
        first, last = np.searchsorted(lists, of * m + low), np.searchsorted(lists, of * m + high)
        length = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        return np.bincount(lists[at] % m - low, minlength=high - low)

    root, links = np.arange(m), []
    similar = np.full(m, -1)
    known: dict[int, tuple[int, int, np.ndarray]] = {}
    for i in range(m):
        low = int(np.searchsorted(sizes, -(-sizes[i] * percent // 100)))
        high = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        if high - low < 2:
            continue
        if similar[i] >= 0:
            near = similar[i]
            from_, to, counts = known[near]
            more = np.setdiff1d(codes[i], codes[near], assume_unique=True)
            less = np.setdiff1d(codes[near], codes[i], assume_unique=True)
            counts = counts[low - from_:high - from_] + count(more, low, high) - count(less, low, high)
        else:  # counted wide enough for all sets that can be similar to this one
            from_ = int(np.searchsorted(sizes, -(-sizes[low] * percent // 100)))
            to = int(np.searchsorted(sizes, sizes[high - 1] * 100 // percent, "right"))
            wide = count(codes[i], from_, to)
            counts = wide[low - from_:high - from_]
        linked = low + np.flatnonzero(100 * counts >= percent * (sizes[i] + sizes[low:high] - counts))
        later = linked[(linked > i) & (similar[linked] < 0)]
        if similar[i] < 0 and len(later):
            known[i] = from_, to, wide
            similar[later] = i
        roots = np.unique(root[linked])
        if len(roots) > 1:
            links += [(int(ids[roots[0]]), int(ids[r])) for r in roots[1:]]
            root[np.isin(root, roots)] = roots[0]
    return links


def _summarise(n: int, percent: int, buckets: int):
    """Per batch: each document's set, and for each bucket of hashes the elements by which sets can meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids = batch["doc_id"]
            for first, last in spans_of_texts(offsets):
                shingles, starts, sets = shingle_sets(
                    data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], n)
                size = np.diff(starts)
                sets = sets.view(np.int64)
                tested = np.minimum(size, 2 * may_miss(size, percent) + 1)
                largest = size * 100 // percent
                shown = np.minimum(size, 2 * may_miss(largest, percent) + 1 + may_miss(size, percent))
                place = np.arange(len(shingles)) - np.repeat(starts[:-1], size)
                use = place < np.repeat(shown, size)
                element, owner = shingles[use], np.repeat(sets, size)[use]
                asks = (place < np.repeat(tested, size))[use]
                bucket = (element % np.uint64(buckets)).astype(np.int32)
                # 31 bits and the bucket tell elements apart well enough to look for company.
                key = ((element // np.uint64(buckets)) << np.uint64(1) | asks).astype(np.uint32).view(np.int32)
                order = np.argsort(bucket, kind="stable")
                found, at = np.unique(bucket[order], return_index=True)
                at = pa.array(np.append(at, len(order)).astype(np.int32))
                none = pa.nulls(1, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([pa.array([-1], pa.int32()), pa.array(found)]),
                     pa.concat_arrays([none.cast(pa.list_(pa.int32())), pa.ListArray.from_arrays(at, pa.array(key[order]))]),
                     pa.concat_arrays([pa.array([sets], pa.list_(pa.int64())),
                                       pa.ListArray.from_arrays(at, pa.array(owner[order]))]),
                     pa.concat_arrays([pa.array([ids.slice(first, last - first).to_pylist()], pa.list_(pa.int64())),
                                       pa.nulls(len(found), pa.list_(pa.int64()))]),
                     pa.concat_arrays([pa.array([size], pa.list_(pa.int64())), pa.nulls(len(found), pa.list_(pa.int64()))])],
                    names=["bucket", "keys", "sets", "ids", "sizes"])

    return run


def _company(rows: pa.Table) -> pa.Table:
    """For each set with tested elements that another set shows too: how many of them."""
    keys = rows["keys"].combine_chunks().flatten().to_numpy().view(np.uint32)
    sets = rows["sets"].combine_chunks().flatten().to_numpy()
    order = np.argsort(keys, kind="stable")
    keys, sets = keys[order], sets[order]
    element = keys >> np.uint32(1)
    new = np.ones(len(keys), bool)
    new[1:] = element[1:] != element[:-1]
    group, first = np.cumsum(new) - 1, np.flatnonzero(new)
    shared = np.minimum.reduceat(sets, first) != np.maximum.reduceat(sets, first)
    meets, n = np.unique(sets[shared[group] & (keys & np.uint32(1) == 1)], return_counts=True)
    return pa.table([meets, n], names=["set_id", "met"])


def jaccard_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the smallest doc_id reachable by links.

    Two documents link if 100 * |common| >= percent * |union| of their sets of distinct
    ``n``-word shingles; A-Z are lower-cased first.  A text with fewer words has its whole
    sequence as one shingle.  Null texts and texts without words have no shingles and link
    with nothing.  doc_id is an integer; rows with a null one count as copies of an equal
    text or stand alone with a null component.  Repeated rows get the same result.  The
    similarity is exact; sets are told apart by 64-bit hashes.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = workspace(spark, "shingle_sets", uuid.uuid4().hex)
    docs.mapInArrow(_summarise(n, percent, buckets),
                    "bucket int, keys array<int>, sets array<bigint>, ids array<bigint>, sizes array<bigint>"
                    ).write.parquet(path)
    summary = spark.read.parquet(path)
    each = summary.where("bucket < 0").select(F.inline(F.arrays_zip("ids", "sets", "sizes"))).toDF(
        "doc_id", "set_id", "n_shingles")
    sets = each.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"))
    met = (summary.where("bucket >= 0").select("bucket", "keys", "sets").groupBy("bucket")
           .applyInArrow(_company, "set_id bigint, met bigint").groupBy("set_id").agg(F.sum("met").alias("met")))
    least = F.lit(100 - percent) * F.col("size")
    enough = F.least("size", F.floor(least / 100) + 1)
    candidates = (sets.join(met.where("met > 0"), "set_id").where(F.col("met") >= enough)
                  .select("set_id", "first").checkpoint())

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in spans_of_texts(offsets):
                shingles, starts, found = shingle_sets(
                    data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], n)
                same = found.view(np.int64) == batch["set_id"].to_numpy()[first:last]  # an id can have several texts
                lists = pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["first"].slice(first, last - first), lists],
                                                 names=["first", "shingles"]).filter(pa.array(same))

    texts = (join_checked(docs.withColumnRenamed("doc_id", "first"), candidates, "first").select("first", "set_id", "text")
             .mapInArrow(elements, "first bigint, shingles array<bigint>").dropDuplicates(["first"]).checkpoint())
    clusters = gather_clusters(texts, percent)

    cells = split_clusters(texts.join(clusters, F.col("first") == F.col("id")).drop("id"), percent)

    def compare(rows: pa.Table) -> pa.Table:
        shingles = rows["shingles"].combine_chunks()
        at, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        links = linked_sets(rows["first"].to_numpy(), [flat[i:j] for i, j in zip(at[:-1], at[1:])], percent)
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    links = cells.groupBy("component", "cell").applyInArrow(compare, "a bigint, b bigint")
    components = connected_components(links).withColumnRenamed("id", "first")
    found = sets.join(components, "first", "left").select("set_id", F.coalesce("component", "first").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return each.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))


def _meeting_points(percent: int, common: np.ndarray):
    """Per batch of sets: hashes of which two sets that reach the similarity have at least one in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["shingles"]
            size = np.diff(lists.offsets.to_numpy())
            shingles = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(size)), size)
            shingles = shingles[np.lexsort((np.isin(shingles, common), owner))].view(np.uint64)
            place = np.arange(len(shingles)) - np.repeat(np.cumsum(size) - size, size)
            if percent > 66:
                # At most d elements are in only one of two similar sets, and they cut the first d + 2
                # shared ones into at most d + 1 runs: two of those follow each other in both sets.
                d = size * (100 - percent) // percent
                use = np.flatnonzero(place < np.repeat(np.minimum(d + 1 + may_miss(size, percent), size - 1), size))
                points = mix(shingles[use]) + shingles[np.minimum(use + 1, len(shingles) - 1)]
            else:  # small sets may share too few elements for that
                use = np.flatnonzero(place < np.repeat(may_miss(size, percent) + 1, size))
                points = shingles[use]
            yield pa.RecordBatch.from_arrays([batch["first"].take(pa.array(owner[use])), pa.array(points.view(np.int64))],
                                             names=["first", "point"])

    return run


def gather_clusters(sets: DataFrame, percent: int, many: int = 100, most_common: int = 200_000) -> DataFrame:
    """(id, component): clusters of the sets (first, shingles) that hold all sets similar to one of theirs.

    ``shingles`` are distinct and in the same order in all sets.  Up to ``most_common`` of the
    shingles that ``many`` sets have near their beginning are moved to the end; any choice of
    them gives right clusters.
    """
    early = F.slice("shingles", 1, F.ceil(F.size("shingles") * (1.0 - percent / 100) * 3).cast("int") + 1)
    counts = sets.select(F.explode(early).alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where(F.col("n") >= many).orderBy(F.desc("n"), "shingle").limit(most_common).select("shingle").toArrow()
    points = sets.select("first", "shingles").mapInArrow(
        _meeting_points(percent, common["shingle"].to_numpy()), "first bigint, point bigint")
    least = points.groupBy("point").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least != most")
    return connected_components(points.join(least, "point").where("first != least"), "first", "least")


def split_clusters(sets: DataFrame, percent: int, most_rows: int = 2_048, most_elements: int = 1 << 20) -> DataFrame:
    """(component, cell, first, shingles): cells of bounded size that bring together all sets that can be similar.

    A small cluster is one cell.  A larger one is cut into classes by size, narrow enough
    that similar sets are in the same class or in neighbouring ones, and each class into
    parts by a hash.  A cell then holds two parts of a class, or one of each neighbour.
    """
    size = F.size("shingles")
    width = max(float(np.log(100 / percent)), 1e-6) * (1 + 1e-9)
    sets = sets.withColumn("class", F.floor(F.log(size.cast("double")) / width))
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / most_rows), F.ceil(F.sum(size) / most_elements)).alias("parts")
    classes = sets.groupBy("component", "class").agg(parts, F.count(F.lit(1)).alias("rows"), F.sum(size).alias("elements"))
    # A cluster has few classes, as their sizes grow by a constant factor.
    cluster = Window.partitionBy("component")
    by_size = cluster.orderBy("class")
    beside = lambda get, step: F.when(
        get("class").over(by_size) == F.col("class") + step, get("parts").over(by_size)).otherwise(0)
    classes = classes.select(
        "component", "class", "parts", beside(F.lead, 1).alias("larger"), beside(F.lag, -1).alias("smaller"),
        ((F.sum("rows").over(cluster) <= most_rows) & (F.sum("elements").over(cluster) <= most_elements)).alias("small"))
    numbers = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<bigint>"))
    cell = lambda kind, first, i, j: F.concat_ws(":", F.lit(kind), first, i, j)
    own = F.col("part")
    cells = F.when(F.col("small"), F.array(F.lit("all"))).otherwise(F.concat(
        F.transform(numbers(F.col("parts")), lambda j: cell("within", F.col("class"), F.least(own, j), F.greatest(own, j))),
        F.transform(numbers(F.col("larger")), lambda j: cell("next", F.col("class"), own, j)),
        F.transform(numbers(F.col("smaller")), lambda j: cell("next", F.col("class") - 1, j, own))))
    return (sets.join(classes, ["component", "class"]).withColumn("part", F.pmod(F.xxhash64("first"), "parts"))
            .select("component", F.explode(cells).alias("cell"), "first", "shingles"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 percent alike."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), 3, 90)
