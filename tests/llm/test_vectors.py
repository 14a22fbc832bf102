import math

import numpy as np
from pyspark.sql import functions as F

from rillet.llm.near_vectors import near_vectors
from rillet.llm.topk_search import top_inner_products
from tests.conftest import rows

WEIGHTS = "vec_id bigint, weights array<bigint>"
VECTORS = "vec_id bigint, embedding array<float>, label int"


def best(vectors, queries, k):
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out, key=repr)


def test_top_k_equals_all_products_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-2, 3, rng.integers(1, 6)).tolist() for i in range(150)}
    frame = spark.createDataFrame(list(vectors.items()), WEIGHTS)
    asked = frame.where("vec_id % 10 = 0")
    found = top_inner_products(frame.union(frame.limit(9)), asked, 7, shard_rows=40, block_rows=4)
    assert rows(found) == best(vectors, range(0, 150, 10), 7)


def test_top_k_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1]), (1, [5]), (None, [9])], WEIGHTS)
    assert rows(top_inner_products(frame, frame, 10)) == [(0, 1, 1, 5), (1, 1, 0, 5)]
    assert top_inner_products(frame.limit(0), frame.limit(0)).count() == 0


def linked(vectors, cosine):
    """Links and components by comparing every two vectors."""
    usable = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, (v, label) in vectors.items()
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    near = {i: [j for j in usable if i in usable and j != i and vectors[i][1] == vectors[j][1]
                and usable[i] @ usable[j] >= cosine] for i in vectors}
    component = {i: i for i in vectors}
    for _ in vectors:
        component = {i: min([component[i], *(component[j] for j in near[i])]) for i in vectors}
    return sorted(((i, len(near[i]), component[i], component[i] == i) for i in vectors), key=repr)


def test_near_vectors_equal_all_comparisons(spark):
    rng = np.random.default_rng(3)
    vectors = {}
    for i in range(400):
        base = rng.normal(size=16) if i % 8 == 0 else base  # groups of near copies
        v = base + rng.normal(size=16) * rng.choice([0, 0.02, 0.05, 0.3])
        vectors[i] = (np.float32(v).tolist(), int(i // 8 % 3))
    vectors |= {400: (None, 1), 401: ([0.0] * 16, 1), 402: ([1.0, None], 1), 403: ([float("nan")] * 16, 1),
                404: (vectors[0][0], None), 405: (vectors[0][0], 0), 406: ([float("inf")] * 16, 1)}
    frame = spark.createDataFrame([(i, *v) for i, v in vectors.items()], VECTORS).withColumn("cell", F.lit("own"))
    found = near_vectors(frame.union(frame.limit(5)), 0.98, recall=1.0, cell_rows=16)
    assert rows(found) == linked(vectors, 0.98)


def test_near_vectors_without_usable_rows(spark):
    frame = spark.createDataFrame([(1, None, 1), (2, [1.0], None)], VECTORS)
    assert rows(near_vectors(frame)) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert near_vectors(frame.limit(0)).count() == 0
