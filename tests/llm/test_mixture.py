import random

import pytest
from pyspark.sql import functions as F

from rillet.llm.mixture import copies_to_take, mix_sources, source_targets
from tests.conftest import rows
from tests.llm.frames import DOCS, odd_texts


def shared_out(sizes, weights, share, most):
    """Share the total by weight again and again, moving what is above a limit to the others."""
    targets, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    rest = share * sum(sizes.values())
    while rest > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        extra, rest = {s: rest * weights[s] / total for s in open_}, 0.0
        for s, x in extra.items():
            targets[s] += x
            if targets[s] >= most * sizes[s]:
                rest += targets[s] - most * sizes[s]
                targets[s] = most * sizes[s]
                open_.discard(s)
    return targets


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(4)
    names = [f"s{i:02d}" for i in range(17)] + ["é", None]
    sizes = {n: rng.choice([0, 1, 10, 1_000, 50_000]) for n in names}
    weights = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in source_targets(frame, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == pytest.approx(shared_out(sizes, weights, 1.5, 2.0))


def test_sizes_come_near_the_targets_and_reruns_agree(spark):
    docs = spark.range(6_000).select("id", F.lit("a b c").alias("text"), F.concat(
        F.lit("s"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 7)).alias("source")).withColumnRenamed("id", "doc_id")
    mixed = copies_to_take(docs)
    assert rows(mixed) == rows(copies_to_take(docs.repartition(3)))
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                         F.max("copies").alias("most")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.12) and r.most <= 2


def test_few_and_uneven_documents_come_near_their_target(spark):
    rng = random.Random(9)
    data = [(i, "w " * int(20 * rng.paretovariate(1.2) % 3_000 + 1), f"s{rng.choice([0, 0, 0, 1, 1, 2, 3, 4])}") for i in range(800)]
    mixed = copies_to_take(spark.createDataFrame(data, DOCS))
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                        F.max("size").alias("largest")).collect()
    assert len(taken) == 5
    for r in taken:  # the document at the cut is taken or left, whichever is nearer
        assert abs(r.taken - r.target) <= r.largest / 2 + 1


def test_rows_keep_their_own_columns(spark):
    data = [(i, t, s) for i, (t, s) in enumerate(zip(odd_texts(), [None, "a", "b", None, "a", "b", "a", "b", "c", "c"]))]
    docs = spark.createDataFrame(data, DOCS).withColumn("size", F.lit("own")).withColumn("copies", F.lit(-1))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert set(map(repr, rows(mixed))) <= set(map(repr, rows(docs)))
    assert mix_sources(docs.limit(0)).count() == 0
