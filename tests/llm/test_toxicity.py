import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm.toxicity import best_segments, extreme_value_rate, fit_toxicity, score_toxicity
from tests.llm.frames import DOCS, odd_texts, words

BAD = ["vile", "rotten", "grim"]  # stand-ins for toxic words


def maximal(scores):
    """Repeatedly take the best segment and go on left and right of it."""
    if not len(scores) or max(scores) <= 0:
        return []
    sums = np.concatenate([[0], np.cumsum(scores)])
    _, i, j = max((round(sums[j] - sums[i], 9), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1))
    return maximal(scores[:i]) + [(i, j, sums[j] - sums[i])] + [(a + j, b + j, s) for a, b, s in maximal(scores[j:])]


def test_segments_equal_repeated_search_for_the_best():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 25)
        places = sorted(rng.sample(range(n), rng.randint(0, n // 2)))
        values = [rng.uniform(0.1, 2) for _ in places]
        scores = np.full(n, -0.37)
        scores[places] = values
        found = best_segments(places, values, -0.37)
        expected = maximal(scores)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in expected]
        assert [s for *_, s in found] == pytest.approx([s for *_, s in expected])


def test_rate_makes_the_mean_one():
    chances, scores = np.array([0.01, 0.002]), np.array([2.0, 5.0])
    rate = extreme_value_rate(chances, scores, -0.1)
    assert (chances * np.exp(rate * scores)).sum() + 0.988 * np.exp(-0.1 * rate) == pytest.approx(1)


@pytest.fixture(scope="module")
def corpus():
    rng, data = random.Random(8), []
    for i in range(900):
        text, toxic = words(rng, rng.randint(20, 200)), i % 5 == 0
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(BAD) + rng.choice(["", ",", "!"]))
        data.append((i, " ".join(text), "s", int(toxic)))
    return data + [(900 + i, data[1][1], "s", 1) for i in range(40)]  # a clean text wrongly labelled, many times


def test_held_out_documents_are_told_apart(spark, corpus):
    docs = spark.createDataFrame([r[:3] for r in corpus], DOCS)
    labels = spark.createDataFrame([(r[0], r[3]) for r in corpus] + [(1, None), (None, 1), (5_000, 1)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels.where("doc_id % 4 != 2 or doc_id >= 900"))
    assert len(model.words) == len(BAD)
    found = {r.doc_id: r for r in score_toxicity(docs, model).where("doc_id % 4 = 2 and doc_id < 900").collect()}
    right = sum((found[i].score >= 0.3) == bool(toxic) for i, _, _, toxic in corpus if i in found)
    assert right >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert sum(bool(r.passages) for r in found.values()) >= 0.9 * sum(r.score >= 0.3 for r in found.values())


def test_scores_do_not_depend_on_the_layout(spark, corpus):
    docs = spark.createDataFrame([r[:3] for r in corpus], DOCS)
    labels = spark.createDataFrame([(r[0], r[3]) for r in corpus], "doc_id bigint, toxic int")
    one, other = ({r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(dealt, labels)).collect()}
                  for dealt in (docs.coalesce(1), docs.repartition(7)))
    assert one == pytest.approx(other, rel=1e-9)


def test_odd_texts_and_labels_of_one_kind(spark, corpus):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(odd_texts())], DOCS).withColumn("score", F.lit("own"))
    one_kind = spark.createDataFrame([(0, 0), (3, 0)], "doc_id bigint, toxic int")
    for labels in (one_kind, one_kind.limit(0)):
        scored = score_toxicity(docs, fit_toxicity(docs, labels), score="p").collect()
        assert len(scored) == len(odd_texts()) and {r.score for r in scored} == {"own"}
        assert len({r.p for r in scored}) == 1 and 0 <= scored[0].p < 0.3
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), one_kind)).count() == 0
