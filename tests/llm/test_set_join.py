import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.llm.arrays import WORD
from rillet.llm.set_join import gather_clusters, jaccard_components, split_clusters
from tests.conftest import rows
from tests.llm.frames import DOCS, odd_texts, words


def expected(data, n, percent):
    """Sets of word tuples, all compared with each other."""
    sets = {}
    for i, text, *_ in data:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    return sorted(((i, len(s), least[i]) for i, s in sets.items()), key=repr)


def corpus(seed, size):
    rng, data = random.Random(seed), []
    shared = words(rng, 12)
    for i in range(size):
        if i % 10 == 0 or rng.random() < 0.2:
            base = words(rng, rng.choice([2, 5, 30, 60, 150]))
        text = list(base)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(["Changed", "new", "W1"])
        data.append((i, " ".join(text + shared * (i % 3 == 0)), "s"))
    return data


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_components_equal_all_comparisons(spark, n, percent):
    data = corpus(n, 500) + [(500 + i, t, "s") for i, t in enumerate(odd_texts())]
    frame = spark.createDataFrame(data, DOCS).withColumn("size", F.lit("own"))
    assert rows(jaccard_components(frame, n, percent)) == expected(data, n, percent)


@pytest.mark.parametrize("percent", [60, 70, 90])
def test_clusters_hold_similar_sets_and_are_not_chained_by_a_common_passage(spark, percent):
    rng = random.Random(5)
    passage = rng.sample(range(1 << 40), 12)
    data = []
    for i in range(0, 300, 2):
        own = rng.sample(range(1 << 40), rng.randint(60, 90))
        near = own[rng.randint(0, 3):] + rng.sample(range(1 << 40), rng.randint(0, 2))
        data += [(i, sorted({*own, *passage})), (i + 1, sorted({*near, *passage}))]
    frame = spark.createDataFrame(data, "first bigint, shingles array<bigint>")
    cluster = {r.id: r.component for r in gather_clusters(frame, percent, many=50).collect()}
    sets = {i: set(s) for i, s in data}
    similar = [(a, b) for a in sets for b in sets
               if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(similar) > 50 and all(cluster[a] == cluster[b] for a, b in similar)
    assert max(Counter(cluster.values()).values()) == 2


def test_split_clusters_bring_similar_sets_together(spark):
    rng = random.Random(11)
    data = [(1, i, [0] * rng.randint(1, 60)) for i in range(150)]
    frame = spark.createDataFrame(data, "component bigint, first bigint, shingles array<bigint>")
    cells = {}
    for r in split_clusters(frame, 80, most_rows=10).collect():
        cells.setdefault(r.cell, set()).add(r.first)
    assert len(cells) > 20 and max(map(len, cells.values())) < 60
    for _, a, x in data:
        for _, b, y in data:
            if min(len(x), len(y)) >= 0.8 * max(len(x), len(y)):
                assert any(a in c and b in c for c in cells.values())


def test_null_ids_repeated_ids_and_no_rows(spark):
    text = "a b c d e f g"
    frame = spark.createDataFrame([(None, text, "s"), (4, text, "s"), (4, text, "s"), (3, "x y z", "s"), (4, "p q r", "s"), (None, "u v w", "s")], DOCS)
    assert rows(jaccard_components(frame, 3, 90)) == sorted(
        [(None, 5, 4), (4, 5, 4), (4, 5, 4), (3, 1, 3), (4, 1, 4), (None, 1, None)], key=repr)
    assert jaccard_components(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        jaccard_components(frame, 3, 50)
