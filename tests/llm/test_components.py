import random

from rillet.llm.components import connected_components
from tests.conftest import rows


def test_components_equal_a_plain_search(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    links += [(rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(110)]
    rng.shuffle(links)
    least = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    assert rows(connected_components(frame)) == sorted(least.items(), key=repr)
    assert connected_components(frame.limit(0)).count() == 0
