"""The best products of blocks against a plain product of all users and items."""

import numpy as np
import pytest

from rillet.operators.products import best_products


@pytest.mark.parametrize("blocks, tile", [((1, 1), 1024), ((3, 2), 7)])
@pytest.mark.parametrize("with_seen", [False, True])
def test_best_products_equal_brute_force(spark, blocks, tile, with_seen):
    draw = np.random.default_rng(7)
    # Whole numbers, so that products are exact and many are equal.
    users, items = (draw.integers(-3, 4, (n, 4)).astype(float).tolist() for n in (40, 1500))
    seen = {(u, i) for u in range(0, 40, 2) for i in range(1500) if (u + i) % 3} if with_seen else set()
    seen |= {(5, i) for i in range(1496)} if with_seen else set()
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} int, features array<float>")
    got = best_products(frame(users, "u"), frame(items, "i"), 6,
                        spark.createDataFrame(sorted(seen), "u int, i int") if with_seen else None, *blocks, tile)
    products = np.array(users) @ np.array(items).T
    expected = []
    for u, row in enumerate(products):
        order = sorted((i for i in range(1500) if (u, i) not in seen), key=lambda i: (-row[i], i))[:6]
        expected += [(u, rank, i, row[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, got.collect())) == expected
