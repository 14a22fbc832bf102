"""The comparison of recommenders against plain Python over the same split."""

import os
from collections import Counter, defaultdict

from rillet.plans.comparison import compare_recommenders
from rillet.plans.recommend import fit_factorisation, neighbour_recommendations
from rillet.plans.splits import holdout_assign, split_input
from rillet.sources.tables import RATINGS_SCHEMA


def test_no_ratings_give_a_row_for_each_method(spark):
    got = compare_recommenders(spark.createDataFrame([], RATINGS_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(m, 0, 0, 0, None) for m in ("factorisation", "neighbours", "popularity")]
