"""Every job runs on empty tables and returns an empty result, or its one summary row."""

import importlib
import inspect
import os
import tempfile

import pytest

from rillet.sources.tables import SCHEMAS

MODULES = ["rillet.plans." + m for m in ["graph", "logs", "movies", "people", "purchases", "ratings", "recommend",
                                         "regression", "search", "similarity", "splits", "traffic", "weather", "words"]]
MODULES += ["rillet.sources.ingest", "rillet.sources.roundtrip", "rillet.streaming.logs", "rillet.streaming.sessions"]

# Jobs that summarise their input in one row even when it is empty.
ONE_ROW = {"run_purchases_overview", "run_word_extremes", "run_linear_regression_coefficients",
           "run_degrees_of_separation", "run_als_holdout_rmse"}


def _jobs():
    for name in MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.startswith("run_") and fn.__module__ == name:
                yield pytest.param(fn, id=f"{name.rsplit('.', 1)[-1]}.{fname}")


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="rillet-empty-")
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame([], ddl).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", list(_jobs()))
def test_job_on_empty_tables(spark, empty_root, job):
    rows = job(spark, empty_root).collect()
    if job.__name__ in ONE_ROW:
        assert len(rows) == 1
    elif job.__name__ == "run_regression_test_error":
        assert [(r.model, r.n_test) for r in rows] == [("linear", 0), ("tree", 0)]
    elif job.__name__ == "run_als_cross_validation":
        assert [(r.reg_param, r.fold, r.n_test, r.rmse, r.mean_rmse, r.chosen) for r in sorted(rows)] == [
            (reg, fold, 0, None, None, reg == 0.01) for reg in (0.01, 0.1, 1.0) for fold in range(1, 6)]
    else:
        assert rows == []
