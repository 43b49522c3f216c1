"""Random search: draws, de-duplicated fits, best setting and trial record."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fieldwork.plans import modeling as MD
from fieldwork.plans import search as S
from fieldwork.plans.prepare import SLICKLINE, prepare_jobs
from fieldwork.sources.tables import Tables


def test_grids_have_the_stated_sizes():
    assert math.prod(len(v) for v in S.FOREST_GRID.values()) == 20480
    assert math.prod(len(v) for v in S.BOOSTING_GRID.values()) == 99840


def test_draws_are_distinct_reproducible_and_in_grid():
    a = S.sample_settings(S.FOREST_GRID, 1000, seed=42)
    b = S.sample_settings(S.FOREST_GRID, 1000, seed=42)
    assert a == b and len(a) == 1000
    assert len({tuple(sorted(s.items(), key=lambda kv: kv[0])) for s in a}) == 1000
    for s in a:
        assert all(s[k] in S.FOREST_GRID[k] for k in S.FOREST_GRID)
    assert S.sample_settings(S.FOREST_GRID, 10, seed=1) != S.sample_settings(S.FOREST_GRID, 10, seed=2)


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_small_search_picks_best_trial(spark, kind):
    t = Tables(spark, data_dir("sf0.001"))
    prepared = prepare_jobs(t.jobs, t.time_segments, SLICKLINE).checkpoint()
    cache = MD.FitCache(MD.evaluation_table(prepared, MD.SLICKLINE_FEATURES))
    grid = {
        "n_estimators": [3, 6],
        "max_features": ["auto", "sqrt"],
        "max_depth": [2, 40, None],
        "min_samples_split": [2, 10],
        "min_samples_leaf": [1, 2],
    }
    grid.update({"bootstrap": [True, False]} if kind == "forest" else {"learning_rate": [0.1, 0.5]})
    result, model = S.random_search(cache, kind, grid, n_iter=6, seed=3)
    trials = result.trials.collect()
    assert result.n_tried == 6 and len(trials) == 6
    assert result.cv_r2 == max(r["cv_r2"] for r in trials) and result.cv_r2 <= 1
    assert all(result.best[k] in grid[k] for k in grid)
    assert result.train_rmse >= 0 and result.test_rmse >= 0
    scored = model.transform(prepared).where(F.col(MD.prediction_column("Best")).isNull()).count()
    assert scored == 0
