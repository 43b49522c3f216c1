"""What the model jobs report, with small forests and few boosting rounds in place of the full presets."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fieldwork.plans import model_jobs as J
from fieldwork.plans import modeling as MD
from fieldwork.plans.prepare import SLICKLINE, WATER, prepared_table
from fieldwork.sources.tables import Tables

SMALL = [
    MD.LINEAR,
    MD.LASSO,
    MD.ModelSpec("Random Forest", "forest", {"n_estimators": 4, "max_depth": 4, "min_samples_leaf": 2}),
    MD.ModelSpec("Gradient Boosting", "boosting", {"n_estimators": 4, "max_depth": 2, "learning_rate": 0.2}),
]
NAMES = {m.name for m in SMALL} | {MD.BASELINE}


@pytest.fixture(autouse=True)
def small_models(monkeypatch):
    monkeypatch.setattr(MD, "SLICKLINE_MODELS", SMALL)
    monkeypatch.setattr(MD, "WATER_MODELS", SMALL)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_split_and_folds(spark, folder):
    split = J.train_test_split(spark, folder).toPandas()
    prepared = prepared_table(spark, folder, SLICKLINE).toPandas()
    assert sorted(split.jobID) == sorted(prepared.jobID) and split.is_test.sum() == math.ceil(len(split) / 4)
    folds = J.kfold_assign(spark, folder).toPandas()
    assert set(folds.jobID) == set(split.jobID[~split.is_test]) and len(folds) == len(set(folds.jobID))
    sizes = folds.fold.value_counts()
    assert set(sizes.index) == {1, 2, 3, 4, 5} and sizes.max() - sizes.min() <= 1


def test_indicators_name_every_level(spark, folder):
    rows = J.one_hot_encode(spark, folder).toPandas()
    for column in ("businessEquipmentID", "region", "job_month"):
        levels = [f"{column}_{v}" for v in rows[column].unique()]
        assert (rows[levels].sum(axis=1) == 1).all() and sum(c.startswith(f"{column}_") for c in rows.columns) == len(levels)
        assert all(rows.loc[rows[f"{column}_{v}"] == 1, column].eq(v).all() for v in rows[column].unique())


def test_forest_diagnostics_agree(spark, folder):
    pairs = J.predicted_vs_actual(spark, folder).toPandas()
    test = J.slickline_models(spark, folder).ev.test.select("jobID", "workTime", "businessEquipmentID").toPandas()
    joined = pairs.merge(test, on="jobID")
    assert len(pairs) == len(test) == len(joined) and (joined.actual == joined.workTime).all()
    residual = joined.actual - joined.predicted
    bins = J.residual_vs_predicted(spark, folder).toPandas().set_index("bin_start").sort_index()
    own = residual.groupby(np.floor(joined.predicted / 0.25) * 0.25)
    assert bins["count"].tolist() == own.count().tolist() and np.allclose(bins.mean_residual, own.mean())
    by_type = J.forest_error_by_equipment(spark, folder).toPandas().set_index("businessEquipmentID").sort_index()
    wanted = (residual**2).groupby(joined.businessEquipmentID).mean() ** 0.5
    assert np.allclose(by_type.forest_rmse, wanted) and by_type.n_test.sum() == len(test)
    top = J.forest_importances(spark, folder).toPandas()
    assert top["rank"].tolist() == [1, 2, 3, 4, 5] and top.importance.is_monotonic_decreasing and top.importance.sum() <= 1 + 1e-9


def test_comparisons(spark, folder):
    water = {r.model: r for r in J.model_water_jobs(spark, folder).collect()}
    n = prepared_table(spark, folder, WATER).count()
    assert set(water) == NAMES and {r.n_test for r in water.values()} == {math.ceil(n / 4)}
    sets = J.compare_feature_sets(spark, folder).toPandas()
    assert len(sets) == 30 and set(sets.model) == NAMES
    baseline = sets[sets.model == MD.BASELINE].groupby("job_type").test_rmse
    assert np.allclose(baseline.min(), baseline.max())
    alone = sets[(sets.job_type == WATER) & (sets.feature_set == "with_volume")].set_index("model").test_rmse
    assert all(math.isclose(alone[m], water[m].test_rmse) for m in NAMES)
    both = J.combined_vs_separate_models(spark, folder).toPandas()
    assert len(both) == 12 and both.groupby("job_type").n_test.nunique().eq(1).all()
    separate = both[(both.job_type == WATER) & (both.approach == "separate")].set_index("model").test_rmse
    assert all(math.isclose(separate[m], water[m].test_rmse) for m in separate.index)


def test_open_jobs_and_snapshots(spark, folder):
    found = J.predict_open_jobs(spark, folder)
    jobs = Tables(spark, folder).jobs.where("equipmentName = 'Slickline' and (status is null or status <> 'complete')")
    joined = found.join(jobs, "jobID")
    assert found.count() == jobs.count() == joined.count()
    unknown = F.col("amount").isNull() | F.col("businessEquipmentID").isNull()
    assert joined.where(unknown != F.col("predicted_hours").isNull()).isEmpty()
    written = {r.snapshot: r.rows for r in J.write_job_snapshots(spark, folder).collect()}
    assert written["jobs_raw"] == Tables(spark, folder).jobs.count()
    assert written["slickline_scored_train"] + written["slickline_scored_test"] == written["slickline_prepared"]


def test_measured_time_models(spark, folder):
    cache = J.measured_models(spark, folder, "total_time")
    rows = cache.ev.data.select(*cache.ev.names, "total_time", "workTime", "is_test").toPandas().astype(float)
    train, test = rows[rows.is_test == 0], rows[rows.is_test == 1]
    for label, report in (("total_time", J.model_measured_time), ("workTime", J.model_reported_time_combined)):
        x = np.column_stack([np.ones(len(train)), train[cache.ev.names]])
        weights = np.linalg.lstsq(x, train[label], rcond=None)[0]
        off = test[label] - np.column_stack([np.ones(len(test)), test[cache.ev.names]]) @ weights
        row = report(spark, folder).first()
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.test_rmse == pytest.approx((off**2).mean() ** 0.5, rel=1e-4)
        assert row.test_r2 == pytest.approx(1 - (off**2).mean() / test[label].var(ddof=0), abs=1e-4)
