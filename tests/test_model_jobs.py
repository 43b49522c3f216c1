"""The slickline model jobs: small forests and few boosting rounds, the same code path as the full presets."""

from __future__ import annotations

import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fieldwork.plans import model_jobs as J
from fieldwork.plans import modeling as MD

SMALL = [
    MD.LINEAR,
    MD.LASSO,
    MD.ModelSpec("Random Forest", "forest", {"n_estimators": 5, "max_depth": 4, "min_samples_leaf": 2}),
    MD.ModelSpec("Gradient Boosting", "boosting", {"n_estimators": 4, "max_depth": 2, "learning_rate": 0.1}),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linear_coefficients_are_the_shortest_solution(spark, folder):
    ranked = [r for r in J.rank_coefficients(spark, data_dir(folder)).collect() if r.model == "Linear"]
    cache = J.slickline_models(spark, data_dir(folder))
    train = cache.ev.train.select(*cache.ev.names, cache.ev.label).toPandas().to_numpy(dtype=float)
    x, y = train[:, :-1], train[:, -1]
    spread = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1.0)
    expected = np.linalg.lstsq(z, y - y.mean(), rcond=1e-8)[0]
    found = {r.feature: r.coefficient for r in ranked}
    assert np.allclose([found[n] for n in cache.ev.names], expected, atol=1e-6)
    assert [r.coefficient for r in sorted(ranked, key=lambda r: r.rank)] == sorted(found.values(), reverse=True)


def test_fold_errors_agree_with_the_comparison(spark):
    folder = data_dir("sf0.001")
    jobs = J.slickline_models(spark, folder).ev.data.count()
    metrics = {r.model: r for r in J.model_slickline_jobs(spark, folder, SMALL).collect()}
    assert set(metrics) == {m.name for m in SMALL} | {MD.BASELINE}
    assert {(r.n_test, r.n_train) for r in metrics.values()} == {(math.ceil(jobs / 4), jobs - math.ceil(jobs / 4))}

    errors = J.kfold_rmse(spark, folder, SMALL)
    folds = errors.where("fold > 0").groupBy("model").agg(
        F.count("*").alias("n"), F.sum("n_rows").alias("rows"), F.max("n_rows").alias("most"), F.min("n_rows").alias("least")
    )
    assert {(r.n, r.rows) for r in folds.collect()} == {(5, metrics["Linear"].n_train)}
    assert all(r.most - r.least <= 1 for r in folds.collect())
    means = {r.model: (r.n_rows, r.rmse) for r in errors.where("fold = 0").collect()}
    assert set(means) == {m.name for m in SMALL}
    for name, (rows, error) in means.items():
        assert rows == metrics[name].n_train and math.isclose(error, metrics[name].cv_rmse)


def test_saved_forest_scores_within_the_training_range(spark):
    folder = data_dir("sf0.001")
    J.model_slickline_jobs(spark, folder, SMALL)
    hours = J.slickline_models(spark, folder).ev.train.agg(F.min("workTime").alias("low"), F.max("workTime").alias("high")).first()
    scored = J.score_saved_model(spark, folder)
    assert scored.count() == J.slickline_models(spark, folder).ev.data.count()
    assert scored.where(~F.col("prediction").between(hours.low - 1e-9, hours.high + 1e-9)).isEmpty()


def test_boosting_is_fitted_first_and_results_keep_their_order():
    begun = []

    class Fits:
        def fit(self, spec, fold):
            begun.append(spec.kind)
            return spec.kind, fold

    found = MD.fit_many([(Fits(), spec, fold) for fold in (1, 2) for spec in SMALL], parallelism=1)
    assert found == [(spec.kind, fold) for fold in (1, 2) for spec in SMALL]
    assert begun[:2] == ["boosting", "boosting"]


def test_folds_are_scored_side_by_side(spark, monkeypatch):
    together, score = threading.Barrier(5, timeout=120), MD.score
    monkeypatch.setattr(MD, "score", lambda *given: (together.wait(), score(*given))[1])
    errors = MD.fold_errors(J.slickline_models(spark, data_dir("sf0.001")), [MD.LINEAR], parallelism=5)
    assert [fold for name, fold, *_ in errors if name == "Linear"] == [1, 2, 3, 4, 5]


def test_compared_models_score_the_rows_once(spark, capsys):
    compared = MD.compare_models(J.slickline_models(spark, data_dir("sf0.001")), SMALL, with_cv=False)
    compared.scored_test.explain()
    assert "Python" not in capsys.readouterr().out


def test_a_saved_model_scores_rows_already_prepared(spark, monkeypatch):
    folder = data_dir("sf0.001")
    J.model_slickline_jobs(spark, folder, SMALL)
    monkeypatch.setattr(J, "prepare_jobs", None)
    assert J.score_saved_model(spark, folder).count() == J.slickline_models(spark, folder).ev.data.count()


def test_diagnostics_share_the_predicted_test_rows(spark, monkeypatch):
    monkeypatch.setattr(MD, "SLICKLINE_MODELS", SMALL)
    monkeypatch.setattr(J, "_REGISTRY", {})
    folder = data_dir("sf0.001")
    expected = J.predicted_vs_actual(spark, folder).count()
    monkeypatch.setattr(MD, "score", None)
    assert J.residual_vs_predicted(spark, folder).agg(F.sum("count")).first()[0] == expected
    assert J.forest_error_by_equipment(spark, folder).agg(F.sum("n_test")).first()[0] == expected


def test_job_types_are_prepared_side_by_side(spark, monkeypatch):
    together = threading.Barrier(2, timeout=120)
    for name in ("slickline_models", "water_models"):
        monkeypatch.setattr(J, name, lambda *_, name=name: (together.wait(), name)[1])
    assert J.slickline_and_water_models(spark, "") == ["slickline_models", "water_models"]
