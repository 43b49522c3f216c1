"""Backtest and per-type predictions, with small forests."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fieldwork.plans import forecasts, modeling
from fieldwork.plans.prepare import SLICKLINE, prepare_job_types, prepared_table
from fieldwork.session import table_path
from fieldwork.sources.tables import Tables, read_table

SMALL = modeling.ModelSpec("Random Forest", "forest", {"n_estimators": 5, "max_depth": 5, "min_samples_leaf": 2})


def test_backtest_trains_on_all_earlier_months(spark):
    folder = data_dir("sf0.01")
    rows = sorted(forecasts.backtest_slickline_forest(spark, folder, SMALL).collect(), key=lambda r: r.month)
    for now, later in zip(rows, rows[1:]):
        assert now.n_train + now.n_test == later.n_train
    assert rows[-1].n_train + rows[-1].n_test == prepared_table(spark, folder, SLICKLINE).count()
    jobs = Tables(spark, folder).jobs.select("jobID", F.trunc(F.to_date("createdDate"), "month").alias("month"))
    prepared = prepared_table(spark, folder, SLICKLINE).join(jobs, "jobID").toPandas()
    last = prepared[prepared.month == rows[-1].month]
    earlier = prepared[prepared.month < rows[-1].month]
    means = earlier.groupby("businessEquipmentID").workTime.mean()
    guess = last.businessEquipmentID.map(means).fillna(earlier.workTime.mean())
    assert rows[-1].baseline_rmse == pytest.approx(((last.workTime - guess) ** 2).mean() ** 0.5)
    assert all(r.forest_rmse >= abs(r.mean_residual) for r in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_open_job_has_one_row(spark, name):
    folder = data_dir(name)
    found = forecasts.predict_every_job_type(spark, folder, SMALL)
    t = Tables(spark, folder)
    open_jobs = t.jobs.where("status is null or status <> 'complete'")
    assert sorted(r.jobID for r in found.collect()) == sorted(r.jobID for r in open_jobs.select("jobID").collect())
    errors = {r.job_type: r for r in read_table(spark, table_path(spark, "models", "job_type_errors")).collect()}
    hours = {
        r.equipmentName: r
        for r in prepare_job_types(t.jobs, t.time_segments, list(errors))
        .groupBy("equipmentName")
        .agg(F.min("workTime").alias("low"), F.max("workTime").alias("high"))
        .collect()
    }
    for row in found.join(t.jobs.select("jobID", "amount", "businessEquipmentID"), "jobID").collect():
        if row.job_type not in errors:
            assert row.method is None and row.predicted_hours is None
            continue
        own = errors[row.job_type]
        assert own.method == ("Random Forest" if own.forest_rmse < own.baseline_rmse else "Baseline")
        lacks = row.amount is None or row.businessEquipmentID is None
        assert row.method == ("Baseline" if lacks else own.method)
        assert hours[row.job_type].low - 1e-9 <= row.predicted_hours <= hours[row.job_type].high + 1e-9


def test_job_types_are_prepared_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2)

    def meet(*_):
        both.wait(timeout=20)
        raise InterruptedError

    monkeypatch.setattr(modeling, "evaluation_table", meet)
    with pytest.raises(InterruptedError):
        forecasts.predict_every_job_type(spark, data_dir("sf0.001"), SMALL)
