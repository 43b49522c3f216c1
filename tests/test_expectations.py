"""Remaining hours and note phrases against their SQL; hour ranges and recovered training rows by their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import compare_with_sql, data_dir, duck_for
from fieldwork.plans import expectations as E
from fieldwork.plans import insights, modeling
from fieldwork.plans.model_jobs import slickline_models
from fieldwork.plans.prepare import SLICKLINE, WATER, prepared_table
from fieldwork.sources.tables import Tables

SMALL = modeling.ModelSpec("Random Forest", "forest", {"n_estimators": 5, "max_depth": 5, "min_samples_leaf": 2})
FEW_ROUNDS = modeling.ModelSpec(
    "Gradient Boosting", "boosting", {"n_estimators": 60, "max_depth": 4, "learning_rate": 0.1, "min_samples_leaf": 8}
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_remaining_hours_match_sql(spark, folder):
    found = E.predict_remaining_hours(spark, data_dir(folder))
    assert not found.isEmpty() and found.where("remaining_hours <= 0").isEmpty()
    compare_with_sql(found, duck_for(data_dir(folder)), E.PREDICT_REMAINING_HOURS_SQL, rel_tol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_phrases_match_sql(spark, folder):
    found = insights.delay_phrases(spark, data_dir(folder))
    compare_with_sql(found, duck_for(data_dir(folder)), insights.DELAY_PHRASES_SQL, rel_tol=1e-6, abs_tol=1e-7)


def test_phrases_of_words(spark):
    rows = spark.createDataFrame([(["a", "b", "a", "b"],), (["a"],), ([],)], "words array<string>")
    found = [set(r[0]) for r in rows.select(insights.phrases(F.col("words"))).collect()]
    assert found == [{"a", "b", "a b", "b a", "a b a", "b a b"}, {"a"}, set()]


def test_ranges_hold_their_share(spark):
    folder = data_dir("sf0.01")
    found = E.predict_hour_ranges(spark, folder, FEW_ROUNDS).toPandas()
    t = Tables(spark, folder)
    jobs = t.jobs.toPandas().set_index("jobID")
    open_ids = jobs[(jobs.equipmentName == "Slickline") & (jobs.status != "complete")].index
    assert sorted(found[found.kind == "open"].jobID) == sorted(open_ids)
    assert found.jobID.is_unique
    facts = jobs.loc[found.jobID]
    lacks = (facts.amount.isna() | facts.businessEquipmentID.isna()).to_numpy()
    assert (found.low_hours.isna() == lacks).all() and (found.high_hours.isna() == lacks).all()
    assert (found.low_hours <= found.high_hours)[~lacks].all()
    tested = found[found.kind == "test"].set_index("jobID").join(jobs[["workTime", "businessEquipmentID"]])
    prepared = prepared_table(spark, folder, SLICKLINE).toPandas().groupby("businessEquipmentID").workTime
    span = prepared.quantile(0.95) - prepared.quantile(0.05)
    for code, rows in tested.groupby("businessEquipmentID"):
        share = rows.workTime.between(rows.low_hours, rows.high_hours).mean()
        assert abs(share - 0.9) <= 0.02 + 2 / math.sqrt(len(rows)), code
    assert (tested.high_hours - tested.low_hours).mean() < tested.businessEquipmentID.map(span).mean()


def test_recovered_jobs_join_the_training_rows(spark):
    folder = data_dir("sf0.01")
    rows = E.train_on_recovered_hours(spark, folder, {SLICKLINE: SMALL, WATER: SMALL}).collect()
    found = {(r.job_type, r.training_set, r.model): r for r in rows}
    assert len(found) == len(rows) == 8
    for job_type in (SLICKLINE, WATER):
        few, more = (found[job_type, s, "Baseline"] for s in ("reported", "with_recovered"))
        assert few.n_test == more.n_test and few.n_train < more.n_train
    ev = slickline_models(spark, folder).ev
    assert found[SLICKLINE, "reported", "Baseline"].n_train == ev.train.count()
    t = Tables(spark, folder)
    added = E.recovered_rows(t.jobs, t.time_segments, E.recover_missing_hours(spark, folder), ev.data)
    assert added.join(ev.data, "jobID").isEmpty() and added.where("equipmentName <> 'Slickline'").isEmpty()
    assert added.count() == found[SLICKLINE, "with_recovered", "Baseline"].n_train - ev.train.count()
