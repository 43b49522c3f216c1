"""Splits, encoders, scalers, linear models and saved pipelines.

Linear and lasso fits are checked against independent NumPy solutions on
the same standardised features; tree models are checked by their laws.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_dir
from fieldwork.operators.encoding import IndicatorEncoder, PopulationScaler
from fieldwork.operators.splitting import assign_folds, assign_test_rows, expected_test_rows
from fieldwork.plans import modeling as MD
from fieldwork.plans.prepare import SLICKLINE, prepare_jobs
from fieldwork.sources.models import load_model, save_model
from fieldwork.sources.tables import Tables

SMALL_FOREST = MD.ModelSpec("Random Forest", "forest", {"n_estimators": 20, "max_depth": 6, "min_samples_leaf": 2})
SMALL_BOOSTING = MD.ModelSpec("Gradient Boosting", "boosting", {"n_estimators": 15, "max_depth": 3, "learning_rate": 0.1})


@pytest.fixture(scope="module")
def slick(spark):
    t = Tables(spark, data_dir("sf0.01"))
    prepared = prepare_jobs(t.jobs, t.time_segments, SLICKLINE).checkpoint()
    return MD.FitCache(MD.evaluation_table(prepared, MD.SLICKLINE_FEATURES))


def test_split_sizes_and_stability(spark):
    for n in (10, 12, 61, 997):
        df = spark.range(n).withColumnRenamed("id", "jobID")
        a = assign_test_rows(df, test_fraction=0.25)
        assert a.where("is_test").count() == expected_test_rows(n, 0.25) == math.ceil(n / 4)
        b = assign_test_rows(df.repartition(7).orderBy(F.rand(3)), test_fraction=0.25)
        assert sorted(a.collect()) == sorted(b.collect())
        c = assign_test_rows(df, test_fraction=0.2)
        assert c.where("is_test").count() == expected_test_rows(n, 0.2)
    twelve = spark.range(12).withColumnRenamed("id", "jobID")
    sizes = [r[1] for r in sorted(assign_folds(twelve, k=5).groupBy("fold").count().collect())]
    assert sizes == [3, 3, 2, 2, 2]
    other_seed = assign_test_rows(spark.range(200).withColumnRenamed("id", "jobID"), test_fraction=0.25, seed=7)
    same_seed = assign_test_rows(spark.range(200).withColumnRenamed("id", "jobID"), test_fraction=0.25, seed=42)
    assert sorted(other_seed.collect()) != sorted(same_seed.collect())


def test_indicator_encoder_levels_and_unseen(spark, scratch):
    df = spark.createDataFrame([(10,), (2,), (1,), (None,)], "job_month int")
    model = IndicatorEncoder(inputCols=["job_month"]).fit(df)
    assert model.output_names() == ["job_month_1", "job_month_2", "job_month_10"]
    out = {r["job_month"]: r for r in model.transform(df).collect()}
    assert [out[None][c] for c in model.output_names()] == [0.0, 0.0, 0.0]
    assert [out[10][c] for c in model.output_names()] == [0.0, 0.0, 1.0]
    path = os.path.join(scratch, "encoder-model")
    model.save(path)
    loaded = type(model).load(path)
    unseen = loaded.transform(spark.createDataFrame([(7,)], "job_month int")).collect()[0]
    assert [unseen[c] for c in loaded.output_names()] == [0.0, 0.0, 0.0]


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = PopulationScaler(inputCols=["a", "b"]).fit(df).transform(df).orderBy("a").collect()
    assert [round(r["z_a"], 4) for r in out] == [-1.2247, 0.0, 1.2247]
    assert [r["z_b"] for r in out] == [0.0, 0.0, 0.0]


def test_rmse_and_r2(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    r = df.agg(MD.rmse("y", "p").alias("rmse"), MD.r2("y", "p").alias("r2")).collect()[0]
    assert round(r["rmse"], 4) == 1.1547 and round(r["r2"], 6) == -1.0


def _standardised(cache):
    rows = cache.ev.train.select(*cache.ev.names, MD.LABEL).collect()
    x = np.array([[float(r[c]) for c in cache.ev.names] for r in rows])
    y = np.array([float(r[MD.LABEL]) for r in rows])
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    return z, y


def test_linear_equals_least_norm_solution(slick):
    z, y = _standardised(slick)
    model = slick.fit(MD.LINEAR).stages[-1]
    yc = y - y.mean()
    expected = np.linalg.lstsq(z, yc, rcond=None)[0]
    got = model.coefficients.toArray()
    # Collinear indicators: compare fitted values and the least-norm coefficients.
    assert np.allclose(z @ got + model.intercept, z @ expected + y.mean(), atol=1e-6)
    assert np.allclose(got, expected, atol=1e-4)


def _lasso_cd(z, y, alpha, iters=5000):
    n, p = z.shape
    w = np.zeros(p)
    yc = y - y.mean()
    col_sq = (z**2).sum(axis=0) / n
    for _ in range(iters):
        for j in range(p):
            if col_sq[j] == 0:
                continue
            r = yc - z @ w + z[:, j] * w[j]
            rho = z[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / col_sq[j]
    return w


def test_lasso_matches_coordinate_descent(slick):
    z, y = _standardised(slick)
    model = slick.fit(MD.LASSO).stages[-1]
    expected = _lasso_cd(z, y, 0.1)
    assert np.allclose(model.coefficients.toArray(), expected, atol=1e-4)
    assert np.abs(model.coefficients.toArray()).sum() <= np.abs(slick.fit(MD.LINEAR).stages[-1].coefficients.toArray()).sum()


def test_comparison_laws_with_small_trees(slick):
    specs = [MD.LINEAR, MD.LASSO, SMALL_FOREST, SMALL_BOOSTING]
    cmp = MD.compare_models(slick, specs)
    rows = {r["model"]: r for r in cmp.metrics.collect()}
    n = rows["Linear"]["n_train"] + rows["Linear"]["n_test"]
    assert rows["Linear"]["n_test"] == math.ceil(0.25 * n)
    assert all(r["train_rmse"] >= 0 and r["test_rmse"] >= 0 for r in rows.values())
    assert rows["Linear"]["test_rmse"] < rows["Baseline"]["test_rmse"]
    folds = cmp.fold_metrics.where("model = 'Linear'").collect()
    assert len(folds) == 5
    assert sum(r["n_rows"] for r in folds) == rows["Linear"]["n_train"]
    assert max(r["n_rows"] for r in folds) - min(r["n_rows"] for r in folds) <= 1
    assert math.isclose(sum(r["rmse"] for r in folds) / 5, rows["Linear"]["cv_rmse"], rel_tol=1e-12)
    assert cmp.scored_test.count() == rows["Linear"]["n_test"]


def test_saved_pipeline_scores_identically(spark, slick, scratch):
    forest = slick.fit(SMALL_FOREST)
    full = MD.full_model(slick.ev, forest)
    location = os.path.join(scratch, "models", "forest")
    save_model(spark, full, location)
    save_model(spark, full, location)
    loaded = load_model(spark, location)
    assert isinstance(loaded, PipelineModel)
    prepared = slick.ev.data.select("jobID", *MD.SLICKLINE_FEATURES.numeric, *MD.SLICKLINE_FEATURES.categorical)
    col = MD.prediction_column("Random Forest")
    before = {r[0]: r[1] for r in full.transform(prepared).select("jobID", col).collect()}
    after = {r[0]: r[1] for r in loaded.transform(prepared).select("jobID", col).collect()}
    assert before.keys() == after.keys()
    assert all(math.isclose(before[k], after[k], rel_tol=1e-9) for k in before)
    lo, hi = slick.ev.train.agg(F.min(MD.LABEL), F.max(MD.LABEL)).collect()[0]
    assert all(lo - 1e-9 <= v <= hi + 1e-9 for v in after.values())
    # An unseen equipment code scores as all-zero indicators.
    odd = prepared.limit(1).withColumn("businessEquipmentID", F.lit(99999))
    assert loaded.transform(odd).select(col).collect()[0][0] is not None


def test_evaluation_table_prepares_rows_once(spark):
    prepared = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        prepared.add(1)
        return True

    rows = spark.createDataFrame([(f"j{i}", i % 3, i % 5, float(i), i / 4) for i in range(80)], "jobID string, kind int, site int, size double, hours double")
    ev = MD.evaluation_table(rows.where(seen("jobID")), MD.FeatureSet(("size",), ("kind", "site")), label="hours")
    assert ev.data.count() == 80 and ev.data.where("is_test").count() == 20
    assert prepared.value == 80


def test_large_evaluation_tables_are_read_by_several_tasks(spark):
    rows = spark.range(45_000).select(F.col("id").alias("jobID"), F.lit("a").alias("kind"), F.rand(1).alias("size"), F.rand(2).alias("hours"))
    ev = MD.evaluation_table(rows, MD.FeatureSet(("size",), ("kind",)), label="hours")
    assert ev.data.rdd.getNumPartitions() == 3
    assert ev.data.count() == 45_000
