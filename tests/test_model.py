"""Laws of a full training run of the basic preset on the smallest data."""

import math
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cabflow.plans import features, model


@pytest.fixture(scope="module")
def run(spark, sf0001):
    spark.conf.set("spark.cabflow.warehouse", tempfile.mkdtemp(prefix="cabflow-model-"))
    paths = model.train_run(spark, sf0001, "basic")
    yield paths
    spark.conf.unset("spark.cabflow.warehouse")


def test_test_rows_and_baseline(spark, sf0001, run):
    n = features.features_basic(spark, sf0001).count()
    preds = spark.read.parquet(run.predictions)
    assert preds.count() == n - math.floor(0.8 * n)
    split = model.split_rows(model.training_rows(spark, sf0001, "basic"))
    train_mean = split.filter(F.col("split") == "train").agg(F.avg("duration_h")).first()[0]
    row = preds.agg(F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("rmse"),
                    F.sqrt(F.avg((F.col("actual") - F.lit(train_mean)) ** 2)).alias("base")).first()
    assert row.rmse < row.base
    wrong = preds.filter(F.col("residual_h") != F.rint((F.col("actual") - F.col("predicted")) * 1e4) / 1e4)
    assert wrong.count() == 0


def test_history_laws(spark, run):
    h = spark.read.parquet(run.history).orderBy("round").toPandas()
    train = h[h.dataset == "train"].sort_values("round")
    assert list(train["round"]) == list(range(len(train)))
    assert all(b <= a + 1e-12 for a, b in zip(train.rmse, train.rmse[1:]))
    summary = spark.read.parquet(run.summary).first()
    assert summary.best_score <= train.rmse.min() + 1e-12
    last = int(train["round"].max())
    assert last == min(summary.best_iteration + 50, model.PRESETS["basic"]["rounds"] - 1)
    assert summary.train_score == round(train.rmse.iloc[-1] * 1e4) / 1e4


def test_run_log_is_idempotent(spark, sf0001, run):
    before = spark.read.parquet(os.path.dirname(run.root).rsplit("/runs", 1)[0] + "/run_log")
    assert before.filter(F.col("run_id") == run.run_id).count() == 1
    again = model.train_run(spark, sf0001, "basic")
    assert again.run_id == run.run_id
    log = spark.read.parquet(os.path.dirname(run.root).rsplit("/runs", 1)[0] + "/run_log")
    assert log.filter(F.col("run_id") == run.run_id).count() == 1


def test_residual_reports(spark, sf0001, run):
    top = model.top_residuals(spark, sf0001, n=50, preset="basic")
    rows = top.collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    smallest = min(r.residual_h for r in rows)
    preds = spark.read.parquet(run.predictions)
    assert preds.filter(F.col("residual_h") > smallest).count() <= len(rows)
    by_b = model.residuals_by_borough(spark, sf0001, preset="basic").collect()
    assert sum(r.trips for r in by_b) == preds.count()
    for r in by_b:
        assert abs(r.mean_residual_h) <= r.rmse_h + 1e-12 <= r.max_abs_error_h + 2e-12


def test_prediction_lookup_by_trip(spark, sf0001, run):
    preds = spark.read.parquet(run.predictions)
    some = preds.select("trip_id", "predicted").first()
    got = model.prediction_for_trip(spark, sf0001, some.trip_id, preset="basic").collect()
    assert [(r.trip_id, r.predicted) for r in got] == [(some.trip_id, some.predicted)]


def test_saved_model_predicts_like_the_trained_run(spark, sf0001, run):
    rows = model.training_rows(spark, sf0001, "basic")
    saved = spark.read.parquet(run.predictions).select("trip_id", "predicted")
    both = PipelineModel.load(run.model).transform(rows).join(saved, "trip_id")
    assert both.count() == saved.count() > 0
    assert both.filter(F.abs(F.col("predicted") - F.col("prediction")) > 1e-9).count() == 0
