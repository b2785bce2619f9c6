"""Scoring and label statistics with a short training run."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cabflow.plans import features, model
from cabflow.session import checkpoint_dir


@pytest.fixture
def short_runs(monkeypatch):
    for preset in model.PRESETS.values():
        monkeypatch.setitem(preset, "rounds", 5)
        monkeypatch.setitem(preset, "learning_rate", 0.3)
    # Runs of these settings must not be taken for full ones.
    monkeypatch.setattr(model, "STORED_VERSION", "short")
    original = model.output_path
    monkeypatch.setattr(model, "output_path", lambda s, d, t: original(s, d, f"short/{t}"))


def test_new_rides_are_scored_without_training(spark, sf0001, short_runs, monkeypatch):
    model.train_run(spark, sf0001, "pre_trip")
    monkeypatch.setattr(model, "train_run", lambda *_: pytest.fail("trained again"))
    scored = model.score_new_trips(spark, sf0001)
    rides = spark.read.parquet(f"{sf0001}/new_trips.parquet")
    assert scored.count() == rides.count() == scored.select("ride_id").distinct().count()
    known = scored.where(F.col("predicted_duration_h").isNotNull())
    assert known.count() > 0.5 * rides.count()
    assert known.where("do_location_id is null or distance_mi is null").count() == 0


def test_label_statistics_and_lookup(spark, sf0001, short_runs):
    stats = {(r.preset, r.split): r for r in model.training_label_stats(spark, sf0001).collect()}
    for preset, table in (("basic", features.trip_features_basic), ("full", features.trip_features_full)):
        count, mean = table(spark, sf0001).agg(F.count("*"), F.avg("duration_h")).first()
        train, test = stats[preset, "train"], stats[preset, "test"]
        assert (train.trips, train.trips + test.trips) == (int(0.8 * count), count)
        assert (train.trips * train.label_mean_h + test.trips * test.label_mean_h) / count == pytest.approx(mean)
        assert 0 < train.rmse < train.label_std_h
    found = model.prediction_for_trip(spark, sf0001).collect()
    assert len(found) == 1 and found[0].residual_h == pytest.approx(found[0].actual - found[0].predicted, abs=1e-4)
    assert model.prediction_for_trip(spark, sf0001, -5).count() == 0


def test_first_trees_predict_like_a_shorter_training(spark):
    rows = spark.range(400).selectExpr("id trip_id", "cast(id % 5 as string) pu_borough", "id % 17 * 1.5 x",
                                       "sin(id % 17) + id % 5 duration_h")
    settings = {**model.PRESETS["basic"], "learning_rate": 0.3}
    features = ["pu_borough", "x"]
    long, short = (model.build_pipeline(features, settings, rounds=n).fit(rows) for n in (9, 4))
    cut = model.first_trees(long, 4)
    path = f"{checkpoint_dir(spark)}/first-trees"
    cut.write().overwrite().save(path)
    for found in (cut, PipelineModel.load(path)):
        both = found.transform(rows).select("trip_id", "prediction").join(
            short.transform(rows).select("trip_id", F.col("prediction").alias("expected")), "trip_id")
        assert both.where("abs(prediction - expected) > 1e-12").count() == 0 and both.count() == 400
