"""Boosted-tree trip-duration models: split, fit, per-round RMSE history,
early stopping, run log and residual reports.

Training uses ``HistogramGBTRegressor`` (trees built level by level from
histograms over ``maxBins`` bins), whose models are MLlib's.
Each tree is fitted to twice the residual under squared loss, so the
step size is half the boosting learning rate of the preset.

A run is identified by its preset and a fingerprint of the input files.
Its model, history, label statistics, test rows with their predictions and
summary are saved below the job's table folder; later jobs of the same run
(history, residual reports) load them instead of training again, and a rerun
with the same run id replaces its run-log row instead of adding one.
Look-ups, scoring and feature importance answer from the latest saved run
(``saved_run``), also when the inputs have changed since.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.functions.numeric import round_half_even
from cabflow.functions.time import calendar_parts, round_to_hour
from cabflow.operators.boosting import HistogramGBTRegressor
from cabflow.operators.drift import feature_drift
from cabflow.operators.enrich import join_zones
from cabflow.operators.ids import nth_smallest, permutation_key
from cabflow.plans import features as feat
from cabflow.plans.common import STORED_VERSION, TRIP_CITY, TRIP_WEATHER, boroughs, output_path, trip_weather
from cabflow.schemas import NEW_TRIP_SCHEMA, TRIP_RENAMES
from cabflow.session import checkpoint_dir
from cabflow.sources.sinks import (has_partitions, input_fingerprint, replace_partitions, table_exists,
                                   write_table)

SPLIT_SEED = 123
# Size of the largest-residual report of the full preset.
TOP_RESIDUALS = 800
TRAIN_SHARE = 0.8
CATEGORICAL = ["pu_borough", "do_borough"]

# Training presets: boosting rounds, tree depth, learning rate, rows per
# leaf, histogram bins and early-stopping patience (rounds without a
# better training RMSE).
PRESETS = {
    "basic": {"rounds": 500, "max_depth": 3, "learning_rate": 0.01, "min_child_rows": 8,
              "bins": 256, "patience": 50, "objective": "squared_error"},
    "full": {"rounds": 700, "max_depth": 4, "learning_rate": 0.02, "min_child_rows": 8,
             "bins": 256, "patience": 50, "objective": "squared_error"},
}

# Features known at pickup time (no speed, dropoff time or charges).
PRE_TRIP_FEATURES = ["distance_mi", "ratecode_id", "congestion_surcharge", "pu_location_id",
                     "pu_borough", "do_location_id", "do_borough", "temperature", "snowfall",
                     "showers", "rain", "precipitation", "wind_speed_10m", "pickup_month",
                     "pickup_day", "pickup_minutes_after_midnight"]


def split_rows(df: DataFrame, key: str = "trip_id", seed: int = SPLIT_SEED,
               share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split`` ('train' / 'test'): floor(share * n) rows go to train.

    These are the rows with the smallest seeded hashes of their unique key, so
    the split does not depend on partitioning.  Counting finds the largest
    hash among them; no row is sorted or moved.
    """
    place = permutation_key(seed, key)
    n_train = math.floor(share * df.count())
    last = nth_smallest(df.select(place.alias("place")), "place", n_train) if n_train else None
    return df.withColumn("split", F.when(place <= F.lit(last), F.lit("train")).otherwise(F.lit("test")))


# Rows per partition above which training data keeps more partitions than
# the cluster's default parallelism.
ROWS_PER_PARTITION = 500_000


def spread_for_training(rows: DataFrame) -> DataFrame:
    """Rows in partitions that suit boosting.

    Every tree level is one pass over the data, so tiny partitions cost
    scheduling on each of thousands of passes while too few leave cores idle.
    There is at least one for each core, and on big data one for about
    ``ROWS_PER_PARTITION`` rows.  Only a table of few files is shuffled.
    """
    wanted = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_PARTITION))
    return rows.coalesce(wanted) if rows.rdd.getNumPartitions() >= wanted else rows.repartition(wanted)


def feature_columns(df: DataFrame, label: str = feat.LABEL, exclude=("trip_id", "split")) -> list[str]:
    return [c for c in df.columns if c != label and c not in exclude]


def build_pipeline(features: list[str], preset: dict, label: str = feat.LABEL,
                   seed: int = SPLIT_SEED, rounds: int | None = None) -> Pipeline:
    """Borough codes (alphabetical, unseen values get the next code), a dense
    feature vector in table column order, and the boosted trees."""
    cats = [c for c in features if c in CATEGORICAL]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_code" for c in cats],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    assembled = [f"{c}_code" if c in cats else c for c in features]
    assembler = VectorAssembler(inputCols=assembled, outputCol="features", handleInvalid="error")
    gbt = HistogramGBTRegressor(
        labelCol=label, featuresCol="features", predictionCol="prediction", lossType="squared",
        maxIter=rounds or preset["rounds"], maxDepth=preset["max_depth"], stepSize=preset["learning_rate"] / 2,
        minInstancesPerNode=preset["min_child_rows"], maxBins=preset["bins"],
        subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed)
    return Pipeline(stages=[indexer, assembler, gbt])


def rmse_by_round(model: PipelineModel, df: DataFrame, label: str = feat.LABEL) -> list[float]:
    """RMSE after each boosting round, from one pass over ``df``."""
    prepared = PipelineModel(stages=model.stages[:-1]).transform(df)
    mse = model.stages[-1].evaluateEachIteration(prepared.select("features", label), "squared")
    return [math.sqrt(m) for m in mse]


def stopping_round(train_rmse: list[float], patience: int) -> tuple[int, int]:
    """(best round, last kept round) of early stopping on training RMSE.

    Rounds count from 0; the best round is the earliest lowest RMSE seen
    so far; training stops ``patience`` rounds after the last improvement.
    """
    best, best_score = 0, math.inf
    for r, score in enumerate(train_rmse):
        if score < best_score:
            best, best_score = r, score
        elif r - best >= patience:
            return best, r
    return best, len(train_rmse) - 1


def first_trees(model: PipelineModel, rounds: int) -> PipelineModel:
    """A fitted model as it was after its first boosting rounds."""
    boosted, gateway = model.stages[-1], SparkContext._active_spark_context._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for r, (tree, weight) in enumerate(zip(boosted.trees[:rounds], boosted.treeWeights)):
        trees[r], weights[r] = tree._java_obj, weight
    cut = GBTRegressionModel(regression.GBTRegressionModel(boosted.uid, trees, weights))
    return PipelineModel([*model.stages[:-1], boosted._copyValues(cut)])


@dataclass
class RunPaths:
    run_id: str
    root: str

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def labels(self) -> str:
        return f"{self.root}/labels"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def top_residuals(self) -> str:
        return f"{self.root}/top_residuals"


def _input_tables(data_dir: str) -> list[str]:
    return [sources.table_path(data_dir, t) for t in ("taxi_trips", "taxi_zones",
                                                       "weather_responses")]


def training_rows(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    """Feature rows of a preset, with ``trip_id``."""
    if preset == "basic":
        return feat.write_features_basic(spark, data_dir)
    full = feat.write_features_full(spark, data_dir)
    if preset == "pre_trip":
        return full.select("trip_id", feat.LABEL, *PRE_TRIP_FEATURES)
    return full.select("trip_id", *feat.FULL_COLUMNS)


def train_run(spark: SparkSession, data_dir: str, preset: str = "full",
              force: bool = False) -> RunPaths:
    """Train (or reuse) a run of ``preset`` ('basic', 'full' or 'pre_trip')."""
    checkpoint_dir(spark)
    params = PRESETS["full" if preset == "pre_trip" else preset]
    run_id = f"{preset}-{input_fingerprint(spark, _input_tables(data_dir))}-{STORED_VERSION}"
    paths = RunPaths(run_id, output_path(spark, data_dir, f"runs/{run_id}"))
    if not force and table_exists(spark, paths.summary):
        return paths

    rows = spread_for_training(split_rows(training_rows(spark, data_dir, preset))).checkpoint()
    train = rows.filter(F.col("split") == "train").drop("split")
    test = rows.filter(F.col("split") == "test").drop("split")
    features = feature_columns(train)
    model = build_pipeline(features, params).fit(train)
    train_rmse = rmse_by_round(model, train)
    test_rmse = rmse_by_round(model, test)
    best, last = stopping_round(train_rmse, params["patience"])
    if last < len(train_rmse) - 1:
        model = first_trees(model, last + 1)
    model.write().overwrite().save(paths.model)

    history = [(r, ds, float(v)) for r in range(last + 1)
               for ds, v in (("train", train_rmse[r]), ("test", test_rmse[r]))]
    write_table(spark.createDataFrame(history, "round int, dataset string, rmse double"),
                paths.history)
    write_table(rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(feat.LABEL).alias("label_mean_h"),
        F.stddev_samp(feat.LABEL).alias("label_std_h")), paths.labels)

    scored = model.transform(test)
    err = F.col(feat.LABEL) - F.col("prediction")
    write_table(scored.select("trip_id", *features, F.col(feat.LABEL).alias("actual"),
                              F.col("prediction").alias("predicted"),
                              round_half_even(err, 4).alias("residual_h"),
                              F.abs(err).alias("abs_error")),
                paths.predictions)

    if preset == "full":
        from cabflow.operators.profile import top_k
        preds = spark.read.parquet(paths.predictions).drop(*(f for f in features if f != "pu_borough"))
        write_table(top_k(preds, TOP_RESIDUALS, [F.col("residual_h").desc(), F.col("trip_id")]),
                    paths.top_residuals)

    summary = spark.createDataFrame([(
        run_id, preset, best, float(train_rmse[best]),
        _round4(train_rmse[last]),
        _round4(test_rmse[last]), ", ".join(features), json.dumps(params, sort_keys=True),
    )], "run_id string, preset string, best_iteration int, best_score double, "
        "train_score double, test_score double, features string, params string")
    replace_partitions(summary.withColumn("run", F.col("run_id")),
                       output_path(spark, data_dir, "run_log"), ["run"])
    write_table(summary, paths.summary)
    return paths


def _round4(x: float) -> float:
    """Half-even rounding of the scaled double, like ``round_half_even``."""
    return round(x * 10_000) / 10_000


def _predictions(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    return spark.read.parquet(train_run(spark, data_dir, preset).predictions)


def duration_model_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, "basic").select("actual", "predicted", "residual_h",
                                                         "abs_error")


def duration_model_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, "full").select("actual", "predicted", "residual_h",
                                                        "abs_error")


def duration_model_pre_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, "pre_trip").select("actual", "predicted", "residual_h")


def rmse_history(spark: SparkSession, data_dir: str, preset: str = "full") -> DataFrame:
    return spark.read.parquet(train_run(spark, data_dir, preset).history)


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged basic and full runs (the log also holds other presets),
    after making sure the runs of the current inputs are in it."""
    for preset in ("basic", "full"):
        train_run(spark, data_dir, preset)
    log = spark.read.parquet(output_path(spark, data_dir, "run_log"))
    return log.filter(F.col("preset").isin("basic", "full")).select("run_id", "preset", "best_iteration", "best_score", "train_score",
                      "test_score", "features", "params")


def top_residuals(spark: SparkSession, data_dir: str, n: int = TOP_RESIDUALS,
                  preset: str = "full") -> DataFrame:
    """The n largest signed residuals of a model's test rows."""
    from cabflow.operators.profile import top_k
    preds = _predictions(spark, data_dir, preset)
    best = top_k(preds, n, [F.col("residual_h").desc(), F.col("trip_id")])
    return best.select(F.col("rank").cast("int"), "actual", "predicted", "residual_h")


def residuals_by_borough(spark: SparkSession, data_dir: str, preset: str = "full") -> DataFrame:
    """Test-row error per pickup borough: count, mean residual, RMSE, worst error."""
    preds = _predictions(spark, data_dir, preset)
    err = F.col("actual") - F.col("predicted")
    return preds.groupBy("pu_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(err).alias("mean_residual_h"),
        F.sqrt(F.avg(err * err)).alias("rmse_h"), F.max(F.abs(err)).alias("max_abs_error_h"))


def saved_run(spark: SparkSession, data_dir: str, preset: str) -> RunPaths:
    """The latest saved run of a preset; one is trained only if there is none."""
    log = output_path(spark, data_dir, "run_log")
    if has_partitions(spark, log, "run"):
        latest = (spark.read.parquet(log).where(F.col("preset") == preset)
                  .select("run_id", F.col("_metadata.file_modification_time").alias("saved"))
                  .agg(F.max_by("run_id", "saved")).first()[0])
        if latest:
            return RunPaths(latest, output_path(spark, data_dir, f"runs/{latest}"))
    return train_run(spark, data_dir, preset)


def new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that have begun."""
    rides = sources.read_table(spark, sources.table_path(data_dir, "new_trips"), NEW_TRIP_SCHEMA)
    return rides.withColumnsRenamed(TRIP_RENAMES)


def new_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that have begun, with the features known at pickup; unknown ones are null."""
    rows = join_zones(new_trips(spark, data_dir), boroughs(spark, data_dir, complete_only=True), attributes=("borough",))
    rows = rows.withColumn("weather_ts", round_to_hour(F.col("pickup_ts"))).join(
        trip_weather(spark, data_dir, TRIP_CITY, TRIP_WEATHER), "weather_ts", "left")
    return rows.withColumns(calendar_parts(F.col("pickup_ts"), "pickup_",
                                           parts=("month", "day", "minutes_after_midnight")))


def new_trip_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether new rides still resemble the trips that the pickup-time model learns from.

    To be read before scoring: a feature that is often missing, holds unseen
    values or has shifted far makes predictions doubtful.
    """
    codes = ["ratecode_id", "pu_location_id", "do_location_id", *CATEGORICAL]
    return feature_drift(feat.write_features_full(spark, data_dir), new_trip_features(spark, data_dir), codes,
                         [f for f in PRE_TRIP_FEATURES if f not in codes])


def predict_with_saved(path: str, rows: DataFrame) -> DataFrame:
    """Rows with the ``prediction`` of a saved model.

    The model stays in the JVM: loading it as a Python object would wrap each of its hundreds of trees.
    """
    saved = SparkContext._active_spark_context._jvm.org.apache.spark.ml.PipelineModel.load(path)
    return DataFrame(saved.transform(rows._jdf), rows.sparkSession)


def score_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected duration of every ride that has begun, from the saved pickup-time model.

    Rides without a known borough, an hourly weather row or another feature
    get a null.  Nothing is trained if a run is saved.
    """
    run = saved_run(spark, data_dir, "pre_trip")
    known = new_trip_features(spark, data_dir).dropna(subset=PRE_TRIP_FEATURES)
    scored = predict_with_saved(run.model, known).select("ride_id", "prediction")
    return new_trips(spark, data_dir).join(scored, "ride_id", "left").select(
        "ride_id", "pickup_ts", "pu_location_id", "do_location_id", "distance_mi",
        F.col("prediction").alias("predicted_duration_h"))


def training_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean and deviation of the durations in each split of the latest
    saved runs, beside the run's error there."""
    parts = []
    for preset in ("basic", "full"):
        run = saved_run(spark, data_dir, preset)
        errors = spark.read.parquet(run.history).groupBy(F.col("dataset").alias("split")).agg(
            F.max_by("rmse", "round").alias("rmse"))
        parts.append(spark.read.parquet(run.labels).join(errors, "split").select(
            F.lit(preset).alias("preset"), "split", "trips", "label_mean_h", "label_std_h", "rmse"))
    return parts[0].unionByName(parts[1])


def encode_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category code per distinct borough value, per column, in ascending
    binary order (the codes the models use)."""
    basic = feat.write_features_basic(spark, data_dir)
    parts = []
    for c in CATEGORICAL:
        values = basic.select(F.col(c).alias("value")).distinct()
        from pyspark.sql import Window
        coded = values.withColumn("code", (F.row_number().over(Window.orderBy("value")) - 1)
                                  .cast("int"))
        parts.append(coded.select(F.lit(c).alias("column_name"), "value", "code"))
    return parts[0].unionByName(parts[1])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and dense feature array per full feature row (boroughs coded)."""
    full = feat.write_features_full(spark, data_dir).select(*feat.FULL_COLUMNS)
    features = feature_columns(full)
    pipe = build_pipeline(features, PRESETS["full"])
    prep = PipelineModel(stages=Pipeline(stages=pipe.getStages()[:2]).fit(full).stages)
    from pyspark.ml.functions import vector_to_array
    out = prep.transform(full)
    return out.select(F.col(feat.LABEL).alias("label"),
                      vector_to_array("features").alias("features"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seeded train and test tables; return their row counts."""
    checkpoint_dir(spark)
    rows = split_rows(feat.write_features_full(spark, data_dir))
    table = write_table(rows, output_path(spark, data_dir, "train_test"), partition_by=["split"])
    return table.groupBy("split").agg(F.count(F.lit(1)).alias("row_count"))


def prediction_for_trip(spark: SparkSession, data_dir: str, trip_id: int | None = None,
                        preset: str = "full") -> DataFrame:
    """The latest saved run's prediction for one test trip, by default the one with the smallest id.

    No row if the id is unknown, cleaned away or one of the training rows.
    """
    tested = spark.read.parquet(saved_run(spark, data_dir, preset).predictions)
    if trip_id is None:
        trip_id = tested.agg(F.min("trip_id")).first()[0]
    return tested.where(F.col("trip_id") == F.lit(trip_id).cast("long")).select(
        "trip_id", "pu_location_id", "do_location_id", "actual", "predicted", "residual_h")
