"""Boosted trees from histograms, against MLlib's own."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import functions as F
from cabflow.plans import model
from cabflow.session import checkpoint_dir

PRESET = {**model.PRESETS["full"], "learning_rate": 0.3}
FEATURES = ["pu_borough", "x", "y"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 6000, 1, 5).selectExpr(
        "cast(hash(id) % 7 as string) pu_borough", "pmod(hash(id, 1), 5000) / 7 x", "pmod(hash(id, 2), 4) * 1.0 y",
        "sin(hash(id) % 7 * 2) + x / 300 * y + if(x > 500, 1, 0) duration_h").checkpoint()


def test_errors_are_those_of_the_saved_model(spark, rows):
    """More trees than are grown between two updates of the residuals; categories and limits are kept."""
    fitted = model.build_pipeline(FEATURES, PRESET, rounds=8).fit(rows)
    path = f"{checkpoint_dir(spark)}/histogram-trees"
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    errors = model.rmse_by_round(fitted, rows)
    assert errors == pytest.approx(model.rmse_by_round(loaded, rows), rel=1e-9)
    error = F.col("duration_h") - F.col("prediction")
    assert errors[-1] == pytest.approx(loaded.transform(rows).agg(F.sqrt(F.avg(error * error))).first()[0], rel=1e-9)
    assert all(later < earlier for earlier, later in zip(errors, errors[1:]))


def test_parameters_are_listed_without_wrapping_trees(rows, monkeypatch):
    """Each of hundreds of trees would take longer to wrap than to use."""
    wrapped = []
    create = DecisionTreeRegressionModel.__init__
    monkeypatch.setattr(DecisionTreeRegressionModel, "__init__", lambda tree, *a: wrapped.append(1) or create(tree, *a))
    fitted = model.build_pipeline(FEATURES, PRESET, rounds=2).fit(rows).stages[-1]
    assert fitted.params and not wrapped
    assert len(fitted.trees) == len(wrapped) == 2


def test_saved_models_predict_the_same(spark, rows):
    fitted = model.build_pipeline(FEATURES, PRESET, rounds=3).fit(rows)
    path = f"{checkpoint_dir(spark)}/saved-trees"
    fitted.write().overwrite().save(path)
    found = model.predict_with_saved(path, rows).select(*rows.columns, "prediction")
    assert found.exceptAll(fitted.transform(rows).select(found.columns)).isEmpty()
