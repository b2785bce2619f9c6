"""Drift of features on small tables made for the test."""

import pytest

from cabflow.operators.drift import feature_drift

COLUMNS = "town string, distance double, seats int"


def drift(spark, old, new):
    old, new = (spark.createDataFrame(rows, COLUMNS) for rows in (old, new))
    return {r.feature: tuple(r[1:]) for r in feature_drift(old, new, ["town"], ["distance", "seats"]).collect()}


def test_missing_unseen_and_shifted_values(spark):
    old = [("a", 1.0, 1), ("a", 2.0, 1), ("b", 3.0, 1), ("b", 4.0, 1)]
    new = [("a", 2.0, None), ("c", 5.0, None), (None, float("nan"), None), ("a", 4.0, None), ("a", -0.5, None)]
    got = drift(spark, old, new)
    assert got["town"] == pytest.approx((0.2, 0.25, 0.5))
    assert got["distance"] == pytest.approx((0.2, 0.5, 0.25))
    assert got["seats"] == (1.0, None, None)


def test_equal_and_empty_tables(spark):
    rows = [("a", 1.0, 1), ("b", 2.0, 2)] * 3
    assert set(drift(spark, rows, rows).values()) == {(0.0, 0.0, 0.0)}
    assert set(drift(spark, [], rows).values()) == {(0.0, 1.0, None)}
    assert drift(spark, [], []) == {}
