"""Trip files delivered late, twice, incomplete or again after a stop."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabflow.plans import deliveries
from cabflow.plans.deliveries import delivered_trips, load_deliveries

PICKUP = "tpep_pickup_datetime"


@pytest.fixture
def files(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").limit(300)
    parts = {"one": trips.limit(100), "two": trips.where(f"{PICKUP} >= '2026-01-02'").limit(50),
             "same": trips.limit(100), "short": trips.limit(5).drop("extra", "Airport_fee"), "none": trips.limit(0)}
    for name, rows in parts.items():
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name} +é%20")
    return {name: glob.glob(f"{tmp_path}/{name} +é%20/*.parquet")[0] for name in parts}


def test_each_delivery_gets_its_result(spark, files, tmp_path):
    table = f"{tmp_path}/table"
    first = load_deliveries(spark, [files["two"], files["short"], files["two"], files["none"]], table).collect()
    assert [tuple(r[2:]) for r in first] == [
        ("loaded", None, 50, 0, 49), ("rejected", "extra", 0, None, None), ("repeated", None, 0, None, None),
        ("loaded", None, 0, None, None)]
    before = delivered_trips(spark, table).collect()
    stored = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table}/trips/*/*/*.parquet")}

    second = load_deliveries(spark, [files["one"], files["two"], files["same"]], table).collect()
    assert [tuple(r[2:]) for r in second] == [
        ("loaded", None, 100, 50, 149), ("repeated", None, 0, None, None), ("loaded", None, 100, 150, 249)]
    after = delivered_trips(spark, table)
    assert sorted(r.trip_id for r in after.collect()) == list(range(250))
    assert sorted(map(str, after.where("trip_id < 50").collect())) == sorted(map(str, before))
    assert stored.items() <= {p: os.stat(p).st_mtime_ns for p in stored}.items()
    assert after.where(F.trunc("pickup_ts", "month") != F.col("trip_month")).count() == 0


def test_a_stopped_load_leaves_nothing_behind(spark, files, tmp_path, monkeypatch):
    table, write = f"{tmp_path}/table", deliveries.replace_partitions

    def stopped(*arguments):
        write(*arguments)
        raise RuntimeError("stopped")

    monkeypatch.setattr(deliveries, "replace_partitions", stopped)
    with pytest.raises(RuntimeError):
        load_deliveries(spark, [files["one"], files["two"]], table)
    monkeypatch.setattr(deliveries, "replace_partitions", write)
    load_deliveries(spark, [files["two"]], table)
    assert sorted(r.trip_id for r in delivered_trips(spark, table).collect()) == list(range(50))
