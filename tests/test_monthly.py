"""Trip files that arrive later: ids, monthly tables and bounds."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.operators.clean import sigma_bounds
from cabflow.operators.moments import Moments, merged, moments
from cabflow.plans import features, trip_rows
from cabflow.session import table_root

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """A trip table of two files, one of them with all trips moved to 30 December."""
    for name in ("taxi_zones", "weather_responses"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").where(
        F.col(PICKUP).between("2026-01-03", "2026-01-30"))
    add_file(trips.limit(700), tmp_path, "m")
    days = F.datediff(PICKUP, F.lit("2025-12-30"))
    back = [F.expr(f"{c} - make_dt_interval(datediff({PICKUP}, date'2025-12-30'))").alias(c) for c in (PICKUP, DROPOFF)]
    add_file(trips.where(days % 2 == 0).limit(500).select(*back, *(c for c in trips.columns if c not in (PICKUP, DROPOFF)))
             .select(trips.columns), tmp_path, "n")
    return str(tmp_path)


def add_file(rows, folder, name):
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/one-{name}")
    part, = glob.glob(f"{folder}/one-{name}/part-*.parquet")
    os.makedirs(f"{folder}/taxi_trips.parquet", exist_ok=True)
    os.rename(part, f"{folder}/taxi_trips.parquet/{name}.parquet")


def stored(spark, folder, table):
    root = table_root(spark, folder).removeprefix("file:")
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/{table}/rows/month=*/*/*.parquet")}


def ids(spark, folder):
    return {r[0]: r[1:] for r in trip_rows.dense_trip_ids(spark, folder).collect()}


def test_a_new_file_changes_its_months_only(spark, sf0001, folder):
    jobs = {"trips_enriched": features.trips_enriched, "trip_features_basic": features.trip_features_basic,
            "trip_features_full": features.trip_features_full}
    for job in jobs.values():
        job(spark, folder)
    before, known = {t: stored(spark, folder, t) for t in jobs}, ids(spark, folder)
    later = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").where(F.col(PICKUP).between("2026-01-05", "2026-01-09"))
    add_file(later, folder, "a")
    found = {t: job(spark, folder) for t, job in jobs.items()}
    for table in jobs:
        after = stored(spark, folder, table)
        assert before[table].items() <= after.items()
        assert {p.split("month=")[1][:7] for p in after.keys() - before[table].keys()} == {"2026-01"}

    # The file sorts first, yet no id changes, and ids stay dense.
    now = ids(spark, folder)
    assert known.items() < now.items() and sorted(now) == list(range(len(now)))

    every = features.enriched(spark, folder)
    assert every.drop("trip_id").exceptAll(found["trips_enriched"]).count() == 0
    assert found["trips_enriched"].count() == every.count()
    assert found["trip_features_basic"].exceptAll(features.features_basic(spark, folder)).count() == 0
    full = features.features_full(every)
    assert full.exceptAll(found["trip_features_full"]).count() == found["trip_features_full"].exceptAll(full).count() == 0
    whole = sigma_bounds(every.where("fare_amount >= 0"), "duration_h").first()
    bounds = features.duration_sigma_bounds(spark, folder).first()
    assert tuple(bounds)[:5] == pytest.approx(tuple(whole))


def test_a_changed_file_numbers_all_rows_anew(spark, folder):
    ids(spark, folder)
    os.remove(f"{folder}/taxi_trips.parquet/m.parquet")
    assert sorted(ids(spark, folder)) == list(range(500))


def test_a_file_without_a_column_is_named(spark, sf0001, folder):
    ids(spark, folder)
    add_file(spark.read.parquet(f"{sf0001}/taxi_trips.parquet").limit(9).drop("fare_amount"), folder, "short")
    for job in (sources.raw_trips, sources.trips, trip_rows.dense_trip_ids, features.trip_features_basic):
        with pytest.raises(ValueError, match="short.parquet lacks required column.*fare_amount"):
            job(spark, folder)


def test_other_tables_check_every_file_too(spark, tmp_path):
    spark.range(3).selectExpr("id a", "id b").coalesce(1).write.parquet(str(tmp_path / "t"))
    spark.range(3).selectExpr("id a").coalesce(1).write.mode("append").parquet(str(tmp_path / "t"))
    schema = spark.range(1).selectExpr("id a", "id b").schema
    with pytest.raises(ValueError, match="lacks required column.*b"):
        sources.read_table(spark, str(tmp_path / "t"), schema)


def test_merged_moments_equal_those_of_all_values(spark):
    rows = spark.range(1000).selectExpr("id % 7 part", "if(id % 11 = 0, null, 1e6 + pow(id, 1.5)) x")
    parts = [r.m for r in rows.groupBy("part").agg(moments(F.col("x")).alias("m")).collect()]
    whole = rows.agg(F.count("x"), F.avg("x"), F.stddev_samp("x")).first()
    found = merged([*parts, None, Moments(0, None, None)])
    assert (found.n, found.mean, found.std) == pytest.approx(tuple(whole))
    assert merged([]).std is None and merged([Moments(1, 2.0, 0.0)]).std is None
