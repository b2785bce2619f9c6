"""Job-level properties: ids, permutations, splits, ingest reruns, weather
upserts, early stopping and streaming restarts."""

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.operators import ids
from cabflow.operators.ids import nth_smallest, seeded_permutation, with_dense_ids
from cabflow.operators.weather import check_responses, latest_hourly, decode_responses, merge_hourly
from cabflow.plans import ingest, model, trip_rows
from cabflow.schemas import TRIP_SCHEMA, WEATHER_RESPONSE_SCHEMA


def test_dense_ids_are_gapless_and_stable(spark, sf001):
    path = sources.table_path(sf001, "taxi_trips")
    df = sources.read_table(spark, path, TRIP_SCHEMA, with_file_position=True)
    ids = with_dense_ids(df).select("trip_id", "tpep_pickup_datetime", "fare_amount")
    n = df.count()
    stats = ids.agg(F.min("trip_id"), F.max("trip_id"), F.count_distinct("trip_id")).first()
    assert tuple(stats) == (0, n - 1, n)
    # Split the file into many small scan partitions: ids must not change.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = with_dense_ids(sources.read_table(spark, path, TRIP_SCHEMA, with_file_position=True))
        assert again.rdd.getNumPartitions() > 1
        diff = ids.exceptAll(again.select("trip_id", "tpep_pickup_datetime", "fare_amount"))
        assert diff.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_permutation_ignores_partitioning_and_depends_on_seed(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = seeded_permutation(df.repartition(7), "k", 11).select("k", "position")
    b = seeded_permutation(df.repartition(3, "k"), "k", 11).select("k", "position")
    c = seeded_permutation(df, "k", 12).select("k", "position")
    assert a.exceptAll(b).count() == 0
    positions = sorted(r.position for r in a.collect())
    assert positions == list(range(5000))
    assert a.exceptAll(c).count() > 4000


def test_permutation_of_a_large_table_takes_more_partitions(spark, monkeypatch):
    """What a task sorts is bounded, whatever number of partitions the session's shuffles have."""
    monkeypatch.setattr(ids, "SORTED_ROWS", 100)
    found = seeded_permutation(spark.range(0, 5000), "id", 11)
    assert found.rdd.getNumPartitions() == 50
    monkeypatch.undo()
    assert found.exceptAll(seeded_permutation(spark.range(0, 5000), "id", 11)).isEmpty()


def test_split_sizes(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "trip_id")
    split = model.split_rows(df)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 802, "test": 201}


def test_nth_smallest_value(spark):
    values = sorted([-2**63, 2**63 - 1, 0, 0, -1, 65536, 65535, 1 << 40, (1 << 40) + 1, -(1 << 40)])
    df = spark.createDataFrame([(v,) for v in values], "x long")
    assert [nth_smallest(df, "x", n + 1) for n in range(len(values))] == values


def test_rows_by_position_read_only_their_files(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").limit(40).repartition(4)
    trips.write.parquet(f"{tmp_path}/taxi_trips.parquet")
    every = {r.trip_id: r.tpep_pickup_datetime for r in trip_rows.dense_trip_ids(spark, str(tmp_path)).collect()}
    some = trip_rows.first_rows(spark, str(tmp_path), 15)
    assert [(r.trip_id, r.tpep_pickup_datetime) for r in some.collect()] == [(i, every[i]) for i in range(15)]
    one = trip_rows.trip_at_position(spark, str(tmp_path), 33)
    assert [(r.trip_id, r.tpep_pickup_datetime) for r in one.collect()] == [(33, every[33])]
    assert trip_rows.trip_at_position(spark, str(tmp_path), 40).count() == 0


def test_early_stopping_round():
    assert model.stopping_round([5, 4, 4, 4.5, 3], patience=2) == (1, 3)
    assert model.stopping_round([3, 2, 1], patience=50) == (2, 2)


def test_ingest_rerun_replaces_the_month(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cabflow-ingest-")
    tpath, qpath = f"{out}/trips", f"{out}/quarantine"
    first = ingest.ingest_trips(spark, sf0001, "2026-01-01", tpath, qpath).count()
    second = ingest.ingest_trips(spark, sf0001, "2026-01-01", tpath, qpath)
    assert second.count() == first
    assert second.select("trip_id").distinct().count() == first
    raw = sources.raw_trips(spark, sf0001)
    q = spark.read.parquet(qpath)
    assert first + q.count() == raw.count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"outside_month",
                                                                           "null_pickup"}
    # A second month lands beside the first without touching it.
    ingest.ingest_trips(spark, sf0001, "2025-12-01", tpath, qpath)
    table = spark.read.parquet(tpath)
    assert table.filter(F.col("trip_month") == "2026-01-01").count() == first
    assert table.select("trip_id").distinct().count() == table.count()


def _response(spark, rid, fetched, hours, temps, city="Testville"):
    # Made-up stored API response for the test.
    body = json.dumps({"hourly": {"time": hours, "temperature_2m": temps,
                                  "snowfall": [0.0] * len(temps), "showers": [0.0] * len(temps),
                                  "rain": [0.0] * len(temps), "visibility": [None] * len(temps),
                                  "precipitation": [0.0] * len(temps),
                                  "wind_speed_10m": [1.0] * len(temps)}})
    import datetime as dt
    return (rid, city, 1.0, 2.0, hours[0][:10], hours[-1][:10], dt.datetime.fromisoformat(fetched),
            200, body)


def test_weather_upsert_keeps_latest_fetch(spark):
    hours = ["2026-01-01T00:00", "2026-01-01T01:00"]
    new = [_response(spark, 2, "2026-01-05 00:00:00", hours, [1.0, 2.0])]
    old = [_response(spark, 1, "2026-01-02 00:00:00", hours, [9.0, 9.0])]
    hourly = lambda rows: latest_hourly(decode_responses(check_responses(
        spark.createDataFrame(rows, WEATHER_RESPONSE_SCHEMA)), within_request=False))
    merged = merge_hourly(hourly(new), hourly(old))
    assert sorted(r.temperature for r in merged.collect()) == [1.0, 2.0]
    assert merged.select("city", "weather_ts").distinct().count() == 2


def test_weather_check_reasons(spark):
    import datetime as dt
    ok = _response(spark, 1, "2026-01-02 00:00:00", ["2026-01-01T00:00"], [1.0])
    short = list(_response(spark, 2, "2026-01-02 00:00:00", ["2026-01-01T00:00", "2026-01-01T01:00"],
                           [1.0, 2.0]))
    body = json.loads(short[8])
    body["hourly"]["rain"] = [0.0]
    short[8] = json.dumps(body)
    rows = [ok, tuple(short),
            (3, "T", 0.0, 0.0, "2026-01-01", "2026-01-01", dt.datetime(2026, 1, 2), 429, '{"error": true}'),
            (4, "T", 0.0, 0.0, "2026-01-01", "2026-01-01", dt.datetime(2026, 1, 2), 200, "[1, 2]"),
            (5, "T", 0.0, 0.0, "2026-01-01", "2026-01-01", dt.datetime(2026, 1, 2), 200, '{"hourly": {}}'),
            (6, "T", 0.0, 0.0, "2026-01-01", "2026-01-01", dt.datetime(2026, 1, 2), 200, None)]
    got = {r.response_id: (r.valid, r.reason, r.n_hours) for r in
           check_responses(spark.createDataFrame(rows, WEATHER_RESPONSE_SCHEMA)).collect()}
    assert got == {1: (True, None, 1), 2: (False, "length_mismatch", 2),
                   3: (False, "http_status", None), 4: (False, "bad_json", None),
                   5: (False, "missing_field", None), 6: (False, "bad_json", None)}


def test_stream_ingest_restarts_without_loss_or_doubling(spark, sf0001):
    from cabflow.streaming import trips as streaming
    src_dir = tempfile.mkdtemp(prefix="cabflow-src-")
    raw = sources.raw_trips(spark, sf0001)
    parts = raw.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(parts):
        part.write.parquet(f"{src_dir}/part{i}")
    files = sorted(glob.glob(f"{src_dir}/part*/*.parquet"))
    live = tempfile.mkdtemp(prefix="cabflow-live-")
    spark.conf.set("spark.cabflow.warehouse", tempfile.mkdtemp(prefix="cabflow-wh-"))
    try:
        shutil.copy(files[0], f"{live}/a.parquet")
        streaming.stream_trip_ingest(spark, sf0001, source_glob=live)
        for j, f in enumerate(files[1:]):
            shutil.copy(f, f"{live}/b{j}.parquet")
        # Restart from the checkpoint: only the new files are applied.
        after = streaming.stream_trip_ingest(spark, sf0001, source_glob=live)
        again = streaming.stream_trip_ingest(spark, sf0001, source_glob=live)
        expected = ingest.ingest_trips(spark, sf0001).drop("trip_id", "trip_month")
        assert after.exceptAll(expected).count() == 0
        assert expected.exceptAll(after).count() == 0
        assert again.count() == after.count()
    finally:
        spark.conf.unset("spark.cabflow.warehouse")


def test_exclusion_reasons_account_for_every_row(spark, sf001):
    from cabflow.plans import features, summaries
    got = {r.reason: r.trips for r in summaries.trip_exclusion_reasons(spark, sf001).collect()}
    assert sum(got.values()) == sources.raw_trips(spark, sf001).count()
    assert got["kept"] == features.trips_enriched(spark, sf001).count()


def test_reader_fails_on_a_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="cabflow-missing-")
    spark.createDataFrame([(1, 2.0)], "VendorID int, trip_distance double") \
         .write.parquet(f"{folder}/taxi_trips.parquet")
    with pytest.raises(ValueError, match="tpep_pickup_datetime"):
        sources.raw_trips(spark, folder)


def test_monthly_refresh_replaces_only_its_month(spark, sf0001):
    from cabflow.plans import features
    folder = tempfile.mkdtemp(prefix="cabflow-monthly-")
    table = f"{folder}/features"
    jan = features.features_monthly_refresh(spark, sf0001, "2026-01-01", table).count()
    dec = features.features_monthly_refresh(spark, sf0001, "2025-12-01", table).count()
    again = features.features_monthly_refresh(spark, sf0001, "2026-01-01", table).count()
    stored = spark.read.parquet(table)
    assert jan == again
    assert stored.filter(F.col("feature_month") == "2025-12-01").count() == dec
    assert stored.count() == jan + dec


def test_hourly_weather_rerun_adds_nothing(spark, sf0001):
    from cabflow.plans import weather
    spark.conf.set("spark.cabflow.warehouse", tempfile.mkdtemp(prefix="cabflow-weather-"))
    try:
        first = weather.weather_hourly_build(spark, sf0001).collect()
        second = weather.weather_hourly_build(spark, sf0001)
        assert second.count() == len(first)
        assert second.select("city", "weather_ts").distinct().count() == len(first)
    finally:
        spark.conf.unset("spark.cabflow.warehouse")


def test_stream_counts_survive_a_restart(spark, sf0001):
    from cabflow.plans import profiling
    from cabflow.streaming import trips as streaming
    src_dir = tempfile.mkdtemp(prefix="cabflow-src-")
    raw = sources.raw_trips(spark, sf0001)
    for i, part in enumerate(raw.randomSplit([0.4, 0.6], seed=5)):
        part.write.parquet(f"{src_dir}/part{i}")
    files = sorted(glob.glob(f"{src_dir}/part*/*.parquet"))
    live = tempfile.mkdtemp(prefix="cabflow-live-")
    spark.conf.set("spark.cabflow.warehouse", tempfile.mkdtemp(prefix="cabflow-wh-"))
    try:
        shutil.copy(files[0], f"{live}/a.parquet")
        streaming.stream_top_routes(spark, sf0001, source_glob=live)
        for j, f in enumerate(files[1:]):
            shutil.copy(f, f"{live}/b{j}.parquet")
        got = streaming.stream_top_routes(spark, sf0001, source_glob=live)
        expected = profiling.top_routes(spark, sf0001)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    finally:
        spark.conf.unset("spark.cabflow.warehouse")
