"""Reruns replace what they wrote before, and stopped writes don't block later ones."""

import datetime as dt

from cabflow import sources
from cabflow.plans import ingest, profiling, routing, weather
from cabflow.session import table_root
from cabflow.sources.sinks import replace_partition, write_table


def test_partition_is_replaced_by_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n long, t string")
    path, month = str(tmp_path / "t"), dt.date(2026, 1, 1)
    replace_partition(rows, path, "month", month)
    replace_partition(rows, path, "month", dt.date(2026, 2, 1))
    assert replace_partition(rows.limit(0), path, "month", month).count() == 0
    assert spark.read.parquet(path).count() == 2


def test_month_without_trips_gives_an_empty_table(spark, sf0001, tmp_path):
    table = ingest.ingest_trips(spark, sf0001, "2031-05-01", str(tmp_path / "t"), str(tmp_path / "q"))
    assert table.count() == 0 and "trip_month" in table.columns
    assert spark.read.parquet(str(tmp_path / "q")).count() == sources.raw_trips(spark, sf0001).count()


def test_ids_of_neighbouring_months_stay_apart():
    one, two = (m.year * 12 + m.month - 1 for m in (dt.date(2026, 1, 1), dt.date(2026, 2, 1)))
    assert (two - one) << ingest.ROW_BITS > 10**14 and two << ingest.ROW_BITS < 2**63


def test_whole_table_is_replaced_and_keeps_its_types(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([("a", 1), ("007", 2)], "region string, n int"), path, ["region"])
    again = write_table(spark.createDataFrame([("007", 3)], "region string, n int"), path, ["region"])
    assert [tuple(r) for r in again.collect()] == [("007", 3)] and again.columns == ["region", "n"]


def test_hourly_weather_recovers_from_a_stopped_first_write(spark, sf0001, tmp_path):
    (tmp_path / "hourly" / "_temporary").mkdir(parents=True)
    rows = spark.createDataFrame([("x", 1)], "city string, n int")
    assert weather.upsert_hourly(spark, rows, str(tmp_path / "hourly")).count() == 1


def test_stored_types_are_reported(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/taxi_trips.parquet").limit(5).selectExpr(
        "cast(VendorID as long) VendorID", "* except (VendorID)", "'x' note").write.parquet(
        str(tmp_path / "taxi_trips.parquet"))
    shape = [tuple(r) for r in profiling.trip_shape(spark, str(tmp_path)).collect()]
    assert any("VendorID" in r and "bigint" in r for r in shape) and any("note" in r for r in shape)


def test_route_search_starts_again_after_a_stop(spark, sf0001):
    import os
    root = routing._routes_root(spark, sf0001)
    assert root.startswith(table_root(spark, sf0001))
    os.makedirs(f"{root.removeprefix('file:')}/status_k3/_temporary", exist_ok=True)
    assert routing.routing_summary(spark, sf0001).count() > 0
