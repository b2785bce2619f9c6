"""Shared inputs of the jobs: clean dimensions and hourly weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.operators.enrich import city_weather, zone_dimension
from cabflow.operators.weather import check_responses, decode_responses, latest_hourly
from cabflow.session import broadcast_checked, table_root
from cabflow.sources.sinks import input_fingerprint, table_exists, write_table

# The city whose weather applies to the trip table.
TRIP_CITY = "Port Calder"

# Part of the folder names of stored tables and models.  Raise it with a change
# that alters their contents, so that results of older code are not reused.
STORED_VERSION = "3"

# A dimension larger than this is joined with a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 2_000_000

# The six weather measures used as trip features (visibility is not).
TRIP_WEATHER = ["temperature", "snowfall", "showers", "rain", "precipitation", "wind_speed_10m"]


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{table_root(spark, data_dir)}/{table}"


def zone_dim(spark: SparkSession, data_dir: str, with_aliases: bool = False) -> DataFrame:
    aliases = sources.zone_aliases(spark, data_dir) if with_aliases else None
    return zone_dimension(sources.zones(spark, data_dir), aliases)


def materialized(spark: SparkSession, data_dir: str, name: str, tables: list[str],
                 build) -> DataFrame:
    """Write ``build()`` once per version of its input tables and return it.

    The table lives below the job folder under a fingerprint of the input
    files (names, sizes, modification times) and ``STORED_VERSION``, so jobs
    that need the same intermediate table read it instead of recomputing
    it, and changed inputs produce a new table.
    """
    paths = [sources.table_path(data_dir, t) for t in tables]
    key = input_fingerprint(spark, paths) + "-" + STORED_VERSION
    path = output_path(spark, data_dir, f"{name}/{key}")
    if not table_exists(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)


def decoded_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated hourly weather of every city (latest fetch per hour), as a plan."""
    checked = check_responses(sources.weather_responses(spark, data_dir))
    return latest_hourly(decode_responses(checked, within_request=False))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated hourly weather of every city, materialised once per version
    of the stored responses.

    Decoding JSON bodies is the costly part of the weather dimension and
    every trip job needs it (once to check its size, once to join), so the
    decoded table is written below the job folder under a fingerprint of
    the response files and read back by later jobs.
    """
    return materialized(spark, data_dir, "weather_dimension", ["weather_responses"],
                        lambda: decoded_hourly_weather(spark, data_dir))


def trip_weather(spark: SparkSession, data_dir: str, city: str = TRIP_CITY,
                 measures=None, complete_only: bool = False) -> DataFrame:
    """The trip city's hourly weather, size-checked for a broadcast join."""
    w = city_weather(hourly_weather(spark, data_dir), city, measures)
    if complete_only:
        w = w.dropna(subset=measures or TRIP_WEATHER)
    return broadcast_checked(w, MAX_BROADCAST_ROWS)


def boroughs(spark: SparkSession, data_dir: str, complete_only: bool = False) -> DataFrame:
    z = zone_dim(spark, data_dir).select("location_id", "borough")
    if complete_only:
        z = z.filter(F.col("borough").isNotNull())
    return broadcast_checked(z, MAX_BROADCAST_ROWS)
