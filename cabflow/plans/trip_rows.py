"""Row-level derivations over the raw trip table (one output row per input
row, or a filter of them).  All are map-only projections and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.functions.numeric import average_speed, round_half_even
from cabflow.functions.time import calendar_parts, duration_hours, micros_between, round_to_hour
from cabflow.operators.clean import drop_where, hour_order_filter, sigma_filter
from cabflow.operators.enrich import join_weather, join_zones
from cabflow.plans.common import TRIP_CITY, trip_weather, zone_dim
from cabflow.schemas import TRIP_SCHEMA

PICKUP_COL, DROPOFF_COL = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir)
    return raw.select(F.col(PICKUP_COL).alias("pickup_ts"), F.col(DROPOFF_COL).alias("dropoff_ts"),
                      micros_between(F.col(PICKUP_COL), F.col(DROPOFF_COL)).alias("duration_us"),
                      duration_hours(F.col(PICKUP_COL), F.col(DROPOFF_COL)).alias("duration_h"))


def _speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir)
    dist = sources.tables.nan_to_null(F.col("trip_distance"))
    hours = duration_hours(F.col(PICKUP_COL), F.col(DROPOFF_COL))
    return raw.select(F.col(PICKUP_COL).alias("pickup_ts"), dist.alias("distance_mi"),
                      hours.alias("duration_h"),
                      round_half_even(F.try_divide(dist, hours), 2).alias("_rounded"),
                      average_speed(dist, hours).alias("speed_mph"))


def average_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _speeds(spark, data_dir).drop("_rounded")


def missing_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without a speed and why: zero duration, missing input, a speed
    that rounds to zero, or an infinite quotient."""
    s = _speeds(spark, data_dir).filter(F.col("speed_mph").isNull())
    reason = (F.when(F.col("duration_h") == 0, F.lit("zero_duration"))
               .when(F.col("distance_mi").isNull() | F.col("duration_h").isNull(),
                     F.lit("missing_input"))
               .when(F.col("_rounded") == 0, F.lit("zero_speed"))
               .otherwise(F.lit("infinite")))
    return s.select("pickup_ts", "distance_mi", "duration_h", reason.alias("reason"))


def pickup_hour_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir)
    return raw.select(F.col(PICKUP_COL).alias("pickup_ts"), round_to_hour(F.col(PICKUP_COL)).alias("pickup_hour_ts"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir)
    cols = {**calendar_parts(F.col(PICKUP_COL), "pickup_"), **calendar_parts(F.col(DROPOFF_COL), "dropoff_")}
    return raw.select(F.col(PICKUP_COL).alias("pickup_ts"), *[c.alias(n) for n, c in cols.items()])


def drop_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir)
    kept = drop_where(raw, F.col("fare_amount") < 0, F.col(DROPOFF_COL) < F.col(PICKUP_COL),
                      F.col("congestion_surcharge") < 0)
    return kept.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount",
                       "congestion_surcharge", "PULocationID")


def sigma_filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir).withColumn("duration_h",
                                                       duration_hours(F.col(PICKUP_COL), F.col(DROPOFF_COL)))
    kept = sigma_filter(raw.filter(F.col("duration_h").isNotNull()), "duration_h", 3.0)
    return kept.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                       "duration_h")


def hour_inversion_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir)
    kept = hour_order_filter(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    return kept.select(F.col(PICKUP_COL).alias("pickup_ts"), F.col(DROPOFF_COL).alias("dropoff_ts"),
                       round_to_hour(F.col(PICKUP_COL)).alias("pickup_hour_ts"),
                       round_to_hour(F.col(DROPOFF_COL)).alias("dropoff_hour_ts"))


def join_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir).select(
        F.col(PICKUP_COL).alias("pickup_ts"), F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"))
    from cabflow.plans.common import MAX_BROADCAST_ROWS
    from cabflow.session import broadcast_checked
    dim = broadcast_checked(zone_dim(spark, data_dir), MAX_BROADCAST_ROWS)
    out = join_zones(raw, dim)
    return out.select("pickup_ts", "pu_location_id", "pu_borough", "pu_zone", "pu_service_zone",
                      "do_location_id", "do_borough", "do_zone", "do_service_zone")


def join_weather_job(spark: SparkSession, data_dir: str, city: str = TRIP_CITY) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir).select(F.col(PICKUP_COL).alias("pickup_ts"))
    out = join_weather(raw, trip_weather(spark, data_dir, city), "pickup_ts")
    return out.select("pickup_ts", "weather_ts", "temperature", "snowfall", "showers", "rain",
                      "visibility", "precipitation", "wind_speed_10m")


def dense_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows numbered densely from 0; files that arrive later change no id."""
    return sources.stored_trips(spark, data_dir).select(
        "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
        "DOLocationID", "fare_amount")


def trip_at_position(spark: SparkSession, data_dir: str, position: int = 0) -> DataFrame:
    """The raw trip numbered ``position`` by ``dense_trip_ids``."""
    return sources.trips_between(spark, data_dir, position, position).select("trip_id", *TRIP_SCHEMA.names)


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n raw trips with the smallest ids."""
    return sources.trips_between(spark, data_dir, 0, n - 1).select(
        "trip_id", *TRIP_SCHEMA.names).orderBy("trip_id")
