"""Grouped summaries over the prepared feature tables.

All are hash aggregates with map-side combine; the group keys (boroughs x
hours, zone pairs, weather conditions, airport zones x boroughs) are
bounded by the zone list and the clock, so hot keys such as the busiest
airport are reduced inside every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.functions.numeric import steady_mean
from cabflow.operators.approx import approx_quantiles
from cabflow.operators.ids import seeded_permutation
from cabflow.plans import features as feat
from cabflow.plans.common import MAX_BROADCAST_ROWS, zone_dim
from cabflow.session import broadcast_checked, checkpoint_dir

# Service-zone labels of airport zones.
AIRPORT_SERVICE_ZONES = ("Airports", "Airfield")


def hourly_speed_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    basic = feat.write_features_basic(spark, data_dir)
    return basic.groupBy("pu_borough", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("speed_mph").alias("mean_speed_mph"),
        F.avg("duration_h").alias("mean_duration_h"))


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    full = feat.write_features_full(spark, data_dir)
    return full.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), steady_mean(F.col("duration_h")).alias("mean_duration_h"),
        F.stddev_samp("duration_h").alias("std_duration_h"),
        steady_mean(F.col("distance_mi")).alias("mean_distance_mi"))


def weather_condition() -> F.Column:
    """'snow' if it snowed that hour, else 'wet' if there was precipitation, else 'dry'."""
    return (F.when(F.col("snowfall") > 0, F.lit("snow"))
             .when(F.col("precipitation") > 0, F.lit("wet"))
             .otherwise(F.lit("dry")))


def weather_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.write_enriched(spark, data_dir)
    return rows.groupBy(weather_condition().alias("condition")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("duration_h").alias("mean_duration_h"),
        F.avg("speed_mph").alias("mean_speed_mph"))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    airports = broadcast_checked(
        zone_dim(spark, data_dir).filter(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES))
                                 .select(F.col("location_id").alias("pu_location_id")),
        MAX_BROADCAST_ROWS)
    full = feat.write_features_full(spark, data_dir)
    return (full.join(airports, "pu_location_id", "left_semi")
                .groupBy("pu_location_id", "do_borough")
                .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_h").alias("mean_duration_h"),
                     F.avg("fare_amount").alias("mean_fare")))


def approx_zone_duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    full = feat.write_features_full(spark, data_dir)
    med = approx_quantiles(full, "duration_h", [0.5], group_by=["pu_location_id"])
    counts = full.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(med, "pu_location_id").select(
        "pu_location_id", "trips", F.col("_values")[0].alias("median_h"))


def shuffle_trips(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Seeded permutation of the enriched trips with positions 0..n-1."""
    checkpoint_dir(spark)
    snap = feat.write_enriched(spark, data_dir).select(
        "trip_id", "pickup_ts", "dropoff_ts", "pu_location_id", "duration_h")
    shuffled = seeded_permutation(snap, "trip_id", seed)
    return shuffled.select("position", "pickup_ts", "dropoff_ts", "pu_location_id", "duration_h")


def trip_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why raw trips are missing from the enriched table, counted by reason.

    Every raw row gets the first reason that applies: 'missing_pickup_borough'
    (zone id unknown or its borough is N/A), 'missing_dropoff_borough',
    'missing_weather' (no complete weather row at the rounded pickup hour),
    'no_speed' (zero or missing duration, zero speed), 'missing_value'
    (another column of the enriched table is missing) or 'kept'.  Joins are
    left joins against the broadcast dimensions, so every raw row is counted.
    """
    from cabflow.functions.time import round_to_hour
    from cabflow.plans.common import TRIP_WEATHER, boroughs, trip_weather
    t = feat.with_trip_measures(sources.trips(spark, data_dir))
    b = boroughs(spark, data_dir)
    t = (t.join(b.select(F.col("location_id").alias("pu_location_id"),
                         F.col("borough").alias("pu_borough")), "pu_location_id", "left")
          .join(b.select(F.col("location_id").alias("do_location_id"),
                         F.col("borough").alias("do_borough")), "do_location_id", "left"))
    w = trip_weather(spark, data_dir, measures=TRIP_WEATHER, complete_only=True) \
        .withColumn("_has_weather", F.lit(True))
    t = t.withColumn("weather_ts", round_to_hour(F.col("pickup_ts"))).join(w, "weather_ts", "left")
    others = [c for c in feat.ENRICHED_COLUMNS
              if c not in ("pu_borough", "do_borough", "speed_mph", *TRIP_WEATHER)]
    any_missing = F.lit(False)
    for c in others:
        any_missing = any_missing | F.col(c).isNull()
    reason = (F.when(F.col("pu_borough").isNull(), F.lit("missing_pickup_borough"))
               .when(F.col("do_borough").isNull(), F.lit("missing_dropoff_borough"))
               .when(F.col("_has_weather").isNull(), F.lit("missing_weather"))
               .when(F.col("speed_mph").isNull(), F.lit("no_speed"))
               .when(any_missing, F.lit("missing_value"))
               .otherwise(F.lit("kept")))
    return t.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("trips"))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded pickup hours that have no complete weather row for the trip
    city, with the number of raw trips in each such hour.

    reason is 'no_row' when the hour has no weather row at all and
    'incomplete' when a row exists but one of the six trip measures is
    missing.  Trips are counted per hour first (partial aggregation), so
    only one row per hour meets the weather table.
    """
    from cabflow.functions.time import round_to_hour
    from cabflow.plans.common import TRIP_WEATHER, trip_weather
    raw = sources.raw_trips(spark, data_dir).filter(F.col("tpep_pickup_datetime").isNotNull())
    hours = (raw.groupBy(round_to_hour(F.col("tpep_pickup_datetime")).alias("weather_ts"))
                .agg(F.count(F.lit(1)).alias("trips")))
    w = trip_weather(spark, data_dir, measures=TRIP_WEATHER)
    complete = F.lit(True)
    for c in TRIP_WEATHER:
        complete = complete & F.col(c).isNotNull()
    w = w.select("weather_ts", complete.alias("_complete"))
    joined = hours.join(w, "weather_ts", "left")
    gaps = joined.filter(F.col("_complete").isNull() | ~F.col("_complete"))
    return gaps.select("weather_ts", "trips",
                       F.when(F.col("_complete").isNull(), F.lit("no_row"))
                        .otherwise(F.lit("incomplete")).alias("reason"))
