"""Data-quality profiles and summaries of the raw trip table."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.functions.text import route_label
from cabflow.functions.time import duration_hours, micros_between, round_to_hour
from cabflow.operators import profile
from cabflow.operators.approx import approx_distinct, approx_quantiles, heavy_hitters
from cabflow.operators.enrich import join_zones
from cabflow.plans.common import boroughs, trip_weather
from cabflow.session import checkpoint_dir

PICKUP_COL, DROPOFF_COL = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def validity_predicates() -> dict:
    """The profile's validity checks on raw trips, by name."""
    return {
        "negative_fare": F.col("fare_amount") < 0,
        "negative_duration": F.col(DROPOFF_COL) < F.col(PICKUP_COL),
        "missing_extra": F.col("extra").isNull(),
        "negative_extra": F.col("extra") < 0,
    }


def trip_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types as they are stored, not as jobs read them."""
    return profile.table_shape(spark.read.parquet(sources.table_path(data_dir, "taxi_trips")))


def trip_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(sources.raw_trips(spark, data_dir))


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.predicate_counts(sources.raw_trips(spark, data_dir), validity_predicates())


def trip_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ungrouped profile metrics as (metric, subject, value) rows from a
    single aggregate over the raw table."""
    raw = sources.raw_trips(spark, data_dir)
    seconds = micros_between(F.col(PICKUP_COL), F.col(DROPOFF_COL)) / F.lit(1e6)
    metrics: list[tuple[str, str, F.Column]] = [
        ("row_count", "*", F.count(F.lit(1))),
        ("column_count", "*", F.lit(len(raw.columns))),
    ]
    metrics += [("null_count", c, F.count_if(profile.is_missing(raw, c))) for c in raw.columns]
    metrics += [(name, "*", F.count_if(F.coalesce(p, F.lit(False))))
                for name, p in validity_predicates().items()]
    metrics += [("duration_mean_s", "*", F.avg(seconds)),
                ("duration_std_s", "*", F.stddev_samp(seconds))]
    wide = raw.agg(*[m.cast("double").alias(f"_m{i}") for i, (_, _, m) in enumerate(metrics)])
    args = ", ".join(f"'{name}', '{subject}', `_m{i}`"
                     for i, (name, subject, _) in enumerate(metrics))
    return wide.select(F.expr(f"stack({len(metrics)}, {args}) as (metric, subject, value)"))


def congestion_surcharge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = profile.value_counts(sources.raw_trips(spark, data_dir), "congestion_surcharge",
                                  count_col="trip_count")
    return counts.select("congestion_surcharge", "trip_count", F.col("position").cast("int"))


def _route_counts(raw: DataFrame) -> DataFrame:
    return profile.pair_counts(raw, "PULocationID", "DOLocationID").select(
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"), "trip_count")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _route_counts(sources.raw_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent directed routes with a 'pu - do' label."""
    counts = _route_counts(sources.raw_trips(spark, data_dir))
    best = profile.top_k(counts, k, [F.col("trip_count").desc(), F.col("pu_location_id"),
                                     F.col("do_location_id")])
    label = route_label(F.col("pu_location_id"), F.col("do_location_id"))
    return best.select(F.col("rank").cast("int"), "pu_location_id", "do_location_id",
                       label.alias("route"), "trip_count")


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    us = micros_between(F.col(PICKUP_COL), F.col(DROPOFF_COL))
    raw = sources.raw_trips(spark, data_dir).filter(F.col(PICKUP_COL).isNotNull() & F.col(DROPOFF_COL).isNotNull())
    return raw.agg(F.count(F.lit(1)).alias("n"), F.avg(us).alias("mean_us"),
                   F.stddev_samp(us).alias("std_us"))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips stored more than once, all columns equal, and how often."""
    checkpoint_dir(spark)
    return profile.duplicate_groups(
        sources.raw_trips(spark, data_dir),
        ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "fare_amount"])


# The parts of a trip's total.
CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor, how many totals differ from the sum of their charges.

    Trips with a missing charge are counted apart, with what their totals
    leave for it.  Trips without a total are left out.
    """
    total, *charges = (sources.tables.nan_to_null(F.col(c)) for c in ["total_amount", *CHARGES])
    missing = reduce(or_, (c.isNull() for c in charges))
    gap = total - reduce(add, (F.coalesce(c, F.lit(0.0)) for c in charges))
    trips = sources.raw_trips(spark, data_dir).where(total.isNotNull()).select(
        F.col("VendorID").alias("vendor_id"), missing.alias("missing"), gap.alias("gap"))
    return trips.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if("missing").alias("incomplete"),
        F.count_if(~F.col("missing") & (F.abs("gap") >= 0.005)).alias("mismatched"),
        F.sum(F.when(F.col("missing"), F.col("gap")).otherwise(0.0)).alias("implied_charges"))


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir)
    return daily_summary(raw)


def daily_summary(raw: DataFrame) -> DataFrame:
    """Per pickup date: trips, summed total amount, refunds, zero-distance trips."""
    return raw.groupBy(F.to_date(F.col(PICKUP_COL)).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.count_if(F.col("fare_amount") < 0).alias("refunds"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"))


def borough_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (pickup borough, dropoff borough); NULL boroughs form groups."""
    raw = sources.raw_trips(spark, data_dir)
    joined = join_zones(raw, boroughs(spark, data_dir), "PULocationID", "DOLocationID",
                        attributes=("borough",))
    return joined.groupBy("pu_borough", "do_borough").agg(F.count(F.lit(1)).alias("trip_count"))


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and rounded pickup hour with that hour's weather.

    Trips are aggregated first (partial aggregation in every task) and only
    the aggregated rows meet the broadcast weather table.
    """
    raw = sources.raw_trips(spark, data_dir)
    hourly = (raw.withColumn("pickup_hour_ts", round_to_hour(F.col(PICKUP_COL)))
                 .groupBy(F.col("PULocationID").alias("pu_location_id"), "pickup_hour_ts")
                 .agg(F.count(F.lit(1)).alias("pickups"),
                      F.avg(sources.tables.nan_to_null(F.col("trip_distance")))
                       .alias("mean_distance_mi")))
    w = trip_weather(spark, data_dir, measures=["temperature", "precipitation"])
    w = w.withColumnRenamed("weather_ts", "pickup_hour_ts")
    return hourly.join(w, "pickup_hour_ts", "left").select(
        "pu_location_id", "pickup_hour_ts", "pickups", "mean_distance_mi",
        "temperature", "precipitation")


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes overall (pu_borough NULL) and per borough."""
    raw = sources.raw_trips(spark, data_dir).filter(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    overall = approx_distinct(raw, ["PULocationID", "DOLocationID"], out_col="distinct_routes") \
        .select(F.lit(None).cast("string").alias("pu_borough"), "distinct_routes")
    with_b = join_zones(raw, boroughs(spark, data_dir), "PULocationID", "DOLocationID",
                        attributes=("borough",)).filter(F.col("pu_borough").isNotNull())
    per = approx_distinct(with_b, ["PULocationID", "DOLocationID"], ["pu_borough"],
                          out_col="distinct_routes")
    return overall.unionByName(per.select("pu_borough", "distinct_routes"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str,
                              qs=(0.5, 0.9, 0.99)) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir).filter(F.col(PICKUP_COL).isNotNull() & F.col(DROPOFF_COL).isNotNull())
    hours = raw.select(duration_hours(F.col(PICKUP_COL), F.col(DROPOFF_COL)).alias("duration_h"))
    values = approx_quantiles(hours, "duration_h", list(qs))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return values.select(F.inline(F.arrays_zip(qarr.alias("q"), F.col("_values").alias("value_h"))))


def approx_heavy_routes(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    raw = sources.raw_trips(spark, data_dir)
    hh = heavy_hitters(raw, ["PULocationID", "DOLocationID"], min_share)
    return hh.select(F.col("PULocationID").alias("pu_location_id"),
                     F.col("DOLocationID").alias("do_location_id"), "est_count")
