"""Trip preparation: enrichment with zones and weather, cleaning rules and
calendar features.

Plan shape: the trip scan, both zone joins and the weather join form one
map-only stage (all three dimensions are size-checked broadcasts), so trips
are never shuffled.  The tables are stored month by month, and only months
whose trips or weather changed are written again.  The statistics of the
three-sigma rule are kept for each month and merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.functions.numeric import average_speed
from cabflow.functions.time import calendar_parts, duration_hours, round_to_hour
from cabflow.operators.clean import drop_negative, sigma_filter, sigma_keep
from cabflow.operators.enrich import join_zones
from cabflow.operators.moments import merged
from cabflow.plans.common import TRIP_CITY, TRIP_WEATHER, boroughs, output_path, trip_weather
from cabflow.plans.ingest import month_start
from cabflow.plans.monthly import MonthlyTable, month_versions
from cabflow.sources.sinks import replace_partition

# Columns every prepared table shares (after the label).
SHARED_COLUMNS = [
    "duration_h", "distance_mi", "ratecode_id", "congestion_surcharge",
    "pu_location_id", "pu_borough", "do_location_id", "do_borough", "speed_mph",
    *TRIP_WEATHER,
]
CHARGE_COLUMNS = ["fare_amount", "extra", "tolls_amount", "airport_fee", "cbd_congestion_fee"]
BASIC_COLUMNS = SHARED_COLUMNS + ["pickup_hour", "dropoff_hour"]
ENRICHED_COLUMNS = SHARED_COLUMNS + CHARGE_COLUMNS + ["pickup_ts", "dropoff_ts"]
CALENDAR_COLUMNS = [f"{end}_{p}" for end in ("pickup", "dropoff")
                    for p in ("month", "day", "minutes_after_midnight")]
FULL_COLUMNS = SHARED_COLUMNS + CHARGE_COLUMNS + CALENDAR_COLUMNS
LABEL = "duration_h"


def with_trip_measures(trips: DataFrame) -> DataFrame:
    """Add ``duration_h`` and ``speed_mph`` to standardized trips."""
    return (trips.withColumn("duration_h", duration_hours(F.col("pickup_ts"), F.col("dropoff_ts")))
                 .withColumn("speed_mph", average_speed(F.col("distance_mi"), F.col("duration_h"))))


def joined_trips(spark: SparkSession, data_dir: str, city: str = TRIP_CITY,
                 months: list[dt.date] | None = None) -> DataFrame:
    """Trips, of all or some months, with measures, both boroughs and the nearest-hour weather.

    Only complete dimension rows are joined (inner joins): the prepared
    tables keep complete rows only, so a trip without a borough or weather
    would be dropped anyway, and inner joins let the optimizer filter early.
    """
    t = with_trip_measures(sources.trips(spark, data_dir, months=months))
    t = join_zones(t, boroughs(spark, data_dir, complete_only=True),
                   attributes=("borough",), how="inner")
    w = trip_weather(spark, data_dir, city, TRIP_WEATHER, complete_only=True)
    t = t.withColumn("weather_ts", round_to_hour(F.col("pickup_ts")))
    return t.join(w, "weather_ts", "inner")


def features_basic(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (),
                   months: list[dt.date] | None = None) -> DataFrame:
    """Basic feature rows: shared columns plus the hour of day of the rounded
    pickup and of the exact dropoff; complete rows only."""
    t = joined_trips(spark, data_dir, months=months).withColumns({
        "pickup_hour": F.hour("weather_ts"),
        "dropoff_hour": F.hour("dropoff_ts"),
    })
    return t.select(*keep, *BASIC_COLUMNS).dropna(subset=BASIC_COLUMNS)


def enriched(spark: SparkSession, data_dir: str, months: list[dt.date] | None = None) -> DataFrame:
    """Enriched trips before cleaning: shared columns, charges, exact times."""
    return (joined_trips(spark, data_dir, months=months).select("trip_id", *ENRICHED_COLUMNS)
            .dropna(subset=ENRICHED_COLUMNS))


def _not_negative(column: str) -> Column:
    return (F.col(column) >= 0) | F.col(column).isNull()


def _enriched_months(spark: SparkSession, data_dir: str, versions: dict[dt.date, str] | None = None) -> MonthlyTable:
    """The stored enriched trips, with the durations that the three-sigma rule measures."""
    return MonthlyTable(spark, output_path(spark, data_dir, "trips_enriched"),
                        versions or month_versions(spark, data_dir), lambda months: enriched(spark, data_dir, months),
                        F.when(_not_negative("fare_amount"), F.col("duration_h")))


def write_enriched(spark: SparkSession, data_dir: str, months: list[dt.date] | None = None) -> DataFrame:
    """The enriched snapshot (with ``trip_id``) of all or some months; those
    whose inputs changed are written first."""
    return _enriched_months(spark, data_dir).rows(months)


def duration_bounds(enriched_months: MonthlyTable) -> dict[str, float | None]:
    """Three-sigma bounds of all enriched trips without a negative fare.

    They are merged from each month's count, mean and squared deviations, so
    only months that are new or changed are read.
    """
    found = merged(b.moments for b in enriched_months.refresh().values())
    spread = None if found.std is None else 3 * found.std
    return {"n": found.n, "mean": found.mean, "std": found.std,
            "lower": None if spread is None else found.mean - spread,
            "upper": None if spread is None else found.mean + spread}


def clean(enriched_rows: DataFrame) -> DataFrame:
    """Cleaning rules in order: negative fare, three-sigma duration (statistics
    over the rows left by the fare rule), negative duration, negative
    congestion surcharge.  Zero values and negative ``extra`` stay."""
    after_fare = drop_negative(enriched_rows, "fare_amount")
    after_sigma = sigma_filter(after_fare, "duration_h", 3.0)
    return drop_negative(after_sigma, "duration_h", "congestion_surcharge")


def with_calendar(df: DataFrame) -> DataFrame:
    cal = {}
    for end in ("pickup", "dropoff"):
        cal.update(calendar_parts(F.col(f"{end}_ts"), f"{end}_",
                                  parts=("month", "day", "minutes_after_midnight")))
    return df.withColumns(cal)


def features_full(enriched_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Full feature rows from enriched rows: cleaning rules + calendar parts."""
    out = with_calendar(clean(enriched_rows))
    return out.select(*(keep or []), *FULL_COLUMNS)


def write_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table with ``trip_id``; months whose inputs changed are written first.

    The three-sigma bounds move with every new month.  They are therefore a
    filter on the stored months, which hold the rows that pass all other rules.
    """
    versions = month_versions(spark, data_dir)
    snapshot = _enriched_months(spark, data_dir, versions)

    def build(months: list[dt.date]) -> DataFrame:
        rows = drop_negative(snapshot.rows(months), "fare_amount", "duration_h", "congestion_surcharge")
        return with_calendar(rows).select("trip_id", "pickup_ts", *FULL_COLUMNS)

    bounds = duration_bounds(snapshot)
    stored = MonthlyTable(spark, output_path(spark, data_dir, "trip_features_full"), versions, build).rows()
    return stored.where(sigma_keep("duration_h", bounds)).drop("pickup_ts")


# ---------------------------------------------------------------- jobs

def write_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic feature table with ``trip_id``; months whose inputs changed are written first."""
    return MonthlyTable(
        spark, output_path(spark, data_dir, "trip_features_basic"), month_versions(spark, data_dir),
        lambda months: features_basic(spark, data_dir, ("trip_id", "pickup_ts"), months)).rows().drop("pickup_ts")


def trip_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the basic feature table."""
    return write_features_basic(spark, data_dir).select(*BASIC_COLUMNS)


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched snapshot and return its 22 public columns."""
    return write_enriched(spark, data_dir).select(*ENRICHED_COLUMNS)


def trip_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature table and return its 26 public columns."""
    return write_features_full(spark, data_dir).select(*FULL_COLUMNS)


def duration_sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-sigma rule's statistics and how many rows it keeps."""
    snapshot = _enriched_months(spark, data_dir)
    rows, stats = drop_negative(snapshot.rows(), "fare_amount"), duration_bounds(snapshot)
    kept = rows.filter(sigma_keep("duration_h", stats)).count()
    return spark.createDataFrame(
        [(stats["n"], stats["mean"], stats["std"], stats["lower"], stats["upper"], kept)],
        "n_before bigint, mean_h double, std_h double, lower_h double, upper_h double, "
        "n_kept bigint")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per preparation stage (raw, basic, enriched, each rule).

    Counts come from the raw table and the stored basic table (Parquet
    metadata); one aggregate over the enriched snapshot counts the rows left
    after each rule.
    """
    raw = sources.raw_trips(spark, data_dir).count()
    basic = write_features_basic(spark, data_dir).count()
    snapshot = _enriched_months(spark, data_dir)
    snap = snapshot.rows()
    fare_ok = _not_negative("fare_amount")
    in_sigma = fare_ok & sigma_keep("duration_h", duration_bounds(snapshot))
    duration_ok = in_sigma & _not_negative("duration_h")
    surcharge_ok = duration_ok & _not_negative("congestion_surcharge")
    rules = snap.agg(F.count(F.lit(1)).alias("enriched"), F.count_if(fare_ok).alias("fare"),
                     F.count_if(in_sigma).alias("sigma"), F.count_if(duration_ok).alias("dur"),
                     F.count_if(surcharge_ok).alias("sur")).first()
    stages = [("raw", raw), ("basic_features", basic), ("enriched", rules["enriched"]),
              ("after_fare_rule", rules["fare"]), ("after_sigma_rule", rules["sigma"]),
              ("after_duration_rule", rules["dur"]), ("after_surcharge_rule", rules["sur"])]
    return spark.createDataFrame([(i, name, int(n)) for i, (name, n) in enumerate(stages, 1)],
                                 "stage_order int, stage string, row_count bigint")


def features_monthly_refresh(spark: SparkSession, data_dir: str, month: str = "2026-01-01",
                             table_path: str | None = None) -> DataFrame:
    """Rebuild one month of the month-partitioned full feature table from that month's trips.

    Enriched rows whose exact pickup falls in the month are cleaned with
    statistics of that month only; the month's partition is replaced
    even if none is left, other months stay untouched, and a
    rerun yields the same table.
    """
    rows = features_full(write_enriched(spark, data_dir, [month_start(month)]), keep=["trip_id"])
    path = table_path or output_path(spark, data_dir, "features_by_month")
    month_rows = replace_partition(rows, path, "feature_month", month_start(month))
    return month_rows.select("feature_month", "duration_h", "distance_mi", "pu_location_id",
                             "do_location_id", "fare_amount", "pickup_day",
                             "pickup_minutes_after_midnight")
