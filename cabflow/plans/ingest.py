"""Monthly trip ingest: declared schema, month partitioning, quarantine.

The job reads every stored trip row with the declared 20-column schema
(failing on a missing column), gives each row a ``trip_id``, and splits
the rows into the month's trip partition and a quarantine of rows dated
outside the month (or without a pickup time).  Both outputs are written
as the month's partition, so a rerun - after a success or after a crash
half way - replaces the month, also by nothing, instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.plans.common import output_path
from cabflow.schemas import TRIP_RENAMES, TRIP_SCHEMA
from cabflow.sources.sinks import replace_partition

# Bits reserved for the row number inside one month's ingest.
ROW_BITS = 48

TRIP_COLUMNS = [TRIP_RENAMES.get(f.name, f.name) for f in TRIP_SCHEMA.fields]


def month_start(month: str | dt.date) -> dt.date:
    d = month if isinstance(month, dt.date) else dt.date.fromisoformat(str(month)[:10])
    return d.replace(day=1)


def month_trip_id(row_number: F.Column, month: dt.date) -> F.Column:
    """Unique across months: the month number in the high bits, the dense
    row number of this ingest in the low bits."""
    return F.lit((month.year * 12 + month.month - 1) << ROW_BITS).cast("long") + row_number


def split_month(trips: DataFrame, month: dt.date) -> tuple[DataFrame, DataFrame]:
    """(rows of the month with ``trip_month``, quarantined rows with ``reason``)."""
    start = month
    end = (dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1))
    ts = F.col("pickup_ts")
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end, dt.time())).cast("timestamp_ntz")
    inside = ts.isNotNull() & (ts >= lo) & (ts < hi)
    kept = trips.filter(inside).withColumn("trip_month", F.lit(start))
    reason = F.when(ts.isNull(), F.lit("null_pickup")).otherwise(F.lit("outside_month"))
    quarantined = (trips.filter(~F.coalesce(inside, F.lit(False)))
                        .withColumn("reason", reason)
                        .withColumn("ingest_month", F.lit(start)))
    return kept, quarantined


def ingest_trips(spark: SparkSession, data_dir: str, month: str = "2026-01-01",
                 trips_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Load one month of trips into the month-partitioned trip table.

    Returns the month's partition read back.
    """
    m = month_start(month)
    standardized = sources.trips(spark, data_dir, id_col="_row")
    with_id = standardized.withColumn("trip_id", month_trip_id(F.col("_row"), m)).drop("_row")
    kept, quarantined = split_month(with_id, m)
    tpath = trips_path or output_path(spark, data_dir, "trips")
    qpath = quarantine_path or output_path(spark, data_dir, "trips_quarantine")
    table = replace_partition(kept.select("trip_id", *TRIP_COLUMNS), tpath, "trip_month", m)
    replace_partition(quarantined.select("trip_id", *TRIP_COLUMNS, "reason"), qpath, "ingest_month", m)
    return table.select("trip_id", "vendor_id", "pickup_ts", "dropoff_ts", "distance_mi",
                        "pu_location_id", "do_location_id", "fare_amount", "total_amount",
                        "trip_month")
