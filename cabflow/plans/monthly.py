"""Prepared trip tables that are kept month by month.

A month's rows depend on the trip files that hold trips of the month, on the
weather of its hours and on the zones.  A digest of these is the month's
version.  Only months without rows of their current version are built; the
files of all others stay as they are.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import sources
from cabflow.operators.enrich import city_weather
from cabflow.operators.moments import moments
from cabflow.plans.common import STORED_VERSION, TRIP_CITY, TRIP_WEATHER, hourly_weather, zone_dim
from cabflow.sources.sinks import path_exists, replace_partitions
from cabflow.sources.trip_files import month_of

_BUILT_SCHEMA = ("month date, version string, columns string, "
                 "moments struct<n: bigint, mean: double, squares: double>")


def _digest(*columns: str | Column) -> Column:
    """An aggregate that tells sets of rows apart, whatever their order."""
    return F.concat_ws(".", F.count(F.lit(1)), *(F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)"))
                                                  for seed in (1, 2)))


def month_versions(spark: SparkSession, data_dir: str) -> dict[dt.date, str]:
    """The current version of every month with trips."""
    files = sources.registered_files(spark, data_dir).withColumn("month", F.explode("months"))
    trips = files.groupBy("month").agg(_digest("file", "bytes", "modified", "first_id").alias("trips"))
    # Trips from half past eleven on the last day take the next month's first hour.
    hour = F.col("weather_ts")
    months = F.array_distinct(F.array(month_of(hour), month_of(hour - F.expr("INTERVAL 30 MINUTES"))))
    weather = (city_weather(hourly_weather(spark, data_dir), TRIP_CITY, TRIP_WEATHER)
               .select(F.explode(months).alias("month"), "weather_ts", *TRIP_WEATHER)
               .groupBy("month").agg(_digest("weather_ts", *TRIP_WEATHER).alias("weather")))
    zones = zone_dim(spark, data_dir).agg(_digest("location_id", "borough")).first()[0]
    version = F.substring(F.sha2(F.concat_ws("|", "trips", "weather", F.lit(zones), F.lit(STORED_VERSION)), 256), 1, 16)
    return dict(trips.join(weather, "month", "left").select("month", version).collect())


class MonthlyTable:
    """A stored table of trips with a partition for each month and version.

    ``versions`` are those that ``month_versions`` finds for the input folder.
    ``build`` gives the rows of some months, with their ``pickup_ts``.
    ``measure`` is a column whose mean and deviation are kept for each month.
    A stopped build is done again and replaces what it left.  Rows of earlier
    versions are no longer read but stay on disk, as running jobs may use them.
    """

    def __init__(self, spark: SparkSession, path: str, versions: dict[dt.date, str],
                 build: Callable[[list[dt.date]], DataFrame], measure: Column | None = None):
        self.spark, self.root, self.versions, self.build, self.measure = spark, path, versions, build, measure

    def _built(self) -> dict[str, Row]:
        path = f"{self.root}/built"
        if not path_exists(self.spark, path):
            return {}
        # One entry for each month and version.
        return {b.version: b for b in self.spark.read.schema(_BUILT_SCHEMA).parquet(path).collect()}

    def refresh(self, months: list[dt.date] | None = None) -> dict[dt.date, Row]:
        """Build what is missing of some months, by default all; returns their entries."""
        wanted = {m: v for m, v in self.versions.items() if months is None or m in months}
        built = self._built()
        stale = [m for m, v in wanted.items() if v not in built]
        if stale:
            rows = self.build(stale)
            month = month_of(F.col("pickup_ts"))
            version = F.coalesce(*(F.when(month == F.lit(m), F.lit(wanted[m])) for m in stale))
            replace_partitions(rows.withColumns({"month": month, "version": version}), f"{self.root}/rows",
                               ["month", "version"])
            entries = self.spark.createDataFrame([(m, wanted[m], rows.schema.json()) for m in stale],
                                                 "month date, version string, columns string")
            if self.measure is None:
                entries = entries.withColumn("moments", F.lit(None).cast("struct<n: bigint, mean: double, squares: double>"))
            else:
                stored = self._read(rows.schema, [wanted[m] for m in stale])
                entries = entries.join(stored.groupBy("version").agg(moments(self.measure).alias("moments")),
                                       "version", "left").select("month", "version", "columns", "moments")
            entries.coalesce(1).write.mode("append").parquet(f"{self.root}/built")
            built = self._built()
        return {m: built[v] for m, v in wanted.items()}

    def _read(self, columns: T.StructType, versions: list[str]) -> DataFrame:
        stored = T.StructType([*columns.fields, T.StructField("month", T.DateType()),
                               T.StructField("version", T.StringType())])
        return self.spark.read.schema(stored).parquet(f"{self.root}/rows").where(F.col("version").isin(versions))

    def rows(self, months: list[dt.date] | None = None) -> DataFrame:
        """The current rows of some months, by default all."""
        entries = self.refresh(months)
        if not entries:
            return self.build([]).limit(0)
        columns = T.StructType.fromJson(json.loads(next(iter(entries.values())).columns))
        return self._read(columns, [b.version for b in entries.values()]).select(columns.names)
