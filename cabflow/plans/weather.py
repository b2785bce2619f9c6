"""Weather jobs: validate stored responses, decode them, build and upsert the
hourly table, and export one city as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import sources
from cabflow.operators import weather
from cabflow.plans.common import TRIP_CITY, output_path
from cabflow.schemas import WEATHER_MEASURES
from cabflow.sources.sinks import has_partitions, replace_partitions, write_csv, write_table

HOURLY_OUTPUT = ["city", "weather_ts", *[name for _, name in WEATHER_MEASURES], "response_id"]


def weather_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = weather.check_responses(sources.weather_responses(spark, data_dir))
    return checked.select("response_id", "city", "valid", "reason", "n_hours")


def weather_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = weather.check_responses(sources.weather_responses(spark, data_dir))
    return weather.decode_responses(checked, within_request=True)


def upsert_hourly(spark: SparkSession, incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge hourly rows into the city-partitioned hourly table.

    Only the cities present in ``incoming`` are rewritten: their existing
    rows and the incoming rows are reduced to the latest fetch per hour,
    checkpointed (the result must not depend on the files it replaces) and
    written with dynamic partition overwrite.
    """
    if has_partitions(spark, table_path, "city"):
        cities = incoming.select("city").distinct()
        existing = spark.read.parquet(table_path).join(cities, "city", "left_semi")
        merged = weather.merge_hourly(existing, incoming)
    else:
        merged = incoming
    merged = merged.checkpoint(eager=True)
    replace_partitions(merged, table_path, ["city"])
    return spark.read.parquet(table_path)


def weather_hourly_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected responses with their reason, upsert the hourly table
    and return it (one row per city and local hour)."""
    from cabflow.session import checkpoint_dir
    checkpoint_dir(spark)
    checked = weather.check_responses(sources.weather_responses(spark, data_dir))
    write_table(checked.filter(~F.col("valid")).select("response_id", "city", "reason"),
                output_path(spark, data_dir, "weather_rejects"))
    incoming = weather.latest_hourly(weather.decode_responses(checked, within_request=False))
    table = upsert_hourly(spark, incoming, output_path(spark, data_dir, "weather_hourly"))
    return table.select(*HOURLY_OUTPUT)


# Column names of the exported weather file, in order.
EXPORT_COLUMNS = [("Time", "weather_ts"), ("Temperature", "temperature"),
                  ("Snowfall", "snowfall"), ("Showers", "showers"), ("Rain", "rain"),
                  ("Visibility", "visibility"), ("Precipitation", "precipitation"),
                  ("Wind_speed_10m", "wind_speed_10m")]

EXPORT_SCHEMA = T.StructType([T.StructField("Time", T.StringType())] + [
    T.StructField(out, T.DoubleType()) for out, _ in EXPORT_COLUMNS[1:]])


def weather_export_csv(spark: SparkSession, data_dir: str, city: str = TRIP_CITY,
                       path: str | None = None) -> DataFrame:
    """Write one city's hourly weather as CSV and return the file read back."""
    from cabflow.plans.common import hourly_weather
    rows = hourly_weather(spark, data_dir).filter(F.col("city") == city)
    out = rows.select(F.date_format("weather_ts", "yyyy-MM-dd'T'HH:mm").alias("Time"),
                      *[F.col(src).alias(dst) for dst, src in EXPORT_COLUMNS[1:]])
    target = path or output_path(spark, data_dir, "weather_csv")
    write_csv(out, target)
    return spark.read.csv(target, header=True, schema=EXPORT_SCHEMA, nullValue="")
