"""Declared-schema readers for the input tables.

Every reader takes the folder (or full path) of the data as an argument;
nothing here knows where a particular data set lives.  Readers select the
declared columns by name, cast them to the declared types and fail when a
column is missing, because Spark would otherwise fill it with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.sources.files import has_many_files, listed_files, require_columns


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(c: Column) -> Column:
    """NaN means missing in the source systems; Spark keeps it as a value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def _conform(df: DataFrame, schema: T.StructType, path: str,
             extra: list[Column] | None = None) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks required column(s): {', '.join(missing)}")
    cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *(extra or []))


def use_utc(spark: SparkSession) -> None:
    """Run in UTC session time.

    Trip and weather times are naive local clock values.  Duration and
    hour arithmetic on them goes through Spark's timestamp functions,
    which interpret naive values in the session time zone; in UTC that
    interpretation has no daylight-saving gaps, so results never shift.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, path: str | list[str], schema: T.StructType,
               with_file_position: bool = False, check_files: bool = True) -> DataFrame:
    """Read Parquet at one or more paths conformed to ``schema``; fails if a file lacks a column.

    With ``with_file_position`` the hidden ``_metadata`` fields ``file_path``
    and ``row_index`` are kept; they give every stored row a stable identity
    even when rows repeat.
    """
    use_utc(spark)
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    if check_files and has_many_files(df):
        require_columns(spark, [f.path for f in listed_files(spark, path).collect()], schema.names)
    extra = None
    if with_file_position:
        extra = [F.col("_metadata.file_path").alias("_file_path"),
                 F.col("_metadata.row_index").alias("_row_index")]
    return _conform(df, schema, path, extra)


def standardize_trips(df: DataFrame) -> DataFrame:
    """Rename trip columns to package names and turn NaN measures into NULL."""
    out = df
    for field in schemas.TRIP_SCHEMA.fields:
        if isinstance(field.dataType, T.DoubleType):
            out = out.withColumn(field.name, nan_to_null(F.col(field.name)))
    return out.withColumnsRenamed(schemas.TRIP_RENAMES)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "taxi_zones"), schemas.ZONE_SCHEMA)


def zone_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "zone_aliases"), schemas.ALIAS_SCHEMA)


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "weather_responses"),
                      schemas.WEATHER_RESPONSE_SCHEMA)


def road_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "road_nodes"), schemas.ROAD_NODE_SCHEMA)


def road_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "road_ways"), schemas.ROAD_WAY_SCHEMA)


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "place_names"), schemas.PLACE_SCHEMA)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "route_requests"),
                      schemas.ROUTE_REQUEST_SCHEMA)
