"""The register of trip files: the ids of each file's rows, and its months.

A file is registered when a job first meets it.  Its columns are checked, its
rows counted, and it gets the next free range of ids for good: a file that
arrives later, whatever its name, changes no id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.operators.ids import with_dense_ids
from cabflow.session import table_root
from cabflow.sources.files import has_many_files, listed_files, require_columns
from cabflow.sources.sinks import path_exists
from cabflow.sources.tables import read_table, standardize_trips, table_path

REGISTER_SCHEMA = ("file string, path string, bytes long, modified timestamp, first_id long, rows long, "
                   "months array<date>")
PICKUP = "tpep_pickup_datetime"
_IDENTITY = ["file", "bytes", "modified"]


def month_of(pickup: Column) -> Column:
    return F.trunc(pickup.cast("date"), "month")


def in_months(pickup: Column, months: list[dt.date]) -> Column:
    """Whether a time lies in one of the months, as ranges that a scan can use."""
    inside = F.lit(False)
    for month in sorted(months):
        start = F.lit(month)
        inside |= (pickup >= F.to_timestamp_ntz(start)) & (pickup < F.to_timestamp_ntz(F.add_months(start, 1)))
    return inside


def registered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for every trip file, new ones included.

    Only new files are opened, and their rows counted by reading the pickup
    time alone.  Ids are dense, so if a file was changed or removed, all
    files are numbered anew.  A register is written by one job at a time.
    """
    data, register = table_path(data_dir, "taxi_trips"), f"{table_root(spark, data_dir)}/trip_files"
    known = (spark.read.schema(REGISTER_SCHEMA).parquet(register) if path_exists(spark, register)
             else spark.createDataFrame([], REGISTER_SCHEMA))
    listed = listed_files(spark, data)
    changes = (listed.withColumn("listed", F.lit(True))
               .join(known.select(*_IDENTITY, F.lit(True).alias("known")), _IDENTITY, "full")
               .where("listed is null or known is null").select(*listed.columns, "listed").collect())
    if not changes:
        return known
    anew = not all(c.listed for c in changes)
    # One entry a file; Spark's own list of them is on the driver as well.
    new = spark.createDataFrame(listed.collect() if anew else [c[:-1] for c in changes], listed.schema)
    paths, names = zip(*new.select("path", "file").collect())
    require_columns(spark, paths, schemas.TRIP_SCHEMA.names)

    rows = read_table(spark, data, schemas.TRIP_SCHEMA, with_file_position=True, check_files=False)
    taken = 0
    if not anew and (taken := known.agg(F.max(F.col("first_id") + F.col("rows"))).first()[0] or 0):
        rows = rows.where(F.col("_file_path").isin(*names))
    counts = rows.groupBy(F.col("_file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set(month_of(F.col(PICKUP)))).alias("months"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    entries = new.join(counts, "file", "left").withColumns({
        "rows": F.coalesce("rows", F.lit(0)), "months": F.coalesce("months", F.array().cast("array<date>"))})
    entries = entries.withColumn("first_id", F.lit(taken) + F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    # A single file, so that a stopped write leaves either all entries or none.
    (entries.select(*known.columns).coalesce(1)
     .write.mode("overwrite" if anew else "append").option("partitionOverwriteMode", "static").parquet(register))
    return spark.read.schema(REGISTER_SCHEMA).parquet(register)


def stored_trips(spark: SparkSession, data_dir: str, id_col: str = "trip_id",
                 months: list[dt.date] | None = None) -> DataFrame:
    """The stored columns of all trips, or of those picked up in some months, with their ids.

    Only files with trips of these months are read.  Repeated rows have
    different ids, and no row is shuffled to number it.
    """
    files = registered_files(spark, data_dir)
    rows = read_table(spark, table_path(data_dir, "taxi_trips"), schemas.TRIP_SCHEMA, with_file_position=True,
                      check_files=False)
    if months is not None:
        wanted = F.arrays_overlap("months", F.array(*map(F.lit, months)).cast("array<date>"))
        other = files.where(~wanted).count()
        if other:
            rows = rows.where(F.col("_file_path").isin([f.file for f in files.where(wanted).select("file").collect()]))
        rows = rows.where(in_months(F.col(PICKUP), months))
    return with_dense_ids(rows, id_col, files)


def trips_between(spark: SparkSession, data_dir: str, first: int, last: int) -> DataFrame:
    """The stored trips with ids ``first`` to ``last``; only the files that hold them are read."""
    files = registered_files(spark, data_dir).where(
        (F.col("first_id") <= last) & (F.col("first_id") + F.col("rows") > first))
    rows = read_table(spark, table_path(data_dir, "taxi_trips"), schemas.TRIP_SCHEMA, with_file_position=True,
                      check_files=False).where(F.col("_file_path").isin([f.file for f in files.collect()]))
    return with_dense_ids(rows, "trip_id", files).where(F.col("trip_id").between(first, last))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stored trip columns, stored names and declared types."""
    path = table_path(data_dir, "taxi_trips")
    rows = read_table(spark, path, schemas.TRIP_SCHEMA, check_files=False)
    if has_many_files(rows):
        registered_files(spark, data_dir)  # checks the columns of new files
    return rows


def trips(spark: SparkSession, data_dir: str, id_col: str = "trip_id",
          months: list[dt.date] | None = None) -> DataFrame:
    """``stored_trips`` with package column names; NaN is null."""
    return standardize_trips(stored_trips(spark, data_dir, id_col, months))
