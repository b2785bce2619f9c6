"""Loading trip files that arrive one by one, late, twice or incomplete."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.ids import with_dense_ids
from cabflow.schemas import TRIP_SCHEMA
from cabflow.sources.files import lacking_columns, listed_files, qualified
from cabflow.sources.sinks import path_exists, replace_partitions
from cabflow.sources.tables import read_table, standardize_trips
from cabflow.sources.trip_files import month_of

_LOADED_SCHEMA = "path string, load string, first_trip_id long, trips long"
_RESULT_SCHEMA = "delivery int, path string, status string, missing_column string, trips long, first_trip_id long, last_trip_id long"


def _loaded(spark: SparkSession, table: str) -> DataFrame:
    register = f"{table}/files"
    return (spark.read.schema(_LOADED_SCHEMA).parquet(register) if path_exists(spark, register)
            else spark.createDataFrame([], _LOADED_SCHEMA))


def load_deliveries(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Add trip files to a table, in the order in which they were delivered.

    A file that lacks a column is rejected, and one that was loaded before is
    skipped.  Each other file takes the next free ``trip_id`` values for all of
    its rows.  Returns one row for each delivery, numbered from 0.

    All files of a call are written by one job, into new partitions by pickup
    month; no stored file is touched.  They count once the register lists them
    (written last, as one file), so a stopped load can be repeated.  One load
    runs at a time.
    """
    paths = [qualified(spark, p) for p in paths]
    distinct = list(dict.fromkeys(paths))
    lacking = dict(lacking_columns(spark, distinct, TRIP_SCHEMA.names))
    loaded = _loaded(spark, table)
    before = {r.path for r in loaded.join(spark.createDataFrame([(p,) for p in distinct], "path string"),
                                          "path", "left_semi").collect()}
    new = [p for p in distinct if p not in lacking and p not in before]
    taken = {}
    if new:
        free = loaded.agg(F.max(F.col("first_trip_id") + F.col("trips"))).first()[0] or 0
        load = hashlib.sha256("\n".join([str(free), *new]).encode()).hexdigest()[:16]
        rows = read_table(spark, new, TRIP_SCHEMA, with_file_position=True, check_files=False)
        counts = dict(rows.groupBy("_file_path").count().collect())
        names = {f.path: f.file for f in listed_files(spark, new).collect()}
        for path in new:
            taken[path] = free, counts.get(names[path], 0)
            free += taken[path][1]
        firsts = spark.createDataFrame([(names[p], first) for p, (first, _) in taken.items()], "file string, first_id long")
        trips = standardize_trips(with_dense_ids(rows, "trip_id", firsts))
        replace_partitions(trips.withColumns({"trip_month": month_of(F.col("pickup_ts")), "load": F.lit(load)}),
                           f"{table}/trips", ["trip_month", "load"])
        (spark.createDataFrame([(p, load, *t) for p, t in taken.items()], _LOADED_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{table}/files"))

    results = []
    for number, path in enumerate(paths):
        if path in lacking:
            results.append((number, path, "rejected", lacking[path][0], 0, None, None))
        elif path in taken:
            first, count = taken.pop(path)
            results.append((number, path, "loaded", None, count, *((first, first + count - 1) if count else (None, None))))
        else:
            results.append((number, path, "repeated", None, 0, None, None))
    return spark.createDataFrame(results, _RESULT_SCHEMA)


def delivered_trips(spark: SparkSession, table: str) -> DataFrame:
    """The trips of all loaded files, with ``trip_id`` and ``trip_month``."""
    # One value for each load.
    loads = [r.load for r in _loaded(spark, table).select("load").distinct().collect()]
    return spark.read.parquet(f"{table}/trips").where(F.col("load").cast("string").isin(loads)).drop("load")
