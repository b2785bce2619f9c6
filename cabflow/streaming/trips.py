"""Streaming trip ingest and running aggregates.

Trip files are read as a file stream with the declared schema.  Progress
(which files each micro-batch consumed) and aggregation state live in the
query's checkpoint folder, so a stopped query restarts where it left off.
No watermark is set: late rows are never discarded, and every state key
space here (zones x hours, zone pairs, dates, four predicates) is bounded
by the calendar and the zone list, not by the number of trips.

Sinks are idempotent per micro-batch: ``foreachBatch`` writes each batch
into its own ``batch_id`` partition with dynamic partition overwrite (a
replayed batch replaces itself), and aggregate results are rewritten whole
from the complete state.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.functions.text import route_label
from cabflow.functions.time import round_to_hour
from cabflow.operators.enrich import join_weather
from cabflow.operators.profile import top_k
from cabflow.plans.common import TRIP_CITY, output_path, trip_weather
from cabflow.plans.ingest import TRIP_COLUMNS, month_start, split_month
from cabflow.plans.profiling import daily_summary, validity_predicates
from cabflow.schemas import TRIP_SCHEMA
from cabflow.session import checkpoint_dir
from cabflow.sources.sinks import replace_partitions, write_table

# A trip id holds the batch (20 bits), the file in the batch and the row in the file.
FILE_BITS = 14
ROW_BITS = 29
FILES_PER_BATCH = 1024


def trip_stream(spark: SparkSession, source_glob: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Arriving trip files as a stream (declared schema, no inference).

    A backlog is worked off in batches of ``files_per_batch`` files.
    """
    if not 0 < files_per_batch <= 1 << FILE_BITS:
        raise ValueError(f"files_per_batch must be between 1 and {1 << FILE_BITS}")
    return (spark.readStream.schema(TRIP_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source_glob)
                 .select("*", F.col("_metadata.file_path").alias("_file_path"),
                         F.col("_metadata.row_index").alias("_row_index")))


def stream_source(spark: SparkSession, data_dir: str, table: str = "taxi_trips") -> str:
    """Path the file stream watches: the table folder, or, when the table
    is a single file, a glob matching exactly that file (a file stream
    source lists folders and globs, not bare files)."""
    path = sources.table_path(data_dir, table)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _stream_state_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, f"streams/{name}")


def _run(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def batch_trip_ids(batch: DataFrame, batch_id: int) -> DataFrame:
    """Ids unique across batches: batch id, file number inside the batch
    (files sorted by path) and row position in the file."""
    files = batch.select("_file_path").distinct()
    from pyspark.sql import Window
    numbered = files.withColumn("_file_no", F.row_number().over(Window.orderBy("_file_path")) - 1)
    out = batch.join(F.broadcast(numbered), "_file_path")
    tid = (F.lit(batch_id << (ROW_BITS + FILE_BITS)).cast("long")
           + F.shiftleft(F.col("_file_no").cast("long"), ROW_BITS) + F.col("_row_index"))
    return out.withColumn("trip_id", tid).drop("_file_path", "_row_index", "_file_no")


def stream_trip_ingest(spark: SparkSession, data_dir: str, month: str = "2026-01-01",
                       source_glob: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest trip files continuously into the month-partitioned trip table
    and the quarantine; each micro-batch lands exactly once."""
    checkpoint_dir(spark)
    m = month_start(month)
    src = source_glob or stream_source(spark, data_dir)
    tpath = _stream_state_dir(spark, data_dir, "ingest/trips")
    qpath = _stream_state_dir(spark, data_dir, "ingest/quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        renamed = sources.tables.standardize_trips(batch_trip_ids(batch, batch_id))
        kept, quarantined = split_month(renamed, m)
        replace_partitions(kept.select("trip_id", *TRIP_COLUMNS, "trip_month")
                               .withColumn("batch_id", F.lit(batch_id)),
                           tpath, ["trip_month", "batch_id"])
        replace_partitions(quarantined.select("trip_id", *TRIP_COLUMNS, "reason", "ingest_month")
                                      .withColumn("batch_id", F.lit(batch_id)),
                           qpath, ["ingest_month", "batch_id"])

    q = (trip_stream(spark, src, files_per_batch).writeStream.foreachBatch(apply)
         .option("checkpointLocation", _stream_state_dir(spark, data_dir, "ingest/_checkpoint"))
         .trigger(availableNow=True).start())
    _run(q)
    table = spark.read.parquet(tpath).filter(F.col("trip_month") == F.lit(m))
    return table.select("vendor_id", "pickup_ts", "dropoff_ts", "distance_mi", "pu_location_id",
                        "do_location_id", "fare_amount", "total_amount")


def _complete_aggregate(spark: SparkSession, data_dir: str, name: str, aggregated: DataFrame,
                        finish=None) -> DataFrame:
    """Run a stateful aggregate to the end of the available files, rewriting
    the result table from the complete state after every micro-batch."""
    checkpoint_dir(spark)
    path = _stream_state_dir(spark, data_dir, f"{name}/result")

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        write_table(out, path)

    q = (aggregated.writeStream.outputMode("complete").foreachBatch(apply)
         .option("checkpointLocation", _stream_state_dir(spark, data_dir, f"{name}/_checkpoint"))
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(path)


def stream_zone_hour_counts(spark: SparkSession, data_dir: str,
                            source_glob: str | None = None) -> DataFrame:
    src = source_glob or stream_source(spark, data_dir)
    s = trip_stream(spark, src)
    agg = (s.groupBy(F.col("PULocationID").alias("pu_location_id"),
                     round_to_hour(F.col("tpep_pickup_datetime")).alias("pickup_hour_ts"))
            .agg(F.count(F.lit(1)).alias("pickups")))
    return _complete_aggregate(spark, data_dir, "zone_hour_counts", agg)


def stream_top_routes(spark: SparkSession, data_dir: str, k: int = 10,
                      source_glob: str | None = None) -> DataFrame:
    src = source_glob or stream_source(spark, data_dir)
    s = trip_stream(spark, src).filter(F.col("PULocationID").isNotNull()
                                       & F.col("DOLocationID").isNotNull())
    agg = (s.groupBy(F.col("PULocationID").alias("pu_location_id"),
                     F.col("DOLocationID").alias("do_location_id"))
            .agg(F.count(F.lit(1)).alias("trip_count")))

    def finish(state: DataFrame) -> DataFrame:
        best = top_k(state, k, [F.col("trip_count").desc(), F.col("pu_location_id"),
                                F.col("do_location_id")])
        label = route_label(F.col("pu_location_id"), F.col("do_location_id"))
        return best.select(F.col("rank").cast("int"), "pu_location_id", "do_location_id",
                           label.alias("route"), "trip_count")

    return _complete_aggregate(spark, data_dir, "top_routes", agg, finish)


def stream_quality_counts(spark: SparkSession, data_dir: str,
                          source_glob: str | None = None) -> DataFrame:
    src = source_glob or stream_source(spark, data_dir)
    preds = validity_predicates()
    s = trip_stream(spark, src)
    agg = s.agg(F.count(F.lit(1)).alias("_total"),
                *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in preds.items()])

    def finish(state: DataFrame) -> DataFrame:
        args = ", ".join(f"'{n}', `{n}`" for n in preds)
        rows = state.select("_total", F.expr(f"stack({len(preds)}, {args}) as (predicate, true_count)"))
        return rows.select("predicate", "true_count",
                           (F.col("_total") - F.col("true_count")).alias("false_count"))

    return _complete_aggregate(spark, data_dir, "quality_counts", agg, finish)


def stream_daily_trip_summary(spark: SparkSession, data_dir: str,
                              source_glob: str | None = None) -> DataFrame:
    src = source_glob or stream_source(spark, data_dir)
    agg = daily_summary(trip_stream(spark, src))
    return _complete_aggregate(spark, data_dir, "daily_summary", agg)


def stream_weather_enrich(spark: SparkSession, data_dir: str, city: str = TRIP_CITY,
                          source_glob: str | None = None) -> DataFrame:
    """Stream-static join of arriving trips with the city's hourly weather,
    appended exactly once per input row."""
    checkpoint_dir(spark)
    src = source_glob or stream_source(spark, data_dir)
    weather = trip_weather(spark, data_dir, city)
    path = _stream_state_dir(spark, data_dir, "weather_enrich/result")
    s = trip_stream(spark, src).select(F.col("tpep_pickup_datetime").alias("pickup_ts"))
    enriched = join_weather(s, weather, "pickup_ts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])

    q = (enriched.writeStream.foreachBatch(apply)
         .option("checkpointLocation", _stream_state_dir(spark, data_dir, "weather_enrich/_checkpoint"))
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(path).select("pickup_ts", "weather_ts", "temperature", "snowfall",
                                           "showers", "rain", "visibility", "precipitation",
                                           "wind_speed_10m")
