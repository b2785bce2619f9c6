"""Zone and zone-alias dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import sources
from cabflow.operators import enrich
from cabflow.plans.common import MAX_BROADCAST_ROWS, output_path
from cabflow.session import broadcast_checked
from cabflow.sources.csv import read_aliases_csv, read_zones_csv
from cabflow.sources.sinks import write_table


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean zone dimension and the unmatched-alias report; return
    the dimension (one row per zone, with its street-map place name)."""
    zones = sources.zones(spark, data_dir)
    aliases = sources.zone_aliases(spark, data_dir)
    write_table(enrich.unmatched_aliases(zones, aliases),
                output_path(spark, data_dir, "unmatched_aliases"))
    return write_table(enrich.zone_dimension(zones, aliases),
                       output_path(spark, data_dir, "zone_dimension"))


def load_lookup_files(spark: SparkSession, zones_path: str, aliases_path: str) -> DataFrame:
    """The clean zone dimension from the delimited text files in which both lookups are shipped."""
    return enrich.zone_dimension(read_zones_csv(spark, zones_path), read_aliases_csv(spark, aliases_path))


def unmatched_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.unmatched_zone_names(sources.zones(spark, data_dir),
                                       sources.zone_aliases(spark, data_dir))


def join_osm_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with street-map place names at both ends; zone names without an
    alias are written to a report."""
    zones = sources.zones(spark, data_dir)
    aliases = sources.zone_aliases(spark, data_dir)
    write_table(unmatched_zone_names(spark, data_dir).filter(F.col("side") == "zone"),
                output_path(spark, data_dir, "zones_without_alias"))
    names = broadcast_checked(
        zones.join(enrich.resolved_aliases(aliases), zones["Zone"] == F.col("NTA"))
             .select(F.col("LocationID").alias("location_id"), "place_name"),
        MAX_BROADCAST_ROWS)
    raw = sources.raw_trips(spark, data_dir).select(
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        F.col("tpep_dropoff_datetime").alias("dropoff_ts"),
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"))
    out = raw
    for prefix, key in (("pu_", "pu_location_id"), ("do_", "do_location_id")):
        side = names.select(F.col("location_id").alias(f"_{prefix}k"),
                            F.col("place_name").alias(f"{prefix}place"))
        out = out.join(side, out[key] == side[f"_{prefix}k"], "inner").drop(f"_{prefix}k")
    return out.select("pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id",
                      "pu_place", "do_place")
