"""Dimension joins: zones, zone aliases (street-map names) and hourly weather.

The zone and weather dimensions are bounded lookups (a few hundred zones,
one row per city and hour), so callers pass them through
``cabflow.session.broadcast_checked`` and the trip side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.text import null_if_placeholder
from cabflow.functions.time import round_to_hour
from cabflow.schemas import WEATHER_MEASURES

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")


def resolved_aliases(aliases: DataFrame) -> DataFrame:
    """One place name per alias key: the smallest in binary string order
    when a key is listed more than once."""
    return aliases.groupBy("NTA").agg(F.min("OpenStreetMap").alias("place_name"))


def zone_dimension(zones: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Clean zone lookup: ``location_id`` plus borough, zone and service zone
    with the placeholder texts 'N/A' and '' turned into NULL, and (when
    aliases are given) the street-map ``place_name`` matched on exact text."""
    dim = zones.select(
        F.col("LocationID").alias("location_id"),
        null_if_placeholder(F.col("Borough")).alias("borough"),
        null_if_placeholder(F.col("Zone")).alias("zone"),
        null_if_placeholder(F.col("service_zone")).alias("service_zone"),
    )
    if aliases is None:
        return dim
    names = resolved_aliases(aliases)
    return (dim.join(names, dim["zone"] == names["NTA"], "left")
               .select("location_id", *ZONE_ATTRIBUTES, "place_name"))


def unmatched_aliases(zones: DataFrame, aliases: DataFrame) -> DataFrame:
    """Alias rows whose key matches no stored zone name exactly."""
    return aliases.join(zones.select(F.col("Zone").alias("NTA")).distinct(), "NTA", "left_anti")


def unmatched_zone_names(zones: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both directions of the zone-name / alias-key mismatch.

    side 'zone': a distinct stored Zone with no equal alias key, with the
    number of zone rows carrying it; side 'alias': a distinct alias key
    equal to no Zone (zone_rows 0).
    """
    zone_counts = zones.groupBy(F.col("Zone").alias("name")).agg(
        F.count(F.lit(1)).cast("int").alias("zone_rows"))
    keys = aliases.select(F.col("NTA").alias("name")).distinct()
    zone_side = (zone_counts.join(keys, "name", "left_anti")
                 .select(F.lit("zone").alias("side"), "name", "zone_rows"))
    alias_side = (keys.join(zone_counts.select("name"), "name", "left_anti")
                  .select(F.lit("alias").alias("side"), "name", F.lit(0).alias("zone_rows")))
    return zone_side.unionByName(alias_side)


def join_zones(trips: DataFrame, zone_dim: DataFrame, pu_key: str = "pu_location_id",
               do_key: str = "do_location_id", attributes=ZONE_ATTRIBUTES,
               how: str = "left") -> DataFrame:
    """Attach ``pu_``/``do_`` prefixed zone attributes for both trip ends."""
    out = trips
    for prefix, key in (("pu_", pu_key), ("do_", do_key)):
        side = zone_dim.select(F.col("location_id").alias(f"_{prefix}key"),
                               *[F.col(a).alias(prefix + a) for a in attributes])
        out = (out.join(side, out[key] == side[f"_{prefix}key"], how)
                  .drop(f"_{prefix}key"))
    return out


def city_weather(hourly: DataFrame, city: str, measures=None) -> DataFrame:
    """The hourly weather rows of one city, keyed by ``weather_ts``."""
    names = measures or [name for _, name in WEATHER_MEASURES]
    return hourly.filter(F.col("city") == F.lit(city)).select("weather_ts", *names)


def join_weather(trips: DataFrame, weather: DataFrame, ts: Column | str = "pickup_ts",
                 how: str = "left", key_col: str = "weather_ts") -> DataFrame:
    """Attach the weather of the trip's nearest hour (no earlier-hour fallback)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    keyed = trips.withColumn(key_col, round_to_hour(t))
    return keyed.join(weather, key_col, how)
