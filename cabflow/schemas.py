"""Declared schemas of the input tables and the trip column names we use."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw meter records, in stored column order.
TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
])

# Stored name -> name used throughout the package (names not listed keep
# their stored name).
TRIP_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "trip_distance": "distance_mi",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

ALIAS_SCHEMA = T.StructType([
    T.StructField("NTA", T.StringType()),
    T.StructField("OpenStreetMap", T.StringType()),
])

WEATHER_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Hourly measures in the order the weather API lists them, with the column
# names used in the hourly weather table.
WEATHER_MEASURES = [
    ("temperature_2m", "temperature"),
    ("snowfall", "snowfall"),
    ("showers", "showers"),
    ("rain", "rain"),
    ("visibility", "visibility"),
    ("precipitation", "precipitation"),
    ("wind_speed_10m", "wind_speed_10m"),
]

# Parsed shape of a stored API response body (only the fields we use).
WEATHER_BODY_SCHEMA = T.StructType([
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(api, T.ArrayType(T.DoubleType())) for api, _ in WEATHER_MEASURES]
    )),
])

ROAD_NODE_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

ROAD_WAY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("way_id", T.LongType()),
    T.StructField("node_ids", T.ArrayType(T.LongType())),
    T.StructField("highway", T.StringType()),
    T.StructField("oneway", T.StringType()),
    T.StructField("access", T.StringType()),
    T.StructField("name", T.StringType()),
])

PLACE_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

ROUTE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

# Output schema of the ranked-route search.
ROUTE_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("pair_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("length_m", T.DoubleType()),
    T.StructField("path", T.ArrayType(T.LongType())),
])

# Rides that have begun and not yet ended.
NEW_TRIP_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    *(TRIP_SCHEMA[name] for name in ("tpep_pickup_datetime", "trip_distance", "RatecodeID", "PULocationID",
                                     "DOLocationID", "congestion_surcharge")),
])
