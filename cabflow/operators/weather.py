"""Stored weather API responses -> validated hourly weather rows.

A response body holds ``hourly.time`` (local ``yyyy-MM-ddTHH:mm`` hours) and
seven parallel measure arrays.  Bodies are parsed with ``from_json`` against
a declared schema and exploded with ``arrays_zip`` + ``inline``, all inside
the JVM.  Because ``arrays_zip`` pads short arrays with NULL, array lengths
are validated first and mismatching responses are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.time import parse_local_minute
from cabflow.schemas import WEATHER_BODY_SCHEMA, WEATHER_MEASURES

HOURLY_FIELDS = ["time"] + [api for api, _ in WEATHER_MEASURES]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Stored copies of one response are identical; keep one per id."""
    return responses.dropDuplicates(["response_id"])


def check_responses(responses: DataFrame) -> DataFrame:
    """Every distinct response with ``valid``, ``reason`` and ``n_hours``.

    reason is the first failing check: 'http_status' (not 200), 'bad_json'
    (missing body or not a JSON object), 'missing_field' (hourly or one of
    its eight arrays absent or not an array), 'length_mismatch'.  The parsed
    ``hourly`` struct is kept for decoding.
    """
    parsed = (distinct_responses(responses)
              .withColumn("_keys", F.json_object_keys("body"))
              .withColumn("hourly", F.from_json("body", WEATHER_BODY_SCHEMA)["hourly"]))
    h = F.col("hourly")
    missing_field = h.isNull()
    for name in HOURLY_FIELDS:
        missing_field = missing_field | h[name].isNull()
    sizes = [F.size(h[name]) for name in HOURLY_FIELDS]
    mismatch = F.greatest(*sizes) != F.least(*sizes)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
               .when(F.col("body").isNull() | F.col("_keys").isNull(), F.lit("bad_json"))
               .when(missing_field, F.lit("missing_field"))
               .when(mismatch, F.lit("length_mismatch")))
    n_hours = F.when(h.isNotNull() & h["time"].isNotNull(), F.size(h["time"]))
    return (parsed.withColumn("reason", reason)
                  .withColumn("valid", F.col("reason").isNull())
                  .withColumn("n_hours", n_hours.cast("int"))
                  .drop("_keys"))


def decode_responses(checked: DataFrame, within_request: bool = True) -> DataFrame:
    """One row per hour of every valid response.

    With ``within_request`` hours outside the requested start..end dates
    (inclusive) are dropped.
    """
    valid = checked.filter(F.col("valid"))
    zipped = F.arrays_zip(*[F.col("hourly")[name].alias(name) for name in HOURLY_FIELDS])
    rows = valid.select("response_id", "city", "fetched_at", "start_date", "end_date",
                        F.inline(zipped))
    rows = rows.withColumn("weather_ts", parse_local_minute(F.col("time")))
    if within_request:
        day = F.to_date(F.col("weather_ts"))
        rows = rows.filter(day.between(F.to_date("start_date"), F.to_date("end_date")))
    return rows.select("response_id", "city", "fetched_at", "weather_ts",
                       *[F.col(api) for api, _ in WEATHER_MEASURES])


HOURLY_COLUMNS = ["city", "weather_ts", *[name for _, name in WEATHER_MEASURES],
                  "response_id", "fetched_at"]


def _keep_latest(rows: DataFrame) -> DataFrame:
    """One row per (city, weather_ts): the latest fetch, ties to the larger
    response id.  ``max_by`` over a struct is a hash aggregate with partial
    merging, so overlapping and refetched weeks collapse without a sort."""
    payload = F.struct(*[F.col(c) for c in HOURLY_COLUMNS[2:]])
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    best = rows.groupBy("city", "weather_ts").agg(F.max_by(payload, order).alias("_w"))
    return best.select("city", "weather_ts", *[F.col("_w")[c].alias(c) for c in HOURLY_COLUMNS[2:]])


def latest_hourly(decoded: DataFrame) -> DataFrame:
    """Hourly weather table from decoded rows: measures renamed to table
    names, one row per (city, weather_ts), with the winning ``response_id``
    and its ``fetched_at``."""
    renamed = decoded.select("city", "weather_ts",
                             *[F.col(api).alias(name) for api, name in WEATHER_MEASURES],
                             "response_id", "fetched_at")
    return _keep_latest(renamed)


def merge_hourly(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: for each (city, weather_ts) keep the later fetch of the
    existing table and the incoming rows, so adding an older fetch changes
    nothing and a refetch replaces exactly the hours it covers."""
    both = existing.select(*HOURLY_COLUMNS).unionByName(incoming.select(*HOURLY_COLUMNS))
    return _keep_latest(both)
