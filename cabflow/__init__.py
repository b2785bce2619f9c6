"""cabflow: taxi-trip analytics on Apache Spark.

The package turns raw taxi meter records, zone lookups, stored hourly-weather
API responses and street networks into profiles, cleaned feature tables,
boosted-tree duration models and k-shortest driving routes.  Every operation
is a DataFrame transformation, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans the shuffles.

Layout:

* ``sources``   - declared-schema readers and writers (Parquet, CSV).
* ``functions`` - Column expressions (durations, rounding, hour rounding,
  calendar parts, great-circle distance, UTM projection, text normalisation).
* ``operators`` - DataFrame -> DataFrame building blocks (joins, cleaning
  rules, dense ids, profiling aggregates, weather decoding, road graphs,
  geocoding, nearest node, k shortest paths).
* ``plans``     - end-to-end jobs that read a folder of tables and return or
  write result tables.
* ``streaming`` - Structured Streaming versions of the ingest and running
  aggregates.
"""

__version__ = "0.1.0"
