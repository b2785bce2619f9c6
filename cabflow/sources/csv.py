"""CSV lookups: the zone table (comma separated, quoted, header) and the
zone-alias table (semicolon separated, values containing bare commas).

Both are read with declared schemas and no inference.  The exact texts
listed in ``null_values`` mean missing; Spark's reader honours one such
text, so the rest are mapped to NULL after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             null_values=("N/A", "")) -> DataFrame:
    """Read a headed CSV file or folder with a declared schema."""
    # A quoted text may hold line breaks and, doubled, quotes.
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
          .option("multiLine", True).option("mode", "FAILFAST").schema(schema).csv(path))
    out = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType) and null_values:
            c = F.when(c.isin(*null_values), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup (LocationID, Borough, Zone, service_zone)."""
    return read_csv(spark, path, schemas.ZONE_SCHEMA, ",")


def read_aliases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone name -> street-map place name, ``;``-separated; place names keep
    their commas."""
    return read_csv(spark, path, schemas.ALIAS_SCHEMA, ";", null_values=())
