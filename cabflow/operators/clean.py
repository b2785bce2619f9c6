"""Row filters of the cleaning rules."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.time import round_to_hour


def drop_where(df: DataFrame, *predicates: Column) -> DataFrame:
    """Drop rows where any predicate is true; a NULL predicate never drops."""
    out = df
    for p in predicates:
        # Same as NOT coalesce(p, false), in a form the scan can push down.
        out = out.filter(~p | p.isNull())
    return out


def drop_negative(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a negative value in any of ``cols``; 0 and NULL stay.

    Written as ``c >= 0 OR c IS NULL`` so the condition is pushed into the
    Parquet scan (NaN compares greater than every number in Spark, so it
    stays too, as it is not negative).
    """
    out = df
    for c in cols:
        out = out.filter((F.col(c) >= 0) | F.col(c).isNull())
    return out


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns, failing on a name the table does not have (Spark's
    own ``drop`` silently ignores unknown names)."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown column(s): {', '.join(unknown)}")
    return df.drop(*cols)


def sigma_bounds(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """One row: n, mean, sample deviation and mean -/+ k deviations of ``col``."""
    c = F.col(col)
    stats = df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"),
                   F.stddev_samp(c).alias("std"))
    return stats.select("n", "mean", "std",
                        (F.col("mean") - F.lit(k) * F.col("std")).alias("lower"),
                        (F.col("mean") + F.lit(k) * F.col("std")).alias("upper"))


def sigma_keep(col: str, stats) -> Column:
    """Row condition of the three-sigma rule for a collected ``sigma_bounds`` row.

    The bounds become literals, so the condition is constant-folded and
    pushed into the Parquet scan like any other range filter.
    """
    keep = F.col(col).isNotNull()
    std = stats["std"]
    if std is not None and std != 0 and not math.isnan(std):
        keep = keep & F.col(col).between(F.lit(float(stats["lower"])), F.lit(float(stats["upper"])))
    return keep


def sigma_filter(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Keep rows whose ``col`` lies within mean +/- k sample deviations.

    The statistics are one aggregate (partial in every task) whose single
    result row is read back; the filter itself is then a map-only stage.
    """
    stats = sigma_bounds(df, col, k).first()
    return df.filter(sigma_keep(col, stats))


def hour_order_filter(df: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Keep rows whose rounded pickup hour of day does not exceed the rounded
    dropoff hour of day (drops trips over midnight too; NULL times dropped)."""
    return df.filter(F.hour(round_to_hour(F.col(pickup))) <= F.hour(round_to_hour(F.col(dropoff))))
