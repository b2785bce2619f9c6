"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, cols: list[str], group_by: list[str] | None = None,
                    rsd: float = 0.01, out_col: str = "distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``cols`` tuples, optionally per group.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate within a few percent with high probability.  Sketches merge
    across tasks, so the cost is one scan and tiny partial states.
    """
    key = F.struct(*[F.col(c) for c in cols])
    agg = F.approx_count_distinct(key, rsd).cast("double").alias(out_col)
    return df.groupBy(*(group_by or [])).agg(agg)


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10_000,
                     group_by: list[str] | None = None) -> DataFrame:
    """Greenwald-Khanna quantiles: each returned value is an input value
    whose rank is within n / accuracy of the requested rank."""
    q = F.percentile_approx(F.col(col), qs, accuracy)
    return df.groupBy(*(group_by or [])).agg(q.alias("_values"))


def heavy_hitters(df: DataFrame, cols: list[str], min_share: float,
                  count_col: str = "est_count") -> DataFrame:
    """Keys carrying at least ``min_share`` of the rows, with their counts.

    The key space here (zone pairs) is bounded, so the grouped count is
    exact after map-side combine and costs no more than a sketch; the
    reported counts therefore meet any error bound.
    """
    present = df
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    counts = present.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
    total = present.count()
    return counts.filter(F.col(count_col) >= F.lit(min_share * total))
