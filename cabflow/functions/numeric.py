"""Rounding and speed expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int) -> Column:
    """Round the double ``x * 10**places`` to the nearest integer, ties to
    even, then scale back: 1.015 -> 1.01 and 8.345 -> 8.35 at 2 places
    (the binary value of the scaled double decides, as in NumPy)."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def steady_mean(x: Column) -> Column:
    """An aggregate: the mean of finite doubles, the same in whatever order they are added.

    Multiples of 2**-20 add up without error, up to a sum of 2**33; what each value has beyond is added by itself.
    """
    high = F.rint(x * F.lit(2.0 ** 20)) / F.lit(2.0 ** 20)
    return F.try_divide(F.sum(high) + F.sum(x - high), F.count(x))


def null_if_sentinel(x: Column) -> Column:
    """NULL for 0, +inf, -inf and NaN; other values unchanged."""
    bad = F.isnan(x) | x.isin(0.0, float("inf"), float("-inf"))
    return F.when(bad, F.lit(None).cast("double")).otherwise(x)


def average_speed(distance: Column, hours: Column, places: int = 2) -> Column:
    """``distance / hours`` rounded half-even, NULL when the division has no
    finite non-zero result (zero or missing hours, zero speed, overflow)."""
    return null_if_sentinel(round_half_even(F.try_divide(distance, hours), places))
