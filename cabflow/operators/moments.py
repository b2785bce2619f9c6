"""Mean and deviation of a column, from parts that are added up later."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Number of values, their mean, and their summed squared distance from it."""

    n: int
    mean: float | None
    squares: float | None

    @property
    def std(self) -> float | None:
        """Sample deviation; None for fewer than two values."""
        return math.sqrt(self.squares / (self.n - 1)) if self.n > 1 else None


def moments(values: Column) -> Column:
    """An aggregate with the fields of ``Moments``; nulls don't count."""
    return F.struct(F.count(values).alias("n"), F.avg(values).alias("mean"),
                    (F.var_pop(values) * F.count(values)).alias("squares"))


def merged(parts: Iterable) -> Moments:
    """The moments of all values, from those of disjoint parts."""
    parts = [p for p in parts if p and p[0]]
    n = sum(p[0] for p in parts)
    if not n:
        return Moments(0, None, None)
    mean = math.fsum(p[0] * p[1] for p in parts) / n
    return Moments(n, mean, math.fsum(x for p in parts for x in (p[2], p[0] * (p[1] - mean) ** 2)))
