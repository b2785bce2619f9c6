"""Text normalisation for matching hand-typed addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c: Column) -> Column:
    """Collapse white-space runs to one space, trim, lower-case.

    Accents and punctuation are kept: they distinguish real places.
    """
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def null_if_placeholder(c: Column, placeholders=("N/A", "")) -> Column:
    """NULL for the exact placeholder texts that mean "missing"."""
    return F.when(c.isin(*placeholders), F.lit(None).cast("string")).otherwise(c)


def route_label(pickup: Column, dropoff: Column) -> Column:
    """Text label of a directed zone pair, such as '7 - 21'."""
    return F.concat_ws(" - ", pickup.cast("string"), dropoff.cast("string"))
