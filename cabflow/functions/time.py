"""Durations, hour rounding and calendar parts on naive local timestamps.

Trip and weather times are wall-clock values without a time zone
(``TIMESTAMP_NTZ``).  Everything here stays in that type, using
``timestamp_diff`` / ``timestamp_add`` so no session time zone is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` as an exact count of microseconds (may be negative)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def trip_interval(start: Column, end: Column) -> Column:
    """``end - start`` as a day-time interval (may be zero or negative)."""
    return end - start


def parse_local_minute(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` text as a naive local timestamp."""
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd'T'HH:mm"))


def duration_hours(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours (same value as seconds / 3600)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def round_to_hour(ts: Column) -> Column:
    """Nearest whole hour; exactly hh:30:00 goes to the even hour.

    Uses exact integer arithmetic on microseconds since 1970-01-01 00:00
    (an even hour), so 00:30 -> 00:00, 01:30 -> 02:00, 02:30 -> 02:00,
    02:30:00.000001 -> 03:00 and 23:30 -> 00:00 of the next day.
    """
    us = micros_between(epoch_ntz(), ts)
    rem = F.pmod(us, F.lit(MICROS_PER_HOUR))
    hours = ((us - rem) / F.lit(MICROS_PER_HOUR)).cast("long")
    half = MICROS_PER_HOUR // 2
    up = (rem > half) | ((rem == half) & (F.pmod(hours, F.lit(2)) == 1))
    rounded = hours + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.timestamp_add("HOUR", rounded, epoch_ntz())


def minutes_after_midnight(ts: Column) -> Column:
    """Hour * 60 + minute (0..1439); seconds are ignored."""
    return F.hour(ts) * 60 + F.minute(ts)


def calendar_parts(ts: Column, prefix: str, parts=("hour", "minute", "month", "day",
                                                    "minutes_after_midnight"),
                   as_float: bool = True) -> dict[str, Column]:
    """Calendar features of ``ts`` named ``{prefix}{part}``."""
    exprs = {
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "minutes_after_midnight": minutes_after_midnight(ts),
    }
    out = {}
    for p in parts:
        c = exprs[p]
        out[f"{prefix}{p}"] = c.cast("float") if as_float else c
    return out
