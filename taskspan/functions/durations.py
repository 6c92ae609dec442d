"""Duration and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskspan.schema import DAY_MICROS


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """End minus start in microseconds; NULL if either is NULL.

    Computed from the zone-free ``timestamp_ntz`` difference, so the result
    does not depend on the session time zone or its daylight-saving shifts.
    """
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def valid_duration(micros: Column | str) -> Column:
    """0 <= d < 24 h: zero is kept, negative (clock skew) and day-long spans go."""
    d = _c(micros)
    return (d >= 0) & (d < DAY_MICROS)


def micros_to_seconds(micros: Column | str) -> Column:
    return _c(micros) / F.lit(1_000_000.0)


def micros_to_interval(micros: Column | str) -> Column:
    """Microseconds as ``interval day to second``."""
    d = _c(micros)
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), d.cast("decimal(18,0)") / F.lit(1_000_000))


def round_half_even(x: Column | str) -> Column:
    """Round to a whole number with halves to even (0.5 -> 0, 1.5 -> 2, 2.5 -> 2)."""
    return F.rint(_c(x))


def truncate_to_long(x: Column | str) -> Column:
    """Truncate toward zero."""
    return _c(x).cast("long")


def year_start(year: int) -> Column:
    return F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def in_year(ts: Column | str, year: int) -> Column:
    """Half-open range test, so the predicate reaches a partitioned or sorted scan."""
    t = _c(ts)
    return (t >= year_start(year)) & (t < year_start(year + 1))


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")
