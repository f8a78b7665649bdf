"""Time arithmetic on wall-clock timestamps (TIMESTAMP_NTZ).

Message times carry no time zone. Subtracting two TIMESTAMP_NTZ values gives a day-time
interval measured on the wall clock, so the results below never depend on the session
time zone or on clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """end - start as an exact count of microseconds; negative values kept, null if either is."""
    seconds = (end - start).cast("decimal(24,6)")
    return (seconds * F.lit(1000000)).cast("bigint")


def plus_micros(ts: Column, micros: Column) -> Column:
    """ts shifted by a number of microseconds."""
    return F.timestamp_add("MICROSECOND", micros, ts)


def truncating_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (Spark's `div`)."""
    return F.call_function("div", a, b)


def spread_time(start: Column, end: Column, pos: Column, n: Column) -> Column:
    """Time of sample `pos` (from 0) of `n`, spread evenly from start to end.

    start + (pos * span) div max(n - 1, 1) microseconds; a lone sample falls on the start,
    and a null time gives null.
    """
    span = micros_between(start, end)
    step = pos.cast("bigint") * span
    return plus_micros(start, truncating_div(step, F.greatest(n - F.lit(1), F.lit(1)).cast("bigint")))


def epoch() -> Column:
    """The start of 1970, as wall-clock time without a zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def down_to(micros: Column, unit: int) -> Column:
    """The last whole `unit` not after `micros`, also before 1970."""
    return micros - F.pmod(micros, F.lit(unit))
