"""Date arithmetic on zone-less timestamps, as JVM-side column expressions.

Every function here returns a ``Column`` built from Spark built-ins, so it
stays inside whole-stage code generation and never needs a Python worker.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_of_literal(as_of: _dt.date | _dt.datetime | str | Column) -> Column:
    """An evaluation date as a ``timestamp_ntz`` literal at midnight.

    Taking the date as a literal lets Catalyst fold every comparison with it
    into constants, so the date costs nothing per row. A ``Column`` of dates
    (one evaluation date per row, as when many saved selections are evaluated
    in one job) is cast to midnight instead.
    """
    if isinstance(as_of, Column):
        return F.to_date(as_of).cast("timestamp_ntz")
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")


def micros_between(a: Column, b: Column) -> Column:
    """Exact microseconds from ``a`` to ``b`` as a ``bigint``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", a, b)


def floor_div(x: Column, divisor: int) -> Column:
    """Integer floor division that is exact for any ``bigint``.

    Dividing the raw value as a double could round a span of centuries
    (open-ended contracts end in 9999) across a day boundary, so subtract the
    positive remainder first: the numerator is then a whole multiple of the
    divisor, and a correctly rounded division of it is the exact quotient.
    """
    return ((x - F.pmod(x, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def time_of_day(ts: Column) -> Column:
    """Time elapsed since midnight of ``ts``'s own day, as a day-time interval."""
    return ts - F.to_date(ts).cast("timestamp_ntz")


def days_between(a: Column, b: Column) -> Column:
    """Whole days from ``a`` to ``b``, rounded down; time of day counts.

    Yesterday at noon to today at midnight is 0 days, and today at midnight
    to yesterday at noon is -1. Null when either side is null. Computed as
    the calendar-day difference, less one when ``b``'s time of day is earlier
    than ``a``'s: exact for any span, free of time zones, and cheaper than
    dividing a microsecond difference.
    """
    calendar_days = F.datediff(F.to_date(b), F.to_date(a))
    return (calendar_days - F.when(time_of_day(b) < time_of_day(a), 1).otherwise(0)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return micros_between(F.expr(_EPOCH), ts)


def month_end(ts: Column) -> Column:
    """Last calendar day of the month of ``ts`` as a ``date``."""
    return F.last_day(F.to_date(ts))


def round_half_even(x: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, ties to even, as scale, ``rint`` and unscale.

    ``round`` in Spark goes half up and ``bround`` works on the decimal value,
    which differs on inputs like 1.015; scaling then ``rint`` rounds the binary
    value the way column libraries on NumPy do. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def nan_to_null(x: Column) -> Column:
    """A double column with NaN replaced by null, so aggregates and sorts skip it."""
    return F.when(~F.isnan(x), x)
