"""Column-level building blocks: day arithmetic, rounding and lenient text typing."""

from churnlens.functions.dates import (
    as_of_literal,
    days_between,
    epoch_micros,
    floor_div,
    micros_between,
    month_end,
    nan_to_null,
    round_half_even,
    time_of_day,
)
from churnlens.functions.numbers import exact_avg, exact_parts, exact_sum, exact_total

__all__ = [
    "as_of_literal",
    "days_between",
    "epoch_micros",
    "exact_avg",
    "exact_parts",
    "exact_sum",
    "exact_total",
    "floor_div",
    "micros_between",
    "month_end",
    "nan_to_null",
    "round_half_even",
    "time_of_day",
]
