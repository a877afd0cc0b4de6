"""Order-independent sums and means of money columns.

A sum of doubles depends on the order its terms are added, which on a
cluster depends on partitioning; rounded figures (revenue per customer to the
cent) could then flip between runs. Summing the values as decimals is exact,
so the total is the same however the rows are split, and converting once at
the end gives one well-defined double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type of exact money sums: 29 integer digits and 9 decimals.
MONEY_DECIMAL = "decimal(38,9)"


# Amounts from here on are summed as doubles: a decimal sum could not hold many of them.
LARGEST_EXACT = 1e15


def exact_parts(x: Column) -> tuple[Column, Column]:
    """What of a double column is added exactly, and what as doubles; each null where the other counts.

    Larger amounts than any real price (a damaged cell, say) are added as
    doubles, so they count and cannot stop the job.
    """
    usual = F.abs(x) < LARGEST_EXACT
    return F.when(usual, x).cast(MONEY_DECIMAL), F.when(~usual & ~F.isnan(x), x)


def exact_total(exact: Column, rest: Column) -> Column:
    """The sums of both parts as one double; null when there was no value."""
    exact = exact.cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def exact_sum(x: Column) -> Column:
    """Sum of a double column computed exactly on its 9-decimal values; null when no value."""
    return exact_total(*map(F.sum, exact_parts(x)))


def exact_avg(x: Column) -> Column:
    """Mean of the non-null values: exact sum over count; null when no value."""
    return exact_sum(x) / F.count(x)
