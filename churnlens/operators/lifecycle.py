"""Per-contract lifecycle columns on an evaluation date.

Each function adds columns to a contract DataFrame with narrow, row-local
expressions, so Catalyst fuses them into the scan's code-generated stage and
prunes whatever a later step does not read. None of them shuffles.

Input columns are those of the typed contract table: ``start_ts`` and
``end_ts`` (zone-less timestamps; the end is inclusive), ``unit_price``
(price per 30-day month) and ``customer_id``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import as_of_literal, days_between, nan_to_null, round_half_even
from churnlens.rules import DEFAULT_RULES, Rules


def expiry_days(as_of: _dt.date) -> dict[str, Column]:
    """``days_to_expiry`` (evaluation date to end) and ``days_past_expiry`` (end to evaluation date)."""
    now = as_of_literal(as_of)
    return {
        "days_to_expiry": days_between(now, F.col("end_ts")),
        "days_past_expiry": days_between(F.col("end_ts"), now),
    }


def validity_flags(as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Three independent flags; each is false, never null, when a needed date is missing.

    is_current: start <= as_of <= end. is_expiring: 0 to ``expiring_days`` days
    to expiry, whether or not the contract has started. is_ended: as_of > end.
    The flags overlap and leave gaps on purpose: a running contract can be
    current and expiring, and a future one has no flag.
    """
    now = as_of_literal(as_of)
    to_expiry = days_between(now, F.col("end_ts"))
    return {
        "is_current": F.coalesce((F.col("start_ts") <= now) & (now <= F.col("end_ts")), F.lit(False)),
        "is_expiring": F.coalesce(to_expiry.between(0, rules.expiring_days), F.lit(False)),
        "is_ended": F.coalesce(now > F.col("end_ts"), F.lit(False)),
    }


def status_expr(as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> Column:
    """Lifecycle status; the first matching rule wins.

    active when current; expiring when 0 to ``expiring_days`` days to expiry
    (reachable only for future or undated starts, since a running contract is
    already active); lapsed 1 to ``grace_days`` days after the end; inactive
    otherwise, including every row with a missing date that matches nothing.
    """
    flags = validity_flags(as_of, rules)
    past = days_between(F.col("end_ts"), as_of_literal(as_of))
    return (
        F.when(flags["is_current"], "active")
        .when(flags["is_expiring"], "expiring")
        .when(past.between(1, rules.grace_days), "lapsed")
        .otherwise("inactive")
    )


def tenure_months_expr(as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> Column:
    """Months from start to the evaluation date, to one decimal, ties to even.

    Negative for future starts; keeps growing after the contract ends.
    """
    days = days_between(F.col("start_ts"), as_of_literal(as_of))
    return round_half_even(days / F.lit(float(rules.days_per_month)), 1)


def validity_bucket_expr(as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> Column:
    """Exclusive bucket from the flags: current, else expiring, else not_current."""
    flags = validity_flags(as_of, rules)
    return F.when(flags["is_current"], "current").when(flags["is_expiring"], "expiring").otherwise("not_current")


def with_lifecycle(df: DataFrame, as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add expiry days, status, validity flags and bucket, tenure and start period.

    Columns added: days_to_expiry, days_past_expiry, status, is_current,
    is_expiring, is_ended, validity, tenure_months, start_year, start_month.
    """
    cols = dict(expiry_days(as_of))
    cols["status"] = status_expr(as_of, rules)
    cols.update(validity_flags(as_of, rules))
    cols["validity"] = validity_bucket_expr(as_of, rules)
    cols["tenure_months"] = tenure_months_expr(as_of, rules)
    cols["start_year"] = F.year("start_ts")
    cols["start_month"] = F.month("start_ts")
    return df.withColumns(cols)


def billed_months_expr(rules: Rules = DEFAULT_RULES) -> Column:
    """Months billed: days from start to end over 30, ties to even, at least 1.

    Null when a date is missing (``greatest`` alone would turn null into 1).
    An end before the start bills one month.
    """
    months = round_half_even(days_between(F.col("start_ts"), F.col("end_ts")) / F.lit(float(rules.days_per_month)))
    return F.when(months.isNotNull(), F.greatest(months, F.lit(1.0)))


def contract_value_expr(rules: Rules = DEFAULT_RULES) -> Column:
    """Unit price times billed months; devices are no factor; NaN prices count as missing."""
    return nan_to_null(F.col("unit_price")) * billed_months_expr(rules)


def with_billing(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``billed_months`` and ``contract_value``; needs no evaluation date."""
    return df.withColumns(
        {"billed_months": billed_months_expr(rules), "contract_value": contract_value_expr(rules)}
    )


def status_counts(df: DataFrame, as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contracts per lifecycle status that occurs; counts add up to the row count.

    A four-key aggregate: each task pre-aggregates its rows, so only a handful
    of partial counts per task cross the network.
    """
    return (
        df.select(status_expr(as_of, rules).alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
