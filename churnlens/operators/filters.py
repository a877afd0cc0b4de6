"""Row selections of the dashboards: start cohort, validity, customer and risk level.

The cohort filter is written as a half-open range on ``start_ts`` rather than
``year(start_ts) = y``, so the parquet reader can use it to skip row groups;
a ``None`` argument adds no predicate at all.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.lifecycle import validity_flags
from churnlens.rules import DEFAULT_RULES, RISK_LEVELS, Rules

_VALIDITY_FLAG = {"current": "is_current", "expiring": "is_expiring", "not_current": "is_ended"}


def _ts(d: _dt.date):
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def filter_period(df: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Contracts that started in ``year`` and, when given, in ``month``; missing starts drop out."""
    if month is None:
        lo, hi = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    else:
        lo = _dt.date(year, month, 1)
        hi = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return df.where((F.col("start_ts") >= _ts(lo)) & (F.col("start_ts") < _ts(hi)))


def filter_validity(
    df: DataFrame, as_of: _dt.date, validity: str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rows whose validity flag holds: current, expiring, or not_current (meaning ended).

    Uses the flag, not the exclusive bucket, so a future contract is in no
    selection although its bucket is not_current.
    """
    if validity is None:
        return df
    if validity not in _VALIDITY_FLAG:
        raise ValueError(f"validity must be one of {sorted(_VALIDITY_FLAG)}, got {validity!r}")
    return df.where(validity_flags(as_of, rules)[_VALIDITY_FLAG[validity]])


def filter_cohort(
    df: DataFrame,
    as_of: _dt.date,
    year: int,
    month: int | None = None,
    validity: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Start cohort of the overview: period then validity flag."""
    return filter_validity(filter_period(df, year, month), as_of, validity, rules)


def filter_customer(df: DataFrame, name: str | None = None, code: str | None = None) -> DataFrame:
    """Rows whose name and code equal the given text exactly; both must hold when both are given.

    Case, accents and spaces matter and a null never matches. A name shared by
    several customer ids selects all of them.
    """
    if name is not None:
        df = df.where(F.col("customer_name") == F.lit(name))
    if code is not None:
        df = df.where(F.col("customer_code") == F.lit(code))
    return df


def filter_risk(df: DataFrame, levels: Iterable[str] | None = None) -> DataFrame:
    """Rows whose ``risk_level`` is among ``levels``; all three by default, none for an empty set."""
    chosen = list(RISK_LEVELS if levels is None else levels)
    if not chosen:
        return df.where(F.lit(False))
    return df.where(F.col("risk_level").isin(chosen))


def selection_scope(df: DataFrame) -> DataFrame:
    """One row telling whether a selection holds exactly one customer and one contract.

    customers counts distinct non-null ids, contracts counts rows. A global
    aggregate: every task sends one partial row (with its partial set of ids).
    """
    return (
        df.agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("contracts"),
        )
        .withColumn("single_customer", F.col("customers") == 1)
        .withColumn("single_contract", F.col("contracts") == 1)
    )
