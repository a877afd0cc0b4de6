"""Defaults and shared pieces of the jobs in ``churnlens.plans``.

A job is a function ``job(spark, tables_dir, **params) -> DataFrame`` that
reads the stored tables from ``tables_dir`` and returns a lazy result. Jobs
take their evaluation date and selections as keyword arguments; the defaults
below make a bare call reproducible.

Beside some jobs sits reference SQL (``*_SQL`` constants): the same result
stated as a plain query over the tables, used to test the Spark plan. The
templates take ``$as_of`` and similar parameters, filled by ``render_sql``.
"""

from __future__ import annotations

import datetime as _dt
from string import Template

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.lifecycle import with_billing, with_lifecycle
from churnlens.operators.risk import with_risk
from churnlens.rules import DEFAULT_RULES, Rules
from churnlens.sources.tables import read_subscriptions

# Evaluation date of a job called without one; fixed so that reruns agree.
DEFAULT_AS_OF = _dt.date(2025, 6, 15)
# Start year of the overview cohort when none is chosen.
DEFAULT_YEAR = 2025


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed contract table."""
    return read_subscriptions(spark, tables_dir)


def lifecycle_contracts(
    spark: SparkSession, tables_dir: str, as_of: _dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Contracts with lifecycle and billing columns on ``as_of``."""
    return with_billing(with_lifecycle(contracts(spark, tables_dir), as_of, rules), rules)


def risked_contracts(spark: SparkSession, tables_dir: str, as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contracts with lifecycle and risk columns on ``as_of``."""
    return with_risk(contracts(spark, tables_dir), as_of, rules)


def render_sql(template: str, **params) -> str:
    """Fill a reference SQL template; dates become SQL timestamp or date literals as text."""
    values = {}
    for key, value in params.items():
        if isinstance(value, _dt.date):
            values[key] = value.isoformat()
        elif value is None:
            values[key] = "NULL"
        else:
            values[key] = str(value)
    return Template(template).substitute(values)


def _floor_days(micros: str) -> str:
    day = "86400000000"
    return f"(({micros}) - ((({micros}) % {day}) + {day}) % {day}) // {day}"


# Reference form of the lifecycle, billing and risk columns, as CTEs named
# s0, s1, s2, lc and risk over a contract source. Later SQL selects from
# ``lc`` (lifecycle and billing) or ``risk`` (adds risk_level and risk_rank).
def lifecycle_ctes(as_of_sql: str = "TIMESTAMP '$as_of'", source: str = "subscriptions") -> str:
    """Reference lifecycle CTEs evaluated at ``as_of_sql`` over ``source``."""
    return f"""
s0 AS (
  SELECT *,
    datediff('microsecond', {as_of_sql}, end_ts) AS us_end,
    datediff('microsecond', start_ts, {as_of_sql}) AS us_start,
    datediff('microsecond', start_ts, end_ts) AS us_term,
    CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS price
  FROM {source}),
s1 AS (
  SELECT *,
    {_floor_days('us_end')} AS days_to_expiry,
    {_floor_days('-us_end')} AS days_past_expiry,
    {_floor_days('us_start')} AS tenure_days,
    {_floor_days('us_term')} AS term_days,
    coalesce(start_ts <= {as_of_sql} AND {as_of_sql} <= end_ts, false) AS is_current,
    coalesce({as_of_sql} > end_ts, false) AS is_ended
  FROM s0),
s2 AS (
  SELECT *,
    coalesce(days_to_expiry BETWEEN 0 AND 3, false) AS is_expiring,
    round_even(CAST(tenure_days AS DOUBLE) / 30.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0::DOUBLE AS tenure_months,
    CASE WHEN term_days IS NOT NULL
         THEN greatest(round_even(CAST(term_days AS DOUBLE) / 30.0::DOUBLE, 0) + 0.0::DOUBLE, 1.0::DOUBLE) END
      AS billed_months
  FROM s1),
lc AS (
  SELECT *,
    CASE WHEN is_current THEN 'active' WHEN is_expiring THEN 'expiring'
         WHEN days_past_expiry BETWEEN 1 AND 5 THEN 'lapsed' ELSE 'inactive' END AS status,
    CASE WHEN is_current THEN 'current' WHEN is_expiring THEN 'expiring' ELSE 'not_current' END AS validity,
    price * billed_months AS contract_value,
    CAST(year(start_ts) AS INTEGER) AS start_year,
    CAST(month(start_ts) AS INTEGER) AS start_month
  FROM s2),
risk AS (
  SELECT *,
    CASE WHEN status IN ('lapsed', 'inactive') THEN 'high' WHEN days_to_expiry <= 7 THEN 'high'
         WHEN tenure_months <= 2 THEN 'medium' ELSE 'low' END AS risk_level,
    CAST(CASE WHEN status IN ('lapsed', 'inactive') THEN 1 WHEN days_to_expiry <= 7 THEN 1
         WHEN tenure_months <= 2 THEN 2 ELSE 3 END AS INTEGER) AS risk_rank
  FROM lc)"""


# The lifecycle CTEs over the contract table at the template date ``$as_of``.
LIFECYCLE_CTES = lifecycle_ctes()
