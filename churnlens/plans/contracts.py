"""Contract-level jobs: lifecycle, billing and risk per contract, and the dashboard selections."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import filters, overview
from churnlens.operators.lifecycle import status_counts, with_billing, with_lifecycle
from churnlens.operators.risk import with_risk
from churnlens.plans.common import DEFAULT_AS_OF, DEFAULT_YEAR, LIFECYCLE_CTES, contracts
from churnlens.rules import DEFAULT_RULES, Rules

CONTRACT_COLUMNS = (
    "row_id", "customer_id", "customer_code", "customer_name", "product", "unit_price", "devices",
    "start_ts", "end_ts", "loaded_at",
)


def contract_lifecycle(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every contract classified on ``as_of``: expiry days, status, flags, bucket, tenure, start period."""
    return with_lifecycle(contracts(spark, tables_dir), as_of, rules).select(
        "row_id", "customer_id", "days_to_expiry", "days_past_expiry", "status", "is_current",
        "is_expiring", "is_ended", "validity", "tenure_months", "start_year", "start_month",
    )


CONTRACT_LIFECYCLE_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT row_id, customer_id, days_to_expiry, days_past_expiry, status, is_current, is_expiring,
       is_ended, validity, tenure_months, start_year, start_month
FROM lc"""


def contract_billing(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billed months and total value of every contract."""
    return with_billing(contracts(spark, tables_dir), rules).select(
        "row_id", "customer_id", "billed_months", "contract_value"
    )


CONTRACT_BILLING_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT row_id, customer_id, billed_months, contract_value FROM lc"""


def contract_risk_level(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rule-based churn risk level and rank of every contract on ``as_of``."""
    return with_risk(contracts(spark, tables_dir), as_of, rules).select(
        "row_id", "customer_id", "risk_level", F.col("risk_rank").cast("int").alias("risk_rank")
    )


CONTRACT_RISK_LEVEL_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT row_id, customer_id, risk_level, risk_rank FROM risk"""


def lifecycle_status_counts(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Contracts per lifecycle status on ``as_of``; the counts add up to the table's rows."""
    return status_counts(contracts(spark, tables_dir), as_of, rules)


LIFECYCLE_STATUS_COUNTS_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT status, CAST(count(*) AS BIGINT) AS contracts FROM lc GROUP BY status"""


def cohort_contracts(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.date = DEFAULT_AS_OF,
    year: int = DEFAULT_YEAR,
    month: int | None = None,
    validity: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Contracts that started in ``year`` (and ``month``), kept by validity flag when given."""
    return filters.filter_cohort(contracts(spark, tables_dir), as_of, year, month, validity, rules).select(
        *CONTRACT_COLUMNS
    )


COHORT_CONTRACTS_SQL = """SELECT row_id, customer_id, customer_code, customer_name, product, unit_price,
       devices, start_ts, end_ts, loaded_at
FROM subscriptions
WHERE start_ts >= make_timestamp($year, 1, 1, 0, 0, 0)
  AND start_ts < make_timestamp($year + 1, 1, 1, 0, 0, 0)"""


def customer_selection(
    spark: SparkSession, tables_dir: str, customer_name: str | None = None, customer_code: str | None = None
) -> DataFrame:
    """Contracts of the customer(s) picked by exact name and/or code; none given keeps all."""
    return filters.filter_customer(contracts(spark, tables_dir), customer_name, customer_code).select(
        *CONTRACT_COLUMNS
    )


CUSTOMER_SELECTION_SQL = """SELECT row_id, customer_id, customer_code, customer_name, product, unit_price,
       devices, start_ts, end_ts, loaded_at
FROM subscriptions"""


def risk_filtered_contracts(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.date = DEFAULT_AS_OF,
    levels: Iterable[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Contracts whose risk level on ``as_of`` is among ``levels`` (None means all three)."""
    risked = with_risk(contracts(spark, tables_dir), as_of, rules)
    return filters.filter_risk(risked, levels).select(
        "row_id", "customer_id", "risk_level", F.col("risk_rank").cast("int").alias("risk_rank")
    )


RISK_FILTERED_CONTRACTS_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT row_id, customer_id, risk_level, risk_rank FROM risk WHERE risk_level IN ('high', 'medium', 'low')"""


def selection_scope(
    spark: SparkSession, tables_dir: str, customer_name: str | None = None, customer_code: str | None = None
) -> DataFrame:
    """Whether the picked rows hold exactly one customer and exactly one contract."""
    return filters.selection_scope(filters.filter_customer(contracts(spark, tables_dir), customer_name, customer_code))


SELECTION_SCOPE_SQL = """SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS contracts,
       count(DISTINCT customer_id) = 1 AS single_customer,
       count(*) = 1 AS single_contract
FROM subscriptions"""


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct start years over the whole table, ascending."""
    return overview.available_years(contracts(spark, tables_dir))


AVAILABLE_YEARS_SQL = """SELECT DISTINCT CAST(year(start_ts) AS INTEGER) AS start_year
FROM subscriptions WHERE start_ts IS NOT NULL ORDER BY 1"""


def customer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer_id, customer_name, customer_code) over the whole table, by name."""
    return overview.customer_directory(contracts(spark, tables_dir))


CUSTOMER_DIRECTORY_SQL = """SELECT DISTINCT customer_id, customer_name, customer_code FROM subscriptions
ORDER BY customer_name NULLS LAST, customer_id NULLS LAST, customer_code NULLS LAST"""
