"""Overview jobs: KPIs, profiles and breakdowns of a start cohort on an evaluation date.

Every job takes the cohort parameters of the dashboard: ``as_of``, ``year``
(required) and optional ``month``, ``validity``, ``customer_name`` and
``customer_code``. The cohort is built once per job as a lazy plan; Catalyst
prunes it to the columns each result needs and pushes the start-date range
into the parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import filters, overview
from churnlens.plans.common import DEFAULT_AS_OF, DEFAULT_YEAR, LIFECYCLE_CTES, lifecycle_contracts
from churnlens.rules import DEFAULT_RULES, Rules
from churnlens.session import output_path
from churnlens.sources.versions import publish


@dataclass(frozen=True)
class Cohort:
    """The overview's selection: evaluation date, start period, validity flag and customer."""

    as_of: _dt.date = DEFAULT_AS_OF
    year: int = DEFAULT_YEAR
    month: int | None = None
    validity: str | None = None
    customer_name: str | None = None
    customer_code: str | None = None


def cohort_frame(spark: SparkSession, tables_dir: str, cohort: Cohort, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cohort contracts with lifecycle and billing columns."""
    df = lifecycle_contracts(spark, tables_dir, cohort.as_of, rules)
    df = filters.filter_cohort(df, cohort.as_of, cohort.year, cohort.month, cohort.validity, rules)
    return filters.filter_customer(df, cohort.customer_name, cohort.customer_code)


def _cohort(spark, tables_dir, params) -> DataFrame:
    rules = params.pop("rules", DEFAULT_RULES)
    return cohort_frame(spark, tables_dir, Cohort(**params), rules)


def customer_profile(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per cohort customer: name, code and status of its first row, total value, first start, last end."""
    return overview.customer_profile(_cohort(spark, tables_dir, params))


def current_products(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per cohort customer: its current products in first-seen order, comma-joined."""
    return overview.current_products(_cohort(spark, tables_dir, params))


def latest_subscription(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per cohort customer: the latest known value of each contract field."""
    return overview.latest_subscription(_cohort(spark, tables_dir, params))


def customer_kpis(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Customers of the cohort, and how many hold a current contract."""
    return overview.customer_kpis(_cohort(spark, tables_dir, params))


def subscription_kpis(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Contracts of the cohort, and how many are current, expiring and ended."""
    return overview.subscription_kpis(_cohort(spark, tables_dir, params))


def current_revenue(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Total value of the cohort's current contracts."""
    return overview.current_revenue(_cohort(spark, tables_dir, params))


def average_tenure(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Average months since each cohort customer's earliest start."""
    as_of = params.get("as_of", DEFAULT_AS_OF)
    rules = params.get("rules", DEFAULT_RULES)
    return overview.average_tenure(_cohort(spark, tables_dir, params), as_of, rules)


def validity_distribution(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Contracts and share per validity bucket of the cohort."""
    return overview.validity_distribution(_cohort(spark, tables_dir, params))


def product_ranking(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Products of the cohort by number of contracts."""
    return overview.product_ranking(_cohort(spark, tables_dir, params))


def monthly_revenue(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Monthly contract value, starting customers and mean price of the cohort, gaps filled."""
    return overview.monthly_revenue(_cohort(spark, tables_dir, params))


def monthly_arpu(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Revenue per starting customer for each month of the cohort's monthly series."""
    return overview.monthly_arpu(overview.monthly_revenue(_cohort(spark, tables_dir, params)))


def subscription_listing(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The cohort's contracts with status and value, sorted by start."""
    return overview.subscription_listing(_cohort(spark, tables_dir, params))


def overview_outputs(
    spark: SparkSession, tables_dir: str, cohort: Cohort = Cohort(), rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Every table of the overview page, as named lazy DataFrames over one cohort plan.

    The start years cover the whole table; the directory covers the cohort
    before the customer pick, as the picker shows it. Profile and products
    are only meaningful when the cohort holds one customer; ``scope`` tells
    the caller whether it does. A caller rendering several outputs may
    ``persist`` the cohort first.
    """
    base = lifecycle_contracts(spark, tables_dir, cohort.as_of, rules)
    period = filters.filter_cohort(base, cohort.as_of, cohort.year, cohort.month, cohort.validity, rules)
    selected = filters.filter_customer(period, cohort.customer_name, cohort.customer_code)
    monthly = overview.monthly_revenue(selected)
    return {
        "kpis": overview.overview_kpis(selected, cohort.as_of, rules),
        "available_years": overview.available_years(base),
        "customer_directory": overview.customer_directory(period),
        "scope": filters.selection_scope(selected),
        "customer_profile": overview.customer_profile(selected),
        "current_products": overview.current_products(selected),
        "validity_distribution": overview.validity_distribution(selected),
        "product_ranking": overview.product_ranking(selected),
        "monthly_revenue": monthly,
        "monthly_arpu": overview.monthly_arpu(monthly),
        "subscription_listing": overview.subscription_listing(selected),
    }


def overview_report(spark: SparkSession, tables_dir: str, target: str | None = None, **params) -> DataFrame:
    """The overview's KPI row: customers, contracts, current revenue and average tenure.

    All tables of ``overview_outputs`` are published below ``target`` with it.
    """
    rules = params.pop("rules", DEFAULT_RULES)
    outputs = overview_outputs(spark, tables_dir, Cohort(**params), rules)
    return publish(spark, target or output_path(spark, "overview_report", tables_dir), outputs)["kpis"]


# Reference SQL of the overview jobs over the default cohort (start year $year).
_COHORT_CTE = f"""WITH {LIFECYCLE_CTES},
cohort AS (
  SELECT * FROM lc
  WHERE start_ts >= make_timestamp($year, 1, 1, 0, 0, 0) AND start_ts < make_timestamp($year + 1, 1, 1, 0, 0, 0))"""

CUSTOMER_PROFILE_SQL = f"""{_COHORT_CTE},
firsts AS (
  SELECT customer_id, customer_name, customer_code, status,
         row_number() OVER (PARTITION BY customer_id ORDER BY row_id) AS rn
  FROM cohort WHERE customer_id IS NOT NULL)
SELECT f.customer_id, f.customer_name, f.customer_code, f.status,
       coalesce(a.total_value, 0.0) AS total_value, a.first_start, a.last_end
FROM firsts f JOIN (
  SELECT customer_id, sum(CAST(contract_value AS DECIMAL(38,9)))::DOUBLE AS total_value, min(start_ts) AS first_start, max(end_ts) AS last_end
  FROM cohort WHERE customer_id IS NOT NULL GROUP BY customer_id) a USING (customer_id)
WHERE f.rn = 1"""

CURRENT_PRODUCTS_SQL = f"""{_COHORT_CTE},
firsts AS (
  SELECT customer_id, product, min(row_id) AS first_row FROM cohort
  WHERE customer_id IS NOT NULL AND is_current AND product IS NOT NULL GROUP BY customer_id, product),
lists AS (SELECT customer_id, string_agg(product, ', ' ORDER BY first_row) AS products FROM firsts GROUP BY customer_id)
SELECT c.customer_id, coalesce(l.products, 'No tiene productos vigentes') AS products
FROM (SELECT DISTINCT customer_id FROM cohort WHERE customer_id IS NOT NULL) c LEFT JOIN lists l USING (customer_id)"""

LATEST_SUBSCRIPTION_SQL = f"""{_COHORT_CTE}
SELECT customer_id,
  first(customer_code ORDER BY end_ts DESC NULLS LAST, row_id) FILTER (WHERE customer_code IS NOT NULL) AS customer_code,
  first(customer_name ORDER BY end_ts DESC NULLS LAST, row_id) FILTER (WHERE customer_name IS NOT NULL) AS customer_name,
  first(product ORDER BY end_ts DESC NULLS LAST, row_id) FILTER (WHERE product IS NOT NULL) AS product,
  first(price ORDER BY end_ts DESC NULLS LAST, row_id) FILTER (WHERE price IS NOT NULL) AS unit_price,
  first(devices ORDER BY end_ts DESC NULLS LAST, row_id) FILTER (WHERE devices IS NOT NULL) AS devices,
  first(start_ts ORDER BY end_ts DESC NULLS LAST, row_id) FILTER (WHERE start_ts IS NOT NULL) AS start_ts,
  first(end_ts ORDER BY end_ts DESC NULLS LAST, row_id) FILTER (WHERE end_ts IS NOT NULL) AS end_ts
FROM cohort WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_KPIS_SQL = f"""{_COHORT_CTE},
c AS (SELECT customer_id, bool_or(is_current) AS active FROM cohort WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(count(*) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_customers,
       CAST(count(*) - count(*) FILTER (WHERE active) AS BIGINT) AS inactive_customers
FROM c"""

SUBSCRIPTION_KPIS_SQL = f"""{_COHORT_CTE}
SELECT CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current,
       CAST(count(*) FILTER (WHERE is_expiring) AS BIGINT) AS expiring,
       CAST(count(*) FILTER (WHERE is_ended) AS BIGINT) AS ended
FROM cohort"""

CURRENT_REVENUE_SQL = f"""{_COHORT_CTE}
SELECT coalesce(sum(CAST(contract_value AS DECIMAL(38,9))) FILTER (WHERE is_current)::DOUBLE, 0.0) AS current_revenue FROM cohort"""

_TENURE_DAYS = "datediff('microsecond', first_start, TIMESTAMP '$as_of')"

AVERAGE_TENURE_SQL = f"""{_COHORT_CTE},
c AS (
  SELECT customer_id, min(start_ts) AS first_start FROM cohort WHERE customer_id IS NOT NULL GROUP BY customer_id),
d AS (
  SELECT (({_TENURE_DAYS}) - ((({_TENURE_DAYS}) % 86400000000) + 86400000000) % 86400000000) // 86400000000 AS days
  FROM c)
SELECT coalesce(round_even(CAST(sum(days) AS DOUBLE) / CAST(count(days) AS DOUBLE) / 30.0::DOUBLE * 10.0::DOUBLE, 0)
                / 10.0::DOUBLE + 0.0::DOUBLE, 0.0) AS average_tenure
FROM d"""

VALIDITY_DISTRIBUTION_SQL = f"""{_COHORT_CTE}
SELECT validity, CAST(count(*) AS BIGINT) AS contracts,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM cohort GROUP BY validity"""

PRODUCT_RANKING_SQL = f"""{_COHORT_CTE}
SELECT product, CAST(count(*) AS BIGINT) AS contracts FROM cohort WHERE product IS NOT NULL
GROUP BY product ORDER BY contracts DESC, product"""

MONTHLY_REVENUE_SQL = f"""{_COHORT_CTE},
m AS (
  SELECT last_day(start_ts) AS month_end, sum(CAST(contract_value AS DECIMAL(38,9)))::DOUBLE AS revenue,
         count(DISTINCT customer_id) AS customers, sum(CAST(price AS DECIMAL(38,9)))::DOUBLE / count(price) AS mean_unit_price
  FROM cohort WHERE start_ts IS NOT NULL GROUP BY 1),
cal AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                         INTERVAL 1 MONTH))) AS month_end
  FROM m)
SELECT cal.month_end, coalesce(m.revenue, 0.0)::DOUBLE AS revenue, CAST(coalesce(m.customers, 0) AS BIGINT) AS customers,
       m.mean_unit_price
FROM cal LEFT JOIN m USING (month_end) ORDER BY 1"""

MONTHLY_ARPU_SQL = f"""WITH mr AS ({MONTHLY_REVENUE_SQL})
SELECT month_end, CASE WHEN customers > 0
  THEN round_even(revenue / CAST(customers AS DOUBLE) * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE END AS arpu
FROM mr"""

SUBSCRIPTION_LISTING_SQL = f"""{_COHORT_CTE}
SELECT row_id, customer_id, customer_code, customer_name, product, status, unit_price, contract_value,
       start_ts, end_ts
FROM cohort ORDER BY start_ts NULLS LAST, row_id"""

OVERVIEW_REPORT_SQL = f"""{_COHORT_CTE},
c AS (
  SELECT customer_id, bool_or(is_current) AS active, min(start_ts) AS first_start
  FROM cohort WHERE customer_id IS NOT NULL GROUP BY customer_id),
d AS (
  SELECT active,
         (({_TENURE_DAYS}) - ((({_TENURE_DAYS}) % 86400000000) + 86400000000) % 86400000000) // 86400000000 AS days
  FROM c),
ck AS (
  SELECT CAST(count(*) AS BIGINT) AS total_customers, CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_customers,
         coalesce(round_even(CAST(sum(days) AS DOUBLE) / CAST(count(days) AS DOUBLE) / 30.0::DOUBLE * 10.0::DOUBLE, 0)
                  / 10.0::DOUBLE + 0.0::DOUBLE, 0.0) AS average_tenure
  FROM d),
sk AS (
  SELECT CAST(count(*) AS BIGINT) AS subscriptions,
         CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current,
         CAST(count(*) FILTER (WHERE is_expiring) AS BIGINT) AS expiring,
         CAST(count(*) FILTER (WHERE is_ended) AS BIGINT) AS ended,
         coalesce(sum(CAST(contract_value AS DECIMAL(38,9))) FILTER (WHERE is_current)::DOUBLE, 0.0) AS current_revenue
  FROM cohort)
SELECT total_customers, active_customers, total_customers - active_customers AS inactive_customers,
       subscriptions, current, expiring, ended, current_revenue, average_tenure
FROM ck CROSS JOIN sk"""
