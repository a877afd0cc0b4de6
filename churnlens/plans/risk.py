"""Risk jobs: worst risk per customer, counts and distribution, and the retention work list.

Risk counts and the distribution use the whole table on purpose: the risk
level and customer filters only narrow the box statistics, the product table
and the intervention list.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import filters, risk, timeline
from churnlens.operators.broadcast import bounded_broadcast
from churnlens.plans.common import DEFAULT_AS_OF, LIFECYCLE_CTES, contracts, lifecycle_ctes, risked_contracts
from churnlens.rules import DEFAULT_RULES, Rules
from churnlens.session import output_path
from churnlens.sources.tables import read_requests
from churnlens.sources.versions import publish

# Earlier evaluation date of the risk transition matrix when none is given.
DEFAULT_TRANSITION_FROM = _dt.date(2024, 6, 15)


def customer_risk(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each customer's worst risk over all of its contracts on ``as_of``."""
    return risk.customer_risk_on(contracts(spark, tables_dir), as_of, rules)


CUSTOMER_RISK_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT customer_id, CAST(min(risk_rank) AS INTEGER) AS risk_rank,
       CASE min(risk_rank) WHEN 1 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS risk_level
FROM risk WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def risk_kpis(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers evaluated and how many are at high, medium and low worst risk."""
    return risk.risk_kpis(risk.customer_risk_on(contracts(spark, tables_dir), as_of, rules))


RISK_KPIS_SQL = f"""WITH cr AS ({CUSTOMER_RISK_SQL})
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE risk_rank = 1) AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE risk_rank = 2) AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE risk_rank = 3) AS BIGINT) AS low
FROM cr"""


def risk_distribution(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Customers and share per worst risk level, most customers first."""
    return risk.risk_distribution(risk.customer_risk_on(contracts(spark, tables_dir), as_of, rules))


RISK_DISTRIBUTION_SQL = f"""WITH cr AS ({CUSTOMER_RISK_SQL})
SELECT risk_level, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM cr GROUP BY risk_level ORDER BY customers DESC, risk_level"""


def selected_risk_rows(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.date = DEFAULT_AS_OF,
    levels: Iterable[str] | None = None,
    customer_name: str | None = None,
    customer_code: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Contracts with risk columns, narrowed by risk level and by customer."""
    rows = risked_contracts(spark, tables_dir, as_of, rules)
    return filters.filter_customer(filters.filter_risk(rows, levels), customer_name, customer_code)


def tenure_by_risk(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Box-plot statistics of contract tenure per risk level of the selected contracts."""
    return risk.tenure_box_stats(selected_risk_rows(spark, tables_dir, **params))


TENURE_BY_RISK_SQL = f"""WITH {LIFECYCLE_CTES},
v AS (
  SELECT risk_level, tenure_months AS t,
         row_number() OVER (PARTITION BY risk_level ORDER BY tenure_months) AS i,
         count(*) OVER (PARTITION BY risk_level) AS n
  FROM risk WHERE tenure_months IS NOT NULL),
p AS (SELECT * FROM (VALUES ('q1', 0.25), ('median', 0.5), ('q3', 0.75)) AS p(name, p)),
h AS (
  SELECT DISTINCT risk_level, n, name, least(greatest(n * p + 0.5, 1.0), n) AS h FROM v CROSS JOIN p),
q AS (
  SELECT h.risk_level, h.name,
         any_value(CASE WHEN v.i = floor(h.h) THEN v.t END) +
         (h.h - floor(h.h)) * (any_value(CASE WHEN v.i = least(floor(h.h) + 1, h.n) THEN v.t END)
                               - any_value(CASE WHEN v.i = floor(h.h) THEN v.t END)) AS value
  FROM h JOIN v ON v.risk_level = h.risk_level AND (v.i = floor(h.h) OR v.i = least(floor(h.h) + 1, h.n))
  GROUP BY h.risk_level, h.name, h.h, h.n),
s AS (
  SELECT risk_level,
         max(value) FILTER (WHERE name = 'q1') AS q1,
         max(value) FILTER (WHERE name = 'median') AS median,
         max(value) FILTER (WHERE name = 'q3') AS q3
  FROM q GROUP BY risk_level)
SELECT v.risk_level, CAST(count(*) AS BIGINT) AS contracts, min(t) AS min_tenure, any_value(s.q1) AS q1,
       any_value(s.median) AS median, any_value(s.q3) AS q3, max(t) AS max_tenure,
       min(t) FILTER (WHERE t >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(t) FILTER (WHERE t <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE t < s.q1 - 1.5 * (s.q3 - s.q1) OR t > s.q3 + 1.5 * (s.q3 - s.q1)) AS BIGINT)
         AS outliers
FROM v JOIN s USING (risk_level) GROUP BY v.risk_level"""


def high_risk_products(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per product, distinct customers holding a high-risk contract among the selected contracts."""
    return risk.high_risk_products(selected_risk_rows(spark, tables_dir, **params))


HIGH_RISK_PRODUCTS_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT product, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM risk WHERE risk_level = 'high' AND product IS NOT NULL GROUP BY product ORDER BY customers DESC, product"""


def intervention_list(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Selected contracts for retention work, highest risk and longest expired first."""
    return risk.intervention_list(selected_risk_rows(spark, tables_dir, **params))


INTERVENTION_LIST_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT row_id, customer_id, customer_name, product, status, start_ts, end_ts, days_to_expiry, tenure_months,
       risk_level, risk_rank
FROM risk ORDER BY risk_rank, days_to_expiry NULLS LAST, row_id"""


def top_urgent_interventions(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, k: int = 1000, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The first ``k`` contracts of the whole table's intervention list, numbered."""
    return risk.top_interventions(risked_contracts(spark, tables_dir, as_of, rules), k)


TOP_URGENT_INTERVENTIONS_SQL = f"""WITH il AS ({INTERVENTION_LIST_SQL})
SELECT CAST(row_number() OVER (ORDER BY risk_rank, days_to_expiry NULLS LAST, row_id) AS INTEGER) AS position, *
FROM il ORDER BY position LIMIT $k"""


def risk_outputs(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.date = DEFAULT_AS_OF,
    levels: Iterable[str] | None = None,
    customer_name: str | None = None,
    customer_code: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Every table of the risk page as named lazy DataFrames.

    Counts and distribution cover all customers and ignore the filters; one
    old expired contract makes a customer high even after a renewal. Box
    statistics, products and the intervention list use the filtered rows.
    """
    rows = risked_contracts(spark, tables_dir, as_of, rules)
    customers = risk.customer_risk_on(contracts(spark, tables_dir), as_of, rules)
    selected = filters.filter_customer(filters.filter_risk(rows, levels), customer_name, customer_code)
    return {
        "intervention_list": risk.intervention_list(selected),
        "risk_kpis": risk.risk_kpis(customers),
        "risk_distribution": risk.risk_distribution(customers),
        "tenure_by_risk": risk.tenure_box_stats(selected),
        "high_risk_products": risk.high_risk_products(selected),
    }


def risk_report(spark: SparkSession, tables_dir: str, target: str | None = None, **params) -> DataFrame:
    """The risk page's intervention list; all tables of ``risk_outputs`` are published below ``target`` with it."""
    outputs = risk_outputs(spark, tables_dir, **params)
    return publish(spark, target or output_path(spark, "risk_report", tables_dir), outputs)["intervention_list"]


RISK_REPORT_SQL = INTERVENTION_LIST_SQL


def product_risk_mix(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Contracts and distinct customers per product and risk level."""
    return (
        risked_contracts(spark, tables_dir, as_of, rules)
        .where(F.col("product").isNotNull())
        .groupBy("product", "risk_level")
        .agg(F.count(F.lit(1)).alias("contracts"), F.count_distinct("customer_id").alias("customers"))
    )


PRODUCT_RISK_MIX_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT product, risk_level, CAST(count(*) AS BIGINT) AS contracts, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM risk WHERE product IS NOT NULL GROUP BY product, risk_level"""


def risk_transition_matrix(
    spark: SparkSession,
    tables_dir: str,
    as_of_from: _dt.date = DEFAULT_TRANSITION_FROM,
    as_of_to: _dt.date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Customers per (worst level on the first date, worst level on the second date).

    Both ranks come from one scan and one per-customer aggregate of the
    contract dates (latest start, earliest end), so no join of two customer
    tables is needed and no risk rule runs per contract.
    """
    if rules.expiring_days > rules.urgent_days:
        rows = contracts(spark, tables_dir).where(F.col("customer_id").isNotNull()).select(
            "customer_id",
            risk.risk_columns(as_of_from, rules)["risk_rank"].alias("rank_from"),
            risk.risk_columns(as_of_to, rules)["risk_rank"].alias("rank_to"),
        )
        per_customer = rows.groupBy("customer_id").agg(F.min("rank_from").alias("f"), F.min("rank_to").alias("t"))
    else:
        per_customer = timeline.customer_spans(contracts(spark, tables_dir)).select(
            timeline.worst_rank_on(as_of_from, rules).alias("f"), timeline.worst_rank_on(as_of_to, rules).alias("t"))
    return (
        per_customer.groupBy(risk.level_of_rank(F.col("f")).alias("from_level"),
                             risk.level_of_rank(F.col("t")).alias("to_level"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


RISK_TRANSITION_MATRIX_SQL = f"""WITH
f AS (WITH {lifecycle_ctes("TIMESTAMP '$as_of_from'")}
      SELECT customer_id, min(risk_rank) AS r FROM risk WHERE customer_id IS NOT NULL GROUP BY customer_id),
t AS (WITH {lifecycle_ctes("TIMESTAMP '$as_of_to'")}
      SELECT customer_id, min(risk_rank) AS r FROM risk WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CASE f.r WHEN 1 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS from_level,
       CASE t.r WHEN 1 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS to_level,
       CAST(count(*) AS BIGINT) AS customers
FROM f JOIN t USING (customer_id) GROUP BY 1, 2"""


def _level_selected(levels: F.Column, level: str) -> F.Column:
    return F.when(levels.isNull(), F.lit(True)).otherwise(F.array_contains(levels, level))


def risk_kpis_per_request(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Risk counts and intervention-list size for every saved dashboard selection.

    Counts at each request's date come from the risk timelines (one pass over
    the contracts for all dates). The list size of a request without a
    customer filter is the sum of its levels' contract counts at its date;
    requests naming a customer join only that customer's contracts, by an
    equality join on the name or code against the size-checked, broadcast
    requests.
    """
    requests = read_requests(spark, tables_dir)
    rows = contracts(spark, tables_dir)
    dates = requests.select("as_of").distinct()
    customer_counts = timeline.customer_risk_counts_at(rows, dates, rules)
    contract_counts = timeline.contract_risk_counts_at(rows, dates, rules).select(
        "as_of", F.col("high").alias("c_high"), F.col("medium").alias("c_medium"), F.col("low").alias("c_low")
    )
    levels = F.col("risk_levels")
    unfiltered = (
        requests.where(F.col("customer_name").isNull() & F.col("customer_code").isNull())
        .join(contract_counts, "as_of")
        .select(
            "request_id",
            sum(
                F.when(_level_selected(levels, lvl), F.col(f"c_{lvl}")).otherwise(F.lit(0))
                for lvl in ("high", "medium", "low")
            ).alias("selected_contracts"),
        )
    )
    named = bounded_broadcast(
        requests.where(F.col("customer_name").isNotNull() | F.col("customer_code").isNotNull()).select(
            "request_id", F.col("as_of").alias("req_as_of"), F.col("customer_name").alias("req_name"),
            F.col("customer_code").alias("req_code"), F.col("risk_levels").alias("req_levels"),
        )
    )
    by_name = rows.join(named, (F.col("customer_name") == F.col("req_name"))
                        & (F.col("req_code").isNull() | (F.col("customer_code") == F.col("req_code"))))
    by_code = rows.join(named, F.col("req_name").isNull() & (F.col("customer_code") == F.col("req_code")))
    matched = by_name.unionByName(by_code)
    level = risk.risk_columns(F.col("req_as_of"), rules)["risk_level"]
    picked = matched.where(
        F.when(F.col("req_levels").isNull(), F.lit(True)).otherwise(F.array_contains(F.col("req_levels"), level))
    )
    named_counts = picked.groupBy("request_id").agg(F.count(F.lit(1)).alias("selected_contracts"))
    selected = unfiltered.unionByName(named_counts)
    return (
        requests.select("request_id", "as_of")
        .join(customer_counts, "as_of")
        .join(selected, "request_id", "left")
        .select("request_id", "customers", "high", "medium", "low",
                F.coalesce("selected_contracts", F.lit(0)).cast("bigint").alias("selected_contracts"))
    )


RISK_KPIS_PER_REQUEST_SQL = f"""WITH {lifecycle_ctes(
    "req_as_of",
    "(SELECT s.*, r.request_id, CAST(r.as_of AS TIMESTAMP) AS req_as_of, r.customer_name AS req_name, "
    "r.customer_code AS req_code, r.risk_levels AS req_levels FROM subscriptions s CROSS JOIN report_requests r)",
)},
cust AS (
  SELECT request_id, customer_id, min(risk_rank) AS r FROM risk WHERE customer_id IS NOT NULL
  GROUP BY request_id, customer_id),
k AS (
  SELECT request_id, CAST(count(*) AS BIGINT) AS customers,
         CAST(count(*) FILTER (WHERE r = 1) AS BIGINT) AS high,
         CAST(count(*) FILTER (WHERE r = 2) AS BIGINT) AS medium,
         CAST(count(*) FILTER (WHERE r = 3) AS BIGINT) AS low
  FROM cust GROUP BY request_id),
sel AS (
  SELECT request_id, CAST(count(*) AS BIGINT) AS n FROM risk
  WHERE (req_name IS NULL OR customer_name = req_name) AND (req_code IS NULL OR customer_code = req_code)
    AND (req_levels IS NULL OR list_contains(req_levels, risk_level))
  GROUP BY request_id)
SELECT r.request_id, coalesce(k.customers, 0) AS customers, coalesce(k.high, 0) AS high,
       coalesce(k.medium, 0) AS medium, coalesce(k.low, 0) AS low,
       CAST(coalesce(sel.n, 0) AS BIGINT) AS selected_contracts
FROM report_requests r LEFT JOIN k USING (request_id) LEFT JOIN sel USING (request_id)"""
