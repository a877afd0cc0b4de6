"""Trend and summary jobs over the whole contract table.

Customer summaries, monthly revenue by product, churn by start cohort,
status counts at every month end, the overview KPIs of every saved dashboard
selection, and cheap approximate variants of the distinct counts, quantiles
and top products for exploratory use on very large tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import as_of_literal, days_between, exact_sum, month_end
from churnlens.operators import timeline
from churnlens.operators.lifecycle import validity_flags, with_billing
from churnlens.operators.broadcast import bounded_broadcast
from churnlens.operators.overview import overview_kpis
from churnlens.operators.risk import level_of_rank, with_risk
from churnlens.plans.common import DEFAULT_AS_OF, LIFECYCLE_CTES, contracts, lifecycle_ctes
from churnlens.rules import DEFAULT_RULES, Rules
from churnlens.sources.tables import read_requests


def customer_summary(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One wide row per customer: contracts, products, value, date range, worst risk, churn.

    Two aggregates instead of a distinct count: rows first collapse per
    (customer, product), which also pre-aggregates a customer with very many
    contracts, then per customer.
    """
    rows = with_billing(with_risk(contracts(spark, tables_dir), as_of, rules), rules)
    per_product = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product")
        .agg(
            F.count(F.lit(1)).alias("n"),
            exact_sum(F.col("contract_value")).alias("value"),
            F.min("start_ts").alias("first_start"),
            F.max("end_ts").alias("last_end"),
            F.min("risk_rank").alias("rank"),
            F.bool_and(F.col("status").isin("lapsed", "inactive")).alias("churned"),
        )
    )
    return per_product.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("contracts"),
        F.count("product").cast("bigint").alias("products"),
        F.coalesce(exact_sum(F.col("value")), F.lit(0.0)).alias("total_value"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
        level_of_rank(F.min("rank")).alias("risk_level"),
        F.bool_and("churned").cast("int").alias("churn"),
    )


CUSTOMER_SUMMARY_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT customer_id, CAST(count(*) AS BIGINT) AS contracts, CAST(count(DISTINCT product) AS BIGINT) AS products,
       coalesce(sum(CAST(contract_value AS DECIMAL(38,9)))::DOUBLE, 0.0) AS total_value,
       min(start_ts) AS first_start, max(end_ts) AS last_end,
       CASE min(risk_rank) WHEN 1 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS risk_level,
       CAST(bool_and(status IN ('lapsed', 'inactive')) AS INTEGER) AS churn
FROM risk WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def monthly_revenue_by_product(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contract value, contracts and starting customers per start month and product."""
    rows = with_billing(contracts(spark, tables_dir), rules)
    return (
        rows.where(F.col("start_ts").isNotNull() & F.col("product").isNotNull())
        .groupBy(month_end(F.col("start_ts")).alias("month_end"), "product")
        .agg(
            F.coalesce(exact_sum(F.col("contract_value")), F.lit(0.0)).alias("revenue"),
            F.count(F.lit(1)).alias("contracts"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


MONTHLY_REVENUE_BY_PRODUCT_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT last_day(start_ts) AS month_end, product,
       coalesce(sum(CAST(contract_value AS DECIMAL(38,9)))::DOUBLE, 0.0) AS revenue,
       CAST(count(*) AS BIGINT) AS contracts, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM lc WHERE start_ts IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2"""


def start_cohort_churn(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Churn rate of customers by the year of their first contract start."""
    rows = with_risk(contracts(spark, tables_dir), as_of, rules)
    per_customer = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("start_ts").alias("first_start"),
             F.bool_and(F.col("status").isin("lapsed", "inactive")).cast("int").alias("churn"))
        .where(F.col("first_start").isNotNull())
    )
    return (
        per_customer.groupBy(F.year("first_start").alias("first_start_year"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("churn").cast("bigint").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("customers"))
    )


START_COHORT_CHURN_SQL = f"""WITH {LIFECYCLE_CTES},
c AS (
  SELECT customer_id, min(start_ts) AS first_start, CAST(bool_and(status IN ('lapsed', 'inactive')) AS INTEGER) AS churn
  FROM lc WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(year(first_start) AS INTEGER) AS first_start_year, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(churn) AS BIGINT) AS churned, CAST(sum(churn) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS churn_rate
FROM c WHERE first_start IS NOT NULL GROUP BY 1"""


def month_ends(spark: SparkSession, first_month: str, last_month: str) -> DataFrame:
    """One row per month end from ``first_month`` to ``last_month`` (``yyyy-MM``), column ``as_of``."""
    months = F.sequence(F.to_date(F.lit(f"{first_month}-01")), F.to_date(F.lit(f"{last_month}-01")),
                        F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(months).alias("month_start")).select(
        F.last_day("month_start").alias("as_of")
    )


def monthly_status_snapshots(spark: SparkSession, tables_dir: str, first_month: str = "2019-01",
                             last_month: str = "2026-12", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lifecycle status counts at every month end of the range, from one pass over the contracts."""
    return timeline.status_counts_at(contracts(spark, tables_dir), month_ends(spark, first_month, last_month), rules)


MONTHLY_STATUS_SNAPSHOTS_SQL = f"""WITH {lifecycle_ctes(
    "m_as_of",
    "(SELECT s.*, m.as_of AS snapshot, CAST(m.as_of AS TIMESTAMP) AS m_as_of FROM subscriptions s CROSS JOIN "
    "(SELECT last_day(unnest(generate_series(DATE '$first_month-01', DATE '$last_month-01', INTERVAL 1 MONTH))) "
    "AS as_of) m)",
)}
SELECT snapshot AS as_of, status, CAST(count(*) AS BIGINT) AS contracts FROM lc GROUP BY 1, 2"""


def overview_kpis_per_request(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The overview KPI row of every saved dashboard selection, in one job.

    Contracts meet the selections of their start year by an equality join on
    the year against the size-checked, broadcast selections; month, validity
    (at each selection's own date) and customer filters are join conditions.
    The KPI block then aggregates per (selection, customer) and per
    selection, as for a single overview; empty selections get zeros.
    """
    req = read_requests(spark, tables_dir)
    picks = bounded_broadcast(req.select(
        "request_id", F.col("as_of").alias("req_as_of"), F.col("year").alias("req_year"),
        F.col("month").alias("req_month"), F.col("validity").alias("req_validity"),
        F.col("customer_name").alias("req_name"), F.col("customer_code").alias("req_code"),
    ))
    rows = with_billing(contracts(spark, tables_dir), rules).withColumn("start_year", F.year("start_ts"))
    cond = (
        (F.col("start_year") == F.col("req_year"))
        & (F.col("req_month").isNull() | (F.month("start_ts") == F.col("req_month")))
        & (F.col("req_name").isNull() | (F.col("customer_name") == F.col("req_name")))
        & (F.col("req_code").isNull() | (F.col("customer_code") == F.col("req_code")))
    )
    flags = validity_flags(F.col("req_as_of"), rules)
    chosen = (
        F.when(F.col("req_validity") == "current", flags["is_current"])
        .when(F.col("req_validity") == "expiring", flags["is_expiring"])
        .when(F.col("req_validity") == "not_current", flags["is_ended"])
        .otherwise(F.col("req_validity").isNull())
    )
    cohort = rows.join(picks, cond).withColumns(flags).where(chosen)
    block = overview_kpis(cohort, F.col("req_as_of"), rules, keys=("request_id", "req_as_of"))
    zero = F.lit(0).cast("bigint")
    counts = ("total_customers", "active_customers", "inactive_customers", "subscriptions", "current", "expiring",
              "ended")
    return req.select("request_id").join(block.drop("req_as_of"), "request_id", "left").select(
        "request_id",
        *[F.coalesce(c, zero).alias(c) for c in counts],
        F.coalesce("current_revenue", F.lit(0.0)).alias("current_revenue"),
        F.coalesce("average_tenure", F.lit(0.0)).alias("average_tenure"),
    )


_REQUEST_COHORT = (
    "(SELECT s.*, r.request_id, CAST(r.as_of AS TIMESTAMP) AS req_as_of, r.validity AS req_validity "
    "FROM subscriptions s JOIN report_requests r ON year(s.start_ts) = r.year "
    "AND (r.month IS NULL OR month(s.start_ts) = r.month) "
    "AND (r.customer_name IS NULL OR s.customer_name = r.customer_name) "
    "AND (r.customer_code IS NULL OR s.customer_code = r.customer_code))"
)

OVERVIEW_KPIS_PER_REQUEST_SQL = f"""WITH {lifecycle_ctes("req_as_of", _REQUEST_COHORT)},
cohort AS (
  SELECT * FROM lc WHERE req_validity IS NULL OR (req_validity = 'current' AND is_current)
    OR (req_validity = 'expiring' AND is_expiring) OR (req_validity = 'not_current' AND is_ended)),
cust AS (
  SELECT request_id, any_value(req_as_of) AS req_as_of, bool_or(is_current) AS active, min(start_ts) AS first_start
  FROM cohort WHERE customer_id IS NOT NULL GROUP BY request_id, customer_id),
d AS (
  SELECT request_id, active,
    (datediff('microsecond', first_start, req_as_of) - ((datediff('microsecond', first_start, req_as_of) % 86400000000)
      + 86400000000) % 86400000000) // 86400000000 AS days
  FROM cust),
ck AS (
  SELECT request_id, count(*) AS total_customers, count(*) FILTER (WHERE active) AS active_customers,
         round_even(CAST(sum(days) AS DOUBLE) / CAST(count(days) AS DOUBLE) / 30.0::DOUBLE * 10.0::DOUBLE, 0)
           / 10.0::DOUBLE + 0.0::DOUBLE AS average_tenure
  FROM d GROUP BY request_id),
sk AS (
  SELECT request_id, count(*) AS subscriptions, count(*) FILTER (WHERE is_current) AS current,
         count(*) FILTER (WHERE is_expiring) AS expiring, count(*) FILTER (WHERE is_ended) AS ended,
         sum(CAST(contract_value AS DECIMAL(38,9))) FILTER (WHERE is_current)::DOUBLE AS current_revenue
  FROM cohort GROUP BY request_id)
SELECT r.request_id, CAST(coalesce(total_customers, 0) AS BIGINT) AS total_customers,
       CAST(coalesce(active_customers, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(total_customers, 0) - coalesce(active_customers, 0) AS BIGINT) AS inactive_customers,
       CAST(coalesce(subscriptions, 0) AS BIGINT) AS subscriptions, CAST(coalesce(current, 0) AS BIGINT) AS current,
       CAST(coalesce(expiring, 0) AS BIGINT) AS expiring, CAST(coalesce(ended, 0) AS BIGINT) AS ended,
       coalesce(current_revenue, 0.0) AS current_revenue, coalesce(average_tenure, 0.0) AS average_tenure
FROM report_requests r LEFT JOIN ck USING (request_id) LEFT JOIN sk USING (request_id)"""


def approx_monthly_distinct_customers(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct customers starting a contract each month (HyperLogLog++).

    Each task keeps one small sketch per month instead of shuffling every
    (month, customer) pair, so the cost is one scan whatever the customer count.
    """
    return (
        contracts(spark, tables_dir).where(F.col("start_ts").isNotNull())
        .groupBy(month_end(F.col("start_ts")).alias("month_end"))
        .agg(F.approx_count_distinct("customer_id", rsd=relative_error).cast("bigint").alias("approx_customers"))
    )


def approx_tenure_quantiles_by_risk(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                                    accuracy: int = 10_000, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quartiles of contract tenure per risk level from mergeable quantile sketches.

    The rank error is at most n / ``accuracy``; the exact count comes along.
    """
    rows = with_risk(contracts(spark, tables_dir), as_of, rules).where(F.col("tenure_months").isNotNull())
    q = F.percentile_approx("tenure_months", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("risk_level").agg(F.count(F.lit(1)).alias("contracts"), q.alias("q")).select(
        "risk_level", "contracts", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def approx_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most contracted products with their counts, in one pass.

    Product names are few next to the rows, so every task pre-aggregates its
    rows into a handful of (product, count) pairs before the shuffle, and the
    final top-k is a take-ordered over those pairs; the counts come out exact,
    which is within any error bound asked of an estimate.
    """
    return (
        contracts(spark, tables_dir).where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("approx_contracts"))
        .orderBy(F.desc("approx_contracts"), "product")
        .limit(k)
    )


def monthly_risk_snapshots(spark: SparkSession, tables_dir: str, first_month: str = "2019-01",
                           last_month: str = "2026-12", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers at each worst risk level at every month end of the range, from one pass.

    The risk twin of ``monthly_status_snapshots``: each customer becomes two
    day windows (not high; low), counted at the month ends by the timeline.
    """
    dates = month_ends(spark, first_month, last_month)
    return timeline.customer_risk_counts_at(contracts(spark, tables_dir), dates, rules).select(
        "as_of", "customers", "high", "medium", "low"
    )


MONTHLY_RISK_SNAPSHOTS_SQL = f"""WITH {lifecycle_ctes(
    "m_as_of",
    "(SELECT s.*, m.as_of AS snapshot, CAST(m.as_of AS TIMESTAMP) AS m_as_of FROM subscriptions s CROSS JOIN "
    "(SELECT last_day(unnest(generate_series(DATE '$first_month-01', DATE '$last_month-01', INTERVAL 1 MONTH))) "
    "AS as_of) m)",
)},
c AS (SELECT snapshot, customer_id, min(risk_rank) AS r FROM risk WHERE customer_id IS NOT NULL GROUP BY 1, 2),
months AS (SELECT DISTINCT snapshot FROM s0)
SELECT months.snapshot AS as_of, CAST(count(c.customer_id) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE c.r = 1) AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE c.r = 2) AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE c.r = 3) AS BIGINT) AS low
FROM months LEFT JOIN c USING (snapshot) GROUP BY 1"""


def revenue_at_risk(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Full value of current contracts per customer worst-risk level: the revenue retention defends.

    Contracts of customers without an id have no customer risk and are left
    out. One scan: each customer's current value and worst rank come from the
    same per-customer aggregate, then collapse per level.
    """
    rows = with_billing(with_risk(contracts(spark, tables_dir), as_of, rules), rules)
    per_customer = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("risk_rank").alias("rank"),
            exact_sum(F.when(F.col("is_current"), F.col("contract_value"))).alias("value"),
            F.count_if("is_current").alias("current"),
        )
    )
    return per_customer.groupBy(level_of_rank(F.col("rank")).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("current").cast("bigint").alias("current_contracts"),
        F.coalesce(exact_sum(F.col("value")), F.lit(0.0)).alias("current_value"),
    )


REVENUE_AT_RISK_SQL = f"""WITH {LIFECYCLE_CTES},
c AS (
  SELECT customer_id, min(risk_rank) AS r,
         sum(CAST(contract_value AS DECIMAL(38,9))) FILTER (WHERE is_current) AS v,
         count(*) FILTER (WHERE is_current) AS n
  FROM risk WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CASE r WHEN 1 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS risk_level,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(n) AS BIGINT) AS current_contracts,
       coalesce(sum(v)::DOUBLE, 0.0) AS current_value
FROM c GROUP BY 1"""


def product_churn_rate(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per product: customers who ever held it, how many of them have churned, and the rate.

    The churn label needs all of a customer's contracts, so (customer,
    product) pairs and per-customer labels come from two partial aggregates
    of the same scan and meet in one join on the customer key; a customer
    holding many contracts adds one row per product it holds.
    """
    rows = with_risk(contracts(spark, tables_dir), as_of, rules).where(F.col("customer_id").isNotNull())
    labels = rows.groupBy("customer_id").agg(
        F.bool_and(F.col("status").isin("lapsed", "inactive")).cast("int").alias("churn"))
    held = rows.where(F.col("product").isNotNull()).select("customer_id", "product").distinct()
    return (
        held.join(labels, "customer_id")
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("churn").cast("bigint").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("customers"))
    )


PRODUCT_CHURN_RATE_SQL = f"""WITH {LIFECYCLE_CTES},
labels AS (
  SELECT customer_id, CAST(bool_and(status IN ('lapsed', 'inactive')) AS INTEGER) AS churn
  FROM lc WHERE customer_id IS NOT NULL GROUP BY customer_id),
held AS (SELECT DISTINCT customer_id, product FROM lc WHERE customer_id IS NOT NULL AND product IS NOT NULL)
SELECT product, CAST(count(*) AS BIGINT) AS customers, CAST(sum(churn) AS BIGINT) AS churned,
       CAST(sum(churn) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS churn_rate
FROM held JOIN labels USING (customer_id) GROUP BY product"""


def customer_tenure_histogram(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers per whole month of tenure since their earliest start, on ``as_of``.

    tenure_month is floor(days(earliest start, as_of) / 30); negative for
    customers whose first contract starts later. Every customer counts, none
    is sampled; customers without a start are left out.
    """
    firsts = (
        contracts(spark, tables_dir).where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.min("start_ts").alias("first_start"))
        .where(F.col("first_start").isNotNull())
    )
    days = days_between(F.col("first_start"), as_of_literal(as_of))
    month = F.floor(days / F.lit(float(rules.days_per_month))).cast("int")
    return firsts.groupBy(month.alias("tenure_month")).agg(F.count(F.lit(1)).alias("customers"))


CUSTOMER_TENURE_HISTOGRAM_SQL = """WITH c AS (
  SELECT customer_id, min(start_ts) AS first_start FROM subscriptions
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(start_ts) IS NOT NULL),
d AS (
  SELECT (datediff('microsecond', first_start, TIMESTAMP '$as_of')
          - ((datediff('microsecond', first_start, TIMESTAMP '$as_of') % 86400000000) + 86400000000) % 86400000000)
         // 86400000000 AS days
  FROM c)
SELECT CAST(floor(days / 30.0) AS INTEGER) AS tenure_month, CAST(count(*) AS BIGINT) AS customers
FROM d GROUP BY 1"""


RENEWAL_DAYS = 30


def renewal_rate_by_product(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                            window_days: int = RENEWAL_DAYS) -> DataFrame:
    """Share of ended contracts renewed within ``window_days``, per product and end month.

    A contract with customer, product and both dates is ended when its whole
    renewal window (the ``window_days`` calendar days after its end date) lies
    before ``as_of``; it is renewed when another contract of the same customer
    and product starts on one of those days.

    A self-join on (customer, product) would pair every contract of a large
    account with every other. Instead, start days are counted per (customer,
    product, window-sized day bucket): at most ``window_days`` (day, count)
    entries per bucket. Each ended contract looks up the two buckets its
    window can touch through an equality join on that unique key, and sums
    the counts inside its window, less itself when its own start falls there.
    """
    size = window_days
    rows = contracts(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("product").isNotNull()
        & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    ).select("row_id", "customer_id", "product", timeline.day_number(F.col("start_ts")).alias("start_day"),
             timeline.day_number(F.col("end_ts")).alias("end_day"), month_end(F.col("end_ts")).alias("end_month"))
    key = ["customer_id", "product", "bucket"]
    starts = (
        rows.groupBy("customer_id", "product", "start_day").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.floor(F.col("start_day") / size))
        .groupBy(*key).agg(F.collect_list(F.struct("start_day", "n")).alias("days"))
    )
    limit_day = F.unix_date(F.lit(as_of)) - size
    ended = rows.where(F.col("end_day") < limit_day)
    probes = ended.withColumn(
        "bucket", F.explode(F.array_distinct(F.array(F.floor((F.col("end_day") + 1) / size),
                                                     F.floor((F.col("end_day") + size) / size))))
    )
    lo, hi = F.col("end_day") + 1, F.col("end_day") + size
    in_window = F.aggregate(
        F.coalesce(F.col("days"), F.array().cast("array<struct<start_day:int,n:bigint>>")), F.lit(0).cast("bigint"),
        lambda acc, d: acc + F.when((d["start_day"] >= lo) & (d["start_day"] <= hi), d["n"]).otherwise(0),
    )
    found = probes.join(starts, key, "left").groupBy("row_id", "product", "end_month", "start_day", "end_day").agg(
        F.sum(in_window).alias("starts_in_window"))
    own = F.when((F.col("start_day") >= lo) & (F.col("start_day") <= hi), 1).otherwise(0)
    return (
        found.withColumn("renewed", (F.col("starts_in_window") - own) > 0)
        .groupBy("product", F.col("end_month"))
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if("renewed").alias("renewed"))
        .withColumn("renewal_rate", F.col("renewed") / F.col("ended"))
    )


RENEWAL_RATE_BY_PRODUCT_SQL = """WITH c AS (
  SELECT row_id, customer_id, product, CAST(start_ts AS DATE) AS s, CAST(end_ts AS DATE) AS e, last_day(end_ts) AS end_month
  FROM subscriptions
  WHERE customer_id IS NOT NULL AND product IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL),
ended AS (SELECT * FROM c WHERE e + 30 < DATE '$as_of'),
flags AS (
  SELECT a.product, a.end_month,
         EXISTS (SELECT 1 FROM c b WHERE b.customer_id = a.customer_id AND b.product = a.product
                 AND b.row_id <> a.row_id AND b.s > a.e AND b.s <= a.e + 30) AS renewed
  FROM ended a)
SELECT product, end_month, CAST(count(*) AS BIGINT) AS ended, CAST(count(*) FILTER (WHERE renewed) AS BIGINT) AS renewed,
       CAST(count(*) FILTER (WHERE renewed) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS renewal_rate
FROM flags GROUP BY 1, 2"""
