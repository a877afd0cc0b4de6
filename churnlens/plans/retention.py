"""Jobs on how long customers stay and what that does to revenue."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import earnings, periods
from churnlens.plans.common import DEFAULT_AS_OF, LIFECYCLE_CTES, contracts


def _month(text: str) -> int:
    """Month number of ``yyyy-MM``."""
    year, month = text.split("-")
    return int(year) * 12 + int(month) - 1


def customer_coverage_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's uninterrupted periods of service, and how long it stayed away after each."""
    return periods.coverage_periods(contracts(spark, tables_dir), "customer_id")


CUSTOMER_COVERAGE_PERIODS_SQL = """WITH s AS (
  SELECT customer_id, CAST(start_ts AS DATE) AS lo, CAST(end_ts AS DATE) AS hi FROM subscriptions
  WHERE customer_id IS NOT NULL AND CAST(start_ts AS DATE) <= CAST(end_ts AS DATE)),
r AS (SELECT *, max(hi) OVER (PARTITION BY customer_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM s),
g AS (SELECT *, sum(CASE WHEN reached IS NULL OR datediff('day', reached, lo) > 1 THEN 1 ELSE 0 END)
               OVER (PARTITION BY customer_id ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS run FROM r),
p AS (SELECT customer_id, min(lo) AS period_start, max(hi) AS period_end, count(*) AS contracts FROM g GROUP BY customer_id, run)
SELECT customer_id, period_start, period_end, contracts,
       datediff('day', period_end, lead(period_start) OVER (PARTITION BY customer_id ORDER BY period_start)) AS days_until_return
FROM p"""


def cohort_retention(spark: SparkSession, tables_dir: str, last_month: str = "2026-12") -> DataFrame:
    """Of the customers who first started in a month, how many hold a running contract each month after."""
    found = periods.retention(contracts(spark, tables_dir), _month(last_month))
    return found.select(
        periods.last_day_of(F.col("cohort")).alias("cohort_month_end"), "months_since", "customers", "retained", (F.col("retained") / F.col("customers")).alias("retention")
    )


COHORT_RETENTION_SQL = """WITH f AS (
  SELECT customer_id, last_day(min(start_ts)) AS cohort FROM subscriptions WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING min(start_ts) < DATE '$last_month-01' + INTERVAL 1 MONTH),
g AS (
  SELECT cohort, count(*) AS customers FROM f GROUP BY cohort),
m AS (
  SELECT cohort, customers, unnest(generate_series(0, datediff('month', cohort, DATE '$last_month-01'))) AS months_since FROM g),
d AS (
  SELECT *, last_day(date_trunc('month', cohort) + to_months(CAST(months_since AS INTEGER))) AS day FROM m),
k AS (
  SELECT d.cohort, d.months_since, count(DISTINCT s.customer_id) AS retained
  FROM d JOIN f USING (cohort) JOIN subscriptions s ON s.customer_id = f.customer_id AND s.start_ts <= d.day AND d.day <= s.end_ts GROUP BY 1, 2)
SELECT d.cohort AS cohort_month_end, CAST(d.months_since AS INTEGER) AS months_since, d.customers, coalesce(k.retained, 0) AS retained,
       coalesce(k.retained, 0)::DOUBLE / d.customers AS retention
FROM d LEFT JOIN k ON k.cohort = d.cohort AND k.months_since = d.months_since"""


def recurring_revenue_bridge(spark: SparkSession, tables_dir: str, first_month: str = "2019-01", last_month: str = "2026-12") -> DataFrame:
    """Each month's recurring revenue, and the customers gained, grown, shrunk and lost that changed it."""
    found = periods.revenue_bridge(contracts(spark, tables_dir), _month(first_month), _month(last_month))
    amounts = [F.col(c).cast("double").alias(c) for c in ("opening", "gained", "expanded", "reduced", "lost", "closing")]
    return found.select(periods.last_day_of(F.col("month")).alias("month_end"), *amounts, "gained_customers", "lost_customers")


RECURRING_REVENUE_BRIDGE_SQL = """WITH m AS (
  SELECT last_day(unnest(generate_series(DATE '$first_month-01' - INTERVAL 1 MONTH, DATE '$last_month-01', INTERVAL 1 MONTH))) AS day),
r AS (
  SELECT m.day, s.customer_id, round_even(sum(CAST(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS DECIMAL(38,9)))::DOUBLE, 2)::DECIMAL(38,2) AS amount
  FROM m JOIN subscriptions s ON s.start_ts <= m.day AND m.day <= s.end_ts WHERE s.customer_id IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT m.day, coalesce(a.amount, 0) AS now, 0::DECIMAL(38,2) AS was, a.customer_id FROM m JOIN r a ON a.day = m.day
  UNION ALL
  SELECT m.day, 0, coalesce(b.amount, 0), b.customer_id FROM m JOIN r b ON b.day = last_day(m.day - INTERVAL 1 MONTH)),
p AS (
  SELECT day, customer_id, sum(now) AS now, sum(was) AS was FROM c GROUP BY 1, 2)
SELECT m.day AS month_end,
       coalesce(sum(was), 0)::DOUBLE AS opening,
       coalesce(sum(now) FILTER (WHERE was = 0), 0)::DOUBLE AS gained,
       coalesce(sum(now - was) FILTER (WHERE was <> 0 AND now <> 0 AND now > was), 0)::DOUBLE AS expanded,
       coalesce(sum(was - now) FILTER (WHERE was <> 0 AND now <> 0 AND now < was), 0)::DOUBLE AS reduced,
       coalesce(sum(was) FILTER (WHERE now = 0), 0)::DOUBLE AS lost,
       coalesce(sum(now), 0)::DOUBLE AS closing,
       count(*) FILTER (WHERE was = 0 AND now <> 0) AS gained_customers,
       count(*) FILTER (WHERE now = 0 AND was <> 0) AS lost_customers
FROM m LEFT JOIN p ON p.day = m.day WHERE m.day >= DATE '$first_month-01' GROUP BY m.day"""


QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9, "p95": 0.95}


def renewal_gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a contract's end to the customer's next start of the same product, as quantiles per product."""
    return periods.gap_quantiles(periods.renewal_gaps(contracts(spark, tables_dir)), QUANTILES)


RENEWAL_GAP_DISTRIBUTION_SQL = """WITH s AS (
  SELECT row_id, customer_id, product, CAST(start_ts AS DATE) AS a, CAST(end_ts AS DATE) AS b FROM subscriptions
  WHERE customer_id IS NOT NULL AND product IS NOT NULL AND start_ts IS NOT NULL),
d AS (SELECT DISTINCT customer_id, product, a FROM s),
g AS (
  SELECT s.row_id, s.product, min(datediff('day', s.b, d.a)) AS gap
  FROM s JOIN d ON d.customer_id = s.customer_id AND d.product = s.product AND d.a >= s.b AND d.a > s.a WHERE s.b >= s.a GROUP BY 1, 2),
r AS (SELECT product, gap, row_number() OVER (PARTITION BY product ORDER BY gap) AS i, count(*) OVER (PARTITION BY product) AS n FROM g),
h AS (SELECT DISTINCT product, n, p, least(greatest(n * p + 0.5::DOUBLE, 1), n) AS h FROM r, (SELECT unnest([0.25, 0.5, 0.75, 0.9, 0.95]::DOUBLE[]) AS p)),
q AS (
  SELECT h.product, h.n, h.p, min(r.gap) + (h.h - floor(h.h)) * (max(r.gap) - min(r.gap)) AS v
  FROM h JOIN r ON r.product = h.product AND (r.i = floor(h.h) OR r.i = least(floor(h.h) + 1, h.n)) GROUP BY h.product, h.n, h.p, h.h)
SELECT product, any_value(n) AS renewals, max(v) FILTER (WHERE p = 0.25) AS q1, max(v) FILTER (WHERE p = 0.5) AS median,
       max(v) FILTER (WHERE p = 0.75) AS q3, max(v) FILTER (WHERE p = 0.9) AS p90, max(v) FILTER (WHERE p = 0.95) AS p95
FROM q GROUP BY product"""


def product_lifetime_curve(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of customers who keep a product for longer than so many days, counting those who still have it."""
    return periods.lifetime_curve(contracts(spark, tables_dir), as_of)


PRODUCT_LIFETIME_CURVE_SQL = """WITH s AS (
  SELECT customer_id, trim(product, ' ') AS product, CAST(start_ts AS DATE) AS lo, CAST(end_ts AS DATE) AS hi FROM subscriptions
  WHERE customer_id IS NOT NULL AND product IS NOT NULL AND CAST(start_ts AS DATE) <= CAST(end_ts AS DATE)),
r AS (SELECT *, max(hi) OVER (PARTITION BY customer_id, product ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM s),
g AS (SELECT *, sum(CASE WHEN reached IS NULL OR datediff('day', reached, lo) > 1 THEN 1 ELSE 0 END)
               OVER (PARTITION BY customer_id, product ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS run FROM r),
p AS (SELECT product, min(lo) AS lo, max(hi) AS hi FROM g GROUP BY customer_id, product, run HAVING min(lo) <= DATE '$as_of'),
l AS (SELECT product, datediff('day', lo, least(hi, DATE '$as_of')) + 1 AS days, hi < DATE '$as_of' AS ended FROM p),
c AS (SELECT d.product, d.days, (SELECT count(*) FROM l WHERE l.product = d.product AND l.days >= d.days) AS at_risk,
             (SELECT count(*) FROM l WHERE l.product = d.product AND l.days = d.days AND l.ended) AS ended
      FROM (SELECT DISTINCT product, days FROM l WHERE ended) d)
SELECT product, days, at_risk, ended,
       product(1 - ended::DOUBLE / at_risk) OVER (PARTITION BY product ORDER BY days ROWS UNBOUNDED PRECEDING) AS survival
FROM c"""


def earned_revenue(spark: SparkSession, tables_dir: str, first_month: str = "2019-01", last_month: str = "2026-12") -> DataFrame:
    """What each month booked, earned and still owes as service, with contract values spread over their days."""
    found = earnings.earned_by_month(contracts(spark, tables_dir), _month(first_month), _month(last_month))
    return found.select(periods.last_day_of(F.col("month")).alias("month_end"), "booked", "earned", "deferred")


EARNED_REVENUE_SQL = f"""WITH {LIFECYCLE_CTES},
c AS (
  SELECT contract_value AS v, year(end_ts) = 9999 AS open, CAST(start_ts AS DATE) AS a, greatest(CAST(start_ts AS DATE), CAST(end_ts AS DATE)) AS b
  FROM lc WHERE contract_value IS NOT NULL),
m AS (
  SELECT CAST(d AS DATE) AS first, last_day(d) AS last FROM (
    SELECT unnest(generate_series(DATE '$first_month-01', DATE '$last_month-01', INTERVAL 1 MONTH)) AS d)),
p AS (
  SELECT m.last, c.open, c.v, c.a >= m.first AS started,
         greatest(datediff('day', greatest(c.a, m.first), least(c.b, m.last)) + 1, 0) * c.v / (datediff('day', c.a, c.b) + 1) AS earned,
         greatest(datediff('day', m.last, c.b), 0) * c.v / (datediff('day', c.a, c.b) + 1) AS later
  FROM m JOIN c ON c.a <= m.last)
SELECT m.last AS month_end, coalesce(sum(CASE WHEN open THEN earned WHEN started THEN v END), 0)::DOUBLE AS booked,
       coalesce(sum(earned), 0)::DOUBLE AS earned, coalesce(sum(CASE WHEN NOT open THEN later END), 0)::DOUBLE AS deferred
FROM m LEFT JOIN p USING (last) GROUP BY m.last"""
