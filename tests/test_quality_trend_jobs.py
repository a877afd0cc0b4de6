"""Quality and trend jobs against reference SQL; approximate jobs against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.plans import overview, quality, trends
from churnlens.plans import risk as risk_jobs
from churnlens.plans.common import DEFAULT_AS_OF, render_sql
from sqlcheck import assert_same

CASES = [
    (quality.repeated_contract_groups, quality.REPEATED_CONTRACT_GROUPS_SQL),
    (quality.shared_name_customers, quality.SHARED_NAME_CUSTOMERS_SQL),
    (quality.contract_quality_counts, quality.CONTRACT_QUALITY_COUNTS_SQL),
    (trends.customer_summary, trends.CUSTOMER_SUMMARY_SQL),
    (trends.monthly_revenue_by_product, trends.MONTHLY_REVENUE_BY_PRODUCT_SQL),
    (trends.start_cohort_churn, trends.START_COHORT_CHURN_SQL),
    (trends.monthly_status_snapshots, trends.MONTHLY_STATUS_SNAPSHOTS_SQL),
    (trends.overview_kpis_per_request, trends.OVERVIEW_KPIS_PER_REQUEST_SQL),
    (trends.monthly_risk_snapshots, trends.MONTHLY_RISK_SNAPSHOTS_SQL),
    (trends.revenue_at_risk, trends.REVENUE_AT_RISK_SQL),
    (trends.product_churn_rate, trends.PRODUCT_CHURN_RATE_SQL),
    (trends.customer_tenure_histogram, trends.CUSTOMER_TENURE_HISTOGRAM_SQL),
    (trends.renewal_rate_by_product, trends.RENEWAL_RATE_BY_PRODUCT_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    text = render_sql(sql, as_of=DEFAULT_AS_OF, first_month="2019-01", last_month="2026-12")
    assert_same(job(spark, tables_dir), tables_dir, text)


def test_per_request_kpis_equal_single_overviews(spark, small_dir):
    """A few saved selections recomputed one at a time through the overview job."""
    from churnlens.sources.tables import read_requests
    batch = {r.request_id: r for r in trends.overview_kpis_per_request(spark, small_dir).collect()}
    for req in read_requests(spark, small_dir).orderBy("request_id").limit(6).collect():
        one = overview.overview_report(
            spark, small_dir, as_of=req.as_of, year=req.year, month=req.month, validity=req.validity,
            customer_name=req.customer_name, customer_code=req.customer_code,
        ).first()
        got = batch[req.request_id]
        assert tuple(got)[1:] == pytest.approx(tuple(one)), req.request_id


def test_approx_distinct_customers_within_bounds(spark, odd_dir):
    exact = {r.month_end: r.customers for r in overview.overview.monthly_revenue(
        trends.contracts(spark, odd_dir).transform(lambda d: d.withColumn("contract_value", F.lit(0.0))))
        .collect()}
    approx = {r.month_end: r.approx_customers for r in trends.approx_monthly_distinct_customers(spark, odd_dir).collect()}
    assert set(approx) == {m for m, c in exact.items() if c > 0}
    for month, est in approx.items():
        assert abs(est - exact[month]) <= 0.10 * exact[month] + 1


def test_approx_quartiles_are_near_rank(spark, odd_dir):
    rows = risk_jobs.risked_contracts(spark, odd_dir, DEFAULT_AS_OF).where(F.col("tenure_months").isNotNull())
    values = {}
    for r in rows.select("risk_level", "tenure_months").collect():
        values.setdefault(r.risk_level, []).append(r.tenure_months)
    for r in trends.approx_tenure_quantiles_by_risk(spark, odd_dir).collect():
        xs = sorted(values[r.risk_level])
        n = len(xs)
        assert r.contracts == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(k - p * n) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1


def test_top_products_are_the_top(spark, odd_dir):
    got = [(r.product, r.approx_contracts) for r in trends.approx_top_products(spark, odd_dir).collect()]
    want = (trends.contracts(spark, odd_dir).where(F.col("product").isNotNull()).groupBy("product").count()
            .orderBy(F.desc("count"), "product").limit(10).collect())
    assert got == [(r["product"], r["count"]) for r in want]
