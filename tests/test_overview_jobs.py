"""Overview jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from churnlens.plans import overview as jobs
from churnlens.plans.common import DEFAULT_AS_OF, DEFAULT_YEAR, render_sql
from sqlcheck import assert_same

CASES = [
    (jobs.customer_profile, jobs.CUSTOMER_PROFILE_SQL, False),
    (jobs.current_products, jobs.CURRENT_PRODUCTS_SQL, False),
    (jobs.latest_subscription, jobs.LATEST_SUBSCRIPTION_SQL, False),
    (jobs.customer_kpis, jobs.CUSTOMER_KPIS_SQL, False),
    (jobs.subscription_kpis, jobs.SUBSCRIPTION_KPIS_SQL, False),
    (jobs.current_revenue, jobs.CURRENT_REVENUE_SQL, False),
    (jobs.average_tenure, jobs.AVERAGE_TENURE_SQL, False),
    (jobs.validity_distribution, jobs.VALIDITY_DISTRIBUTION_SQL, False),
    (jobs.product_ranking, jobs.PRODUCT_RANKING_SQL, True),
    (jobs.monthly_revenue, jobs.MONTHLY_REVENUE_SQL, True),
    (jobs.monthly_arpu, jobs.MONTHLY_ARPU_SQL, False),
    (jobs.subscription_listing, jobs.SUBSCRIPTION_LISTING_SQL, True),
    (jobs.overview_report, jobs.OVERVIEW_REPORT_SQL, False),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    text = render_sql(sql, as_of=DEFAULT_AS_OF, year=DEFAULT_YEAR)
    assert_same(job(spark, tables_dir), tables_dir, text, ordered=ordered)


def test_overview_invariant_and_outputs(spark, odd_dir):
    outputs = jobs.overview_outputs(spark, odd_dir, jobs.Cohort(year=2024, validity="current"))
    kpis = outputs["kpis"].first()
    assert kpis.active_customers + kpis.inactive_customers == kpis.total_customers
    for name, df in outputs.items():
        df.limit(5).collect()


def test_empty_cohort_gives_zero_kpis(spark, small_dir):
    row = jobs.overview_report(spark, small_dir, year=1990).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)
    assert jobs.monthly_revenue(spark, small_dir, year=1990).count() == 0
