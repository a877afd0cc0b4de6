"""Risk jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import timeline
from churnlens.operators.risk import with_risk
from churnlens.plans import risk as jobs
from churnlens.plans.common import DEFAULT_AS_OF, contracts, render_sql
from sqlcheck import assert_same

CASES = [
    (jobs.customer_risk, jobs.CUSTOMER_RISK_SQL, False),
    (jobs.risk_kpis, jobs.RISK_KPIS_SQL, False),
    (jobs.risk_distribution, jobs.RISK_DISTRIBUTION_SQL, True),
    (jobs.tenure_by_risk, jobs.TENURE_BY_RISK_SQL, False),
    (jobs.high_risk_products, jobs.HIGH_RISK_PRODUCTS_SQL, False),
    (jobs.intervention_list, jobs.INTERVENTION_LIST_SQL, True),
    (jobs.top_urgent_interventions, jobs.TOP_URGENT_INTERVENTIONS_SQL, True),
    (jobs.risk_report, jobs.RISK_REPORT_SQL, True),
    (jobs.product_risk_mix, jobs.PRODUCT_RISK_MIX_SQL, False),
    (jobs.risk_transition_matrix, jobs.RISK_TRANSITION_MATRIX_SQL, False),
    (jobs.risk_kpis_per_request, jobs.RISK_KPIS_PER_REQUEST_SQL, False),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    text = render_sql(sql, as_of=DEFAULT_AS_OF, k=1000, as_of_from=jobs.DEFAULT_TRANSITION_FROM, as_of_to=DEFAULT_AS_OF)
    assert_same(job(spark, tables_dir), tables_dir, text, ordered=ordered)


def test_risk_timeline_matches_per_date_evaluation(spark, odd_dir):
    """Counts from the interval timeline equal evaluating every contract at every date."""
    rows = contracts(spark, odd_dir)
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=37 * i) for i in range(80)]
    dates = spark.createDataFrame([(d,) for d in days], "as_of date")
    fast = {r.as_of: (r.customers, r.high, r.medium, r.low)
            for r in timeline.customer_risk_counts_at(rows, dates).collect()}
    fast_c = {r.as_of: (r.contracts, r.high, r.medium, r.low)
              for r in timeline.contract_risk_counts_at(rows, dates).collect()}
    fast_s = {(r.as_of, r.status): r.contracts for r in timeline.status_counts_at(rows, dates).collect()}
    for d in days[::7]:
        risked = with_risk(rows, d)
        per_customer = risked.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.min("risk_rank").alias("r"))
        c = per_customer.agg(F.count(F.lit(1)), F.count_if(F.col("r") == 1), F.count_if(F.col("r") == 2),
                             F.count_if(F.col("r") == 3)).first()
        assert fast[d] == tuple(c), (d, fast[d], tuple(c))
        k = risked.agg(F.count(F.lit(1)), F.count_if(F.col("risk_rank") == 1), F.count_if(F.col("risk_rank") == 2),
                       F.count_if(F.col("risk_rank") == 3)).first()
        assert fast_c[d] == tuple(k), (d, fast_c[d], tuple(k))
        for r in risked.groupBy("status").count().collect():
            assert fast_s[(d, r.status)] == r["count"], (d, r.status)
