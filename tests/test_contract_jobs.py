"""Contract-level jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from churnlens.plans import contracts as jobs
from churnlens.plans.common import DEFAULT_AS_OF, DEFAULT_YEAR, render_sql
from sqlcheck import assert_same

CASES = [
    (jobs.contract_lifecycle, jobs.CONTRACT_LIFECYCLE_SQL),
    (jobs.contract_billing, jobs.CONTRACT_BILLING_SQL),
    (jobs.contract_risk_level, jobs.CONTRACT_RISK_LEVEL_SQL),
    (jobs.lifecycle_status_counts, jobs.LIFECYCLE_STATUS_COUNTS_SQL),
    (jobs.cohort_contracts, jobs.COHORT_CONTRACTS_SQL),
    (jobs.customer_selection, jobs.CUSTOMER_SELECTION_SQL),
    (jobs.risk_filtered_contracts, jobs.RISK_FILTERED_CONTRACTS_SQL),
    (jobs.selection_scope, jobs.SELECTION_SCOPE_SQL),
    (jobs.available_years, jobs.AVAILABLE_YEARS_SQL),
    (jobs.customer_directory, jobs.CUSTOMER_DIRECTORY_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    text = render_sql(sql, as_of=DEFAULT_AS_OF, year=DEFAULT_YEAR)
    assert_same(job(spark, tables_dir), tables_dir, text)


def test_risk_level_selection(spark, small_dir):
    from pyspark.sql import functions as F
    every = jobs.contract_risk_level(spark, small_dir)
    assert jobs.risk_filtered_contracts(spark, small_dir).count() == every.count()
    high = jobs.risk_filtered_contracts(spark, small_dir, levels=["high"])
    assert high.count() == every.where(F.col("risk_level") == "high").count()
    assert jobs.risk_filtered_contracts(spark, small_dir, levels=[]).count() == 0
    assert jobs.risk_filtered_contracts(spark, small_dir, levels=["HIGH"]).count() == 0


def test_command_line_runs_a_job(spark, small_dir, tmp_path):
    from churnlens.__main__ import JOBS, main
    assert "risk_distribution" in JOBS and len(JOBS) >= 60
    out = str(tmp_path / "dist")
    assert main(["risk_distribution", small_dir, out, "--as-of", "2025-06-15"]) == 0
    assert spark.read.parquet(out).count() >= 1
    out2 = str(tmp_path / "cohort")
    assert main(["cohort_contracts", small_dir, out2, "--year", "2024", "--param", "month=3"]) == 0
    assert spark.read.parquet(out2).where("month(start_ts) != 3").count() == 0
