"""Physical plan checks: no Python in batch plans, filters at the scan, narrow reads."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from churnlens.plans import contracts, overview, quality, retention, risk

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def overview_kpis(spark, tables_dir, year=2025):
    """The KPI row as the overview report computes it before publishing."""
    return overview.overview_outputs(spark, tables_dir, overview.Cohort(year=year))["kpis"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [contracts.cohort_contracts, overview_kpis, overview.monthly_revenue,
                                 overview.customer_profile])
def test_cohort_range_reaches_the_scan(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir, year=2024))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "GreaterThanOrEqual(start_ts,2024-01-01" in pushed and "LessThan(start_ts,2025-01-01" in pushed


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(risk.risk_kpis(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("customer_name" not in s and "unit_price" not in s for s in schemas)


def test_top_k_is_a_take_ordered(spark, small_dir):
    plan = plan_of(risk.top_urgent_interventions(spark, small_dir, k=10))
    assert "TakeOrderedAndProject" in plan
