"""Customer and risk selections on the stored tables, against SQL with the same filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.plans import contracts, prediction, risk
from churnlens.plans.common import DEFAULT_AS_OF, LIFECYCLE_CTES, render_sql
from sqlcheck import assert_same, run_sql


@pytest.fixture(scope="module")
def shared_name(odd_dir):
    _, rows = run_sql(odd_dir, """SELECT customer_name FROM subscriptions WHERE customer_name IS NOT NULL
        GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2 ORDER BY count(*) DESC, customer_name LIMIT 1""")
    return rows[0][0]


@pytest.fixture(scope="module")
def some_code(odd_dir):
    _, rows = run_sql(odd_dir, """SELECT customer_code FROM subscriptions WHERE customer_code IS NOT NULL
        GROUP BY customer_code ORDER BY count(*) DESC, customer_code LIMIT 1""")
    return rows[0][0]


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def test_selection_by_name_and_scope(spark, odd_dir, shared_name):
    picked = contracts.customer_selection(spark, odd_dir, customer_name=shared_name)
    assert_same(picked, odd_dir, render_sql(contracts.CUSTOMER_SELECTION_SQL) +
                f" WHERE customer_name = {_quoted(shared_name)}")
    scope = contracts.selection_scope(spark, odd_dir, customer_name=shared_name).first()
    assert scope.customers >= 2 and not scope.single_customer


def test_selection_by_code_and_name_needs_both(spark, odd_dir, shared_name, some_code):
    both = contracts.customer_selection(spark, odd_dir, customer_name=shared_name, customer_code=some_code)
    sql = (render_sql(contracts.CUSTOMER_SELECTION_SQL) +
           f" WHERE customer_name = {_quoted(shared_name)} AND customer_code = {_quoted(some_code)}")
    assert_same(both, odd_dir, sql)
    variant = contracts.customer_selection(spark, odd_dir, customer_name=shared_name.upper() + " ")
    assert variant.count() == 0 or shared_name.upper() + " " == shared_name


def test_score_selection_rebuilds_features_from_picked_rows(spark, odd_dir, shared_name):
    got = prediction.score_selection(spark, odd_dir, customer_name=shared_name).select(
        "customer_id", *prediction.FEATURES)
    filtered = LIFECYCLE_CTES.replace("FROM subscriptions),",
                                      f"FROM subscriptions WHERE customer_name = {_quoted(shared_name)}),", 1)
    sql = render_sql(prediction.CUSTOMER_FEATURES_SQL.replace(LIFECYCLE_CTES, filtered), as_of=DEFAULT_AS_OF)
    assert_same(got, odd_dir, sql)
    fitted = prediction.score_selection_fitted(spark, odd_dir, customer_name=shared_name)
    assert fitted.count() == got.count()
    assert fitted.where(F.col("probability").isNotNull() & F.col("risk_band").isNull()).count() == 0


def test_empty_selection_scores_nothing(spark, odd_dir):
    # A made-up name that no customer carries.
    assert prediction.score_selection(spark, odd_dir, customer_name="Nadie Nunca").count() == 0


def test_intervention_list_with_levels_and_name(spark, odd_dir, shared_name):
    got = risk.intervention_list(spark, odd_dir, levels=["high", "low"], customer_name=shared_name)
    sql = (render_sql(risk.INTERVENTION_LIST_SQL, as_of=DEFAULT_AS_OF).replace(
        "FROM risk ORDER BY",
        f"FROM risk WHERE risk_level IN ('high', 'low') AND customer_name = {_quoted(shared_name)} ORDER BY"))
    assert_same(got, odd_dir, sql, ordered=True)
    outputs = risk.risk_outputs(spark, odd_dir, levels=["medium"], customer_name=shared_name)
    whole = risk.risk_kpis(spark, odd_dir).first()
    assert outputs["risk_kpis"].first() == whole
