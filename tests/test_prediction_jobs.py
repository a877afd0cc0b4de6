"""Prediction jobs: reference SQL where the result is exact, a Newton solver for the fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators.model import allocate_test_seats
from churnlens.plans import prediction as jobs
from churnlens.plans.common import DEFAULT_AS_OF, render_sql
from sqlcheck import assert_same

CASES = [
    (jobs.customer_features, jobs.CUSTOMER_FEATURES_SQL),
    (jobs.churn_label, jobs.CHURN_LABEL_SQL),
    (jobs.stratified_split, jobs.STRATIFIED_SPLIT_SQL),
    (jobs.scaler_statistics, jobs.SCALER_STATISTICS_SQL),
    (jobs.standardized_features, jobs.STANDARDIZED_FEATURES_SQL),
    (jobs.score_customers_frozen, jobs.SCORE_CUSTOMERS_FROZEN_SQL),
    (jobs.risk_band, jobs.RISK_BAND_SQL),
    (jobs.evaluate_auc_frozen, jobs.EVALUATE_AUC_FROZEN_SQL),
    (jobs.score_selection, jobs.SCORE_SELECTION_SQL),
    (jobs.explain_scores, jobs.EXPLAIN_SCORES_SQL),
    (jobs.explain_selection, jobs.EXPLAIN_SCORES_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, render_sql(sql, as_of=DEFAULT_AS_OF, seed=42))


def test_seat_allocation_by_largest_remainder():
    assert allocate_test_seats({0: 1598, 1: 3864}, 0.3) == {0: 480, 1: 1159}
    assert sum(allocate_test_seats({0: 5, 1: 5}, 0.3).values()) == 3
    seats = allocate_test_seats({0: 5, 1: 5}, 0.3)
    assert seats == {0: 1, 1: 2}


def _newton(z: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Minimiser of 1/2 |w|^2 + C * sum log-loss with a free intercept, by Newton's method."""
    x = np.hstack([np.ones((len(z), 1)), z])
    beta = np.zeros(x.shape[1])
    reg = np.eye(x.shape[1])
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        grad = c * x.T @ (p - y) + reg @ beta
        hess = c * (x.T * (p * (1 - p))) @ x + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fit_matches_newton_minimiser(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    run = jobs.fit_run(spark, tables_dir)
    train = run.data.standardized.where(~F.col("in_test")).select(
        *[f"z_{n}" for n in jobs.FEATURES], "churn").toPandas()
    want = _newton(train[[f"z_{n}" for n in jobs.FEATURES]].to_numpy(), train["churn"].to_numpy().astype(float))
    got = {r.term: r.value for r in run.terms.collect()}
    values = [got["intercept"]] + [got[n] for n in jobs.FEATURES]
    for a, b in zip(values, want):
        assert abs(a - b) <= max(1e-4 * abs(b), 1e-6), (values, list(want))


def test_prediction_report_is_consistent(spark, odd_dir):
    out = jobs.prediction_outputs(spark, odd_dir)
    customers = out["customers"]
    features = jobs.customer_features(spark, odd_dir)
    assert customers.count() == features.count()
    incomplete = customers.where(F.col("in_test").isNull())
    assert incomplete.where(F.col("probability").isNotNull()).count() == 0
    auc = out["auc"].first()
    assert 0.0 <= auc.auc <= 1.0 and auc.customers == features.count()
    assert auc.test_customers == customers.where(F.col("in_test")).count()
    ranks = sorted(r["rank"] for r in out["coefficients"].collect())
    assert ranks == [1, 2, 3, 4]
    per_customer = out["explanations"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    assert per_customer.where(F.col("n") != 4).count() == 0


def test_scaled_explanations_add_up_to_log_odds(spark, small_dir):
    from churnlens.operators import model
    from churnlens.sources.tables import read_models
    features = jobs.customer_features(spark, small_dir)
    models = model.frozen_models(read_models(spark, small_dir))
    parts = model.explain(features, models, basis="scaled").groupBy("customer_id", "model_id").agg(
        F.sum("contribution").alias("s"))
    scored = model.score(features, models).join(parts, ["customer_id", "model_id"]).join(
        models.select("model_id", "intercept"), "model_id")
    logit = F.log(F.col("probability") / (1 - F.col("probability")))
    bad = scored.where(F.abs(logit - (F.col("s") + F.col("intercept"))) > 1e-6)
    assert bad.count() == 0


def test_auc_of_a_single_class_group_is_null(spark):
    from churnlens.operators.model import grouped_auc
    scored = spark.createDataFrame([("a", 0.2, 1), ("a", 0.7, 0), ("a", 0.9, 1), ("b", 0.4, 1)],
                                   "model_id string, probability double, churn int")
    got = {r.model_id: r.auc for r in grouped_auc(scored, "model_id").collect()}
    assert got == {"a": 0.5, "b": None}


def test_auc_counts_ties_as_half(spark):
    from churnlens.operators.model import grouped_auc
    rows = [("m", 0.5, 1), ("m", 0.5, 0), ("m", 0.9, 1), ("m", 0.1, 0)]
    scored = spark.createDataFrame(rows, "model_id string, probability double, churn int")
    # pairs (pos, neg): (0.5,0.5)=0.5, (0.5,0.1)=1, (0.9,0.5)=1, (0.9,0.1)=1 -> 3.5 / 4
    assert grouped_auc(scored, "model_id").first().auc == 0.875


def test_selection_is_explained_from_the_picked_rows(spark, small_dir, tmp_path):
    """Two customers share a name; one has a second contract under another name, which must not count."""
    from churnlens.sources.tables import SUBSCRIPTIONS_SCHEMA

    day = lambda d: dt.datetime(2025, 1, 1) + dt.timedelta(days=d)
    rows = [
        (1, 1, "A", "Ana", "p", 10.0, 2, day(0), day(300), day(0)),
        (2, 1, "A", "Ana Maria", "p", 90.0, 7, day(0), day(200), day(0)),
        (3, 2, "B", "Ana", "p", 20.0, 1, day(0), day(400), day(0)),
    ]
    spark.createDataFrame(rows, SUBSCRIPTIONS_SCHEMA).write.parquet(str(tmp_path / "subscriptions.parquet"))
    spark.read.parquet(f"{small_dir}/churn_models.parquet").write.parquet(str(tmp_path / "churn_models.parquet"))
    got = jobs.explain_selection(spark, str(tmp_path), customer_name="Ana").collect()
    value = {(r["customer_id"], r["feature"]): r["value"] for r in got}
    assert len(got) == 8 and value[1, "avg_unit_price"] == 10.0 and value[1, "total_devices"] == 2 and value[2, "avg_unit_price"] == 20.0
    assert all(r["contribution"] == r["value"] * r["coefficient"] for r in got)
    assert jobs.explain_selection(spark, str(tmp_path), customer_name="nobody").count() == 0
