"""The forecast against a plain solver and later knowledge; the published dashboard tables against their jobs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators.features import FEATURES
from churnlens.operators.model import ChurnModelError
from churnlens.operators.snapshots import live_on_dates
from churnlens.plans import contracts, dashboards, forecast, overview, risk
from churnlens.sources.tables import read_subscriptions
from churnlens.sources.versions import published

AS_OF = dt.date(2025, 6, 15)


def _newton(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimiser of half the squared weights plus the summed log-loss, with a free intercept."""
    x, w = np.column_stack([np.ones(len(z)), z]), np.zeros(z.shape[1] + 1)
    ridge = np.diag([0.0] + [1.0] * z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def test_forecast_learns_only_from_the_past(spark, odd_dir):
    rows = read_subscriptions(spark, odd_dir)
    got = {r["customer_id"]: r["probability"] for r in forecast.forecast(rows, AS_OF, 90).collect()}
    now = {r["customer_id"]: r for r in forecast.live_customers(rows, AS_OF).collect()}
    then = forecast.live_customers(rows, AS_OF - dt.timedelta(days=90)).collect()
    then = [r for r in then if all(r[f] is not None for f in FEATURES)]
    x, y = np.array([[r[f] for f in FEATURES] for r in then]), np.array([r["customer_id"] not in now for r in then], float)
    scale = np.where(x.std(0) == 0, 1, x.std(0))
    w = _newton((x - x.mean(0)) / scale, y)
    assert got.keys() == now.keys() and 0 < y.mean() < 1
    for customer, r in now.items():
        if any(r[f] is None for f in FEATURES):
            assert got[customer] is None
        else:
            z = (np.array([r[f] for f in FEATURES]) - x.mean(0)) / scale
            assert got[customer] == pytest.approx(1 / (1 + np.exp(-(w[0] + z @ w[1:]))), abs=1e-5)

    later = rows.withColumns({"loaded_at": F.lit("2025-06-16").cast("timestamp_ntz"), "end_ts": F.lit("2030-01-01").cast("timestamp_ntz")})
    assert {r["customer_id"]: r["probability"] for r in forecast.forecast(rows.unionAll(later), AS_OF, 90).collect()} == pytest.approx(got, abs=1e-6, nan_ok=True)
    with pytest.raises(ChurnModelError):
        forecast.forecast(rows.where("false"), AS_OF, 90)


def test_backtest_compares_each_forecast_with_the_outcome(spark, odd_dir):
    rows = read_subscriptions(spark, odd_dir)
    got = {r["as_of"]: r for r in forecast.backtest(rows, [dt.date(1990, 1, 31), AS_OF], 90).collect()}
    assert tuple(got[dt.date(1990, 1, 31)])[1:] == (0, 0, None, None)
    given = {r["customer_id"]: r["probability"] for r in forecast.forecast(rows, AS_OF, 90).collect() if r["probability"] is not None}
    kept = {r["customer_id"] for r in forecast.live_customers(rows, AS_OF + dt.timedelta(days=90)).collect()}
    lost, stayed = [p for c, p in given.items() if c not in kept], [p for c, p in given.items() if c in kept]
    pairs = [(a > b) + (a == b) / 2 for a in lost for b in stayed]
    assert tuple(got[AS_OF])[1:] == (len(given), len(lost), pytest.approx(np.mean(list(given.values()))), pytest.approx(np.mean(pairs), abs=1e-3))


def test_more_days_do_not_read_the_contracts_more_often(spark, odd_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = read_subscriptions(spark, odd_dir)
    forecast.backtest(rows.mapInArrow(count, rows.schema), [dt.date(2025, 5, 31), AS_OF], 90).collect()
    assert seen.value == 2 * rows.count()  # counted once and read once, however many days


def test_customers_of_many_dates_are_those_of_each_date(spark, odd_dir):
    rows = read_subscriptions(spark, odd_dir)
    days = [dt.date(2019, 2, 28), dt.date(2023, 12, 31), AS_OF - dt.timedelta(days=30), AS_OF]
    got = live_on_dates(rows, days, 30).collect()
    assert {r["day"] for r in got} >= set(days[1:])
    for day in days:
        later = {r["customer_id"] for r in forecast.live_customers(rows, day + dt.timedelta(days=30)).collect()}
        expected = [(*r, int(r["customer_id"] not in later)) for r in forecast.live_customers(rows, day).collect()]
        assert sorted(map(str, (tuple(r)[1:] for r in got if r["day"] == day))) == sorted(map(str, expected))


def test_dashboards_are_published_together(spark, small_dir, tmp_path, monkeypatch):
    target = str(tmp_path / "dashboards")
    for _ in range(2):
        listed = {r["table_name"]: (r["dashboard"], r["rows"]) for r in dashboards.dashboard_publication(spark, small_dir, AS_OF, 2024, target).collect()}
    assert len(listed) == 19
    session = spark.newSession()
    params = {"as_of": AS_OF, "year": 2024}
    jobs = {
        "customer_directory": contracts.customer_directory(spark, small_dir), "available_years": contracts.available_years(spark, small_dir),
        "overview_report": overview.overview_report(spark, small_dir, **params), "monthly_arpu": overview.monthly_arpu(spark, small_dir, **params),
        "subscription_listing": overview.subscription_listing(spark, small_dir, **params), "intervention_list": risk.intervention_list(spark, small_dir, as_of=AS_OF),
        "tenure_by_risk": risk.tenure_by_risk(spark, small_dir, as_of=AS_OF), "risk_kpis": risk.risk_kpis(spark, small_dir, as_of=AS_OF),
    }
    for name, job in jobs.items():
        stored = published(session, target, name)
        assert stored.columns == job.columns and sorted(map(str, stored.collect())) == sorted(map(str, job.collect())), name
        assert stored.count() == listed[name][1]

    # A broken run, made up for the test: the listing fails after other tables have been written.
    broken = overview.overview_outputs
    fail = lambda *a: {n: df.withColumn(df.columns[0], F.raise_error(F.lit("cut off"))) if n == "subscription_listing" else df for n, df in broken(*a).items()}
    monkeypatch.setattr(overview, "overview_outputs", fail)
    with pytest.raises(Exception, match="cut off"):
        dashboards.dashboard_publication(spark, small_dir, AS_OF, 2025, target)
    assert published(session, target, "subscription_listing").count() == listed["subscription_listing"][1]
