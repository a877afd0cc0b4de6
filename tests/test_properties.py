"""Properties over random contract tables: fast paths equal brute force, invariants hold."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlens.operators import features, overview, risk, timeline
from churnlens.operators.lifecycle import status_counts, with_billing, with_lifecycle
from churnlens.sources.tables import SUBSCRIPTIONS_SCHEMA

BASE = dt.datetime(2025, 1, 1)

moments = st.one_of(
    st.none(),
    st.builds(lambda d, h: BASE + dt.timedelta(days=d, hours=h),
              st.integers(min_value=-120, max_value=400), st.sampled_from([0, 0, 0, 12, 23])),
)
contract = st.tuples(
    st.one_of(st.none(), st.integers(min_value=1, max_value=6)),  # customer
    st.sampled_from([None, "TV", "TV ", "Fibra"]),  # product
    st.sampled_from([None, 0.0, 9.9, 29.9, float("nan")]),  # price
    st.one_of(st.none(), st.integers(min_value=0, max_value=250)),  # devices
    moments,  # start
    moments,  # end
)
tables = st.lists(contract, min_size=0, max_size=40)
dates = st.lists(st.integers(min_value=-130, max_value=420), min_size=1, max_size=4)


def _frame(spark, rows):
    data = [
        (i, c, None if c is None else f"C{c}", None if c is None else f"N{c % 3}", p, pr, dv, s, e, BASE)
        for i, (c, p, pr, dv, s, e) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(data, SUBSCRIPTIONS_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables, offsets=dates)
def test_timelines_equal_per_date_evaluation(spark, rows, offsets):
    df = _frame(spark, rows).cache()
    days = sorted({(BASE + dt.timedelta(days=o)).date() for o in offsets})
    when = spark.createDataFrame([(d,) for d in days], "as_of date")
    statuses = {(r.as_of, r.status): r.contracts for r in timeline.status_counts_at(df, when).collect()}
    customers = {r.as_of: tuple(r)[1:] for r in timeline.customer_risk_counts_at(df, when).collect()}
    contracts = {r.as_of: tuple(r)[1:] for r in timeline.contract_risk_counts_at(df, when).collect()}
    for d in days:
        direct = {r.status: r.contracts for r in status_counts(df, d).collect()}
        assert direct == {s: n for (day, s), n in statuses.items() if day == d}
        risked = risk.with_risk(df, d)
        c = risk.risk_kpis(risk.customer_risk(risked)).first()
        assert customers[d] == tuple(c)
        k = risked.agg(F.count(F.lit(1)), *[F.count_if(F.col("risk_rank") == r) for r in (1, 2, 3)]).first()
        assert contracts[d] == tuple(k)
    df.unpersist()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_invariants(spark, rows):
    as_of = dt.date(2025, 6, 15)
    df = _frame(spark, rows)
    lc = with_billing(with_lifecycle(df, as_of))
    kpis = overview.overview_kpis(lc, as_of).first()
    assert kpis.active_customers + kpis.inactive_customers == kpis.total_customers
    assert kpis.subscriptions == len(rows)
    monthly = overview.monthly_revenue(lc).agg(F.sum("revenue")).first()[0] or 0.0
    started = lc.where(F.col("start_ts").isNotNull()).agg(F.sum("contract_value")).first()[0] or 0.0
    assert abs(monthly - started) < 1e-6
    labels = features.features_and_label(lc).collect()
    assert all(r.has_live == (r.churn == 0) for r in labels)
    by_customer = risk.customer_risk(risk.with_risk(df, as_of))
    k = risk.risk_kpis(by_customer).first()
    assert k.high + k.medium + k.low == k.customers
    one = sorted(map(tuple, features.customer_features(with_lifecycle(df.coalesce(1), as_of)).collect()),
                 key=lambda r: r[0])
    many = sorted(map(tuple, features.customer_features(with_lifecycle(df.repartition(3), as_of)).collect()),
                  key=lambda r: r[0])
    assert [tuple(str(v) for v in r) for r in one] == [tuple(str(v) for v in r) for r in many]


def _box(values):
    """Quartiles at 1-based position n*p + 0.5 clamped to [1, n], whiskers and outliers, directly."""
    xs = sorted(values)
    n = len(xs)

    def q(p):
        h = min(max(n * p + 0.5, 1.0), float(n))
        lo = int(h // 1)
        hi = min(lo + 1, n)
        return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])

    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [x for x in xs if lo_fence <= x <= hi_fence]
    return (n, xs[0], q1, med, q3, xs[-1], min(inside), max(inside), n - len(inside))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.dictionaries(
    st.sampled_from(["high", "medium", "low"]),
    st.lists(st.integers(min_value=-30, max_value=900).map(lambda k: k / 10), min_size=1, max_size=30),
    min_size=1,
))
def test_box_statistics_follow_the_position_rule(spark, groups):
    rows = [(level, t) for level, ts in groups.items() for t in ts]
    df = spark.createDataFrame(rows, "risk_level string, tenure_months double")
    got = {r.risk_level: tuple(r)[1:] for r in risk.tenure_box_stats(df).collect()}
    assert set(got) == set(groups)
    for level, ts in groups.items():
        want = _box(ts)
        assert got[level][0] == want[0] and got[level][-1] == want[-1]
        for a, b in zip(got[level][1:-1], want[1:-1]):
            assert abs(a - b) < 1e-9, (level, got[level], want)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables, offset=st.integers(min_value=-130, max_value=420))
def test_customer_risk_from_spans_equals_row_rules(spark, rows, offset):
    df = _frame(spark, rows)
    day = (BASE + dt.timedelta(days=offset)).date()
    fast = sorted(map(tuple, risk.customer_risk_on(df, day).collect()))
    direct = sorted(map(tuple, risk.customer_risk(risk.with_risk(df, day)).select(
        "customer_id", "risk_rank", "risk_level").collect()))
    assert fast == direct
