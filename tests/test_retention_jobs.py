"""Coverage periods, cohorts, the revenue bridge, renewals and resent files against reference SQL and a few cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens.operators import deliveries, earnings, periods
from churnlens.plans import quality
from churnlens.sources.tables import SUBSCRIPTIONS_SCHEMA, UPLOADS_SCHEMA
from churnlens.sources.versions import published


def _contracts(spark, rows):
    """Contracts made up for the test: customer, price, start, end."""
    at = lambda x: x and dt.datetime.fromisoformat(x)
    data = [(i, c, "C", "N", "P", price, 1, at(start), at(end), dt.datetime(2024, 1, 1)) for i, (c, price, start, end) in enumerate(rows)]
    return spark.createDataFrame(data, SUBSCRIPTIONS_SCHEMA)


def test_touching_and_nested_contracts_join(spark):
    rows = _contracts(spark, [
        (1, 5.0, "2024-01-01", "2024-03-31"), (1, 5.0, "2024-01-10T12:00", "2024-02-01"), (1, 5.0, "2024-04-01T23:00", "2024-04-02"),
        (1, 5.0, "2024-04-04", "2024-04-04T08:00"), (1, 5.0, "2024-05-01", "2024-04-01"), (1, 5.0, None, "2024-04-03"), (None, 5.0, "2024-01-01", "2024-03-31"),
        (2, 5.0, "2024-01-01", "9999-12-31"), (2, 5.0, "2024-01-01", "9999-12-31"),
    ])
    got = sorted(map(tuple, periods.coverage_periods(rows, "customer_id").collect()))
    day = dt.date
    assert got == [
        (1, day(2024, 1, 1), day(2024, 4, 2), 3, 2),
        (1, day(2024, 4, 4), day(2024, 4, 4), 1, None),
        (2, day(2024, 1, 1), day(9999, 12, 31), 2, None),
    ]


def test_month_ends_count_by_the_time_of_day(spark):
    rows = _contracts(spark, [
        (1, 10.0, "2024-01-31", "2024-02-29"),  # current on both last days
        (2, 7.0, "2024-01-31T10:00", "2024-02-28T23:00"),  # on neither
        (1, 2.5, "2024-02-01", "2024-04-29"), (3, float("nan"), "2024-01-01", "2024-12-31"), (3, 1.0, "2024-04-01", "2024-04-30"),
    ])
    month = lambda m: 2024 * 12 + m - 1
    kept = {(r["cohort"] - month(1), r["months_since"]): (r["customers"], r["retained"]) for r in periods.retention(rows, month(4)).collect()}
    assert kept == {(0, 0): (3, 2), (0, 1): (3, 2), (0, 2): (3, 2), (0, 3): (3, 1)}
    bridge = {r["month"] - month(0): r for r in periods.revenue_bridge(rows, month(1), month(5)).collect()}
    parts = ("opening", "gained", "expanded", "reduced", "lost", "closing", "gained_customers", "lost_customers")
    assert {m: tuple(float(r[c]) for c in parts) for m, r in bridge.items()} == {
        1: (0, 10, 0, 0, 0, 10, 1, 0), 2: (10, 0, 2.5, 0, 0, 12.5, 0, 0), 3: (12.5, 0, 0, 10, 0, 2.5, 0, 0),
        4: (2.5, 1, 0, 0, 2.5, 1, 1, 1), 5: (1, 0, 0, 0, 1, 0, 0, 1),
    }


def test_renewal_gaps_have_no_limit(spark):
    rows = _contracts(spark, [
        (1, 1.0, "2020-01-01", "2020-01-31T10:00"), (1, 1.0, "2020-01-31", "2020-01-31"), (1, 1.0, "2024-01-31", None),
        (2, 1.0, "2020-01-05", "2020-01-05"), (2, 1.0, "2020-01-05", "2020-01-04"), (2, 1.0, "2020-01-09", "2020-02-01"),
    ])
    gaps = {r["gap"]: r["renewals"] for r in periods.renewal_gaps(rows).collect()}
    assert gaps == {0: 1, 1461: 1, 4: 1}
    found = periods.gap_quantiles(periods.renewal_gaps(rows), {"low": 0.1, "median": 0.5, "p75": 0.75}).first()
    assert (found["renewals"], found["low"], found["median"], found["p75"]) == (3, 0, 4, 4 + 0.75 * 1457)


def test_resent_lines_are_compared_once_typed(spark):
    # Deliveries made up for the test: line 1 respelled, line 2 changed, line 3 dropped, line 4 added; then line 3 returns.
    at = lambda day: dt.datetime(2024, 1, day)
    line = lambda i, day, no, price, start: (i, "a.csv", no, at(day), "1", "C", "N", "P", price, "1", start, None, None)
    data = [
        line(1, 1, 1, "10", "2024-01-02"), line(2, 1, 2, "10", "2024-01-02"), line(3, 1, 3, "10", "NA"),
        line(4, 2, 1, " 10.0", "02/01/2024"), line(5, 2, 2, "99", "x"), line(6, 2, 2, "11", "pendiente"), line(7, 2, 4, "1", "NA"),
        line(8, 3, 1, "10", "2024-01-02"), line(9, 3, 2, "11", "NA"), line(10, 3, 3, "1", "NA"), line(11, 3, 4, "1", "nan"),
    ]
    once = [(12, "b.csv", *data[0][2:])]
    got = sorted(tuple(r)[1:] for r in deliveries.redelivery_changes(spark.createDataFrame(data + once, UPLOADS_SCHEMA)).collect())
    assert got == [
        (at(2), 2, "fecha_inicio", "changed", "2024-01-02", "pendiente"), (at(2), 2, "precio_unitario", "changed", "10", "11"),
        (at(2), 3, "line", "removed", None, None), (at(2), 4, "line", "added", None, None), (at(3), 3, "line", "added", None, None),
    ]


def test_customers_who_stay_count_in_the_lifetime_curve(spark):
    rows = _contracts(spark, [
        (1, 1.0, "2024-01-01", "2024-01-10"), (1, 1.0, "2024-01-05", "2024-01-20"),  # 20 days, over
        (2, 1.0, "2024-01-01", "2024-01-10"), (2, 1.0, "2024-01-01", "2024-01-10"),  # 10 days, over
        (3, 1.0, "2024-01-17", "2025-01-01"),  # 15 days so far
        (4, 1.0, "2024-01-22", "2024-01-31"), (5, 1.0, "2024-02-01", "2024-02-02"),  # 10 days so far; not yet begun
    ])
    got = [tuple(r)[1:] for r in periods.lifetime_curve(rows, dt.date(2024, 1, 31)).orderBy("days").collect()]
    assert got == [(10, 4, 1, 0.75), (20, 1, 1, 0.0)]


def test_value_is_earned_day_by_day(spark):
    rows = _contracts(spark, [
        (1, 31.0, "2024-01-31T22:00", "2024-03-01T01:00"),  # one month's price over 31 days: 1 + 29 + 1
        (None, 7.0, "2024-02-10", "2024-01-01"), (2, None, "2024-01-01", "2024-01-31"), (2, 5.0, "2024-01-01", None),
    ])
    month = lambda m: 2024 * 12 + m - 1
    got = {r["month"] - month(0): (r["booked"], r["earned"], r["deferred"]) for r in earnings.earned_by_month(rows, month(1), month(4)).collect()}
    assert {m: pytest.approx(v) for m, v in got.items()} == {1: (31, 1, 30), 2: (7, 36, 1), 3: (0, 1, 0), 4: (0, 0, 0)}
    later = {r["month"] - month(0): r["deferred"] for r in earnings.earned_by_month(rows, month(2), month(2)).collect()}
    assert later == {2: pytest.approx(1)}


def test_cleaning_accounts_for_every_row_and_settles(spark, odd_dir, tmp_path):
    target = str(tmp_path / "clean")
    clean = quality.contract_table_cleaning(spark, odd_dir, target)
    aside = published(spark, target, "set_aside")
    assert {x for r in aside.select("reasons").distinct().collect() for x in r["reasons"]} <= set(quality.quality.UNUSABLE)
    again = quality.quality.settled_contracts(clean)
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.collect()))
    usual = clean.groupBy("customer_id").agg({"customer_name": "count"}).count()
    assert clean.select("customer_id", "customer_name", "customer_code").distinct().count() == usual


def test_the_most_frequent_spelling_wins(spark):
    day = dt.datetime(2024, 1, 1)
    row = lambda i, code, name, price=1.0: (i, 1, code, name, " P ", price, 1, day, day, day)
    rows = [row(5, "a1", "ANA"), row(4, " A1 ", "Ana "), row(3, "b2", " "), row(9, None, None, float("nan"))]
    got = sorted(map(tuple, quality.quality.settled_contracts(spark.createDataFrame(rows, SUBSCRIPTIONS_SCHEMA)).collect()))
    assert got == [(3, 1, "A1", "Ana", "P", 1.0, 1, day, day, day), (9, 1, "A1", "Ana", "P", None, 1, day, day, day)]


def test_no_task_cleans_a_whole_large_account(spark, monkeypatch):
    monkeypatch.setattr(quality.quality, "ACCOUNT_PART", 100, raising=False)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    day = dt.datetime(2024, 1, 1)
    rows = [(i, 1 if i % 5 else i, "a", "Ana" if i % 3 else "Eva", "P", float(i // 2), 1, day, day, day) for i in range(4000)]
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        clean = quality.quality.settled_contracts(spark.createDataFrame(rows, SUBSCRIPTIONS_SCHEMA))
        found = clean.where("customer_id = 1").select("customer_name", "customer_code", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r[:2] for r in found} == {("Ana", "A")} and len(found) == len({r[5] for r in rows if r[1] == 1})
    assert max(Counter(r["task"] for r in found).values()) < len(found) / 2
