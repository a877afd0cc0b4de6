"""Threshold cases of the lifecycle, billing and risk rules on hand-built contracts.

Each row sits on one boundary: inclusive ends, the last expiring and urgent
days, rounding ties, missing dates and keys, a time of day on the end.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import features, filters, overview, risk, timeline
from churnlens.operators.lifecycle import status_counts, with_billing, with_lifecycle
from churnlens.sources.tables import SUBSCRIPTIONS_SCHEMA

AS_OF = dt.date(2025, 6, 15)

# Invented contracts for the test: (row_id, customer_id, code, name, product, price, devices, start, end).
ROWS = [
    (1, 1, "C01", "Ana", "TV", 30.0, 2, "2025-01-01", "2025-12-31"),
    (2, 1, "C01", "Ana", "Music", 10.0, 1, "2025-01-10", "2025-03-26"),
    (3, 2, "C02", "Beto", "TV", 20.0, 1, "2025-05-01", "2025-06-15"),
    (4, 3, "C03", "Caro", "Cloud", 15.0, 3, "2025-05-19", "2025-06-18"),
    (5, 3, "C03", "Caro", "TV", 20.0, 1, "2025-05-20", "2025-06-19"),
    (6, 4, "C04", "Dani", "TV", 20.0, 1, "2025-01-22", "2025-06-22"),
    (7, 5, "C05", "Eli", "Music", 10.0, 1, "2025-04-15", "2025-06-23"),
    (8, 6, "C06", "Fer", "Music", 10.0, 2, "2025-04-14", "2025-06-23"),
    (9, 7, "C07", "Gabi", "TV", 20.0, 1, "2025-05-15", "2025-06-14"),
    (10, 7, "C07", "Gabi", "Cloud", 15.0, 1, "2025-05-31", "2025-06-10"),
    (11, 8, "C08", "Hugo", "TV", 20.0, 4, "2025-05-10", "2025-06-09"),
    (12, 9, "C09", "Ines", "Cloud", 15.0, 1, "2025-06-16", "2025-06-18"),
    (13, 10, "C10", "Javi", "TV", 20.0, 1, "2025-07-01", "2025-07-31"),
    (14, 11, "C11", "Kai", "Music", 10.0, 1, None, "2025-06-17"),
    (15, 12, "C12", "Luz", "TV", 20.0, 1, "2025-04-01", None),
    (16, 13, "C13", "Mar", "Cloud", 15.0, 2, "2025-05-15", "2025-06-14 12:00:00"),
    (17, None, None, "Nico", None, 40.0, 1, "2025-06-01", "2025-08-30"),
    (18, 14, None, "Ana", "TV", None, None, "2024-12-01", "2025-12-01"),
]

# Expected per row: days to expiry, tenure, billed months, value, status, flags (C/X/E), risk level.
EXPECTED = {
    1: (199, 5.5, 12.0, 360.0, "active", "C", "low"),
    2: (-81, 5.2, 2.0, 20.0, "inactive", "E", "high"),
    3: (0, 1.5, 2.0, 40.0, "active", "CX", "high"),
    4: (3, 0.9, 1.0, 15.0, "active", "CX", "high"),
    5: (4, 0.9, 1.0, 20.0, "active", "C", "high"),
    6: (7, 4.8, 5.0, 100.0, "active", "C", "high"),
    7: (8, 2.0, 2.0, 20.0, "active", "C", "medium"),
    8: (8, 2.1, 2.0, 20.0, "active", "C", "low"),
    9: (-1, 1.0, 1.0, 20.0, "lapsed", "E", "high"),
    10: (-5, 0.5, 1.0, 15.0, "lapsed", "E", "high"),
    11: (-6, 1.2, 1.0, 20.0, "inactive", "E", "high"),
    12: (3, 0.0, 1.0, 15.0, "expiring", "X", "high"),
    13: (46, -0.5, 1.0, 20.0, "inactive", "", "high"),
    14: (2, None, None, None, "expiring", "X", "high"),
    15: (None, 2.5, None, None, "inactive", "", "high"),
    16: (-1, 1.0, 1.0, 15.0, "inactive", "E", "high"),
    17: (76, 0.5, 3.0, 120.0, "active", "C", "medium"),
    18: (169, 6.5, 12.0, None, "active", "C", "low"),
}


@pytest.fixture(scope="module")
def table(spark):
    def ts(text):
        if text is None:
            return None
        return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")
    data = [(*r[:7], ts(r[7]), ts(r[8]), dt.datetime(2025, 6, 1)) for r in ROWS]
    return spark.createDataFrame(data, SUBSCRIPTIONS_SCHEMA)


def test_each_row_on_its_boundary(table):
    rows = with_billing(risk.with_risk(table, AS_OF)).collect()
    assert len(rows) == len(EXPECTED)
    for r in rows:
        flags = ("C" if r.is_current else "") + ("X" if r.is_expiring else "") + ("E" if r.is_ended else "")
        got = (r.days_to_expiry, r.tenure_months, r.billed_months, r.contract_value, r.status, flags, r.risk_level)
        assert got == EXPECTED[r.row_id], (r.row_id, got)
    assert str(rows[11].tenure_months) == "0.0"


def test_whole_table_rollups(table):
    risked = risk.with_risk(table, AS_OF)
    kpis = risk.risk_kpis(risk.customer_risk(risked)).first()
    assert tuple(kpis) == (14, 11, 1, 2)
    products = {r["product"]: r["customers"] for r in risk.high_risk_products(risked).collect()}
    assert products == {"TV": 7, "Cloud": 4, "Music": 2}
    feats = {r.customer_id: r for r in features.features_and_label(with_lifecycle(table, AS_OF)).collect()}
    assert (feats[1].min_days_to_expiry, feats[1].max_tenure_months, feats[1].avg_unit_price,
            feats[1].total_devices) == (-81.0, 5.5, 20.0, 3.0)
    incomplete = {c for c, r in feats.items()
                  if None in (r.min_days_to_expiry, r.max_tenure_months, r.avg_unit_price)}
    assert incomplete == {11, 12, 14}
    assert {c for c, r in feats.items() if r.churn == 1} == {7, 8, 10, 12, 13}
    assert all(r.has_live == (r.churn == 0) for r in feats.values())


def test_year_cohort_overview(table):
    cohort = filters.filter_period(with_billing(with_lifecycle(table, AS_OF)), 2025)
    kpis = overview.overview_kpis(cohort, AS_OF).first()
    assert (kpis.total_customers, kpis.active_customers, kpis.inactive_customers) == (12, 6, 6)
    assert (kpis.subscriptions, kpis.current, kpis.ended, kpis.expiring) == (16, 8, 5, 3)
    assert kpis.current_revenue == 695.0 and kpis.average_tenure == 1.8
    buckets = {r.validity: r.contracts for r in overview.validity_distribution(cohort).collect()}
    assert buckets == {"current": 8, "expiring": 1, "not_current": 7}
    ranking = [(r["product"], r.contracts) for r in overview.product_ranking(cohort).collect()]
    assert ranking == [("TV", 8), ("Cloud", 4), ("Music", 3)]
    monthly = [(str(r.month_end), r.revenue, r.customers, None if r.mean_unit_price is None
                else round(r.mean_unit_price, 4)) for r in overview.monthly_revenue(cohort).collect()]
    assert monthly == [
        ("2025-01-31", 480.0, 2, 20.0), ("2025-02-28", 0.0, 0, None), ("2025-03-31", 0.0, 0, None),
        ("2025-04-30", 40.0, 3, 13.3333), ("2025-05-31", 145.0, 5, 17.8571), ("2025-06-30", 135.0, 1, 27.5),
        ("2025-07-31", 20.0, 1, 20.0),
    ]
    arpu = [r.arpu for r in overview.monthly_arpu(overview.monthly_revenue(cohort)).collect()]
    assert arpu == [240.0, None, None, 13.33, 29.0, 135.0, 20.0]


def test_intervention_order_and_top_k(table):
    risked = risk.with_risk(table, AS_OF)
    order = [r.row_id for r in risk.intervention_list(risked).collect()]
    assert order == [2, 11, 10, 9, 16, 3, 14, 4, 12, 5, 6, 13, 15, 7, 17, 8, 18, 1]
    top = risk.top_interventions(risked, 3).collect()
    assert [(r.position, r.row_id) for r in top] == [(1, 2), (2, 11), (3, 10)]


def test_status_counts_and_timeline_agree(spark, table):
    direct = {r.status: r.contracts for r in status_counts(table, AS_OF).collect()}
    dates = spark.createDataFrame([(AS_OF,)], "as_of date")
    timed = {r.status: r.contracts for r in timeline.status_counts_at(table, dates).collect()}
    assert direct == timed == {"active": 9, "expiring": 2, "lapsed": 2, "inactive": 5}


def test_empty_input(spark):
    empty = spark.createDataFrame([], SUBSCRIPTIONS_SCHEMA)
    lc = with_billing(with_lifecycle(empty, AS_OF))
    assert tuple(overview.overview_kpis(lc, AS_OF).first()) == (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)
    assert overview.monthly_revenue(lc).count() == 0
    assert tuple(risk.risk_kpis(risk.customer_risk(risk.with_risk(empty, AS_OF))).first()) == (0, 0, 0, 0)
    assert tuple(filters.selection_scope(empty).first()) == (0, 0, False, False)


def test_results_do_not_change_with_partitioning(table):
    one = sorted(map(tuple, overview.customer_profile(with_billing(with_lifecycle(table.coalesce(1), AS_OF))).collect()))
    many = sorted(map(tuple, overview.customer_profile(with_billing(with_lifecycle(table.repartition(7), AS_OF))).collect()))
    assert one == many
    def latest(df):
        return sorted(map(tuple, overview.latest_subscription(with_lifecycle(df, AS_OF)).collect()))

    assert latest(table.coalesce(1)) == latest(table.repartition(5, F.col("row_id")))
