"""Streaming jobs equal their batch twins after a stop and restart with late files."""

from __future__ import annotations

import os

import pytest

from churnlens.plans import contracts as contract_jobs
from churnlens.plans import overview as overview_jobs
from churnlens.plans import risk as risk_jobs
from churnlens.plans.common import DEFAULT_AS_OF, contracts
from churnlens.streaming import jobs as streams
from churnlens.streaming.landing import land_in_order

CHUNKS = 6


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def _run_in_two_parts(tmp_path, table, arrival, start):
    """Land half of the chunks, run to the end, land the rest, restart from the checkpoint."""
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    land_in_order(table, arrival, landing, CHUNKS, 0, CHUNKS // 2 - 1)
    for q in start(f"{landing}/*"):
        q.awaitTermination()
    land_in_order(table, arrival, landing, CHUNKS, CHUNKS // 2, CHUNKS - 1)
    for q in start(f"{landing}/*"):
        q.awaitTermination()


@pytest.fixture()
def folders(tmp_path):
    return str(tmp_path / "out"), str(tmp_path / "ckpt")


def test_status_counts_stream(spark, small_dir, tmp_path, folders):
    out, ckpt = folders
    _run_in_two_parts(tmp_path, contracts(spark, small_dir), "loaded_at",
                      lambda src: [streams.status_counts_stream(spark, src, out, ckpt, DEFAULT_AS_OF,
                                                                max_files_per_trigger=2)])
    assert _rows(streams.read_status_counts(spark, out)) == _rows(
        contract_jobs.lifecycle_status_counts(spark, small_dir))


def test_monthly_revenue_stream(spark, small_dir, tmp_path, folders):
    out, ckpt = folders
    _run_in_two_parts(tmp_path, contracts(spark, small_dir), "loaded_at",
                      lambda src: streams.monthly_revenue_streams(spark, src, out, ckpt, max_files_per_trigger=1))
    got = _rows(streams.read_monthly_revenue(spark, out))
    batch = overview_jobs.overview.monthly_revenue(
        overview_jobs.lifecycle_contracts(spark, small_dir, DEFAULT_AS_OF)).where("customers > 0 or revenue > 0 "
                                                                                   "or mean_unit_price is not null")
    assert got == _rows(batch)


def test_risk_kpis_stream(spark, small_dir, tmp_path, folders):
    out, ckpt = folders
    _run_in_two_parts(tmp_path, contracts(spark, small_dir), "loaded_at",
                      lambda src: [streams.risk_kpis_stream(spark, src, out, ckpt, DEFAULT_AS_OF,
                                                            max_files_per_trigger=1)])
    assert _rows(streams.read_risk_kpis(spark, out)) == _rows(risk_jobs.risk_kpis(spark, small_dir))
