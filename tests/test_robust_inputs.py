"""Inputs that once lost rows or stopped jobs: repeated loads, many dates, damaged prices, other headers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.functions import exact_sum
from churnlens.operators.timeline import status_counts_at
from churnlens.sources.tables import read_subscriptions

HEADER = "cliente_id,codigo_cliente,nombre,producto,precio_unitario,dispositivos,fecha_inicio,fecha_fin"


def test_any_number_of_dates_repeated_ones_included(spark, small_dir):
    contracts = read_subscriptions(spark, small_dir)
    day = dt.date(2025, 6, 15)
    once = status_counts_at(contracts, spark.createDataFrame([(day,)], "as_of date"))
    many = spark.range(150_000).select(F.date_add(F.lit("1900-01-01"), (F.col("id") % 120_000).cast("int")).alias("as_of"))
    found = status_counts_at(contracts, many).where(F.col("as_of") == F.lit(day))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, once.collect()))


def test_damaged_prices_count_and_stop_nothing(spark):
    rows = spark.createDataFrame([(0.1,), (0.2,), (1e30,), (None,), (float("nan"),)], "x double")
    assert rows.agg(exact_sum(F.col("x"))).first()[0] == pytest.approx(1e30)
    assert rows.where("x < 1").agg(exact_sum(F.col("x"))).first()[0] == 0.3
    assert rows.where("x is null").agg(exact_sum(F.col("x"))).first()[0] is None
