"""Forecast of customers about to be lost, learned only from what was known at the time."""

from __future__ import annotations

import calendar
import datetime as _dt
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import as_of_literal
from churnlens.operators import features as feat
from churnlens.operators import model
from churnlens.operators.features import FEATURES
from churnlens.operators.lifecycle import with_lifecycle
from churnlens.operators.snapshots import live_on_dates
from churnlens.plans.common import DEFAULT_AS_OF, contracts
from churnlens.rules import DEFAULT_RULES, Rules
from churnlens.session import cut_lineage, scratch_path


def live_customers(rows: DataFrame, day: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers with a running contract on ``day`` and their features, from rows loaded by then."""
    known = with_lifecycle(rows.where((F.col("loaded_at") <= as_of_literal(day)) & F.col("customer_id").isNotNull()), day, rules)
    summed = known.groupBy("customer_id").agg(*feat.feature_aggregates(), F.bool_or("is_current").alias("live"))
    return summed.where("live").drop("live")


def learned(train: DataFrame) -> DataFrame:
    """The model of ``lost`` fitted to complete customers, as one row."""
    stats = model.scaler_statistics(train)
    intercept, coefficients = model.fit_logistic(model.standardize(train, stats), label="lost")
    return model.fitted_model_row(model.model_terms(train.sparkSession, intercept, coefficients), stats)


def forecast(rows: DataFrame, as_of: _dt.date, horizon_days: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``customer_id``, ``probability`` and ``risk_band`` of every customer live on ``as_of``.

    The model learns from customers live ``horizon_days`` earlier, with their
    features of that day; lost are those no longer live on ``as_of``. Rows
    loaded after either date play no part in what was known on it.
    """
    now = live_customers(rows, as_of, rules)
    then = feat.complete(live_customers(rows, as_of - _dt.timedelta(days=horizon_days), rules))
    still = now.select("customer_id", F.lit(0).alias("lost"))
    train = cut_lineage(then.join(still, "customer_id", "left").withColumn("lost", F.coalesce("lost", F.lit(1))))
    scored = model.score(now.select("customer_id", *FEATURES), learned(train))
    return scored.select("customer_id", "probability", model.risk_band_expr(F.col("probability"), rules).alias("risk_band"))


def churn_forecast(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, horizon_days: int = 90, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which customers with a running contract will probably have none ``horizon_days`` after ``as_of``."""
    return forecast(contracts(spark, tables_dir), as_of, horizon_days, rules)


def backtest(rows: DataFrame, days: list[_dt.date], horizon_days: int, parallelism: int = 4, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per day of ``days``: how the forecast of that day compares with what came about.

    ``customers`` got a probability, ``lost`` of them held no running contract
    ``horizon_days`` later, by the rows loaded until then. The contracts are read
    once for all days, and each day's forecast is that of ``forecast``.
    ``parallelism`` models are trained at a time. Days from whose past no model can
    be learned have no customers.
    """
    spark, horizon = rows.sparkSession, _dt.timedelta(days=horizon_days)
    seen = live_on_dates(rows, sorted({*days, *(day - horizon for day in days)}), horizon_days, rules)
    stored = scratch_path(spark, "backtest")
    seen.write.partitionBy("day").parquet(stored)
    on = lambda day: spark.read.schema(seen.schema).parquet(stored).where(F.col("day") == F.lit(day)).drop("day")

    def outcome(day: _dt.date) -> DataFrame | None:
        try:
            fitted = learned(feat.complete(on(day - horizon)))
        except model.ChurnModelError:
            return None
        scored = model.score(on(day), fitted).where("probability is not null")
        return cut_lineage(scored.select(F.lit(day).alias("as_of"), "probability", "lost"))

    with ThreadPool(parallelism) as pool:
        known = [df for df in pool.map(inheritable_thread_target(spark)(outcome), days) if df is not None]
    empty = spark.createDataFrame([], "as_of date, probability double, lost int")
    outcomes = reduce(DataFrame.unionAll, known, empty)
    means = outcomes.groupBy("as_of").agg(F.count("*").alias("customers"), F.sum("lost").alias("lost"), F.avg("probability").alias("mean_probability"))
    ranked = model.grouped_auc(outcomes, "as_of", label="lost").select("as_of", "auc")
    every = spark.createDataFrame([(d,) for d in days], "as_of date")
    found = every.join(means, "as_of", "left").join(ranked, "as_of", "left")
    return found.select("as_of", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "lost")), "mean_probability", "auc")


def churn_forecast_backtest(
    spark: SparkSession, tables_dir: str, first_month: str = "2025-10", last_month: str = "2026-09", horizon_days: int = 90, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """How well the forecast made at each month end would have foretold the customers then lost."""
    (y0, m0), (y1, m1) = (map(int, month.split("-")) for month in (first_month, last_month))
    months = (divmod(n, 12) for n in range(y0 * 12 + m0 - 1, y1 * 12 + m1))
    days = [_dt.date(y, m + 1, calendar.monthrange(y, m + 1)[1]) for y, m in months]
    return backtest(contracts(spark, tables_dir), days, horizon_days, rules=rules)
