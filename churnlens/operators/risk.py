"""Rule-based churn risk: per contract, per customer, and the retention work list.

A customer's risk is its worst contract's risk, so every customer rollup is a
``min`` aggregate keyed by ``customer_id``. Spark pre-aggregates it in each
task before the shuffle, which keeps a customer holding a large share of all
contracts (a wholesale reseller, say) from landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators import timeline
from churnlens.operators.lifecycle import expiry_days, status_expr, tenure_months_expr, with_lifecycle
from churnlens.rules import DEFAULT_RULES, RISK_RANKS, Rules


def risk_level_expr(status: Column, days_to_expiry: Column, tenure_months: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Risk level from status, days to expiry and rounded tenure; the first matching rule wins.

    lapsed or inactive -> high; at most ``urgent_days`` to expiry (negative
    included) -> high; tenure up to ``new_customer_months`` -> medium; else low.
    A comparison with a null is false, so a missing end can still be medium.
    """
    return (
        F.when(status.isin("lapsed", "inactive"), "high")
        .when(F.coalesce(days_to_expiry <= rules.urgent_days, F.lit(False)), "high")
        .when(F.coalesce(tenure_months <= rules.new_customer_months, F.lit(False)), "medium")
        .otherwise("low")
    )


def rank_of_level(level: Column) -> Column:
    """Rank 1 for high, 2 for medium, 3 for low."""
    return (
        F.when(level == "high", F.lit(RISK_RANKS["high"]))
        .when(level == "medium", F.lit(RISK_RANKS["medium"]))
        .when(level == "low", F.lit(RISK_RANKS["low"]))
    )


def level_of_rank(rank: Column) -> Column:
    """Risk level of a rank 1, 2 or 3."""
    return F.when(rank == 1, "high").when(rank == 2, "medium").when(rank == 3, "low")


def risk_columns(as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """``risk_level`` and ``risk_rank`` of each contract, from its raw dates."""
    level = risk_level_expr(
        status_expr(as_of, rules),
        expiry_days(as_of)["days_to_expiry"],
        tenure_months_expr(as_of, rules),
        rules,
    )
    return {"risk_level": level, "risk_rank": rank_of_level(level)}


def with_risk(df: DataFrame, as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the lifecycle columns and then ``risk_level`` and ``risk_rank``."""
    df = with_lifecycle(df, as_of, rules)
    level = risk_level_expr(F.col("status"), F.col("days_to_expiry"), F.col("tenure_months"), rules)
    return df.withColumn("risk_level", level).withColumn("risk_rank", rank_of_level(F.col("risk_level")))


def customer_risk(risked: DataFrame) -> DataFrame:
    """Worst (smallest) risk rank per non-null customer over all of its contracts.

    One old expired contract makes the customer high risk even after a renewal.
    """
    return (
        risked.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("risk_rank").cast("int").alias("risk_rank"))
        .withColumn("risk_level", level_of_rank(F.col("risk_rank")))
    )


def customer_risk_on(contracts: DataFrame, as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Worst risk per non-null customer on ``as_of``, straight from the contract dates.

    A customer is below high risk only while every contract is running with
    more than ``urgent_days`` left, i.e. between its latest start and its
    earliest end less that margin, and medium while its latest start is
    recent. So a three-value aggregate per customer decides the level, with
    no per-contract rule evaluation; rules where expiring contracts are not
    all urgent fall back to evaluating each contract.
    """
    if rules.expiring_days > rules.urgent_days:
        return customer_risk(with_risk(contracts, as_of, rules))
    rank = timeline.worst_rank_on(as_of, rules).cast("int")
    return timeline.customer_spans(contracts).select(
        "customer_id", rank.alias("risk_rank"), level_of_rank(rank).alias("risk_level"))


def risk_kpis(customers: DataFrame) -> DataFrame:
    """One row: customers evaluated and how many are at each worst level."""
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("risk_rank") == 1).alias("high"),
        F.count_if(F.col("risk_rank") == 2).alias("medium"),
        F.count_if(F.col("risk_rank") == 3).alias("low"),
    )


def risk_distribution(customers: DataFrame) -> DataFrame:
    """Customers and share per worst level present, by customers descending.

    The grouped result has at most three rows, so the total is a window over
    that tiny result rather than a second pass over the customers.
    """
    counts = customers.groupBy("risk_level").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.withColumn("share", F.col("customers") / total).orderBy(F.desc("customers"), "risk_level")


def high_risk_products(risked: DataFrame) -> DataFrame:
    """Distinct customers with a high-risk contract, per product, descending.

    Rows with a null customer add nothing, so a product can show 0 customers.
    """
    return (
        risked.where((F.col("risk_level") == "high") & F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .orderBy(F.desc("customers"), "product")
    )


INTERVENTION_COLUMNS = (
    "row_id", "customer_id", "customer_name", "product", "status", "start_ts", "end_ts",
    "days_to_expiry", "tenure_months", "risk_level", "risk_rank",
)


def intervention_order() -> list[Column]:
    """Highest risk first, then soonest or longest expired, then row id: a total order."""
    return [F.col("risk_rank").asc(), F.col("days_to_expiry").asc_nulls_last(), F.col("row_id").asc()]


def intervention_list(risked: DataFrame) -> DataFrame:
    """One row per contract, prioritised for retention work.

    A global sort: Spark range-partitions on the sort key, so no single task
    sorts everything. A caller's ``limit`` turns it into a top-k.
    """
    return risked.select(*INTERVENTION_COLUMNS).orderBy(*intervention_order())


def top_interventions(risked: DataFrame, k: int = 1000) -> DataFrame:
    """First ``k`` rows of the intervention list, numbered 1 to k.

    ``orderBy().limit(k)`` plans as a take-ordered: each task keeps its own k
    best rows and only those k-row lists meet, so the cost does not grow with
    the table beyond the scan. Numbering then runs over at most k rows.
    """
    top = risked.select(*INTERVENTION_COLUMNS).orderBy(*intervention_order()).limit(k)
    position = F.row_number().over(Window.orderBy(*intervention_order()))
    return top.select(position.cast("int").alias("position"), *INTERVENTION_COLUMNS)


def tenure_box_stats(risked: DataFrame) -> DataFrame:
    """Box-plot statistics of contract tenure per risk level, exactly, from a histogram.

    Tenure has one decimal, so the contracts first collapse into a
    (level, tenure, count) histogram; its size is bounded by the span of
    start dates, not by the number of contracts. Quantiles sit at 1-based
    position h = n*p + 0.5 clamped to [1, n], linearly interpolated; whiskers
    are the extreme values within 1.5 IQR of the quartiles.
    """
    hist = (
        risked.where(F.col("tenure_months").isNotNull())
        .groupBy("risk_level", "tenure_months")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    level = Window.partitionBy("risk_level")
    running = level.orderBy("tenure_months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("n", F.sum("k").over(level)).withColumn("cum", F.sum("k").over(running))

    def value_at(pos: Column) -> Column:
        return F.min(F.when(F.col("cum") >= pos, F.col("tenure_months")))

    aggs = [F.first("n").alias("contracts"), F.min("tenure_months").alias("min_tenure"),
            F.max("tenure_months").alias("max_tenure")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = F.least(F.greatest(F.col("n") * F.lit(p) + F.lit(0.5), F.lit(1.0)), F.col("n").cast("double"))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n"))
        aggs += [value_at(lo).alias(f"{name}_lo"), value_at(hi).alias(f"{name}_hi"),
                 F.first(h - lo).alias(f"{name}_frac")]
    stats = hist.groupBy("risk_level").agg(*aggs)
    for name in ("q1", "median", "q3"):
        lo, hi, frac = F.col(f"{name}_lo"), F.col(f"{name}_hi"), F.col(f"{name}_frac")
        stats = stats.withColumn(name, lo + frac * (hi - lo))
    stats = stats.withColumns({
        "lower_fence": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
        "upper_fence": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
    }).select("risk_level", "contracts", "min_tenure", "q1", "median", "q3", "max_tenure",
              "lower_fence", "upper_fence")
    t = F.col("tenure_months")
    whiskers = (
        hist.join(F.broadcast(stats), "risk_level")
        .groupBy("risk_level")
        .agg(
            F.min(F.when(t >= F.col("lower_fence"), t)).alias("lower_whisker"),
            F.max(F.when(t <= F.col("upper_fence"), t)).alias("upper_whisker"),
            F.coalesce(F.sum(F.when((t < F.col("lower_fence")) | (t > F.col("upper_fence")), F.col("k"))),
                       F.lit(0)).alias("outliers"),
        )
    )
    return stats.join(whiskers, "risk_level").select(
        "risk_level", F.col("contracts").cast("bigint").alias("contracts"), "min_tenure", "q1", "median",
        "q3", "max_tenure", "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers"),
    )
