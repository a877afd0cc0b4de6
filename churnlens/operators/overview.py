"""Customer overview of a start cohort: KPIs, profiles and breakdown tables.

Input is a contract DataFrame carrying the lifecycle columns
(``with_lifecycle``) and, where values are summed, the billing columns
(``with_billing``). Per-customer results are ``groupBy("customer_id")``
aggregates whose "first row" and "latest value" rules are expressed with
``min_by``/``min`` over ordering keys instead of windows: aggregates combine
partially in every task, so a customer with millions of contracts costs no
more than its share of the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import (
    as_of_literal,
    days_between,
    exact_avg,
    exact_sum,
    month_end,
    nan_to_null,
    round_half_even,
)
from churnlens.rules import DEFAULT_RULES, NO_CURRENT_PRODUCTS, Rules

def _has_customer():
    return F.col("customer_id").isNotNull()


def available_years(df: DataFrame) -> DataFrame:
    """Distinct non-null start years, ascending."""
    return (
        df.select(F.year("start_ts").alias("start_year"))
        .where(F.col("start_year").isNotNull())
        .distinct()
        .orderBy("start_year")
    )


def customer_directory(df: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, customer_code); nulls are values. By name, nulls last."""
    return (
        df.select("customer_id", "customer_name", "customer_code")
        .distinct()
        .orderBy(F.col("customer_name").asc_nulls_last(), F.col("customer_id").asc_nulls_last(),
                 F.col("customer_code").asc_nulls_last())
    )


def customer_profile(cohort: DataFrame) -> DataFrame:
    """Per customer: name, code and status of its first row (smallest row_id), value and date range."""
    first = F.min_by(F.struct("customer_name", "customer_code", "status"), F.col("row_id"))
    return (
        cohort.where(_has_customer())
        .groupBy("customer_id")
        .agg(
            first.alias("first"),
            F.coalesce(exact_sum(F.col("contract_value")), F.lit(0.0)).alias("total_value"),
            F.min("start_ts").alias("first_start"),
            F.max("end_ts").alias("last_end"),
        )
        .select("customer_id", "first.customer_name", "first.customer_code", "first.status",
                "total_value", "first_start", "last_end")
    )


def current_products(cohort: DataFrame) -> DataFrame:
    """Per customer, its distinct products on current contracts in first-seen order, comma-joined.

    Two aggregates: (customer, product) -> first row id, then customer -> the
    ordered list. The list holds one entry per distinct product of one
    customer, which is the output itself. Customers with no current product
    get a fixed text.
    """
    seen = F.when(F.col("is_current") & F.col("product").isNotNull(), F.col("row_id"))
    per_product = (
        cohort.where(_has_customer())
        .groupBy("customer_id", "product")
        .agg(F.min(seen).alias("first_row"))
    )
    entry = F.when(F.col("first_row").isNotNull(), F.struct("first_row", "product"))
    listed = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["product"])
    return (
        per_product.groupBy("customer_id")
        .agg(listed.alias("items"))
        .select(
            "customer_id",
            F.when(F.size("items") > 0, F.array_join("items", ", "))
            .otherwise(F.lit(NO_CURRENT_PRODUCTS))
            .alias("products"),
        )
    )


_LATEST_FIELDS = ("customer_code", "customer_name", "product", "unit_price", "devices", "start_ts", "end_ts")


def latest_subscription(cohort: DataFrame) -> DataFrame:
    """Per customer, each field's first non-null value taking ends newest first, then row id.

    Every field is chosen on its own, so one row can mix contracts. The order
    key is a struct ranking a present end above a missing one, a later end
    above an earlier one and a smaller row id above a larger one; ``max_by``
    skips rows where the field is null because their key is null.
    """
    order = F.struct(
        F.col("end_ts").isNotNull().alias("has_end"),
        F.col("end_ts").alias("end_ts"),
        (-F.col("row_id")).alias("earlier_row"),
    )
    values = {name: F.col(name) for name in _LATEST_FIELDS}
    values["unit_price"] = nan_to_null(F.col("unit_price"))
    aggs = [F.max_by(v, F.when(v.isNotNull(), order)).alias(name) for name, v in values.items()]
    return cohort.where(_has_customer()).groupBy("customer_id").agg(*aggs)


def customer_kpis(cohort: DataFrame) -> DataFrame:
    """One row: customers, those with a current contract, and the rest."""
    per_customer = cohort.where(_has_customer()).groupBy("customer_id").agg(F.bool_or("is_current").alias("active"))
    return per_customer.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if("active").alias("active_customers"),
    ).withColumn("inactive_customers", F.col("total_customers") - F.col("active_customers"))


def subscription_kpis(cohort: DataFrame) -> DataFrame:
    """One row: contracts, and those current, expiring and ended (flags overlap)."""
    return cohort.agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if("is_current").alias("current"),
        F.count_if("is_expiring").alias("expiring"),
        F.count_if("is_ended").alias("ended"),
    )


def current_revenue(cohort: DataFrame) -> DataFrame:
    """One row: full contract value of current contracts, 0.0 when there is none."""
    value = F.when(F.col("is_current"), F.col("contract_value"))
    return cohort.agg(F.coalesce(exact_sum(value), F.lit(0.0)).alias("current_revenue"))


def average_tenure(cohort: DataFrame, as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: mean months since each customer's earliest start, rounded once to one decimal.

    Whole days are summed as integers and divided once, so the result does
    not depend on how the customers are partitioned. 0.0 when no customer
    has a start.
    """
    days = days_between(F.col("first_start"), as_of_literal(as_of))
    firsts = cohort.where(_has_customer()).groupBy("customer_id").agg(F.min("start_ts").alias("first_start"))
    mean_days = F.sum(days) / F.count(days)
    return firsts.agg(
        F.coalesce(round_half_even(mean_days / F.lit(float(rules.days_per_month)), 1), F.lit(0.0))
        .alias("average_tenure")
    )


def validity_distribution(cohort: DataFrame) -> DataFrame:
    """Contracts and share per validity bucket present; the total is a window over at most 3 rows."""
    counts = cohort.groupBy("validity").agg(F.count(F.lit(1)).alias("contracts"))
    return counts.withColumn("share", F.col("contracts") / F.sum("contracts").over(Window.partitionBy()))


def product_ranking(cohort: DataFrame) -> DataFrame:
    """Contracts per distinct non-null product text, most first, then by product."""
    return (
        cohort.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("contracts"))
        .orderBy(F.desc("contracts"), "product")
    )


def monthly_revenue(cohort: DataFrame) -> DataFrame:
    """Per start month, gaps filled: contract value, starting customers and mean unit price.

    The whole contract is booked in its start month, labelled by the month's
    last day. The aggregate has one row per month with starts; a calendar of
    months from the first to the last (a few rows per year of data) is built
    from its bounds and left-joined to it, so empty months show 0 and null.
    """
    monthly = (
        cohort.where(F.col("start_ts").isNotNull())
        .groupBy(month_end(F.col("start_ts")).alias("month_end"))
        .agg(
            F.coalesce(exact_sum(F.col("contract_value")), F.lit(0.0)).alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
            exact_avg(nan_to_null(F.col("unit_price"))).alias("mean_unit_price"),
        )
    )
    calendar = monthly.agg(F.min("month_end").alias("first"), F.max("month_end").alias("last")).select(
        F.explode(
            F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    ).select(F.last_day("month_start").alias("month_end"))
    return (
        calendar.join(monthly, "month_end", "left")
        .select(
            "month_end",
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            "mean_unit_price",
        )
        .orderBy("month_end")
    )


def monthly_arpu(monthly: DataFrame) -> DataFrame:
    """Revenue per starting customer, to two decimals; null for a month without customers."""
    arpu = round_half_even(F.try_divide(F.col("revenue"), F.col("customers").cast("double")), 2)
    return monthly.select("month_end", F.when(F.col("customers") > 0, arpu).alias("arpu"))


LISTING_COLUMNS = (
    "row_id", "customer_id", "customer_code", "customer_name", "product", "status",
    "unit_price", "contract_value", "start_ts", "end_ts",
)


def subscription_listing(cohort: DataFrame) -> DataFrame:
    """Cohort contracts with status and value, by start (missing last), then row id."""
    return cohort.select(*LISTING_COLUMNS).orderBy(F.col("start_ts").asc_nulls_last(), "row_id")


def overview_kpis(cohort: DataFrame, as_of, rules: Rules = DEFAULT_RULES, keys: tuple[str, ...] = ()) -> DataFrame:
    """The overview's KPI block over a cohort, one row (per value of ``keys``).

    One scan and two aggregates: rows first collapse per customer (rows with
    a null customer form one group of their own, which counts toward the
    contract figures only), then the customer rows collapse into the block.
    ``keys`` adds grouping columns, such as a saved-selection id, and
    ``as_of`` may then be a column constant within each key.
    """
    value = F.when(F.col("is_current"), F.col("contract_value"))
    per_customer = cohort.groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_current").alias("n_current"),
        F.count_if("is_expiring").alias("n_expiring"),
        F.count_if("is_ended").alias("n_ended"),
        exact_sum(value).alias("value"),
        F.bool_or("is_current").alias("active"),
        F.min("start_ts").alias("first_start"),
    )
    known = F.col("customer_id").isNotNull()
    days = F.when(known, days_between(F.col("first_start"), as_of_literal(as_of)))
    block = per_customer.groupBy(*keys).agg(
        F.count_if(known).alias("total_customers"),
        F.count_if(known & F.col("active")).alias("active_customers"),
        F.sum("n").alias("subscriptions"),
        F.sum("n_current").alias("current"),
        F.sum("n_expiring").alias("expiring"),
        F.sum("n_ended").alias("ended"),
        F.coalesce(exact_sum(F.col("value")), F.lit(0.0)).alias("current_revenue"),
        F.coalesce(
            round_half_even(F.sum(days) / F.count(days) / F.lit(float(rules.days_per_month)), 1), F.lit(0.0)
        ).alias("average_tenure"),
    )
    if not keys:
        # A global aggregate over no rows still yields one row, but its sums are null.
        block = block.na.fill(0, ["subscriptions", "current", "expiring", "ended"])
    return block.select(
        *keys, "total_customers", "active_customers",
        (F.col("total_customers") - F.col("active_customers")).alias("inactive_customers"),
        F.col("subscriptions").cast("bigint").alias("subscriptions"), F.col("current").cast("bigint").alias("current"),
        F.col("expiring").cast("bigint").alias("expiring"), F.col("ended").cast("bigint").alias("ended"),
        "current_revenue", "average_tenure",
    )
