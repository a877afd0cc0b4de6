"""Uninterrupted periods and month-end changes from contracts that overlap, touch or repeat.

Spans are whole numbers, both ends included: day numbers or month numbers. Rows
first collapse to one per key and start, of which a calendar holds only so many.
An account with very many contracts is thereby no larger, once it meets in one
task, than any other customer of many years.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import nan_to_null, round_half_even

#: Prices from here on are damaged cells; exact sums could not hold them.
LARGEST_PRICE = 1e20


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Longest runs without a gap per key, from the columns ``lo`` and ``hi``; ``n`` counts the rows within each run.

    Rows with a null bound or with ``lo`` after ``hi`` are left out.
    """
    starts = spans.where("lo <= hi").groupBy(*keys, "lo").agg(F.max("hi").alias("hi"), F.count("*").alias("n"))
    order = Window.partitionBy(*keys).orderBy("lo")
    reached = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = starts.withColumn("opens", F.when(F.col("lo") > reached + 1, 1).otherwise(0))
    runs = opens.withColumn("run", F.sum("opens").over(order))
    return runs.groupBy(*keys, "run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n")).drop("run")


def coverage_periods(contracts: DataFrame, *keys: str) -> DataFrame:
    """Periods of service per key: first and last day, contracts, and days until the next period starts."""
    day = lambda c: F.unix_date(F.to_date(c))
    known = contracts.where(F.concat(*(F.col(k).cast("string") for k in keys)).isNotNull())
    periods = merge_spans(known.select(*keys, day("start_ts").alias("lo"), day("end_ts").alias("hi")), *keys)
    following = F.lead("lo").over(Window.partitionBy(*keys).orderBy("lo"))
    return periods.withColumn("next", following).select(
        *keys, F.date_from_unix_date("lo").alias("period_start"), F.date_from_unix_date("hi").alias("period_end"),
        F.col("n").alias("contracts"), (F.col("next") - F.col("hi")).cast("bigint").alias("days_until_return"),
    )


def month_number(day: Column) -> Column:
    """Months since year 0 of a date or timestamp."""
    return F.year(day) * 12 + F.month(day) - 1


def last_day_of(month: Column) -> Column:
    """Last day of a month given by its number."""
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def current_month_ends() -> dict[str, Column]:
    """``lo`` and ``hi``: the first and last month at whose last day (midnight) a contract is current."""
    start, end = F.col("start_ts"), F.col("end_ts")
    late = F.last_day(F.to_date(start)).cast("timestamp_ntz") < start
    early = F.last_day(F.to_date(end)) > F.to_date(end)
    return {"lo": month_number(start) + late.cast("int"), "hi": month_number(end) - early.cast("int")}


def retention(contracts: DataFrame, last_month: int) -> DataFrame:
    """``cohort`` (month number), ``months_since``, ``customers`` and ``retained``, up to ``last_month``.

    A customer is counted once however many of its contracts run, and again
    after it returns. Joined periods become +1 and -1 events, whose running sums
    are the retained customers, so no row is made per customer and month.
    """
    known = contracts.where("customer_id is not null")
    first = known.groupBy("customer_id").agg(month_number(F.min("start_ts")).alias("cohort")).where(F.col("cohort") <= last_month)
    sizes = first.groupBy("cohort").agg(F.count("*").alias("customers"))
    runs = merge_spans(known.withColumns(current_month_ends()).select("customer_id", "lo", "hi"), "customer_id")
    change = F.explode(F.array(F.struct(F.col("lo").alias("month"), F.lit(1).alias("by")), F.struct((F.col("hi") + 1).alias("month"), F.lit(-1).alias("by"))))
    events = runs.join(first, "customer_id").select("cohort", change.alias("change"))
    events = events.groupBy("cohort", "change.month").agg(F.sum("change.by").alias("by"))

    grid = sizes.select("cohort", "customers", F.explode(F.sequence("cohort", F.lit(last_month))).alias("month"))
    up_to = Window.partitionBy("cohort").orderBy("month")
    counted = grid.join(events, ["cohort", "month"], "left").withColumn("retained", F.coalesce(F.sum("by").over(up_to), F.lit(0)))
    return counted.select("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "customers", "retained")


def revenue_bridge(contracts: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Monthly recurring revenue and what changed it, for every ``month`` number of the range.

    Each contract adds its price at the first month end that it covers and takes
    it away after the last. Only months in which a customer's sum changes make a
    row; opening and closing sums are running totals of the changes.
    """
    price = F.when(F.abs(F.col("unit_price")) < LARGEST_PRICE, nan_to_null(F.col("unit_price"))).cast("decimal(38,9)")
    priced = contracts.where("customer_id is not null").withColumns(current_month_ends()).where(F.col("lo") <= F.col("hi")).withColumn("price", price)
    change = F.explode(F.array(F.struct(F.col("lo").alias("month"), F.col("price").alias("by")), F.struct((F.col("hi") + 1).alias("month"), (-F.col("price")).alias("by"))))
    changes = priced.select("customer_id", change.alias("change")).groupBy("customer_id", "change.month").agg(F.sum("change.by").alias("by"))
    changes = changes.where(F.col("month") <= last_month)

    order = Window.partitionBy("customer_id").orderBy("month")
    level = round_half_even(F.coalesce(F.sum("by").over(order), F.lit(0)).cast("double"), 2).cast("decimal(38,2)")
    levels = changes.withColumn("now", level)
    levels = levels.withColumn("then", F.coalesce(F.lag("now").over(order), F.lit(0).cast("decimal(38,2)"))).where("now != then")
    now, then = F.col("now"), F.col("then")
    parts = {
        "gained": F.when(then == 0, now), "lost": F.when(now == 0, then),
        "expanded": F.when((then != 0) & (now != 0) & (now > then), now - then), "reduced": F.when((then != 0) & (now != 0) & (now < then), then - now),
        "gained_customers": F.when(then == 0, 1), "lost_customers": F.when(now == 0, 1), "net": now - then,
    }
    kind = lambda name: "bigint" if name.endswith("customers") else "decimal(38,2)"
    monthly = levels.groupBy("month").agg(*(F.coalesce(F.sum(x), F.lit(0)).cast(kind(name)).alias(name) for name, x in parts.items()))
    months = contracts.sparkSession.range(first_month, last_month + 1).select(F.col("id").cast("int").alias("month"), *(F.lit(0).cast(kind(name)).alias(name) for name in parts))
    every = monthly.unionByName(months).groupBy("month").agg(*(F.sum(name).alias(name) for name in parts))
    closing = F.sum("net").over(Window.orderBy("month"))  # one row per month of the calendar
    return every.withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("net")).where(F.col("month") >= first_month)


def renewal_gaps(contracts: DataFrame) -> DataFrame:
    """``product``, ``gap`` (days from an end to the next start of the same customer and product) and ``renewals``.

    Starts and ends of a customer's product meet as days of one calendar, so the
    next start is found by a running minimum, without joining contracts to
    contracts and without a limit on the gap.
    """
    day = lambda c: F.unix_date(F.to_date(c))
    rows = contracts.where("customer_id is not null and product is not null and start_ts is not null")
    rows = rows.groupBy("customer_id", "product", day("start_ts").alias("start"), day("end_ts").alias("end")).agg(F.count("*").alias("renewals"))
    asked = F.when(F.col("end") >= F.col("start"), F.greatest(F.col("end"), F.col("start") + 1))
    marks = F.array(F.struct(F.col("start").alias("day"), F.col("start").alias("start"), F.lit(None).cast("int").alias("end")), F.struct(asked.alias("day"), F.lit(None).cast("int").alias("start"), F.col("end").alias("end")))
    marked = rows.select("customer_id", "product", "renewals", F.inline(marks)).where("day is not null")
    from_here = Window.partitionBy("customer_id", "product").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = marked.withColumn("gap", F.min("start").over(from_here) - F.col("end")).where("gap is not null")
    return found.groupBy("product", "gap").agg(F.sum("renewals").alias("renewals"))


def gap_quantiles(gaps: DataFrame, shares: dict[str, float]) -> DataFrame:
    """``renewals`` and the named quantiles of the gaps per product, exactly, from their histogram.

    A quantile sits at place n * share + 0.5 among the n sorted gaps, within 1
    and n, and between two gaps it is interpolated.
    """
    product = Window.partitionBy("product")
    n, upto = F.col("n"), F.sum("renewals").over(product.orderBy("gap"))
    counted = gaps.withColumn("upto", upto).withColumn("n", F.sum("renewals").over(product))
    at = lambda place: F.min(F.when(F.col("upto") >= place, F.col("gap")))
    out = {}
    for name, share in shares.items():
        place = F.least(F.greatest(n * share + 0.5, F.lit(1.0)), n.cast("double"))
        low = at(F.floor(place))
        out[name] = low + F.first(place - F.floor(place)) * (at(F.least(F.floor(place) + 1, n)) - low)
    return counted.groupBy("product").agg(F.first("n").alias("renewals"), *(q.alias(name) for name, q in out.items()))


def lifetime_curve(contracts: DataFrame, as_of: _dt.date) -> DataFrame:
    """``product``, ``days``, ``at_risk``, ``ended`` and ``survival``: how long customers keep each product.

    A customer's contracts of a product are joined into periods. Those still
    running on ``as_of`` count as kept for at least so long (the Kaplan-Meier
    estimate). Periods become a histogram by length before products meet in
    one task, so a product holds no more rows there than a calendar has days.
    """
    today = F.unix_date(F.lit(as_of))
    day = lambda c: F.unix_date(F.to_date(c))
    known = contracts.where("customer_id is not null and product is not null")
    spans = known.select("customer_id", F.trim("product").alias("product"), day("start_ts").alias("lo"), day("end_ts").alias("hi"))
    lasted = merge_spans(spans, "customer_id", "product").where(F.col("lo") <= today)
    lengths = lasted.groupBy("product", (F.least("hi", today) - F.col("lo") + 1).cast("bigint").alias("days")).agg(
        F.count("*").alias("periods"), F.count_if(F.col("hi") < today).alias("ended")
    )
    order = Window.partitionBy("product").orderBy("days")
    at_risk = F.sum("periods").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = lengths.withColumn("at_risk", at_risk).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return left.select("product", "days", "at_risk", "ended", survival.alias("survival"))
