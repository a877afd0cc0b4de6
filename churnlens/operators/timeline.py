"""Status and risk counts at many evaluation dates from one pass over the contracts.

Evaluating a table at N dates by crossing it with the dates multiplies the
work by N. But a contract's lifecycle status, and a customer's worst risk,
are constant on a few day intervals: a contract is active from its start to
its end, expiring on the few days before its end, lapsed on the few days
after it. So each contract (or customer) becomes at most a few
``(key, first_day, last_day)`` intervals; the intervals become +1/-1 events;
the events collapse into a histogram keyed by day, whose size is bounded by
the calendar, not by the data; and the count at a date is the sum of the
events up to it. One scan, one aggregate, and a small join at the end.

Days are integer day numbers (days since 1970-01-01), so open-ended
contracts ending in 9999 need no date arithmetic past the calendar's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.rules import DEFAULT_RULES, Rules


def day_number(d: Column) -> Column:
    """Days since 1970-01-01 of a date or timestamp (its calendar day)."""
    return F.unix_date(F.to_date(d))


def first_day_at_or_after(ts: Column) -> Column:
    """Day number of the first midnight at or after ``ts``."""
    day = F.to_date(ts)
    return F.unix_date(day) + F.when(day.cast("timestamp_ntz") < ts, F.lit(1)).otherwise(F.lit(0))


def interval_counts(intervals: DataFrame, dates: DataFrame, keys: list[str]) -> DataFrame:
    """For every date and key: how many intervals contain the date.

    ``intervals`` has the ``keys`` and inclusive day numbers ``lo`` and ``hi``
    (empty when lo > hi). ``dates`` has one column ``day`` of day numbers.
    Returns ``day``, the keys and ``n`` for every distinct date and every key
    that occurs. The dates join the events' histogram as rows without effect,
    and one running sum per key answers all of them; both sides are bounded by
    the calendar, however many dates or contracts there are.
    """
    events = intervals.where(F.col("lo") <= F.col("hi")).select(
        *keys,
        F.inline(F.array(
            F.struct(F.col("lo").alias("event_day"), F.lit(1).alias("delta")),
            F.struct((F.col("hi") + 1).alias("event_day"), F.lit(-1).alias("delta")),
        )),
    )
    hist = events.groupBy(*keys, "event_day").agg(F.sum("delta").alias("delta"))
    known = hist.agg(F.collect_set(F.struct(*keys)).alias("known"))
    asked = dates.select("day").distinct().crossJoin(known).select("day", F.inline("known"))
    rows = hist.withColumn("asked", F.lit(False)).unionByName(
        asked.select(*keys, F.col("day").alias("event_day"), F.lit(0).cast("bigint").alias("delta"), F.lit(True).alias("asked"))
    )
    up_to = Window.partitionBy(*keys).orderBy("event_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("n", F.sum("delta").over(up_to).cast("bigint")).where("asked")
    return summed.select(F.col("event_day").alias("day"), *keys, "n")


def last_medium_tenure_day(rules: Rules = DEFAULT_RULES) -> int:
    """Largest whole-day tenure whose rounded month count is still 'new' (medium risk).

    Tenure in months is days / days_per_month rounded half to even to one
    decimal; it grows with the days, so the medium range is 0..K days.
    """
    k = 0
    while round(k / rules.days_per_month * 10) / 10 <= rules.new_customer_months:
        k += 1
    return k - 1


def status_intervals(contracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per contract, the day intervals on which it is active, expiring and lapsed.

    active: start <= day <= end. expiring: 0..expiring_days days before the
    end and not active (start missing or after the day). lapsed: 1..grace_days
    whole days after the end. Every other day (and every day of a contract
    with a missing end) it is inactive.
    """
    s, e = F.col("start_ts"), F.col("end_ts")
    end_floor = day_number(e)
    start_ceil = first_day_at_or_after(s)
    end_ceil = first_day_at_or_after(e)
    expiring_hi = F.when(s.isNull(), end_floor).otherwise(F.least(end_floor, start_ceil - 1))
    return contracts.select(F.inline(F.array(
        F.struct(F.lit("active").alias("status"), start_ceil.alias("lo"), end_floor.alias("hi")),
        F.struct(F.lit("expiring").alias("status"), (end_floor - rules.expiring_days).alias("lo"),
                 expiring_hi.alias("hi")),
        F.struct(F.lit("lapsed").alias("status"), (end_ceil + 1).alias("lo"),
                 (end_ceil + rules.grace_days).alias("hi")),
    ))).where(F.col("lo").isNotNull() & F.col("hi").isNotNull())


def status_counts_at(contracts: DataFrame, dates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contracts per lifecycle status at each date of ``dates`` (column ``as_of``, a date).

    Returns (as_of, status, contracts) for statuses with at least one contract;
    at each date the counts add up to the table's row count.
    """
    day_dates = dates.select(F.col("as_of").cast("date").alias("as_of"), day_number(F.col("as_of")).alias("day")).distinct()
    counts = interval_counts(status_intervals(contracts, rules), day_dates.select("day"), ["status"])
    total = contracts.agg(F.count(F.lit(1)).alias("total"))
    known = counts.groupBy("day").agg(F.sum("n").alias("known"))
    inactive = day_dates.select("day").join(known, "day", "left").crossJoin(total).select(
        "day", F.lit("inactive").alias("status"), (F.col("total") - F.coalesce("known", F.lit(0))).alias("n")
    )
    return (
        counts.unionByName(inactive)
        .where(F.col("n") > 0)
        .join(day_dates, "day")
        .select("as_of", "status", F.col("n").alias("contracts"))
    )


def _check_fast_path(rules: Rules) -> None:
    if rules.expiring_days > rules.urgent_days:
        raise ValueError("risk timelines assume expiring contracts are urgent (expiring_days <= urgent_days)")


def risk_windows(rows: DataFrame, start: str, end: str, complete: Column, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Day windows on which a contract (or customer) is not high risk, and is low risk.

    Not high: start <= day and at least urgent_days + 1 whole days before the
    end. Low: additionally past the last 'new customer' tenure day. For a
    customer, ``start`` is its latest start and ``end`` its earliest end, since
    its worst risk is below high only when every contract is; rows flagged
    incomplete are high on every day.
    """
    _check_fast_path(rules)
    lo_any = first_day_at_or_after(F.col(start))
    hi = day_number(F.col(end)) - (rules.urgent_days + 1)
    lo_low = lo_any + (last_medium_tenure_day(rules) + 1)
    return rows.where(complete).select(F.inline(F.array(
        F.struct(F.lit("not_high").alias("window"), lo_any.alias("lo"), hi.alias("hi")),
        F.struct(F.lit("low").alias("window"), lo_low.alias("lo"), hi.alias("hi")),
    )))


def level_counts(windows: DataFrame, total: DataFrame, dates: DataFrame) -> DataFrame:
    """high, medium and low counts at each date from not-high and low window counts.

    ``total`` is one row with column ``total``; ``dates`` has ``as_of``.
    """
    day_dates = dates.select(F.col("as_of").cast("date").alias("as_of"), day_number(F.col("as_of")).alias("day")).distinct()
    counts = interval_counts(windows, day_dates.select("day"), ["window"])
    wide = counts.groupBy("day").agg(
        F.sum(F.when(F.col("window") == "not_high", F.col("n"))).alias("not_high"),
        F.sum(F.when(F.col("window") == "low", F.col("n"))).alias("low"),
    )
    return (
        day_dates.join(wide, "day", "left").crossJoin(total)
        .select(
            "as_of", "total",
            (F.col("total") - F.coalesce("not_high", F.lit(0))).cast("bigint").alias("high"),
            (F.coalesce("not_high", F.lit(0)) - F.coalesce("low", F.lit(0))).cast("bigint").alias("medium"),
            F.coalesce("low", F.lit(0)).cast("bigint").alias("low"),
        )
    )


def customer_spans(contracts: DataFrame) -> DataFrame:
    """Per non-null customer: latest start, earliest end, and whether every contract has both dates.

    These three values decide the customer's worst risk on any date (see
    ``risk_windows``), so one cheap aggregate replaces evaluating the risk
    rules on every contract.
    """
    return (
        contracts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("start_ts").alias("latest_start"),
            F.min("end_ts").alias("earliest_end"),
            F.bool_and(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).alias("complete"),
        )
    )


def worst_rank_on(as_of, rules: Rules = DEFAULT_RULES) -> Column:
    """Worst risk rank on ``as_of`` of a ``customer_spans`` row: 1 high, 2 medium, 3 low."""
    _check_fast_path(rules)
    day = F.unix_date(F.lit(as_of))
    lo = first_day_at_or_after(F.col("latest_start"))
    hi = day_number(F.col("earliest_end")) - (rules.urgent_days + 1)
    return (
        F.when(~F.col("complete") | (day < lo) | (day > hi), F.lit(1))
        .when(day < lo + (last_medium_tenure_day(rules) + 1), F.lit(2))
        .otherwise(F.lit(3))
    )


def customer_risk_counts_at(contracts: DataFrame, dates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers at each worst risk level at every date of ``dates`` (column ``as_of``).

    One aggregate per customer (latest start, earliest end, any missing date)
    replaces evaluating every contract at every date.
    """
    customers = customer_spans(contracts)
    total = customers.agg(F.count(F.lit(1)).alias("total"))
    windows = risk_windows(customers, "latest_start", "earliest_end", F.col("complete"), rules)
    return level_counts(windows, total, dates).withColumnRenamed("total", "customers")


def contract_risk_counts_at(contracts: DataFrame, dates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contracts at each risk level at every date of ``dates`` (column ``as_of``), all rows counted."""
    total = contracts.agg(F.count(F.lit(1)).alias("total"))
    complete = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    windows = risk_windows(contracts, "start_ts", "end_ts", complete, rules)
    return level_counts(windows, total, dates).withColumnRenamed("total", "contracts")
