"""Contract value spread over the days of service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.lifecycle import with_billing
from churnlens.operators.periods import last_day_of, month_number
from churnlens.rules import DEFAULT_RULES, Rules


def earned_by_month(contracts: DataFrame, first_month: int, last_month: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``month`` (number), ``booked``, ``earned`` and ``deferred`` value for every month of the range.

    A contract earns the same amount on each day from its first to its last; one
    that ends before it starts earns everything on its first day. Open-ended
    contracts (end in year 9999) book what they earn and defer nothing.
    Contracts are first added up by their start and end months. Only those sums
    are spread over months, so that work doesn't grow with contracts times
    months, and nothing is subtracted that could leave a rounding error.
    """
    first, last = F.to_date("start_ts"), F.greatest(F.to_date("start_ts"), F.to_date("end_ts"))
    spread = with_billing(contracts, rules).where("contract_value is not null").select(
        F.col("contract_value").alias("value"), (F.year("end_ts") == 9999).alias("open"), first.alias("first"), last.alias("last"),
        (F.col("contract_value") / (F.datediff(last, first) + 1)).alias("daily"),
    )
    sums = spread.groupBy("open", month_number(F.col("first")).alias("start"), month_number(F.col("last")).alias("end")).agg(
        F.sum("value").alias("value"), F.sum("daily").alias("daily"),
        F.sum(F.col("daily") * (F.datediff(F.last_day("first"), "first") + 1)).alias("in_start"),
        F.sum(F.col("daily") * F.dayofmonth("last")).alias("in_end"),
    )
    seen = sums.where((F.col("start") <= last_month) & (F.col("end") >= first_month))
    months = F.sequence(F.greatest("start", F.lit(first_month)), F.least("end", F.lit(last_month)))
    parts = seen.withColumn("month", F.explode(months))

    month, start, end = F.col("month"), F.col("start"), F.col("end")
    days = F.dayofmonth(last_day_of(month))
    earned = F.when(start == end, F.col("value")).when(month == start, F.col("in_start")).when(month == end, F.col("in_end")).otherwise(F.col("daily") * days)
    whole_months_left = F.datediff(last_day_of(end - 1), last_day_of(month))
    deferred = F.when(~F.col("open") & (month < end), F.col("in_end") + F.col("daily") * whole_months_left)
    booked = F.when(F.col("open"), earned).when(month == start, F.col("value"))
    added = parts.select("month", booked.alias("booked"), earned.alias("earned"), deferred.alias("deferred"))
    every = contracts.sparkSession.range(first_month, last_month + 1).select(F.col("id").cast("int").alias("month"), *(F.lit(0.0).alias(c) for c in added.columns[1:]))
    return added.unionByName(every).groupBy("month").agg(*(F.sum(c).alias(c) for c in added.columns[1:]))
