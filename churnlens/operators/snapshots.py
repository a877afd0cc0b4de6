"""Live customers and their features on many dates, from one pass over the contracts.

What is known of a customer changes on a date only when a contract is loaded,
begins or ends. So every contract counts once, at the dates where it changes
something, and running totals per customer give the state on each date. The work
grows with the contracts, not with contracts times dates.
"""

from __future__ import annotations

import datetime as _dt
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import exact_parts, exact_total, nan_to_null
from churnlens.operators.features import FEATURES
from churnlens.operators.lifecycle import expiry_days, tenure_months_expr
from churnlens.rules import DEFAULT_RULES, Rules
from churnlens.session import tasks_for


def live_on_dates(rows: DataFrame, days: list[_dt.date], horizon_days: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``day``, ``customer_id``, the features on that day and ``lost`` for every customer live on one of ``days``.

    A day knows only rows loaded by then. ``lost`` is 1 for customers not live
    ``horizon_days`` later, by the rows loaded until then.
    """
    dates = sorted({*days, *(day + _dt.timedelta(days=horizon_days) for day in days)})
    first, span = dates[0], (dates[-1] - dates[0]).days + 1
    numbers = lambda values: F.expr(f"array({', '.join(map(str, values))})")
    before = numbers(bisect_left(dates, first + _dt.timedelta(days=k)) for k in range(span + 1))
    since = numbers((day - first).days for day in dates)

    def dates_before(ts: Column, inclusive: bool = False) -> Column:
        midnight = F.to_date(ts).cast("timestamp_ntz")
        later = F.lit(1) if inclusive else F.when(midnight < ts, 1).otherwise(0)
        return F.get(before, F.greatest(F.lit(0), F.least(F.lit(span), F.datediff(F.to_date(ts), F.lit(first)) + later)))

    price = nan_to_null(F.col("unit_price"))
    usual, rest = exact_parts(price)
    known = rows.where("customer_id is not null and loaded_at is not null").select(
        "customer_id", "start_ts", "end_ts", "devices", usual.alias("usual"), rest.alias("rest"), price.isNotNull().cast("int").alias("prices"),
        dates_before(F.col("loaded_at")).alias("known"), dates_before(F.greatest("start_ts", "loaded_at")).alias("begins"),
        dates_before(F.col("end_ts"), inclusive=True).alias("ends"),
    ).where(F.col("known") < len(dates))
    live = F.expr("start_ts is not null and end_ts is not null and begins < ends")
    facts = ("start_ts", "end_ts", "devices", "usual", "rest", "prices")
    change = lambda at, live, own: F.struct(at.alias("at"), live.alias("live"), *(F.when(F.lit(own), F.col(c)).alias(c) for c in facts))
    at_once = live & (F.col("begins") == F.col("known"))
    changes = F.array(
        change(F.col("known"), at_once.cast("int"), True),
        change(F.when(live & ~at_once, F.col("begins")), F.lit(1), False),
        change(F.when(live, F.col("ends")), F.lit(-1), False),
    )
    merged = {"start_ts": F.min, "end_ts": F.min} | {c: F.sum for c in ("devices", "usual", "rest", "prices", "live")}
    changed = known.select("customer_id", F.inline(changes)).where(F.col("at") < len(dates))
    changed = changed.groupBy("customer_id", "at").agg(*(merge(c).alias(c) for c, merge in merged.items()))

    changed = changed.repartition(tasks_for(rows), "customer_id")

    own = Window.partitionBy("customer_id").orderBy("at")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changed.select("customer_id", "at", F.lead("at", 1, len(dates)).over(own).alias("next"), *(merge(c).over(so_far).alias(c) for c, merge in merged.items()))
    spells = F.collect_list(F.when(F.col("live") > 0, F.struct("at", "next"))).over(own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    each = states.withColumn("spells", spells).where("live > 0").withColumn("date", F.explode(F.sequence("at", F.col("next") - 1)))
    each = each.withColumn("number", F.get(since, F.col("date"))).where(F.date_add(F.lit(first), F.col("number")).isin(days))
    later = F.get(before, F.col("number") + horizon_days)
    kept = F.exists("spells", lambda spell: (spell["at"] <= later) & (later < spell["next"]))
    day = F.date_add(F.lit(first), F.col("number"))
    features = (
        expiry_days(F.col("day"))["days_to_expiry"], tenure_months_expr(F.col("day"), rules),
        exact_total(F.col("usual"), F.col("rest")) / F.col("prices"), F.coalesce("devices", F.lit(0)),
    )
    found = each.withColumns({"lost": F.when(kept, 0).otherwise(1), "day": day})
    return found.select("day", "customer_id", *(x.cast("double").alias(name) for x, name in zip(features, FEATURES)), "lost")
