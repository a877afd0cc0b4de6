"""Churn-model input: four features and the churn label per customer, in one aggregate.

Both come from all of a customer's contracts on the evaluation date. The label
(no contract active or expiring) and the first feature (days to the nearest
expiry) are read off the same end dates on the same day, so a model trained on
them describes today's state rather than forecasting it; this is intended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import exact_avg, nan_to_null

FEATURES = ("min_days_to_expiry", "max_tenure_months", "avg_unit_price", "total_devices")


def feature_aggregates() -> list:
    """The four feature aggregates, in model order, each as a double."""
    return [
        F.min("days_to_expiry").cast("double").alias("min_days_to_expiry"),
        F.max("tenure_months").cast("double").alias("max_tenure_months"),
        exact_avg(nan_to_null(F.col("unit_price"))).alias("avg_unit_price"),
        F.coalesce(F.sum("devices"), F.lit(0)).cast("double").alias("total_devices"),
    ]


def label_aggregates() -> list:
    """``churn`` (every contract lapsed or inactive) and its complement ``has_live``."""
    return [
        F.bool_and(F.col("status").isin("lapsed", "inactive")).cast("int").alias("churn"),
        F.bool_or(F.col("status").isin("active", "expiring")).alias("has_live"),
    ]


def customer_features(lifecycle: DataFrame) -> DataFrame:
    """Per non-null customer: min days to expiry, max tenure, mean price, total devices.

    Repeated rows count each time; the mean skips null and NaN prices and the
    device sum of nothing is 0.
    """
    return lifecycle.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*feature_aggregates())


def churn_label(lifecycle: DataFrame) -> DataFrame:
    """Per non-null customer: ``churn`` 1 when no contract is active or expiring, and ``has_live``."""
    return lifecycle.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*label_aggregates())


def features_and_label(lifecycle: DataFrame) -> DataFrame:
    """Features and label together, from a single pass and a single shuffle."""
    return (
        lifecycle.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*feature_aggregates(), *label_aggregates())
    )


def complete(features: DataFrame) -> DataFrame:
    """Customers whose four features are all present, the model's population."""
    cond = F.lit(True)
    for name in FEATURES:
        cond = cond & F.col(name).isNotNull()
    return features.where(cond)
