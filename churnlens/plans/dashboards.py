"""Publish every table of the dashboards for one evaluation date, so that they open without computing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans import contracts, overview, prediction, risk
from churnlens.plans.common import DEFAULT_AS_OF, DEFAULT_YEAR
from churnlens.session import output_path
from churnlens.sources.versions import publish


def dashboard_tables(spark: SparkSession, tables_dir: str, as_of: _dt.date, year: int) -> dict[str, dict[str, DataFrame]]:
    """The tables of each dashboard by name; the prediction tables share one fitted model."""
    cohort = overview.overview_outputs(spark, tables_dir, overview.Cohort(as_of=as_of, year=year))
    cohort |= {"overview_report": cohort["kpis"], "customer_directory": contracts.customer_directory(spark, tables_dir)}
    names = ("available_years", "customer_directory", "overview_report", "customer_profile", "current_products", "validity_distribution",
             "product_ranking", "monthly_revenue", "monthly_arpu", "subscription_listing")
    fitted = prediction.prediction_outputs(spark, tables_dir, as_of)
    return {
        "overview": {name: cohort[name] for name in names},
        "risk": risk.risk_outputs(spark, tables_dir, as_of),
        "prediction": {
            "churn_prediction_report": fitted["customers"], "evaluate_auc_fitted": fitted["auc"],
            "coefficient_ranking": fitted["coefficients"], "explain_scores_fitted": fitted["explanations"],
        },
    }


def dashboard_publication(
    spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, year: int = DEFAULT_YEAR, target: str | None = None
) -> DataFrame:
    """Write all dashboard tables as one version below ``target`` and return ``dashboard``, ``table_name`` and ``rows`` of each.

    Readers (``churnlens.sources.versions.published``) switch to the new tables
    all at once. A run that fails, also for want of customers to learn from,
    leaves the version before it in place.
    """
    dashboards = dashboard_tables(spark, tables_dir, as_of, year)
    stored = publish(spark, target or output_path(spark, "dashboards", tables_dir), {n: df for tables in dashboards.values() for n, df in tables.items()})
    rows = [(dashboard, name, stored[name].count()) for dashboard, tables in dashboards.items() for name in tables]
    return spark.createDataFrame(rows, "dashboard string, table_name string, rows bigint")
