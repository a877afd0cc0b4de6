"""Run one churnlens job and write its result.

    python -m churnlens JOB TABLES_DIR OUTPUT [--as-of YYYY-MM-DD] [--year N] [--param key=value ...]

On a cluster, submit this file the same way: ``spark-submit --py-files <package zip>
churnlens/__main__.py JOB TABLES_DIR OUTPUT ...``. The result is written as
parquet to OUTPUT (replacing what is there); ``--show`` prints the first rows
instead. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import json
import sys

from pyspark.sql import SparkSession

from churnlens.plans import contracts, dashboards, files, forecast, overview, prediction, quality, retention, risk, trends, uploads

# Jobs whose first two arguments are (spark, tables_dir), by module.
JOB_NAMES = {
    contracts: ("contract_lifecycle", "contract_billing", "contract_risk_level", "lifecycle_status_counts",
                "cohort_contracts", "customer_selection", "risk_filtered_contracts", "selection_scope",
                "available_years", "customer_directory"),
    overview: ("customer_profile", "current_products", "latest_subscription", "customer_kpis",
               "subscription_kpis", "current_revenue", "average_tenure", "validity_distribution",
               "product_ranking", "monthly_revenue", "monthly_arpu", "subscription_listing", "overview_report"),
    risk: ("customer_risk", "risk_kpis", "risk_distribution", "tenure_by_risk", "high_risk_products",
           "intervention_list", "top_urgent_interventions", "risk_report", "product_risk_mix",
           "risk_transition_matrix", "risk_kpis_per_request"),
    prediction: ("customer_features", "churn_label", "stratified_split", "scaler_statistics",
                 "standardized_features", "score_customers_frozen", "evaluate_auc_frozen", "risk_band",
                 "score_selection", "explain_scores", "fit_churn_model", "coefficient_ranking",
                 "evaluate_auc_fitted", "explain_scores_fitted", "score_selection_fitted",
                 "churn_prediction_report"),
    quality: ("repeated_contract_groups", "shared_name_customers", "contract_quality_counts", "contract_table_cleaning"),
    trends: ("customer_summary", "monthly_revenue_by_product", "start_cohort_churn", "monthly_status_snapshots",
             "monthly_risk_snapshots", "revenue_at_risk", "product_churn_rate", "customer_tenure_histogram",
             "renewal_rate_by_product",
             "overview_kpis_per_request",
             "approx_monthly_distinct_customers", "approx_tenure_quantiles_by_risk", "approx_top_products"),
    uploads: ("contract_upload_ingest", "upload_preview", "upload_quality_summary", "upload_replace_by_file", "redelivery_changes", "contract_table_history"),
    files: ("contract_file_ingest", "contract_file_check"),
    retention: (
        "customer_coverage_periods", "cohort_retention", "recurring_revenue_bridge", "renewal_gap_distribution",
        "product_lifetime_curve", "earned_revenue",
    ),
    forecast: ("churn_forecast", "churn_forecast_backtest"),
    dashboards: ("dashboard_publication",),
}

JOBS = {name: getattr(module, name) for module, names in JOB_NAMES.items() for name in names}

_DATE_PARAMS = {"as_of", "as_of_from", "as_of_to"}


def _value(key: str, text: str):
    if key in _DATE_PARAMS:
        return _dt.date.fromisoformat(text)
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnlens", description="Run a churnlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="parquet folder for the result")
    parser.add_argument("--as-of", dest="as_of", help="evaluation date, YYYY-MM-DD")
    parser.add_argument("--year", type=int, help="start year of the cohort")
    parser.add_argument("--param", action="append", default=[], help="extra job parameter key=value (JSON value)")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows instead of writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.job or not args.tables_dir or (args.output is None and args.show is None):
        parser.error("JOB, TABLES_DIR and OUTPUT (or --show) are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    params = {}
    if args.as_of:
        params["as_of"] = _dt.date.fromisoformat(args.as_of)
    if args.year is not None:
        params["year"] = args.year
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _value(key, text)
    spark = SparkSession.builder.appName(f"churnlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **params)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
