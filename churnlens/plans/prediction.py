"""Prediction jobs: churn features, the exact split, scaling, frozen and fitted models.

The fitted model is the unique minimiser of an L2-regularised logistic loss
on standardized features of the training customers. Per-customer model
inputs are computed once per job and checkpointed, so the split, the scaler,
every L-BFGS iteration and the scoring read the same materialized rows
instead of re-aggregating the contract table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators import features as feat
from churnlens.operators import filters, model
from churnlens.operators.lifecycle import with_lifecycle
from churnlens.plans.common import DEFAULT_AS_OF, LIFECYCLE_CTES, contracts
from churnlens.rules import DEFAULT_RULES, Rules
from churnlens.session import cut_lineage, output_path
from churnlens.sources.tables import read_models
from churnlens.sources.versions import publish

FEATURES = feat.FEATURES


def customer_inputs(spark: SparkSession, tables_dir: str, as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Features and churn label of every customer, from one aggregate."""
    return feat.features_and_label(with_lifecycle(contracts(spark, tables_dir), as_of, rules))


def customer_features(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Four churn-model features per customer on ``as_of``."""
    return feat.customer_features(with_lifecycle(contracts(spark, tables_dir), as_of, rules))


CUSTOMER_FEATURES_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT customer_id, CAST(min(days_to_expiry) AS DOUBLE) AS min_days_to_expiry,
       max(tenure_months) AS max_tenure_months,
       sum(CAST(price AS DECIMAL(38,9)))::DOUBLE / count(price) AS avg_unit_price,
       CAST(coalesce(sum(devices), 0) AS DOUBLE) AS total_devices
FROM lc WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def churn_label(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Churn label per customer: 1 when no contract is active or expiring on ``as_of``."""
    return feat.churn_label(with_lifecycle(contracts(spark, tables_dir), as_of, rules))


CHURN_LABEL_SQL = f"""WITH {LIFECYCLE_CTES}
SELECT customer_id, CAST(bool_and(status IN ('lapsed', 'inactive')) AS INTEGER) AS churn,
       bool_or(status IN ('active', 'expiring')) AS has_live
FROM lc WHERE customer_id IS NOT NULL GROUP BY customer_id"""


@dataclass
class ModelData:
    """Materialized inputs of one model run: customers, split, scaler constants."""

    customers: DataFrame  # customer_id, features, churn, has_live (all customers)
    split: DataFrame  # customer_id, churn, in_test (complete customers)
    stats: DataFrame  # feature, position, mean, scale
    standardized: DataFrame  # complete customers with in_test and z_ columns


def model_data(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.date = DEFAULT_AS_OF,
    seed: int = 42,
    test_share: float = 0.3,
    rules: Rules = DEFAULT_RULES,
) -> ModelData:
    """Customer inputs and the exact split (both checkpointed) and the training scaler constants.

    Everything downstream (scaler, fit iterations, scoring, evaluation)
    reads the two materialized customer-level tables, never the contracts.
    """
    customers = cut_lineage(customer_inputs(spark, tables_dir, as_of, rules))
    population = feat.complete(customers)
    split = model.stratified_split(population.select("customer_id", "churn"), test_share, seed)
    with_split = cut_lineage(population.join(split.select("customer_id", "in_test"), "customer_id"))
    split = with_split.select("customer_id", "churn", "in_test")
    stats = model.scaler_statistics(with_split.where(~F.col("in_test")))
    standardized = model.standardize(with_split, stats)
    return ModelData(customers, split, stats, standardized)


def stratified_split(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                     test_share: float = 0.3, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Complete customers split 70/30 into training and test, keeping the churn ratio."""
    return model_data(spark, tables_dir, as_of, seed, test_share, rules).split


STRATIFIED_SPLIT_SQL = f"""WITH f AS ({CUSTOMER_FEATURES_SQL}),
l AS ({CHURN_LABEL_SQL}),
pop AS (
  SELECT f.customer_id, l.churn FROM f JOIN l USING (customer_id)
  WHERE min_days_to_expiry IS NOT NULL AND max_tenure_months IS NOT NULL AND avg_unit_price IS NOT NULL
    AND total_devices IS NOT NULL),
sizes AS (
  SELECT churn, count(*) AS nc, sum(count(*)) OVER () AS n,
         CAST(ceil(sum(count(*)) OVER () * 3 / 10.0) AS BIGINT) AS t FROM pop GROUP BY churn),
base AS (
  SELECT churn, nc, n, t, (t * nc) // n AS seats, (t * nc) % n AS rem FROM sizes),
alloc AS (
  SELECT churn, seats + CASE WHEN row_number() OVER (ORDER BY rem DESC, nc DESC, churn DESC)
                                   <= t - sum(seats) OVER () THEN 1 ELSE 0 END AS quota
  FROM base)
SELECT customer_id, CAST(churn AS INTEGER) AS churn,
       row_number() OVER (PARTITION BY churn ORDER BY md5('$seed:' || CAST(customer_id AS VARCHAR)), customer_id)
         <= (SELECT quota FROM alloc a WHERE a.churn = pop.churn) AS in_test
FROM pop"""


def scaler_statistics(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Training mean and population deviation of each feature."""
    return model_data(spark, tables_dir, as_of, seed, rules=rules).stats


SCALER_STATISTICS_SQL = f"""WITH sp AS ({STRATIFIED_SPLIT_SQL}), f AS ({CUSTOMER_FEATURES_SQL}),
tr AS (SELECT f.* FROM f JOIN sp USING (customer_id) WHERE NOT sp.in_test)
SELECT * FROM (
  SELECT 'min_days_to_expiry' AS feature, 1 AS position, avg(min_days_to_expiry) AS mean,
         CASE WHEN stddev_pop(min_days_to_expiry) = 0 THEN 1.0 ELSE stddev_pop(min_days_to_expiry) END AS scale FROM tr
  UNION ALL
  SELECT 'max_tenure_months', 2, avg(max_tenure_months),
         CASE WHEN stddev_pop(max_tenure_months) = 0 THEN 1.0 ELSE stddev_pop(max_tenure_months) END FROM tr
  UNION ALL
  SELECT 'avg_unit_price', 3, avg(avg_unit_price),
         CASE WHEN stddev_pop(avg_unit_price) = 0 THEN 1.0 ELSE stddev_pop(avg_unit_price) END FROM tr
  UNION ALL
  SELECT 'total_devices', 4, avg(total_devices),
         CASE WHEN stddev_pop(total_devices) = 0 THEN 1.0 ELSE stddev_pop(total_devices) END FROM tr)"""


def standardized_features(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Z-scores of every complete customer's features with the training constants."""
    data = model_data(spark, tables_dir, as_of, seed, rules=rules)
    return data.standardized.select("customer_id", "in_test", *[f"z_{n}" for n in FEATURES])


STANDARDIZED_FEATURES_SQL = f"""WITH sp AS ({STRATIFIED_SPLIT_SQL}), f AS ({CUSTOMER_FEATURES_SQL}),
st AS ({SCALER_STATISTICS_SQL}),
w AS (SELECT {', '.join(
    f"max(mean) FILTER (WHERE feature = '{n}') AS m_{n}, max(scale) FILTER (WHERE feature = '{n}') AS s_{n}"
    for n in FEATURES)} FROM st)
SELECT customer_id, in_test, {', '.join(f"({n} - m_{n}) / s_{n} AS z_{n}" for n in FEATURES)}
FROM f JOIN sp USING (customer_id) CROSS JOIN w"""


def pick_models(models: DataFrame, model_id: str | None = None) -> DataFrame:
    """Wide rows of the frozen models; one model when ``model_id`` is given.

    Without an id, the most recently trained model is used (ties by the
    larger id), chosen by an aggregate rather than on the driver.
    """
    wide = model.frozen_models(models)
    if model_id is not None:
        return wide.where(F.col("model_id") == F.lit(model_id))
    latest = (
        models.groupBy("model_id").agg(F.max("trained_on").alias("trained_on"))
        .orderBy(F.desc("trained_on"), F.desc("model_id")).limit(1).select("model_id")
    )
    return wide.join(latest, "model_id", "left_semi")


def score_customers_frozen(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Churn probability of every customer under each frozen model."""
    features = customer_features(spark, tables_dir, as_of, rules)
    return model.score(features, model.frozen_models(read_models(spark, tables_dir))).select(
        "customer_id", "model_id", "probability"
    )


def _frozen_score_sql(model_filter: str = "TRUE") -> str:
    terms = " + ".join(
        f"max(coefficient) FILTER (WHERE feature = '{n}') * (f.{n} - max(mean) FILTER (WHERE feature = '{n}'))"
        f" / max(scale) FILTER (WHERE feature = '{n}')"
        for n in FEATURES
    )
    return f"""WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT f.customer_id, m.model_id, 1.0 / (1.0 + exp(-(any_value(m.intercept) + {terms}))) AS probability
FROM f CROSS JOIN churn_models m WHERE {model_filter}
GROUP BY f.customer_id, m.model_id, f.min_days_to_expiry, f.max_tenure_months, f.avg_unit_price, f.total_devices"""


SCORE_CUSTOMERS_FROZEN_SQL = _frozen_score_sql()


def risk_band(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Frozen-model probability of every customer, banded low, medium or high."""
    scored = score_customers_frozen(spark, tables_dir, as_of, rules)
    return scored.withColumn("risk_band", model.risk_band_expr(F.col("probability"), rules))


RISK_BAND_SQL = f"""WITH sc AS ({SCORE_CUSTOMERS_FROZEN_SQL})
SELECT customer_id, model_id, probability,
       CASE WHEN probability < 0.3 THEN 'low' WHEN probability < 0.6 THEN 'medium'
            WHEN probability IS NOT NULL THEN 'high' END AS risk_band
FROM sc"""


def evaluate_auc_frozen(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Test ROC AUC of each frozen model on the fitted model's test customers."""
    data = model_data(spark, tables_dir, as_of, seed, rules=rules)
    test = data.standardized.where(F.col("in_test")).select("customer_id", "churn", *FEATURES)
    scored = model.score(test, model.frozen_models(read_models(spark, tables_dir)))
    return model.grouped_auc(scored, "model_id").select(
        "model_id", "auc", F.col("test_customers").cast("bigint").alias("test_customers")
    )


EVALUATE_AUC_FROZEN_SQL = f"""WITH sp AS ({STRATIFIED_SPLIT_SQL}), sc AS ({SCORE_CUSTOMERS_FROZEN_SQL}),
t AS (SELECT sc.model_id, sc.probability AS p, sp.churn AS y FROM sc JOIN sp USING (customer_id) WHERE sp.in_test)
SELECT a.model_id,
       (sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END)
        / (count(*)))::DOUBLE AS auc,
       (SELECT CAST(count(*) AS BIGINT) FROM t t2 WHERE t2.model_id = a.model_id) AS test_customers
FROM t a JOIN t b ON a.model_id = b.model_id AND a.y = 1 AND b.y = 0
GROUP BY a.model_id"""


def score_selection(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, model_id: str | None = None,
                    customer_name: str | None = None, customer_code: str | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score the picked customers, rebuilding their features from the picked rows only."""
    picked = filters.filter_customer(contracts(spark, tables_dir), customer_name, customer_code)
    features = feat.customer_features(with_lifecycle(picked, as_of, rules))
    scored = model.score(features, pick_models(read_models(spark, tables_dir), model_id))
    return scored.select(
        "customer_id", *FEATURES, "probability", model.risk_band_expr(F.col("probability"), rules).alias("risk_band")
    )


_LATEST_MODEL = ("m.model_id = (SELECT model_id FROM churn_models GROUP BY model_id "
                 "ORDER BY max(trained_on) DESC, model_id DESC LIMIT 1)")

SCORE_SELECTION_SQL = f"""WITH f AS ({CUSTOMER_FEATURES_SQL}), sc AS ({_frozen_score_sql(_LATEST_MODEL)})
SELECT f.customer_id, f.min_days_to_expiry, f.max_tenure_months, f.avg_unit_price, f.total_devices,
       sc.probability,
       CASE WHEN probability < 0.3 THEN 'low' WHEN probability < 0.6 THEN 'medium'
            WHEN probability IS NOT NULL THEN 'high' END AS risk_band
FROM f JOIN sc USING (customer_id)"""


def explain_scores(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, model_id: str | None = None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per complete customer and feature: raw value times the model coefficient, ranked by size."""
    features = feat.complete(customer_features(spark, tables_dir, as_of, rules))
    return model.explain(features, pick_models(read_models(spark, tables_dir), model_id)).drop("model_id")


def _explain_sql(coefficients: str) -> str:
    values = " UNION ALL ".join(
        f"SELECT customer_id, '{n}' AS feature, {i} AS position, {n} AS value FROM f" for i, n in enumerate(FEATURES, 1)
    )
    return f"""WITH f AS ({CUSTOMER_FEATURES_SQL}), c AS ({coefficients}),
v AS ({values}),
cf AS (
  SELECT v.customer_id, v.feature, v.position, v.value, c.coefficient, v.value * c.coefficient AS contribution
  FROM v JOIN c USING (feature)
  WHERE v.customer_id IN (SELECT customer_id FROM f WHERE min_days_to_expiry IS NOT NULL
                            AND max_tenure_months IS NOT NULL AND avg_unit_price IS NOT NULL))
SELECT customer_id, feature, value, coefficient, contribution,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY abs(contribution) DESC, position) AS INTEGER)
         AS impact_rank
FROM cf"""


EXPLAIN_SCORES_SQL = _explain_sql(
    f"SELECT feature, coefficient FROM churn_models m WHERE {_LATEST_MODEL}"
)


def _picked_features(spark: SparkSession, tables_dir: str, as_of: _dt.date, customer_name: str | None,
                     customer_code: str | None, rules: Rules) -> DataFrame:
    """Complete customers of a selection with features from the picked rows only."""
    picked = filters.filter_customer(contracts(spark, tables_dir), customer_name, customer_code)
    return feat.complete(feat.customer_features(with_lifecycle(picked, as_of, rules))).select("customer_id", *FEATURES)


def explain_selection(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, model_id: str | None = None,
                      customer_name: str | None = None, customer_code: str | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explain the frozen-model score of the picked customers, from the picked rows only."""
    features = _picked_features(spark, tables_dir, as_of, customer_name, customer_code, rules)
    return model.explain(features, pick_models(read_models(spark, tables_dir), model_id)).drop("model_id")


@dataclass
class FittedRun:
    """A fitted churn model with the data it was fitted on."""

    data: ModelData
    terms: DataFrame  # term, position, value
    model_row: DataFrame  # wide model row for scoring


def fit_run(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
            rules: Rules = DEFAULT_RULES) -> FittedRun:
    """Split, scale and fit once; scoring and explanations reuse the result."""
    data = model_data(spark, tables_dir, as_of, seed, rules=rules)
    train = data.standardized.where(~F.col("in_test"))
    intercept, coefficients = model.fit_logistic(train)
    terms = model.model_terms(spark, intercept, coefficients)
    return FittedRun(data, terms, model.fitted_model_row(terms, data.stats))


def fit_churn_model(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Intercept and standardized coefficients of the fitted logistic churn model."""
    return fit_run(spark, tables_dir, as_of, seed, rules).terms


def coefficient_ranking(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fitted coefficients ranked by signed value, largest first (four rows)."""
    terms = fit_run(spark, tables_dir, as_of, seed, rules).terms.where(F.col("term") != "intercept")
    rank = F.row_number().over(Window.orderBy(F.desc("value"), "position"))
    return terms.select(F.col("term").alias("feature"), F.col("value").alias("coefficient"),
                        rank.cast("int").alias("rank"))


def evaluate_auc_fitted(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Test ROC AUC of the fitted model, with the number of test and of all customers."""
    run = fit_run(spark, tables_dir, as_of, seed, rules)
    test = run.data.standardized.where(F.col("in_test")).select("customer_id", "churn", *FEATURES)
    auc = model.grouped_auc(model.score(test, run.model_row), "model_id")
    customers = run.data.customers.agg(F.count(F.lit(1)).alias("customers"))
    return auc.crossJoin(customers).select(
        "auc", F.col("test_customers").cast("bigint").alias("test_customers"), "customers"
    )


def explain_scores_fitted(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per complete customer and feature: raw value times the fitted coefficient, ranked by size."""
    run = fit_run(spark, tables_dir, as_of, seed, rules)
    complete = feat.complete(run.data.customers).select("customer_id", *FEATURES)
    return model.explain(complete, run.model_row).drop("model_id")


def score_selection_fitted(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                           customer_name: str | None = None, customer_code: str | None = None, seed: int = 42,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score the picked customers with the fitted model, features rebuilt from the picked rows."""
    run = fit_run(spark, tables_dir, as_of, seed, rules)
    picked = filters.filter_customer(contracts(spark, tables_dir), customer_name, customer_code)
    features = feat.customer_features(with_lifecycle(picked, as_of, rules))
    scored = model.score(features, run.model_row)
    return scored.select(
        "customer_id", *FEATURES, "probability", model.risk_band_expr(F.col("probability"), rules).alias("risk_band")
    )


def explain_selection_fitted(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                             customer_name: str | None = None, customer_code: str | None = None, seed: int = 42,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explain the fitted model's score of the picked customers, from the picked rows only."""
    features = _picked_features(spark, tables_dir, as_of, customer_name, customer_code, rules)
    return model.explain(features, fit_run(spark, tables_dir, as_of, seed, rules).model_row).drop("model_id")


def prediction_outputs(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                       rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Every table of the prediction page over one fitted run.

    ``customers``: churn, test membership, probability and band per customer;
    ``auc``: test AUC with test and total customer counts; ``coefficients``:
    ranked coefficients; ``explanations``: per-customer contributions.
    """
    run = fit_run(spark, tables_dir, as_of, seed, rules)
    everyone = run.data.customers.select("customer_id", "churn", *FEATURES)
    scored = model.score(everyone, run.model_row)
    customers = scored.join(run.data.split.select("customer_id", "in_test"), "customer_id", "left").select(
        "customer_id", F.col("churn").cast("int").alias("churn"), "in_test", "probability",
        model.risk_band_expr(F.col("probability"), rules).alias("risk_band"),
    )
    test = run.data.standardized.where(F.col("in_test")).select("customer_id", "churn", *FEATURES)
    auc = model.grouped_auc(model.score(test, run.model_row), "model_id").crossJoin(
        run.data.customers.agg(F.count(F.lit(1)).alias("customers"))
    ).select("auc", F.col("test_customers").cast("bigint").alias("test_customers"), "customers")
    rank = F.row_number().over(Window.orderBy(F.desc("value"), "position"))
    coefficients = run.terms.where(F.col("term") != "intercept").select(
        F.col("term").alias("feature"), F.col("value").alias("coefficient"), rank.cast("int").alias("rank")
    )
    explanations = model.explain(feat.complete(everyone), run.model_row).drop("model_id")
    return {"customers": customers, "auc": auc, "coefficients": coefficients, "explanations": explanations}


def churn_prediction_report(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 42,
                            rules: Rules = DEFAULT_RULES, target: str | None = None) -> DataFrame:
    """Churn label, test membership, fitted probability and band of every customer.

    Published below ``target`` with the test AUC, the coefficients and the explanations.
    """
    outputs = prediction_outputs(spark, tables_dir, as_of, seed, rules)
    return publish(spark, target or output_path(spark, "churn_prediction_report", tables_dir), outputs)["customers"]
