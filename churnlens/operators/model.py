"""Logistic churn model: exact stratified split, scaling, fitting, scoring and evaluation.

A model is held as a wide DataFrame with one row per model: ``model_id``,
``intercept`` and, for each feature ``f``, ``mean_f``, ``scale_f`` and
``coef_f``. Frozen models from a table and a model fitted here share that
form, so scoring, banding and explanations are plain column expressions over
a broadcast of a few model rows. Only class counts, the training size and the
fitted coefficients ever reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.broadcast import bounded_broadcast
from churnlens.operators.features import FEATURES
from churnlens.rules import DEFAULT_RULES, Rules

# Hash prefix length for the exact split: 16**4 buckets per class keeps the
# bucket table small enough to broadcast while spreading the ranking evenly.
SPLIT_PREFIX_CHARS = 4
# Score buckets for the exact AUC; per-bucket totals form a table of at most
# this many rows per model.
AUC_BUCKETS = 1 << 20


class ChurnModelError(ValueError):
    """The data cannot support the split or the fit (too few customers of a class)."""


def allocate_test_seats(class_sizes: dict[int, int], test_share: float) -> dict[int, int]:
    """Test seats per class: ceil(share * n) in total, shared by largest remainder.

    Each class first gets floor(t * n_c / n); the seats left go one per class
    by largest remainder, ties to the larger class, then to class 1. Integer
    arithmetic throughout, so the sizes are exact for any n.
    """
    n = sum(class_sizes.values())
    share = Fraction(str(test_share))
    t = math.ceil(share * n)
    seats = {c: (t * n_c) // n for c, n_c in class_sizes.items()}
    left = t - sum(seats.values())
    order = sorted(class_sizes, key=lambda c: (-((t * class_sizes[c]) % n), -class_sizes[c], -c))
    for c in order[:left]:
        seats[c] += 1
    return seats


def split_hash(customer_id: Column, seed: int) -> Column:
    """Lower-case hex md5 of '<seed>:<customer_id>', the split's ordering key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), customer_id.cast("string")))


def stratified_split(population: DataFrame, test_share: float = 0.3, seed: int = 42, label: str = "churn") -> DataFrame:
    """Exact stratified split: ``in_test`` per customer, class ratio kept, reproducible.

    Within each class the test members are the customers with the smallest
    split hash (ties by id). Instead of one window per class (a single task
    per class), customers are ranked within (class, hash prefix) buckets,
    which md5 fills evenly, and a broadcast table of per-bucket counts turns
    the local rank into the rank within the class.
    """
    sizes = {int(r[label]): int(r["n"]) for r in population.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    for c in (0, 1):
        if sizes.get(c, 0) < 2:
            raise ChurnModelError(
                f"stratified split needs at least 2 customers of each class; class {c} has {sizes.get(c, 0)}"
            )
    seats = allocate_test_seats(sizes, test_share)
    quota = F.when(F.col(label) == 1, F.lit(seats[1])).otherwise(F.lit(seats[0]))

    hashed = population.select("customer_id", label, split_hash(F.col("customer_id"), seed).alias("h")).withColumn(
        "bucket", F.substring("h", 1, SPLIT_PREFIX_CHARS)
    )
    buckets = hashed.groupBy(label, "bucket").agg(F.count(F.lit(1)).alias("k"))
    before = Window.partitionBy(label).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(label, "bucket", F.coalesce(F.sum("k").over(before), F.lit(0)).alias("offset"))
    local = F.row_number().over(Window.partitionBy(label, "bucket").orderBy("h", "customer_id"))
    return (
        hashed.withColumn("local_rank", local)
        .join(F.broadcast(offsets), [label, "bucket"])
        .select("customer_id", F.col(label).cast("int").alias(label),
                ((F.col("offset") + F.col("local_rank")) <= quota).alias("in_test"))
    )


def scaler_statistics(train: DataFrame) -> DataFrame:
    """Per feature: training mean and population standard deviation (0 becomes 1.0)."""
    aggs = []
    for name in FEATURES:
        aggs += [F.avg(name).alias(f"mean_{name}"), F.stddev_pop(name).alias(f"sd_{name}")]
    row = train.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("feature"), F.lit(pos).alias("position"),
            F.col(f"mean_{name}").alias("mean"),
            F.when(F.col(f"sd_{name}") == 0, F.lit(1.0)).otherwise(F.col(f"sd_{name}")).alias("scale"),
        )
        for pos, name in enumerate(FEATURES, start=1)
    ]
    return row.select(F.inline(F.array(*entries)))


def _wide_scaler(stats: DataFrame) -> DataFrame:
    aggs = []
    for name in FEATURES:
        aggs += [F.max(F.when(F.col("feature") == name, F.col("mean"))).alias(f"mean_{name}"),
                 F.max(F.when(F.col("feature") == name, F.col("scale"))).alias(f"scale_{name}")]
    return stats.agg(*aggs)


def standardize(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``z_<feature>`` = (value - mean) / scale with the given (training) constants.

    The constants are one row, broadcast to every task.
    """
    wide = F.broadcast(_wide_scaler(stats))
    z = {f"z_{name}": (F.col(name) - F.col(f"mean_{name}")) / F.col(f"scale_{name}") for name in FEATURES}
    return features.crossJoin(wide).withColumns(z).drop(*[c for n in FEATURES for c in (f"mean_{n}", f"scale_{n}")])


def fit_logistic(train: DataFrame, label: str = "churn", c: float = 1.0, max_iter: int = 1000, tol: float = 1e-10):
    """Fit L2 logistic regression on the ``z_`` columns; returns (intercept, [w_1..w_4]).

    Minimises 1/2 |w|^2 + C * sum of log-losses with a free intercept. MLlib
    minimises the mean loss plus regParam/2 |w|^2, so regParam = 1 / (C * n)
    gives the same minimiser; features are already standardized, so MLlib's
    own standardization is off. The fit runs distributed (L-BFGS with
    tree-aggregated gradients) over training rows persisted for the fit; the
    pass that counts them per class also fills that cache.
    """
    assembled = VectorAssembler(inputCols=[f"z_{n}" for n in FEATURES], outputCol="features_vec").transform(
        train.select(*[f"z_{n}" for n in FEATURES], F.col(label).cast("double").alias("label"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {int(r["label"]): int(r["n"])
                  for r in assembled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        if len([k for k, v in counts.items() if v > 0]) < 2:
            raise ChurnModelError(f"training data holds a single class: {counts}")
        n_train = sum(counts.values())
        lr = LogisticRegression(
            featuresCol="features_vec", labelCol="label", family="binomial", maxIter=max_iter, tol=tol,
            regParam=1.0 / (c * n_train), elasticNetParam=0.0, standardization=False, fitIntercept=True,
        )
        fitted = lr.fit(assembled)
    finally:
        assembled.unpersist()
    return float(fitted.intercept), [float(w) for w in fitted.coefficients]


def model_terms(spark: SparkSession, intercept: float, coefficients: list[float]) -> DataFrame:
    """Five rows (term, position, value): the intercept at position 0, then each feature."""
    rows = [("intercept", 0, intercept)] + [(n, i, w) for i, (n, w) in enumerate(zip(FEATURES, coefficients), 1)]
    return spark.createDataFrame(rows, "term string, position int, value double")


def fitted_model_row(terms: DataFrame, stats: DataFrame, model_id: str = "fitted") -> DataFrame:
    """Wide model row from fitted terms and the scaler constants they were fitted on."""
    aggs = [F.max(F.when(F.col("term") == "intercept", F.col("value"))).alias("intercept")]
    aggs += [F.max(F.when(F.col("term") == n, F.col("value"))).alias(f"coef_{n}") for n in FEATURES]
    coefs = terms.agg(*aggs)
    return coefs.crossJoin(_wide_scaler(stats)).select(F.lit(model_id).alias("model_id"), "*")


def frozen_models(models: DataFrame) -> DataFrame:
    """Wide rows, one per model, from a long table of (model_id, feature, mean, scale, coefficient, intercept)."""
    aggs = [F.first("intercept").alias("intercept")]
    for name in FEATURES:
        pick = F.col("feature") == name
        aggs += [F.max(F.when(pick, F.col("mean"))).alias(f"mean_{name}"),
                 F.max(F.when(pick, F.col("scale"))).alias(f"scale_{name}"),
                 F.max(F.when(pick, F.col("coefficient"))).alias(f"coef_{name}")]
    return models.groupBy("model_id").agg(*aggs)


def log_odds(prefix_features: str = "") -> Column:
    """intercept + sum of coef * (value - mean) / scale over the four features."""
    total = F.col("intercept")
    for name in FEATURES:
        z = (F.col(prefix_features + name) - F.col(f"mean_{name}")) / F.col(f"scale_{name}")
        total = total + F.col(f"coef_{name}") * z
    return total


def score(features: DataFrame, models: DataFrame) -> DataFrame:
    """Churn probability of every (customer, model); null when a feature is null.

    Keeps the feature columns and adds ``model_id`` and ``probability``.
    """
    wide = bounded_broadcast(models)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds()))
    keep = [c for c in features.columns]
    return features.crossJoin(wide).select(*keep, "model_id", prob.alias("probability"))


def risk_band_expr(probability: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """low below 0.30, medium below 0.60, else high (0.60 itself is high); null stays null."""
    return (
        F.when(probability < rules.medium_band, "low")
        .when(probability < rules.high_band, "medium")
        .when(probability.isNotNull(), "high")
    )


def grouped_auc(scored: DataFrame, group: str, label: str = "churn", score_col: str = "probability") -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked right, ties one half.

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (positives * negatives). Scores collapse into a
    (group, score) histogram; the negatives below each score are a prefix sum,
    computed in two levels so that no task sorts a whole group: fixed-width
    score buckets give a small per-bucket table whose prefix sums are offsets,
    and a window inside each (group, bucket) adds the rest. A group holding
    one class only has no pairs and gets a null AUC.
    """
    hist = (
        scored.where(F.col(score_col).isNotNull())
        .groupBy(group, score_col)
        .agg(F.sum(F.col(label)).cast("long").alias("pos"), F.sum(1 - F.col(label)).cast("long").alias("neg"))
        .withColumn("bucket", F.least(F.floor(F.col(score_col) * AUC_BUCKETS), F.lit(AUC_BUCKETS)).cast("long"))
    )
    per_bucket = hist.groupBy(group, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    before_bucket = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(group, "bucket", F.coalesce(F.sum("bucket_neg").over(before_bucket), F.lit(0)).alias("offset"))
    before_score = Window.partitionBy(group, "bucket").orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("local_below", F.coalesce(F.sum("neg").over(before_score), F.lit(0))).join(
        offsets, [group, "bucket"]
    )
    credit = F.col("pos") * (F.col("offset") + F.col("local_below") + F.col("neg") * F.lit(0.5))
    return ranked.groupBy(group).agg(
        F.try_divide(F.sum(credit), F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("auc"),
        (F.sum("pos") + F.sum("neg")).alias("test_customers"),
    )


def explain(features: DataFrame, models: DataFrame, basis: str = "raw") -> DataFrame:
    """Per customer and feature: value, coefficient, contribution and rank by |contribution|.

    ``basis="raw"`` multiplies raw feature values by the coefficients, which
    were fitted on standardized values, so contributions do not add up to the
    log-odds (kept because existing reports show raw contributions); ``"scaled"`` uses
    z-scores, which do. The four entries of a customer are sorted inside its
    own row (no shuffle) and exploded with their rank.
    """
    if basis not in ("raw", "scaled"):
        raise ValueError("basis must be 'raw' or 'scaled'")
    wide = bounded_broadcast(models)
    entries = []
    for pos, name in enumerate(FEATURES, start=1):
        value = F.col(name) if basis == "raw" else (F.col(name) - F.col(f"mean_{name}")) / F.col(f"scale_{name}")
        contribution = value * F.col(f"coef_{name}")
        entries.append(F.struct(
            (-F.abs(contribution)).alias("neg_abs"), F.lit(pos).alias("position"), F.lit(name).alias("feature"),
            value.alias("value"), F.col(f"coef_{name}").alias("coefficient"), contribution.alias("contribution"),
        ))
    return (
        features.crossJoin(wide)
        .select("customer_id", "model_id", F.posexplode(F.sort_array(F.array(*entries))).alias("i", "e"))
        .select("customer_id", "model_id", "e.feature", "e.value", "e.coefficient", "e.contribution",
                (F.col("i") + 1).cast("int").alias("impact_rank"))
    )
