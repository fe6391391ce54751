"""Predict the probability that a task's next run fails, based on its run history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp

from stowage.operators.joins import lookup_join
from stowage.operators.ordered import OrderedGroups
from stowage.plans.monitoring.logs import IS_ERROR, IS_RUN
from stowage.sources.scratch import materialize

# Features available before a run. Failures come in streaks, so the last outcome is the strongest
# predictor, and the log-odds of the smoothed failure rate identify tasks that always fail. Each
# feature has low cardinality, so any number of runs aggregates to a small weighted training set.
_FEATURES = {
    "is_first_run": "double(previous IS NULL)",
    "last_failed": "nvl(round(previous.share, 1), 0D)",
    "failure_odds": "nvl(round(ln((earlier_failures + 0.2) / (earlier_successes + 1)), 1), 0D)",
}
_SCORE_BINS = 1000


@dataclass(frozen=True)
class EvaluationMetrics:
    """Prediction quality metrics. A metric is None if it is undefined for the evaluated runs."""

    runs: int
    failures: int
    area_under_roc: float | None
    mean_squared_error: float | None


def build_run_features(events: DataFrame) -> DataFrame:
    """Return each run with its `failed` label and features from its task's strictly earlier runs."""
    runs = events.filter(IS_RUN).selectExpr(
        "id", "config_id", "created_at", f"{IS_ERROR} AS failed"
    )
    counts_by_timestamp = runs.groupBy("config_id", "created_at").agg(
        count("*").alias("runs"), count_if("failed").alias("failures")
    )
    history = OrderedGroups.of(
        counts_by_timestamp, ["config_id"], ["created_at"]
    ).preceding(
        earlier_successes=(F.sum, F.expr("runs - failures")),
        earlier_failures=(F.sum, col("failures")),
        previous=(F.max, F.expr("struct(created_at, failures / runs AS share)")),
    )
    features = history.rows.selectExpr(
        "config_id",
        "created_at",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    return materialize(lookup_join(runs, features, ["config_id", "created_at"]))


def fit(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model that predicts failure from the features."""
    # Add one synthetic first run per class so the fit is defined even if the log lacks a class.
    prior = features.sparkSession.sql(
        "SELECT explode(array(true, false)) AS failed, 1D AS is_first_run"
    )
    training_df = materialize(
        features.unionByName(prior, allowMissingColumns=True)
        .fillna(0.0, list(_FEATURES))
        .groupBy(col("failed").cast("double").alias("label"), *_FEATURES)
        .count()
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        _assemble_features(training_df)
    )


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Compute each run's `failure_probability` as a column expression of the model coefficients."""
    weights = zip(_FEATURES, model.coefficients.toArray().tolist())
    log_odds = sum(col(name) * weight for name, weight in weights) + model.intercept
    probability = (1 / (1 + exp(-log_odds))).alias("failure_probability")
    return features.select("id", "config_id", "failed", probability)


def evaluate_predictions(predictions: DataFrame) -> EvaluationMetrics:
    """Compute evaluation metrics in one pass, using a score histogram with 1,001 bins."""
    histogram = (
        predictions.groupBy(
            F.round(col("failure_probability") * _SCORE_BINS).alias("step")
        )
        .agg(
            count_if("failed").alias("failures"),
            F.expr("count_if(NOT failed) AS successes"),
            F.expr("sum(pow(failure_probability - int(failed), 2)) AS squared_error"),
        )
        .take(_SCORE_BINS + 1)
    )
    failures = successes = 0
    concordant_pairs = 0.0
    for bucket in sorted(histogram):
        concordant_pairs += bucket.failures * (successes + bucket.successes / 2)
        failures = failures + bucket.failures
        successes = successes + bucket.successes
    runs = failures + successes
    return EvaluationMetrics(
        runs=runs,
        failures=failures,
        area_under_roc=(
            concordant_pairs / (failures * successes)
            if failures and successes
            else None
        ),
        mean_squared_error=(
            sum(bucket.squared_error for bucket in histogram) / runs if runs else None
        ),
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_FEATURES)))
