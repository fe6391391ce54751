"""Predefined machine learning jobs that run on a dataset directory."""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowage import sample
from stowage.functions.times import timestamp_literal
from stowage.plans.learning import error_causes, failure_risk
from stowage.sources.dataset import read_table
from stowage.sources.journal import Journal
from stowage.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

HOLDOUT_PERIOD = timedelta(days=2)


def predict_run_failure(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = sample.AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a failure model on runs up to two days before `as_of`, and score all later runs.

    The model is saved in a new subdirectory of `models`, and its evaluation metrics are recorded
    under the same name in `quality`.
    """
    features = failure_risk.build_run_features(
        read_table(spark, data_dir, "client_events")
    )
    is_training = col("created_at") < timestamp_literal(as_of - HOLDOUT_PERIOD)
    model = failure_risk.fit(features.filter(is_training))
    predictions = failure_risk.score(model, features.filter(~is_training))
    metrics = failure_risk.evaluate_predictions(predictions)

    output_dir = output_dir or scratch_folder(spark, "failure-risk")
    model_name = f"{as_of:%Y%m%d}-{uuid.uuid4().hex[:8]}"
    model.save(f"{output_dir}/models/{model_name}")
    Journal(spark, f"{output_dir}/quality").record(
        model_name, {"model": model_name} | asdict(metrics)
    )
    log.info("Saved model %s under %s: %s", model_name, output_dir, metrics)
    return predictions


def cluster_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster run errors by root cause, inferred from their error text."""
    return error_causes.cluster_error_causes(
        read_table(spark, data_dir, "client_events")
    )
