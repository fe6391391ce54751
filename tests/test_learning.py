"""Tests for failure prediction and error clustering. All stack traces and logins are synthetic."""

import json
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from stowage.plans.learning import failure_risk, queries
from stowage.sample import AS_OF
from stowage.sources.dataset import read_table
from tests.support import datasets
from tests.support.brute_force import group_by
from tests.support.compare import assert_rows_equal


def area_under_roc(predictions):
    success_scores = sorted(score for score, failed in predictions if not failed)
    failure_scores = (score for score, failed in predictions if failed)
    ranks = (
        bisect_left(success_scores, score) + bisect_right(success_scores, score)
        for score in failure_scores
    )
    return mean(ranks) / 2 / len(success_scores)


def test_model_outperforms_both_baselines_on_holdout_set(spark, sample_dir, tmp_path):
    runs = [
        e
        for e in datasets.load(sample_dir).client_events
        if e.event_type in ("ok", "error")
    ]
    runs_by_task = group_by(runs, lambda run: run.config_id)
    split_time = AS_OF - queries.HOLDOUT_PERIOD

    def failure_rate_before(cutoff, history):
        failure_flags = [
            run.event_type == "error" for run in history if run.created_at < cutoff
        ]
        return mean(failure_flags or [0])

    holdout_runs = [run for run in runs if run.created_at >= split_time]
    history_baseline = [
        (
            failure_rate_before(run.created_at, runs_by_task[run.config_id]),
            run.event_type == "error",
        )
        for run in holdout_runs
    ]
    rows = queries.predict_run_failure(
        spark, sample_dir, output_dir=str(tmp_path)
    ).collect()
    predictions = [(row.failure_probability, row.failed) for row in rows]
    mse = mean((probability - failed) ** 2 for probability, failed in predictions)
    constant_baseline = failure_rate_before(split_time, runs)
    assert sorted(row.id for row in rows) == sorted(run.id for run in holdout_runs)
    assert area_under_roc(predictions) > area_under_roc(history_baseline)
    assert mse < mean((constant_baseline - failed) ** 2 for _, failed in predictions)

    (report,) = (
        json.loads(file.read_text()) for file in tmp_path.glob("quality/entry-*")
    )
    assert report["area_under_roc"] == pytest.approx(
        area_under_roc(predictions), abs=0.005
    )
    assert report["mean_squared_error"] == pytest.approx(mse)
    saved_model = LogisticRegressionModel.load(
        str(tmp_path / "models" / report["model"])
    )
    features_df = failure_risk.build_run_features(
        read_table(spark, sample_dir, "client_events")
    )
    assert set(rows) <= set(failure_risk.score(saved_model, features_df).collect())


def test_features_do_not_leak_labels_from_current_tied_or_later_runs(
    spark, awkward_dir
):
    events_df = read_table(spark, awkward_dir, "client_events")
    cutoff = f"TIMESTAMP_NTZ '{AS_OF - timedelta(days=2)}'"
    relabeled_df = events_df.selectExpr(
        "* EXCEPT (event_type)",
        f"if(created_at >= {cutoff} AND event_type = 'ok', 'error', event_type) AS event_type",
    )
    expected_df, actual_df = (
        failure_risk.build_run_features(df)
        .filter(f"created_at <= {cutoff}")
        .drop("failed")
        for df in (events_df, relabeled_df)
    )
    assert_rows_equal(actual_df, expected_df)


def test_errors_are_clustered_by_cause_regardless_of_stack_trace(spark, tmp_path):
    cause_by_template = {
        "LinkRefused: nothing listens at {word}, attempt {n}": (
            "LinkRefused: nothing listens at * attempt #"
        ),
        "LoginDenied: the user {word} may not log in": "LoginDenied: the user * may not log in",
        "OperationalError: disk is {n} blocks short\nHINT: free some": (
            "OperationalError: disk is # blocks short HINT: free some"
        ),
        "OperationalError: deadlock on table {word} detected": (
            "OperationalError: deadlock on table * detected"
        ),
    }
    rng, events, expected = random.Random(4), [], []
    for event_id in range(200):
        template = rng.choice(list(cause_by_template))
        stack_frames = rng.sample(
            ["  at job.pull", "  at link.open", "\tsend(page)", "  at turn"], 2
        )
        message = template.format(
            word="".join(rng.choices("abcdefgh", k=6)), n=event_id
        )
        detail = rng.choice(
            [
                message,
                "\r\n".join(["Trail, oldest call first:", *stack_frames, message, " "]),
            ]
        )
        events.append({"id": event_id, "event_type": "error", "detail": detail})
        expected.append((event_id, cause_by_template[template]))
    events += [
        {"id": 200, "event_type": "error"},
        {"id": 201, "event_type": "ok", "detail": "x"},
    ]

    clustered_df = queries.cluster_error_causes(
        spark, datasets.write(tmp_path, client_events=events)
    )
    assert_rows_equal(clustered_df.select("id", "cause"), [*expected, (200, "")])
    for members in group_by(clustered_df.collect(), lambda row: row.cause).values():
        cluster_stats = {(row.cause_id, row.cause_errors) for row in members}
        assert cluster_stats == {(min(row.id for row in members), len(members))}
