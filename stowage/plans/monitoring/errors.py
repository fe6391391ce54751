"""Error reports: message digests, grouping by signature, and failure incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, size, struct, when

from stowage.functions import text
from stowage.functions.times import SECOND, interval_to_units
from stowage.operators.ordered import OrderedGroups
from stowage.plans.monitoring.logs import (
    IS_ERROR,
    IS_HTTP_ERROR,
    IS_RUN,
    IS_SUCCESS,
    HAS_TASK_ID,
)

RUN_DIGEST_LINES = 4
REQUEST_DIGEST_LINES = 3


def with_run_digest(events: DataFrame) -> DataFrame:
    """Add `digest`, the last non-blank lines, which is where a traceback reports its cause.

    `line_count` counts all non-blank lines.
    """
    digest = text.tail_lines("_lines", RUN_DIGEST_LINES)
    return _with_digest(events, text.non_blank_lines("detail"), digest)


def with_request_digest(requests: DataFrame) -> DataFrame:
    """Add `digest`, the first lines of the trimmed error body, and its total `line_count`."""
    digest = text.head_lines("_lines", REQUEST_DIGEST_LINES)
    return _with_digest(requests, text.lines(text.strip("error_detail")), digest)


def build_error_digest(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the digest of every error in the run log and the request log."""
    columns = ("id", "line_count", "digest")
    run_errors = with_run_digest(events.filter(IS_ERROR))
    request_errors = with_request_digest(requests.filter(IS_HTTP_ERROR))
    return run_errors.selectExpr("'run' AS log_name", *columns).union(
        request_errors.selectExpr("'request'", *columns)
    )


def group_errors_by_signature(events: DataFrame) -> DataFrame:
    """Group run errors by `signature`, their last non-blank line with digits masked."""
    signature = text.mask_digits(text.last_non_blank_line("detail")).alias("signature")
    # Failures tend to repeat, so pre-aggregating leaves few rows for the two distinct counts.
    pre_aggregated = (
        events.filter(IS_ERROR)
        .groupBy(signature, "config_id", "token")
        .agg(
            count("*").alias("errors"),
            expr("count_if(is_acknowledged = 0) AS pending"),
            F.min("created_at").alias("first_seen"),
            F.max(struct("created_at", "id")).alias("latest"),
        )
    )
    return pre_aggregated.groupBy("signature").agg(
        F.sum("errors").alias("errors"),
        F.sum("pending").alias("pending"),
        count_distinct("config_id").alias("tasks"),
        count_distinct("token").alias("loaders"),
        F.min("first_seen").alias("first_seen"),
        expr("max(latest).created_at AS last_seen"),
        expr("max(latest).id AS latest_id"),
    )


def find_failure_incidents(events: DataFrame) -> DataFrame:
    """Group each task's consecutive errors into incidents, with the recovery time, if any.

    Errors belong to the same incident if and only if they share the same next successful run.
    """
    runs = events.filter(f"{IS_RUN} AND {HAS_TASK_ID}").select(
        "config_id", "created_at", "id", "event_type", "is_acknowledged"
    )
    sort_key = struct("created_at", "id")
    history = OrderedGroups.of(runs, ["config_id"], ["created_at", "id"])
    incidents = (
        history.following(recovery=(F.min, when(expr(IS_SUCCESS), sort_key)))
        .rows.filter(IS_ERROR)
        .groupBy("config_id", "recovery")
        .agg(
            F.min(sort_key).alias("start"),
            F.max("created_at").alias("last_error_at"),
            count("*").alias("failures"),
            expr("count_if(is_acknowledged = 0) AS pending"),
        )
    )
    started_at = col("start.created_at")
    recovered_at = col("recovery.created_at")
    return incidents.select(
        col("start.id").alias("first_event_id"),
        "config_id",
        started_at.alias("started_at"),
        "last_error_at",
        "failures",
        "pending",
        recovered_at.alias("recovered_at"),
        interval_to_units(recovered_at - started_at, SECOND).alias("recovery_seconds"),
    )


def _with_digest(df: DataFrame, lines: Column, digest: Column) -> DataFrame:
    return (
        df.withColumn("_lines", lines)
        .withColumns({"line_count": size("_lines"), "digest": digest})
        .drop("_lines")
    )
