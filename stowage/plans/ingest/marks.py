"""Process last-run marks: loader requests that confirm a task ran and advance its watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from stowage.functions.text import parse_number
from stowage.functions.times import MINUTE, interval, period_index
from stowage.operators.joins import lookup_join
from stowage.plans.catalog.model import SCOPES, Catalog
from stowage.plans.ingest.requests import (
    OWNERSHIP_PRECEDENCE,
    parse_last_run_marks,
    parse_run_reports,
    with_sender,
)


def check_task_ownership(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Check whether the sender of each mark owns the task.

    `outcome` is 'owned', 'no_token', or 'not_found' if the task doesn't belong to the sender.
    """
    marks = (
        with_sender(parse_last_run_marks(requests), OWNERSHIP_PRECEDENCE)
        .select("request_id", "task_id", "scope", "token", "started_at")
        .distinct()
    )
    token_cases = " ".join(f"WHEN '{scope}' THEN {scope}_token" for scope in SCOPES)
    return (
        lookup_join(marks, catalog.task_lineage, ["task_id"], "left")
        .withColumn("is_owned", expr(f"token = CASE scope {token_cases} END"))
        .selectExpr(
            "request_id",
            "task_id",
            "scope",
            "if(is_owned, 'owned', nvl2(scope, 'not_found', 'no_token')) AS outcome",
            "if(is_owned, company_name, NULL) AS company_name",
            "if(is_owned, group_name, NULL) AS group_name",
            "started_at",
        )
    )


def aggregate_marks_per_task(ownership: DataFrame) -> DataFrame:
    """Return the count of valid `marks` and the latest mark time (`marked_at`) per task `id`."""
    return (
        ownership.filter("outcome = 'owned'")
        .groupBy(col("task_id").alias("id"))
        .agg(count("*").alias("marks"), F.max("started_at").alias("marked_at"))
    )


def advance_watermarks(agency_task: DataFrame, ownership: DataFrame) -> DataFrame:
    """Return the task table with `last_run_at` set to the time of each task's latest valid mark."""
    return (
        agency_task.join(aggregate_marks_per_task(ownership), "id", "left")
        .withColumn("last_run_at", coalesce("marked_at", "last_run_at"))
        .select(*agency_task.columns)
    )


def find_unmarked_successes(
    requests: DataFrame, lookback: timedelta = MINUTE
) -> DataFrame:
    """Find successful runs with no mark from the same sender within `lookback` before the report.

    Time is bucketed into periods of length `lookback`, so only two marks are relevant to a success:
    the first in its own period and the last in the previous one. Pre-aggregating to those avoids
    joining each success to every mark of a frequently run task.
    """
    sent_at = col("started_at")
    period = period_index(sent_at, lookback).alias("period")
    bucketed_marks = (
        with_sender(parse_last_run_marks(requests))
        .select(
            "task_id", "token", sent_at, period, expr("explode(array(0, 1)) AS ahead")
        )
        .groupBy("task_id", "token", expr("period + ahead AS period"))
        .agg(
            expr("min(started_at) FILTER (WHERE ahead = 0) AS first_within"),
            expr("max(started_at) FILTER (WHERE ahead = 1) AS last_before"),
        )
    )
    task_id = parse_number("body.config_id").alias("task_id")
    successes = (
        parse_run_reports(requests)
        .filter("body.event_type = 'ok'")
        .select("request_id", task_id, "token", sent_at, period)
        .filter("task_id IS NOT NULL")
    )
    is_marked = (col("first_within") <= sent_at) | (
        col("last_before") >= sent_at - interval(lookback)
    )
    return (
        lookup_join(successes, bucketed_marks, ["task_id", "token", "period"], "left")
        .filter(~is_marked.eqNullSafe(True))
        .select("request_id", "task_id", sent_at)
        .distinct()
    )
