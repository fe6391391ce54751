"""Status rollups per token and per company.

Each log is scanned once and pre-aggregated by token before it is joined to the catalog, so the
join is not skewed even if one token accounts for a third of all rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    when,
)

from stowage.functions.masking import token_preview
from stowage.functions.times import HOUR, SECOND, floor_time, timestamp_literal
from stowage.operators.joins import lookup_join
from stowage.plans.catalog.model import Catalog
from stowage.plans.monitoring.logs import (
    IS_ERROR,
    IS_HTTP_ERROR,
    IS_PENDING_ERROR,
    IS_RUN,
    IS_SUCCESS,
)

# Health labels used by the monitor: group disabled, company disabled, and active.
GROUP_OFF = "grupo-off"
COMPANY_OFF = "rs-off"
ACTIVE = "activo"


def build_activity_rollup(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate requests per token: last seen time, request count and error counts.

    `http_errors_1h` counts errors since one hour before `as_of`.
    """
    is_error = expr(IS_HTTP_ERROR)
    return requests.groupBy("token").agg(
        F.max("created_at").alias("last_seen"),
        count("*").alias("requests_total"),
        count_if(is_error).alias("http_errors_total"),
        count_if(is_error & _is_recent(as_of)).alias("http_errors_1h"),
    )


def build_execution_rollup(events: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate run events per token: run count, total and pending errors, and last run time.

    `exec_errors_1h` counts errors since one hour before `as_of`.
    """
    is_error = expr(IS_ERROR)
    return events.groupBy("token").agg(
        count("*").alias("executions_total"),
        count_if(is_error).alias("exec_errors_total"),
        count_if(expr(IS_PENDING_ERROR)).alias("exec_errors_pending"),
        count_if(is_error & _is_recent(as_of)).alias("exec_errors_1h"),
        F.max("created_at").alias("last_execution"),
    )


def client_status(
    catalog: Catalog, requests: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Join the activity and execution rollups to each company on its own token.

    Idle and disabled companies are included.
    """
    companies = catalog.company_lineage.select(
        col("company_token").alias("token"),
        "company_id",
        "group_name",
        "company_name",
        token_preview("company_token").alias("token_preview"),
        "company_enabled",
        "group_enabled",
    )
    return (
        companies.join(build_activity_rollup(requests, as_of), "token", "left")
        .join(build_execution_rollup(events, as_of), "token", "left")
        .drop("token")
        .fillna(0)
    )


def summarize_company_progress(
    catalog: Catalog, requests: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each company's totals for its own non-empty token, plus its watermark range."""
    status = client_status(
        catalog,
        requests.filter("token != ''"),
        events.filter("token != ''"),
        datetime.max,
    )
    watermarks = catalog.task_lineage.groupBy("company_id").agg(
        count_if(isnull("last_run_at")).alias("tasks_never_run"),
        F.min("last_run_at").alias("oldest_watermark"),
        F.max("last_run_at").alias("newest_watermark"),
    )
    totals = status.select(
        *("company_id", "requests_total", "http_errors_total", "last_seen"),
        *("executions_total", "exec_errors_pending", "last_execution"),
    )
    return totals.join(watermarks, "company_id", "left").fillna(0)


def with_health_labels(status: DataFrame) -> DataFrame:
    """Add `health` and `last_activity` columns to a status report.

    `last_activity` is the time of the last run, falling back to the last request.
    """
    health = (
        when(~col("group_enabled"), GROUP_OFF)
        .when(~col("company_enabled"), COMPANY_OFF)
        .otherwise(ACTIVE)
    )
    last_activity = floor_time(coalesce("last_execution", "last_seen"), SECOND)
    return status.withColumns({"health": health, "last_activity": last_activity})


def build_client_status_all_scopes(catalog: Catalog, events: DataFrame) -> DataFrame:
    """Aggregate runs per company, attributing them by task to include group and agency loaders.

    A run counts if its token matches the task's agency, company or group, checked in that order.
    """
    run_stats = (
        events.filter("token != ''")
        .groupBy("config_id", "token")
        .agg(
            count("*").alias("runs"),
            expr(f"count_if({IS_ERROR}) AS errors"),
            expr(f"count_if({IS_PENDING_ERROR}) AS pending"),
            rows_loaded(),
            F.max("created_at").alias("latest"),
        )
    )
    scopes = ("agency", "company", "group")
    when_clauses = " ".join(f"WHEN {scope}_token THEN '{scope}'" for scope in scopes)
    totals = (
        lookup_join(run_stats, catalog.task_lineage, ["config_id"])
        .withColumn("scope", expr(f"CASE token {when_clauses} END"))
        .filter("scope IS NOT NULL")
        .groupBy("company_id")
        .agg(
            *(
                expr(f"sum(if(scope = '{scope}', runs, 0)) AS {scope}_runs")
                for scope in scopes
            ),
            F.sum("errors").alias("exec_errors_total"),
            F.sum("pending").alias("exec_errors_pending"),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.max("latest").alias("last_execution"),
        )
    )
    companies = catalog.company_lineage.select(
        "company_id", "group_name", "company_name"
    )
    return companies.join(totals, "company_id", "left").fillna(0)


def summarize_cycles(events: DataFrame) -> DataFrame:
    """Aggregate run outcomes per loader and clock hour, omitting hours with no runs."""
    cycle_start = floor_time(col("created_at"), HOUR).alias("cycle_start")
    return (
        events.filter(IS_RUN)
        .groupBy("token", cycle_start)
        .agg(*run_outcome_aggregates(), count_distinct("config_id").alias("tasks"))
    )


def run_outcome_aggregates() -> list[Column]:
    """Return the `succeeded`, `failed` and `rows_loaded` aggregate expressions for run events."""
    return [
        expr(f"count_if({IS_SUCCESS}) AS succeeded"),
        expr(f"count_if({IS_ERROR}) AS failed"),
        rows_loaded(),
    ]


def rows_loaded() -> Column:
    """Return an expression summing `rows_loaded` over successful runs, as no others load rows."""
    return expr(f"sum(if({IS_SUCCESS}, rows_loaded, 0)) AS rows_loaded")


def _is_recent(as_of: datetime) -> Column:
    """Return a predicate matching rows created since one hour before `as_of`.

    There is no upper bound, so future timestamps caused by clock skew also count as recent.
    """
    return col("created_at") >= timestamp_literal(as_of - HOUR)
