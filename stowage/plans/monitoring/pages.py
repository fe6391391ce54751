"""Monitoring views: pages of the most recent log rows, and the dashboard built from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, substring_index

from stowage.functions import text
from stowage.functions.masking import token_preview
from stowage.functions.times import SECOND, floor_time
from stowage.operators.pages import DEFAULT_PAGE_SIZE, get_latest_page
from stowage.plans.catalog.model import Catalog
from stowage.plans.monitoring.errors import with_request_digest, with_run_digest
from stowage.plans.monitoring.logs import IS_HTTP_ERROR, IS_SERVER_ERROR
from stowage.plans.monitoring.status import client_status, with_health_labels

# Row limits for the monitoring views.
MAX_VIEWABLE_ERRORS = 500
DASHBOARD_ERROR_LIMIT = 50
DASHBOARD_SUCCESS_LIMIT = 10


def recent_events(
    events: DataFrame,
    event_type: str | None = None,
    only_unacknowledged: bool = False,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return a page of the most recent run events, without their tokens.

    An `event_type` other than 'ok' or 'error' is ignored.
    """
    if event_type in ("ok", "error"):
        events = events.filter(col("event_type") == event_type)
    if only_unacknowledged:
        events = events.filter("is_acknowledged = 0")
    display_df = events.selectExpr(
        "* EXCEPT (token, is_acknowledged)", "is_acknowledged != 0 AS acknowledged"
    )
    return get_latest_page(display_df, limit)


def get_recent_activity(
    requests: DataFrame, only_errors: bool = True, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return a page of the most recent requests, with tokens masked and error bodies truncated."""
    page = get_latest_page(
        requests.filter(IS_HTTP_ERROR) if only_errors else requests, limit
    )
    masked_token = token_preview("token")
    return with_request_digest(page).select(
        "list_position",
        "id",
        "created_at",
        "group_name",
        coalesce(text.empty_to_null("company_name"), masked_token).alias("caller"),
        masked_token.alias("token_preview"),
        "method",
        "endpoint",
        "status_code",
        expr(f"{IS_SERVER_ERROR} AS is_severe"),
        "response_ms",
        "client_ip",
        col("digest").alias("detail_head"),
    )


def get_event_detail(events: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """Return one row per line of error text for the viewable errors, optionally only for `ids`."""
    viewable_errors = recent_events(events, "error", limit=MAX_VIEWABLE_ERRORS)
    selected_errors = (
        viewable_errors
        if ids is None
        else viewable_errors.filter(col("id").isin(list(ids)))
    )
    exploded_lines = posexplode(text.lines("detail")).alias("place", "line_text")
    return selected_errors.select(
        "id", "created_at", "config_id", exploded_lines
    ).selectExpr("id", "place + 1 AS line_no", "created_at", "config_id", "line_text")


def find_missing_error_ids(events: DataFrame, ids: Sequence[int]) -> list[int]:
    """Return the `ids` that are not among the latest `MAX_VIEWABLE_ERRORS` errors."""
    viewable_errors = recent_events(events, "error", limit=MAX_VIEWABLE_ERRORS).select(
        "id"
    )
    viewable_ids = {row.id for row in viewable_errors.take(MAX_VIEWABLE_ERRORS)}
    return [event_id for event_id in ids if event_id not in viewable_ids]


def monitor_dashboard(
    catalog: Catalog, requests: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the 'pending' (errors), 'success' and 'client' panels as `label` and `figure` rows."""

    def build_panel(
        name: str,
        df: DataFrame,
        id_col: str,
        shown_at: Column,
        label: Column,
        metric_col: str,
    ) -> DataFrame:
        return df.select(
            lit(name).alias("panel"),
            col(id_col).alias("item_id"),
            "group_name",
            "company_name",
            shown_at.alias("shown_at"),
            label.alias("label"),
            col(metric_col).cast("bigint").alias("figure"),
        )

    pending_errors = with_run_digest(
        recent_events(events, "error", True, DASHBOARD_ERROR_LIMIT)
    )
    successes = recent_events(events, "ok", limit=DASHBOARD_SUCCESS_LIMIT)
    clients = with_health_labels(client_status(catalog, requests, events, as_of))
    event_time = floor_time(col("created_at"), SECOND)
    agency_name = text.strip(substring_index("task_name", "|", -1))
    last_activity = col("last_activity")
    health = col("health")
    return (
        build_panel(
            "pending", pending_errors, "id", event_time, col("digest"), "line_count"
        )
        .union(
            build_panel(
                "success", successes, "id", event_time, agency_name, "rows_loaded"
            )
        )
        .union(
            build_panel(
                "client",
                clients,
                "company_id",
                last_activity,
                health,
                "exec_errors_pending",
            )
        )
    )
