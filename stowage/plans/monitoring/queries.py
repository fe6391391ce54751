"""Predefined monitoring reports over a dataset directory. `as_of` is used as the current time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stowage import sample
from stowage.operators.joins import union_with_label
from stowage.operators.pages import DEFAULT_PAGE_SIZE
from stowage.plans.catalog.model import Catalog
from stowage.plans.monitoring import errors, pages, runs, status, traffic
from stowage.sources.dataset import read_table

log = logging.getLogger(__name__)


def activity_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Summarize the request log per token."""
    return status.build_activity_rollup(_read_requests(spark, data_dir), as_of)


def execution_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Summarize the run log per token."""
    return status.build_execution_rollup(_read_events(spark, data_dir), as_of)


def client_status(
    spark: SparkSession, data_dir: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Report each company's requests, runs and errors, sorted by group and company name."""
    report = status.client_status(
        Catalog.read(spark, data_dir),
        _read_requests(spark, data_dir),
        _read_events(spark, data_dir),
        as_of,
    )
    return report.orderBy("group_name", "company_name", "company_id")


def client_status_all_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's runs and errors, including those of group and agency loaders."""
    return status.build_client_status_all_scopes(
        Catalog.read(spark, data_dir), _read_events(spark, data_dir)
    )


def cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each loader's successes, failures and rows per hour."""
    return status.summarize_cycles(_read_events(spark, data_dir))


def monitor_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Build the dashboard panels: pending errors, latest successes and company health."""
    return pages.monitor_dashboard(
        Catalog.read(spark, data_dir),
        _read_requests(spark, data_dir),
        _read_events(spark, data_dir),
        as_of,
    )


def recent_events(
    spark: SparkSession,
    data_dir: str,
    event_type: str | None = None,
    only_unacknowledged: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return a page of the most recent run events.

    With no filter or limit, return the union of the history, errors and unacknowledged pages.
    """
    events = _read_events(spark, data_dir)
    if event_type or only_unacknowledged or limit is not None:
        return pages.recent_events(
            events, event_type, only_unacknowledged, _resolve_page_size(limit)
        )
    return union_with_label(
        "page",
        {
            "history": pages.recent_events(events, limit=60),
            "errors": pages.recent_events(events, "error"),
            "unacknowledged": pages.recent_events(events, "warn", True, limit=2000),
        },
    )


def recent_activity(
    spark: SparkSession,
    data_dir: str,
    only_errors: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return a page of the most recent requests.

    With no filter or limit, return the union of a page of failed requests and an unfiltered page.
    """
    requests = _read_requests(spark, data_dir)
    if only_errors or limit is not None:
        return pages.get_recent_activity(
            requests, only_errors, _resolve_page_size(limit)
        )
    return union_with_label(
        "page",
        {
            "errors": pages.get_recent_activity(requests, limit=40),
            "all": pages.get_recent_activity(requests, only_errors=False),
        },
    )


def event_detail(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the detail lines of recent viewable errors, optionally filtered to `ids`."""
    events = _read_events(spark, data_dir)
    if ids and (missing_ids := pages.find_missing_error_ids(events, ids)):
        log.warning(
            "Not among the %d newest errors: %s", pages.MAX_VIEWABLE_ERRORS, missing_ids
        )
    return pages.get_event_detail(events, ids)


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every run error and request error in a few lines."""
    return errors.build_error_digest(
        _read_events(spark, data_dir), _read_requests(spark, data_dir)
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group run errors by signature, derived from their final message."""
    return errors.group_errors_by_signature(_read_events(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each task's consecutive failures into incidents, with their recovery times."""
    return errors.find_failure_incidents(_read_events(spark, data_dir))


def schedule_adherence(
    spark: SparkSession, data_dir: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Compare the gaps between each task's runs with its schedule."""
    return runs.compute_schedule_adherence(
        Catalog.read(spark, data_dir), _read_events(spark, data_dir), as_of
    )


def double_run_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that are run redundantly by more than one loader."""
    return runs.find_double_run_tasks(
        Catalog.read(spark, data_dir), _read_events(spark, data_dir)
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful runs whose row count is an outlier for their task."""
    return runs.detect_load_volume_anomalies(_read_events(spark, data_dir))


def loader_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """Find periods of more than six hours with no activity from a known loader."""
    return traffic.detect_loader_outages(
        Catalog.read(spark, data_dir),
        _read_requests(spark, data_dir),
        _read_events(spark, data_dir),
        as_of,
    )


def refused_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authentication failures by caller and diagnose the token problem."""
    return traffic.diagnose_auth_failures(
        Catalog.read(spark, data_dir), _read_requests(spark, data_dir)
    )


def heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens and IP addresses that send at least 1% of all requests."""
    return traffic.find_heavy_callers(_read_requests(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency for each route."""
    return traffic.compute_latency_percentiles(_read_requests(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_events")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def _resolve_page_size(limit: int | None) -> int:
    return DEFAULT_PAGE_SIZE if limit is None else limit
