"""Predefined ingestion jobs that run against a dataset directory.

Jobs that write tables do so under `output_dir`, which defaults to a new scratch directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stowage.plans.catalog.model import Catalog
from stowage.plans.ingest import (
    acknowledgements,
    activity,
    marks,
    requests,
    run_reports,
)
from stowage.plans.ledger import Ledger
from stowage.plans.monitoring.logs import IS_PENDING_ERROR
from stowage.plans.monitoring.status import summarize_company_progress
from stowage.sources.dataset import read_table
from stowage.sources.scratch import scratch_folder
from stowage.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def ingest_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append raw requests to the stored request log, and return the log."""
    path = output_dir or scratch_folder(spark, "request-log")
    request_log = activity.RequestLog(spark, path).create()
    request_log.ingest(
        read_table(spark, data_dir, "api_requests"), Catalog.read(spark, data_dir)
    )
    return request_log.table.read()


def ingest_run_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append loaders' valid run reports to the stored run log, and return the log."""
    path = output_dir or scratch_folder(spark, "run-log")
    run_log = run_reports.RunLog(spark, path).create()
    run_log.ingest(
        read_table(spark, data_dir, "api_requests"), Catalog.read(spark, data_dir)
    )
    return run_log.table.read()


def rejected_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the run reports that fail validation, with the rejection reason."""
    raw_requests = read_table(spark, data_dir, "api_requests")
    validated_reports = run_reports.validate_reports(
        raw_requests, Catalog.read(spark, data_dir)
    )
    return run_reports.refused(validated_reports).distinct()


def task_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the sender of each last-run mark owns the task."""
    raw_requests = read_table(spark, data_dir, "api_requests")
    return marks.check_task_ownership(raw_requests, Catalog.read(spark, data_dir)).drop(
        "started_at"
    )


def advance_watermarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply last-run marks to the task table, and return each task's watermark.

    Writes the updated `agency_task` table, and every mark's outcome (even if rejected) to `marks`.
    """
    output_dir = output_dir or scratch_folder(spark, "catalog")
    catalog = Catalog.read(spark, data_dir)
    marks_table = StoredTable(spark, f"{output_dir}/marks")
    receipt = marks_table.replace(
        marks.check_task_ownership(
            read_table(spark, data_dir, "api_requests"), catalog
        ),
        metrics={"refused": expr("count_if(outcome != 'owned')")},
    )
    log.info(
        "Refused %d of %d marks: %s",
        receipt.metrics["refused"],
        receipt.rows,
        marks_table.path,
    )

    ownership = marks_table.read()
    tasks_table = StoredTable(spark, f"{output_dir}/agency_task")
    tasks_table.replace(marks.advance_watermarks(catalog.agency_task, ownership))
    return (
        tasks_table.read()
        .join(marks.aggregate_marks_per_task(ownership), "id", "left")
        .selectExpr("id AS task_id", "last_run_at", "nvl(marks, 0) AS marks")
    )


def unmarked_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs with no matching last-run mark."""
    return marks.find_unmarked_successes(read_table(spark, data_dir, "api_requests"))


def acknowledge_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply operators' acknowledgements to the run log, and report the outcome for every id."""
    events = read_table(spark, data_dir, "client_events")
    ids = requests.parse_acknowledgements(read_table(spark, data_dir, "api_requests"))
    run_log = StoredTable(spark, output_dir or scratch_folder(spark, "run-log"))
    log.info(
        "Acknowledged %d events",
        acknowledgements.acknowledge_events(run_log, ids, events),
    )
    return (
        run_log.read()
        .join(acknowledgements.get_acknowledgement_outcomes(events, ids), "id", "full")
        .selectExpr(
            "id",
            "event_type",
            "is_acknowledged",
            "nvl(outcome, 'untouched') AS outcome",
        )
    )


def acknowledge_all_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Acknowledge every pending error, and return the run log with the changed events flagged."""
    events = read_table(spark, data_dir, "client_events")
    run_log = StoredTable(spark, output_dir or scratch_folder(spark, "run-log"))
    log.info(
        "Acknowledged %d errors",
        acknowledgements.acknowledge_all_errors(run_log, events),
    )
    changed_ids = events.filter(IS_PENDING_ERROR).selectExpr(
        "id", "true AS was_changed"
    )
    return (
        run_log.read()
        .select("id", "created_at", "event_type", "is_acknowledged")
        .join(changed_ids, "id", "left")
        .fillna({"was_changed": False})
    )


def apply_queued_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply raw requests to the stored logs and catalog, then summarize each company's progress."""
    ledger = Ledger(spark, output_dir or scratch_folder(spark, "ledger"))
    ledger.publish(Catalog.read(spark, data_dir))
    ledger.adopt_logs(
        read_table(spark, data_dir, "activity_log"),
        read_table(spark, data_dir, "client_events"),
    )
    ledger.apply(read_table(spark, data_dir, "api_requests"))
    logs = ledger.activity_log.read(), ledger.client_events.read()
    return summarize_company_progress(ledger.catalog(), *logs)
