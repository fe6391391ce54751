"""Ingest the reports that loaders send after each task into the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from stowage.functions.masking import token_preview
from stowage.functions.text import parse_number
from stowage.operators.joins import lookup_join
from stowage.plans.catalog.model import Catalog
from stowage.plans.catalog.tenants import resolve_identity
from stowage.plans.ingest.requests import (
    REQUEST_ID_LAYOUT,
    get_request_id_range,
    parse_run_reports,
)
from stowage.sources.scratch import cached
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import LoadReceipt

EVENT_SCHEMA = """
    request_id BIGINT, created_at TIMESTAMP_NTZ, token STRING, group_name STRING,
    company_name STRING, config_id STRING, task_name STRING, event_type STRING, detail STRING,
    rows_loaded BIGINT, is_acknowledged INT"""
QUARANTINE_SCHEMA = """
    request_id BIGINT, reason STRING, token_preview STRING, started_at TIMESTAMP_NTZ,
    client_ip STRING"""

_REJECTION_REASON_SQL = """
    CASE WHEN body IS NULL THEN 'bad_body'
         WHEN scope IS NULL THEN 'no_token'
         WHEN rows_loaded IS NULL THEN 'bad_rows'
         WHEN tenant_id IS NULL THEN 'unknown_token' END"""


def validate_reports(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert each delivered run report to an event with a rejection `reason` (null if valid).

    Reports from disabled tenants are accepted, since their loaders may still be finishing a cycle.
    A group's loader runs tasks for several companies, so its reports use the task's company.
    """
    rows_loaded = parse_number(expr("nvl(body.rows_loaded, '0')"), "([+-]?[0-9]+)")
    reports = resolve_identity(parse_run_reports(requests), catalog).withColumns(
        {"rows_loaded": rows_loaded, "task_id": parse_number("body.config_id")}
    )
    tasks = catalog.task_lineage.selectExpr(
        "task_id", "group_id", "company_name AS task_company"
    )
    return lookup_join(reports, tasks, ["task_id", "group_id"], "left").selectExpr(
        "request_id",
        "started_at AS created_at",
        "token",
        "group_name",
        "if(scope = 'group', nvl(task_company, ''), company_name) AS company_name",
        "nvl(body.config_id, '') AS config_id",
        "nvl(body.task_name, '') AS task_name",
        "nvl(body.event_type, 'error') AS event_type",
        "nvl(body.detail, '') AS detail",
        "rows_loaded",
        "if(body.event_type = 'ok', 1, 0) AS is_acknowledged",
        "client_ip",
        f"{_REJECTION_REASON_SQL} AS reason",
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return run log events for the valid reports. Only successes are auto-acknowledged."""
    return validated.filter("reason IS NULL").drop("reason", "client_ip")


def refused(validated: DataFrame) -> DataFrame:
    """Return rejected reports with a masked token and enough detail to identify the loader."""
    return validated.filter("reason IS NOT NULL").select(
        "request_id",
        "reason",
        token_preview("token").alias("token_preview"),
        col("created_at").alias("started_at"),
        "client_ip",
    )


class RunLog:
    """A persisted run log and its quarantine table, both deduplicated on `request_id`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, f"{path}/table")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def create(self) -> RunLog:
        """Create the log and quarantine tables if they don't exist."""
        self.table.create(StructType.fromDDL(EVENT_SCHEMA), REQUEST_ID_LAYOUT)
        self.quarantine.create(StructType.fromDDL(QUARANTINE_SCHEMA), REQUEST_ID_LAYOUT)
        return self

    def ingest(
        self, requests: DataFrame, catalog: Catalog, label: str | None = None
    ) -> LoadReceipt:
        """Append new valid reports to the log and quarantine the rejected ones."""
        id_range = get_request_id_range(requests)
        with cached(validate_reports(requests, catalog)) as validated:
            self.quarantine.insert_missing(refused(validated), label, id_range)
            return self.table.insert_missing(
                get_accepted_events(validated), label, id_range
            )
