"""Persistent state shared by loaders and the monitor: the catalog, task progress, and both logs.

Load cycles and queued requests write to it. Task lists and the monitor's pages are read from it.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from stowage.plans.catalog.model import CATALOG_TABLES, PROGRESS_COLUMNS, Catalog
from stowage.plans.ingest import marks, run_reports
from stowage.plans.ingest.acknowledgements import acknowledge_events
from stowage.plans.ingest.activity import LOG_ENTRY_SCHEMA, build_log_entries
from stowage.plans.ingest.requests import (
    REQUEST_ID_LAYOUT,
    parse_acknowledgements,
    get_request_id_range,
)
from stowage.sources.dataset import SCHEMAS
from stowage.sources.scratch import cached
from stowage.sources.stored_table import EMPTY_SPAN, Span, StoredTable, span_metrics
from stowage.sources.table import TableLayout

_LOG_LAYOUT = TableLayout(keys=["id"], generated_id=True)


class Ledger:
    """The state tables under `path`, each created on first use. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def agency_task(self) -> StoredTable:
        """The task table, including the `PROGRESS_COLUMNS`."""
        extra_ddl = ", ".join(
            f"{name} {PROGRESS_COLUMNS[name]}"
            for name in ("loaded_through", "attempted_at")
        )
        return self._table(
            "agency_task", f"{SCHEMAS['agency_task']}, {extra_ddl}", TableLayout(["id"])
        )

    @cached_property
    def client_events(self) -> StoredTable:
        """The run log. Events reported by a loader carry the report's `request_id`."""
        return self._table(
            "client_events",
            f"{SCHEMAS['client_events']}, request_id BIGINT",
            _LOG_LAYOUT,
        )

    @cached_property
    def activity_log(self) -> StoredTable:
        """The request log."""
        return self._table("activity_log", LOG_ENTRY_SCHEMA, _LOG_LAYOUT)

    @cached_property
    def refused_reports(self) -> StoredTable:
        """Rejected run reports, with the rejection `reason`."""
        return self._table(
            "refused_reports", run_reports.QUARANTINE_SCHEMA, REQUEST_ID_LAYOUT
        )

    @cached_property
    def refused_marks(self) -> StoredTable:
        """Rejected last-run marks, which updated no watermark, with the rejection `reason`."""
        schema_ddl = "request_id BIGINT, task_id BIGINT, scope STRING, reason STRING"
        return self._table("refused_marks", schema_ddl, REQUEST_ID_LAYOUT)

    def publish(self, catalog: Catalog) -> None:
        """Write a new catalog version, preserving the progress of existing tasks."""
        version = f"version-{uuid.uuid4().hex}"
        self.agency_task.replace(self.with_progress(catalog).agency_task, version)
        for name, table in reversed(self._tenant_tables.items()):
            table.replace(getattr(catalog, name), version)

    def catalog(self) -> Catalog:
        """Return the latest fully published catalog version, with current task progress."""
        if (last_commit := self._tenant_tables["client_group"].last_load()) is None:
            raise FileNotFoundError(f"No catalog has been published at {self.path}.")
        tenant_dfs = (
            table.read(last_commit.label) for table in self._tenant_tables.values()
        )
        return Catalog(*tenant_dfs, self.agency_task.read())

    def with_progress(self, catalog: Catalog) -> Catalog:
        """Add the `PROGRESS_COLUMNS` to a catalog's tasks. Stored values take precedence."""
        tasks = catalog.agency_task
        missing_cols = (name for name in PROGRESS_COLUMNS if name not in tasks.columns)
        tasks = tasks.withColumns(
            {name: lit(None).cast(PROGRESS_COLUMNS[name]) for name in missing_cols}
        )
        if self.agency_task.last_load():
            stored = self.agency_task.read().select(
                "id", struct(*PROGRESS_COLUMNS).alias("stored")
            )
            merged_cols = {
                name: coalesce(f"stored.{name}", name) for name in PROGRESS_COLUMNS
            }
            tasks = (
                tasks.join(stored, "id", "left").withColumns(merged_cols).drop("stored")
            )
        return replace(catalog, agency_task=tasks)

    def adopt_logs(self, activity_log: DataFrame, client_events: DataFrame) -> None:
        """Import external logs, preserving their IDs. This operation is idempotent."""
        self.activity_log.append(activity_log, "adopted", span_metrics(EMPTY_SPAN))
        self.log_runs(client_events, "adopted")

    def log_runs(self, events: DataFrame, label: str) -> None:
        """Append run events that did not originate from a request."""
        self.client_events.append(events, label, span_metrics(EMPTY_SPAN))

    def apply(self, requests: DataFrame) -> None:
        """Process the raw requests that are not yet in the request log, using the stored catalog.

        Requests are logged last, and all earlier steps are idempotent. Each request therefore
        takes effect exactly once, even if it is redelivered or a run is interrupted.
        """
        if (id_range := get_request_id_range(requests)) is None:
            return
        catalog = self.catalog()
        with cached(
            self.activity_log.unseen(requests, id_range, REQUEST_ID_LAYOUT.keys)
        ) as new_requests:
            self._acknowledge(new_requests, id_range)
            self._log_reports(new_requests, catalog, id_range)
            self._move_watermarks(new_requests, catalog, id_range)
            self.activity_log.append(
                build_log_entries(new_requests, catalog), metrics=span_metrics(id_range)
            )

    def _log_reports(
        self, requests: DataFrame, catalog: Catalog, id_range: Span
    ) -> None:
        with cached(run_reports.validate_reports(requests, catalog)) as validated:
            self.refused_reports.insert_missing(
                run_reports.refused(validated), span=id_range
            )
            events = run_reports.get_accepted_events(validated)
            self.client_events.insert_missing(
                events, span=id_range, on=REQUEST_ID_LAYOUT.keys
            )

    def _move_watermarks(
        self, requests: DataFrame, catalog: Catalog, id_range: Span
    ) -> None:
        with cached(marks.check_task_ownership(requests, catalog)) as ownership:
            validated = ownership.selectExpr(
                "request_id", "task_id", "scope", "outcome AS reason"
            )
            self.refused_marks.insert_missing(
                validated.filter("reason != 'owned'"), span=id_range
            )
            task_marks = marks.aggregate_marks_per_task(ownership)
            self.agency_task.upsert(
                task_marks.selectExpr("id", "marked_at AS last_run_at")
            )

    def _acknowledge(self, requests: DataFrame, id_range: Span) -> None:
        """Acknowledge events, excluding any that an interrupted run logged for this same batch."""
        logged_events = self.client_events.read().filter(
            col("request_id").between(*id_range)
        )
        batch_event_ids = logged_events.join(
            requests.select("request_id"), "request_id"
        ).select("id")
        requested_ids = parse_acknowledgements(requests).select("id")
        acknowledge_events(
            self.client_events, requested_ids.join(batch_event_ids, "id", "left_anti")
        )

    @cached_property
    def _tenant_tables(self) -> dict[str, StoredTable]:
        return {name: self._table(name, SCHEMAS[name]) for name in CATALOG_TABLES[:-1]}

    def _table(
        self, name: str, schema_ddl: str, layout: TableLayout = TableLayout()
    ) -> StoredTable:
        table = StoredTable(self.spark, f"{self.path}/{name}")
        return table.create(StructType.fromDDL(schema_ddl), layout)
