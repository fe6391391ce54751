"""Run one load cycle: execute every task in the catalog and report each task's outcome.

Tasks are processed as DataFrame rows rather than in a loop. All tasks of an object are extracted,
cleaned and written by the same Spark jobs, so the job count scales with objects, not tenants.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from stowage.functions.masking import redact
from stowage.functions.times import SECOND, timestamp_literal, interval
from stowage.operators.cleaning import FULL_CLEANING, clean_cells
from stowage.operators.columns import quote
from stowage.operators.constraints import Checks, first_failed_check
from stowage.operators.joins import lookup_join, union_all
from stowage.operators.keys import ID
from stowage.operators.schema import align_to_schema, build_type_checks
from stowage.plans.catalog.model import Catalog, digest
from stowage.plans.ledger import Ledger
from stowage.plans.loading.cycle_parts import (
    CHANGED_AT,
    IS_REREAD,
    OBJECT_COLUMNS,
    LINEAGE_COLUMNS,
    PLAN_COLUMNS,
    POSITION,
    RESERVED_PREFIX,
    TASK,
    Cycle,
    Extract,
    TaskSource,
    IncompleteLoadError,
    Warehouse,
)
from stowage.plans.loading.isolation import store_with_failure_isolation
from stowage.plans.loading.parquet_warehouse import ParquetWarehouse
from stowage.plans.security.redaction import TASK_SECRET_COLUMNS
from stowage.sources.journal import Journal
from stowage.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("rows_extracted", "rows_loaded", "rows_refused")


class LoadCycle:
    """Loads a warehouse from the catalog, recording progress and events in the ledger at `path`.

    A cycle stages the source rows, writes each object's data, updates task progress and finally
    logs run events. If it is interrupted, the next run resumes it and skips the completed steps.
    A failed task writes no rows, does not advance its progress and does not affect other tasks.

    Args:
        spark: the Spark session.
        path: the root directory of the ledger, the quarantine and, by default, the warehouse.
        source: a `TableSource`, or a `DatabaseSource` to run each task's own SQL.
        warehouse: a `ParquetWarehouse`, or a `SqlWarehouse` to load each group's own database.
        checks: warehouse constraints by destination. A task that would violate one fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: TaskSource,
        warehouse: Warehouse | None = None,
        checks: Mapping[str, Checks] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.source = source
        self.warehouse = warehouse or ParquetWarehouse(spark, f"{path}/objects")
        self.checks = checks or {}
        self.ledger = Ledger(spark, path)
        self._opened = Journal(spark, f"{path}/cycles/opened")
        self._finished = Journal(spark, f"{path}/cycles/finished")

    def quarantine(self, object_id: int) -> StoredTable:
        """Return an object's table of rejected rows: `task_id`, `reason` and the `row` as JSON."""
        return StoredTable(self.spark, f"{self.path}/quarantine/{object_id}")

    def run(
        self,
        catalog: Catalog,
        scope: str | None = None,
        token: str | None = None,
        at: datetime | None = None,
        due_only: bool = False,
    ) -> DataFrame:
        """Run the tasks of all tenants, or only those served to a `token` in the given `scope`.

        `at` is the cycle's UTC time and defaults to now; a cycle for a given time runs only once.
        With `due_only`, a task is skipped until its interval has elapsed since its last attempt.

        Returns each task's `event_type`, `rows_extracted`, `rows_loaded`, `watermark` and `detail`.
        """
        loader_id = f"{scope or 'all'}-{digest(token or '')[:12]}"
        last_number = self._opened.last_number()
        last_entry = self._opened.get(str(last_number))
        if last_entry and last_entry["label"] not in self._finished:
            outcomes = self._finish(catalog, last_entry)
            if at is None and last_entry["label"].startswith(loader_id):
                return outcomes

        cycle_time = at or datetime.now(UTC).replace(tzinfo=None)
        label = f"{loader_id}-{cycle_time:%Y%m%dT%H%M%S%f}"
        if finished_entry := self._finished.get(label):
            return self._finish(catalog, finished_entry)
        entry = {
            "label": label,
            "at": cycle_time.isoformat(),
            "cuts_off": at is not None,
        }
        entry |= {"scope": scope, "folder": f"{label}-{uuid.uuid4().hex[:8]}"}

        cycle = self._cycle(self.ledger.with_progress(catalog), entry)
        tasks = cycle.catalog.tasks_served_to(scope, token)
        if due_only:
            elapsed = timestamp_literal(cycle_time) - col("attempted_at")
            is_early = elapsed < interval(SECOND) * col("schedule_seconds")
            tasks = tasks.filter(~is_early.eqNullSafe(True))
        tasks = tasks.withColumns(
            {name: col(name.removeprefix(RESERVED_PREFIX)) for name in LINEAGE_COLUMNS}
        )
        started_tasks = self.source.start(cycle, tasks)
        cycle.store(
            "tasks",
            started_tasks.select(
                *PLAN_COLUMNS, self.source.progress, "problem", "reached"
            ),
        )
        self._opened.record(str(last_number + 1), entry)
        return self._finish(catalog, entry)

    def last_outcomes(self, catalog: Catalog) -> DataFrame | None:
        """Return the last cycle's outcomes, if any, finishing it first if it was interrupted."""
        last_entry = self._opened.get(str(self._opened.last_number()))
        return last_entry and self._finish(catalog, last_entry)

    def _cycle(self, catalog: Catalog, entry: Mapping[str, Any]) -> Cycle:
        folder = f"{self.path}/work/{entry['folder']}"
        at = datetime.fromisoformat(entry["at"])
        return Cycle(catalog, entry["label"], folder, at, entry["cuts_off"])

    def _finish(self, catalog: Catalog, entry: Mapping[str, Any]) -> DataFrame:
        cycle = self._cycle(catalog, entry)
        if (outcomes := cycle.stored("outcomes")) is None:
            outcomes = cycle.store("outcomes", self._load_objects(cycle))
        elif cycle.label in self._finished:
            return outcomes
        progress = outcomes.select("task_id", "watermark", timestamp_literal(cycle.at))
        progress = progress.toDF("id", self.source.progress, "attempted_at")
        self.ledger.agency_task.upsert(progress, cycle.label)
        self.ledger.log_runs(
            _build_run_events(outcomes, cycle, entry["scope"]), cycle.label
        )
        self._finished.record(cycle.label, entry)
        return outcomes

    def _load_objects(self, cycle: Cycle) -> DataFrame:
        """Load every object that has a runnable task, isolating failures between objects."""
        tasks = cycle.stored("tasks")
        runnable_tasks = tasks.filter("problem IS NULL")

        def try_load(object_def: Row) -> list[DataFrame | None]:
            object_tasks = runnable_tasks.filter(
                col("object_id") == object_def.object_id
            )
            try:
                return self._load_object(cycle, object_def, object_tasks)
            except IncompleteLoadError:
                raise
            except Exception as error:
                message = cycle.describe(error)
                log.warning(
                    "Object %d failed to load: %s", object_def.object_id, message
                )
                return [object_tasks.select(TASK, lit(message).alias("problem"))]

        # This collects only one row per object, regardless of the number of tenants.
        results = cycle.in_parallel(
            try_load, runnable_tasks.select(*OBJECT_COLUMNS).distinct().collect()
        )
        stats_dfs = [
            stats for result in results for stats in result if stats is not None
        ]
        return _build_task_outcomes(tasks, stats_dfs, self.source.progress)

    def _load_object(
        self, cycle: Cycle, object_def: Row, tasks: DataFrame
    ) -> list[DataFrame | None]:
        """Load one object and return stats on each task's row counts, latest change and error."""
        extract = self.source.extract(
            cycle, object_def, tasks, self.warehouse.stored_key(object_def)
        )
        if extract is None:
            return []
        if unmatched_keys := extract.key.unmatched:
            log.warning(
                "Object %d: no column matches the keys %s",
                object_def.object_id,
                unmatched_keys,
            )
        extract, rejected_stats = self._fitted(
            cycle, object_def, _clean_extract(extract)
        )

        stats = _build_row_stats(extract)
        if checks := self.checks.get(object_def.destination):
            stats = _persist_task_stats(
                cycle, f"object-{object_def.object_id}", tasks, extract, checks
            )
            valid_tasks = stats.filter("problem IS NULL").select(TASK)
            extract = replace(
                extract, rows=lookup_join(extract.rows, valid_tasks, [TASK])
            )
        return [
            extract.problems,
            rejected_stats,
            stats,
            self.warehouse.load(cycle, object_def, tasks, extract),
        ]

    def _fitted(
        self, cycle: Cycle, object_def: Row, extract: Extract
    ) -> tuple[Extract, DataFrame | None]:
        """Quarantine invalid rows; return the rest in the target schema, plus quarantine stats."""
        schema, required_checks = self.warehouse.target(object_def, extract)
        df, rejected_stats = extract.rows, None
        if checks := required_checks | build_type_checks(extract.schema, schema):
            reason = first_failed_check(checks)
            df, invalid_df = df.filter(reason.isNull()), df.filter(reason.isNotNull())
            row_json = to_json(struct(*map(quote, extract.schema.names)))
            quarantine_df = invalid_df.select(TASK, reason, row_json).toDF(
                "task_id", "reason", "row"
            )
            self.quarantine(object_def.object_id).append(quarantine_df, cycle.label)
            rejected_stats = invalid_df.selectExpr(
                TASK, CHANGED_AT, "1L rows_extracted", "1L rows_refused"
            )
        return replace(extract, rows=align_to_schema(df, schema)), rejected_stats


def _clean_extract(extract: Extract) -> Extract:
    """Clean rows for loading, dropping re-read rows if there is no key to deduplicate them on."""
    df = extract.rows if extract.key.columns else extract.rows.filter(~col(IS_REREAD))
    df = df.drop(IS_REREAD, *([ID] if extract.key.drops_source_id else []))
    return replace(extract, rows=clean_cells(df, FULL_CLEANING, extract.schema.names))


def _build_row_stats(extract: Extract, checks: Checks | None = None) -> DataFrame:
    """Return the source row count and first failed check for each row that a task loads."""
    violation = concat(
        lit("The warehouse refuses a row: "), first_failed_check(checks or {})
    )
    if not extract.key.columns:
        counts = (
            lit(1).cast("long").alias(name)
            for name in ("rows_extracted", "rows_loaded")
        )
        return extract.rows.select(
            TASK, CHANGED_AT, *counts, violation.alias("problem")
        )
    aggs = {
        CHANGED_AT: F.max(CHANGED_AT),
        "rows_extracted": count("*"),
        "rows_loaded": lit(1).cast("long"),
        "problem": max_by(violation, POSITION) if checks else violation,
    }
    keys = (
        col(quote(key)).alias(f"_key_{i}") for i, key in enumerate(extract.key.columns)
    )
    grouped = extract.rows.groupBy(TASK, *keys)
    return grouped.agg(*(expr.alias(name) for name, expr in aggs.items())).select(
        TASK, *aggs
    )


def _persist_task_stats(
    cycle: Cycle, step: str, tasks: DataFrame, extract: Extract, checks: Checks
) -> DataFrame:
    """Checkpoint each task's totals and error before loading, so a restart sees the same result."""

    def compute_totals(task_filter: Column) -> DataFrame:
        return _aggregate_per_task(
            [
                _build_row_stats(
                    replace(extract, rows=extract.rows.filter(task_filter)), checks
                )
            ]
        )

    if (checkpoint := cycle.stored(step)) is not None:
        return checkpoint
    attempt_step = f"{step}-{uuid.uuid4().hex}"
    errors = tasks.select(
        TASK,
        store_with_failure_isolation(cycle, attempt_step, tasks, compute_totals).alias(
            "problem"
        ),
    )
    totals = cycle.stored(attempt_step)
    return cycle.store(
        step, errors if totals is None else _aggregate_per_task([errors, totals])
    )


def _aggregate_per_task(stats_dfs: Sequence[DataFrame]) -> DataFrame:
    df = union_all(stats_dfs)
    value_columns = (name for name in df.columns if name != TASK)
    return df.groupBy(TASK).agg(
        *(
            (F.sum if name in _COUNT_COLUMNS else F.max)(name).alias(name)
            for name in value_columns
        )
    )


def _build_task_outcomes(
    tasks: DataFrame, stats_dfs: Sequence[DataFrame], progress_column: str
) -> DataFrame:
    default_stats = tasks.select(
        *(TASK, "destination", progress_column, "problem", "reached"),
        lit(None).cast(tasks.schema[progress_column].dataType).alias(CHANGED_AT),
        *(lit(0).cast("long").alias(name) for name in _COUNT_COLUMNS),
    )
    is_ok = isnull("problem")
    summary = concat_ws(
        ", ",
        format_string("%d rows loaded into %s", "rows_loaded", "destination"),
        when(col("rows_refused") > 0, format_string("%d quarantined", "rows_refused")),
    )
    return _aggregate_per_task([default_stats, *stats_dfs]).select(
        col(TASK).alias("task_id"),
        when(is_ok, "ok").otherwise("error").alias("event_type"),
        "rows_extracted",
        when(is_ok, col("rows_loaded")).otherwise(0).alias("rows_loaded"),
        coalesce(when(is_ok, coalesce("reached", CHANGED_AT)), progress_column).alias(
            "watermark"
        ),
        coalesce("problem", summary).alias("detail"),
    )


def _build_run_events(
    outcomes: DataFrame, cycle: Cycle, scope: str | None
) -> DataFrame:
    """Convert task outcomes to run log rows so that the monitoring reports can read them."""
    return outcomes.join(cycle.catalog.runnable_tasks, "task_id").select(
        timestamp_literal(cycle.at).alias("created_at"),
        F.expr(f"nvl({scope or 'company'}_token, '') AS token"),
        *("group_name", "company_name", "config_id", "task_name", "event_type"),
        redact("detail", TASK_SECRET_COLUMNS).alias("detail"),
        "rows_loaded",
        F.expr("if(event_type = 'ok', 1, 0) AS is_acknowledged"),
    )
