"""Task sources that feed load cycles from tables holding the extracted rows of all agencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from stowage.functions.text import is_non_empty, strip
from stowage.functions.times import timestamp_literal
from stowage.operators.columns import canonicalize_columns, quote
from stowage.operators.keys import resolve_key
from stowage.plans.catalog.model import DEFAULT_SOURCE_TYPE, SOURCE_TYPES
from stowage.plans.dealership import BATCH_COL, LOAD_ORDER, COLUMN_ALIASES
from stowage.plans.loading.cycle_parts import (
    CHANGED_AT,
    IS_REREAD,
    LINEAGE_COLUMNS,
    PLAN_COLUMNS,
    POSITION,
    RESERVED_PREFIX,
    Changes,
    Cycle,
    Extract,
    resolve_extract_key,
)
from stowage.plans.loading.incremental import (
    SINCE,
    START,
    extract_lower_bound,
    effective_watermark,
    join_incremental_rows,
)
from stowage.plans.loading.isolation import store_with_failure_isolation
from stowage.sources.scratch import materialize

_OBJECT_ID_COL = "_object_id"


class TableSource:
    """A `TaskSource` that gives each task its agency's rows that changed since its watermark.

    Each table is scanned once per cycle, filtered to the agencies and time ranges the tasks need.

    Args:
        tables: the rows of all agencies, keyed by lowercase destination.
        changes: how row changes are timestamped.
        keys: key columns by destination, overriding those in the catalog.
        check_connections: whether to fail tasks with invalid connection settings.
        in_full: whether to ignore watermarks and give every task all of its agency's rows.
    """

    progress = "last_run_at"

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        changes: Changes = Changes(),
        keys: Mapping[str, Sequence[str]] | None = None,
        check_connections: bool = True,
        in_full: bool = False,
    ):
        column_names = (name for table in tables.values() for name in table.columns)
        if reserved := [
            name for name in column_names if name.startswith(RESERVED_PREFIX)
        ]:
            raise ValueError(
                f"The column names {reserved} are reserved for the loader."
            )
        self.tables = tables
        self.changes = changes
        self.keys = keys or {}
        self.check_connections = check_connections
        self.in_full = in_full

    def start(self, cycle: Cycle, tasks: DataFrame) -> DataFrame:
        """Land the rows of each task whose destination has a table in this source."""
        connection_error = (
            connection_settings_error()
            if self.check_connections
            else lit(None).cast("string")
        )
        matching_tasks = tasks.filter(col("destination").isin(*self.tables))
        watermark = when(lit(not self.in_full), effective_watermark()).alias(SINCE)
        planned_tasks = matching_tasks.select(
            *PLAN_COLUMNS, self.progress, watermark, connection_error.alias("problem")
        )
        tasks = materialize(planned_tasks)

        def land_destination(destination: str) -> Column:
            matches_destination = col("destination") == destination
            valid_tasks = tasks.filter(
                matches_destination & isnull("problem")
            ).withColumnRenamed("object_id", _OBJECT_ID_COL)
            table = canonicalize_columns(
                self.tables[destination], destination, COLUMN_ALIASES
            )
            table = table.withColumn(POSITION, struct(*LOAD_ORDER))
            landing_error = store_with_failure_isolation(
                cycle,
                f"landed-{destination}",
                valid_tasks,
                lambda task_filter: self._rows(
                    cycle,
                    table,
                    valid_tasks.filter(task_filter),
                    valid_tasks.filter(~task_filter),
                ),
                _OBJECT_ID_COL,
            )
            return when(matches_destination, landing_error)

        task_error = coalesce(
            "problem", *cycle.in_parallel(land_destination, self.tables)
        )
        return tasks.withColumns({"problem": task_error, "reached": self._reached()})

    def extract(
        self,
        cycle: Cycle,
        catalog_object: Row,
        tasks: DataFrame,
        stored_key: Sequence[str] | None,
    ) -> Extract:
        """Return the destination's landed rows that belong to the given object."""
        landed_df = cycle.stored(f"landed-{catalog_object.destination}")
        df = landed_df.filter(col(_OBJECT_ID_COL) == catalog_object.object_id).drop(
            _OBJECT_ID_COL
        )
        if catalog_object.destination in self.keys:
            return Extract(
                df, resolve_key(df.columns, self.keys[catalog_object.destination])
            )
        return Extract(df, resolve_extract_key(catalog_object, df.columns))

    def _rows(
        self,
        cycle: Cycle,
        table: DataFrame,
        tasks: DataFrame,
        excluded_tasks: DataFrame,
    ) -> DataFrame:
        """Return the rows for `tasks`, without reading those of `excluded_tasks`."""
        changed_at = col(quote(self.changes.column))
        if cycle.cuts_off:
            is_after_cutoff = changed_at > timestamp_literal(
                self.changes.local(cycle.at)
            )
            table = table.filter(changed_at.isNull() | ~is_after_cutoff)
        bounds = tasks.select(
            *LINEAGE_COLUMNS, _OBJECT_ID_COL, SINCE, extract_lower_bound()
        )
        df = join_incremental_rows(table, bounds, changed_at, excluded_tasks)
        is_reread = (changed_at <= col(SINCE)).eqNullSafe(True)
        return df.withColumns({CHANGED_AT: changed_at, IS_REREAD: is_reread}).drop(
            SINCE
        )

    def _reached(self) -> Column:
        return lit(None).cast("timestamp_ntz")


class BatchSource(TableSource):
    """A `TaskSource` that gives each task the batches up to `batch` that it hasn't loaded yet."""

    progress = "loaded_through"

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        batch: int,
        keys: Mapping[str, Sequence[str]],
    ):
        super().__init__(tables, keys=keys, check_connections=False)
        self.batch = batch

    def _rows(
        self,
        cycle: Cycle,
        table: DataFrame,
        tasks: DataFrame,
        excluded_tasks: DataFrame,
    ) -> DataFrame:
        batch = col(BATCH_COL)
        start_batch = col("loaded_through") + 1
        bounds = tasks.select(
            *LINEAGE_COLUMNS, _OBJECT_ID_COL, start_batch.alias(START)
        )
        df = join_incremental_rows(
            table.filter(batch <= self.batch), bounds, batch, excluded_tasks
        )
        return df.withColumns({CHANGED_AT: batch, IS_REREAD: lit(False)})

    def _reached(self) -> Column:
        return greatest("loaded_through", lit(self.batch))


def connection_settings_error() -> Column:
    """Return an error message if a task's connection settings are invalid, or null otherwise."""
    has_dsn = (col("source_type") == DEFAULT_SOURCE_TYPE) & is_non_empty(
        strip("source_dsn")
    )
    return (
        when(~is_non_empty("warehouse_host"), "The group has no warehouse host.")
        .when(
            ~col("source_type").isin(*SOURCE_TYPES),
            format_string("The source type '%s' is not supported.", "source_type"),
        )
        .when(~is_non_empty("source_host") & ~has_dsn, "The company has no source.")
    )
