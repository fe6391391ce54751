"""Watermark-based incremental extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from stowage.functions.times import timestamp_literal
from stowage.functions.watermarks import (
    INITIAL_WATERMARK,
    extract_start_time,
    is_incremental,
)
from stowage.operators.columns import quote
from stowage.operators.joins import lookup_join, union_all
from stowage.plans.dealership import AGENCY_COL, BATCH_COL, CHANGE_TIME_COL
from stowage.plans.loading.cycle_parts import AGENCY_ID, TASK
from stowage.plans.loading.spec import LoadSpec
from stowage.plans.loading.sync import (
    LoadReport,
    TableSync,
    format_batch_label,
    list_batch_numbers,
)
from stowage.sources.scratch import materialize
from stowage.sources.stored_table import StoredTable

SINCE, START = "_since", "_start"
# Maximum number of agency ids to push down to the scan as an IN list.
_MAX_PUSHDOWN_AGENCIES = 256


def effective_watermark() -> Column:
    """Return `SINCE`: a task's watermark, or null if its SQL has no placeholder (full extract)."""
    watermark = coalesce("last_run_at", timestamp_literal(INITIAL_WATERMARK))
    return when(is_incremental(col("extract_sql")), watermark).alias(SINCE)


def extract_lower_bound() -> Column:
    """Return `START`: the millisecond of `SINCE`, in which the last run may have missed rows."""
    return when(isnotnull(SINCE), extract_start_time(col(SINCE))).alias(START)


def join_incremental_rows(
    source: DataFrame,
    tasks: DataFrame,
    changed_at: Column,
    other_tasks: DataFrame | None = None,
) -> DataFrame:
    """Join each task to the rows of its `AGENCY_ID` with `changed_at` >= its `START`, if set.

    The agency ids and the earliest start time are pushed down to a single scan. Agencies that
    appear only in `other_tasks` are also filtered out, so their rows are never processed.
    """
    agency = col(AGENCY_COL)
    task_agencies = tasks.select(AGENCY_ID)
    agency_aggs = F.min(AGENCY_ID), F.max(AGENCY_ID), count("*")
    start_aggs = count(START), F.min(START).cast("string")
    min_id, max_id, task_count, incremental_count, min_start = tasks.agg(
        *agency_aggs, *start_aggs
    ).first()
    if incremental_count == task_count:
        source = source.filter(
            changed_at >= lit(min_start).cast(tasks.schema[START].dataType)
        )
    if task_count <= _MAX_PUSHDOWN_AGENCIES:
        source = source.filter(
            agency.isin([agency_id for (agency_id,) in task_agencies.collect()])
        )
    else:
        source = source.filter(agency.between(min_id, max_id))
        if other_tasks is not None:
            in_range = other_tasks.filter(col(AGENCY_ID).between(min_id, max_id))
            excluded_agencies = (
                in_range.select(AGENCY_ID).subtract(task_agencies).collect()
            )
            source = source.filter(
                ~agency.isin([agency_id for (agency_id,) in excluded_agencies])
            )
    joined = lookup_join(
        source, tasks.withColumn(AGENCY_COL, col(AGENCY_ID)), [AGENCY_COL]
    )
    return joined.filter(isnull(START) | (changed_at >= col(START))).drop(START)


def extract_for_tasks(source: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the rows that each catalog task would extract, with its `task_id` and `is_full`."""
    bounds = tasks.select("agency_id", "task_id", effective_watermark()).toDF(
        AGENCY_ID, TASK, SINCE
    )
    df = join_incremental_rows(
        source, bounds.select("*", extract_lower_bound()), col(CHANGE_TIME_COL)
    )
    return df.select(
        *map(quote, source.columns),
        col(TASK).alias("task_id"),
        isnull(SINCE).alias("is_full"),
    )


class IncrementalSync:
    """Incrementally syncs a table from a source that has a change timestamp column.

    Each value of `source_column` has its own watermark, since each source has its own clock. The
    watermark is the latest change time extracted, never the loader's clock, so the next run picks
    up rows that change during this one. It advances only after the run's data is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: LoadSpec,
        source_column: str = AGENCY_COL,
        change_time: str = CHANGE_TIME_COL,
    ):
        self.sync = TableSync(spark, path, spec)
        self.watermarks = StoredTable(spark, f"{path}/watermarks")
        self.source_column = source_column
        self.change_time = change_time

    def run_batches(
        self, extracts: DataFrame, batch_column: str = BATCH_COL
    ) -> list[LoadReport]:
        """Run the sync once per batch, treating each batch as a snapshot of the source."""
        self.sync.create_table(extracts)
        return [
            self.run(
                extracts.filter(col(batch_column) == batch_no),
                format_batch_label(batch_no),
            )
            for batch_no in list_batch_numbers(extracts, batch_column)
        ]

    def run(self, source: DataFrame, label: str) -> LoadReport:
        """Load the source rows whose change time is at or after their stored watermark."""
        if report := self.sync.finished(label):
            return report
        source_key = self.source_column
        changed_at = col(self.change_time)
        changed_df = source.filter(changed_at >= timestamp_literal(INITIAL_WATERMARK))
        watermark_dfs = []
        # A resumed run starts from the same watermarks as its first attempt.
        if previous_load := self.watermarks.load_before(label):
            watermark_dfs.append(self.watermarks.read(through=previous_load.label))
            is_stale = changed_at < col("watermark")
            changed_df = lookup_join(
                changed_df, watermark_dfs[0], [source_key], "left"
            ).filter(~is_stale.eqNullSafe(True))
        # Read the source once so that the data, counts and watermarks all reflect the same rows.
        changed_df = materialize(changed_df.drop("watermark"))
        watermark_dfs.append(
            changed_df.select(source_key, changed_at.alias("watermark"))
        )
        new_watermarks = (
            union_all(watermark_dfs)
            .groupBy(source_key)
            .agg(F.max("watermark").alias("watermark"))
        )
        return self.sync.load(
            changed_df, label, lambda: self.watermarks.replace(new_watermarks, label)
        )
