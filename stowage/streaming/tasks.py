"""Streaming jobs that maintain task state and each loader's task list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when, zeroifnull

from stowage.operators.joins import null_safe_join, lookup_join, union_all
from stowage.operators.merge import last_per_key
from stowage.plans.catalog.model import DEFAULT_SCHEDULE_SECONDS
from stowage.plans.catalog.snapshots import (
    deduplicate_task_entries,
    explode_task_entries,
)
from stowage.plans.monitoring.logs import IS_ERROR, IS_RUN, IS_SUCCESS, HAS_TASK_ID
from stowage.sources.scratch import cached
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import TableLayout
from stowage.streaming.job import StreamJob

_TASK_KEY = ["config_id"]


class StreamTaskState(StreamJob):
    """Tracks each task's last attempt, last success and subsequent failures, by event time.

    A micro-batch updates only the tasks it contains. A late success can split a failure streak, so
    open failures are also appended to a separate table, which is used to recount those tasks.
    """

    inputs = ("client_events",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = StoredTable(spark, f"{path}/table")
        self.open_failures = StoredTable(spark, f"{path}/open_failures")

    def prepare(self, events_df: DataFrame) -> DataFrame:
        """Map each run event to a task state row that reflects only that event."""
        return events_df.filter(f"{IS_RUN} AND {HAS_TASK_ID}").selectExpr(
            "config_id",
            "1L AS attempts",
            "struct(created_at, id, event_type, rows_loaded) AS latest",
            f"if({IS_SUCCESS}, latest, NULL) AS success",
        )

    def create_tables(self, empty_batch_df: DataFrame) -> None:
        state_df = empty_batch_df.selectExpr("*", "0L AS failures_since_success")
        self.table.create(state_df.schema, TableLayout(_TASK_KEY))
        self.open_failures.create(empty_batch_df.select(*_TASK_KEY, "latest").schema)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        stored_df = null_safe_join(
            self.table.read(),
            batch_df.select(*_TASK_KEY).distinct(),
            _TASK_KEY,
            "left_semi",
        )
        combined_df = union_all(
            [batch_df, stored_df.selectExpr("*", "struct(*) AS stored")]
        )
        aggregates = [F.sum("attempts").alias("attempts")]
        aggregates += [
            F.max(name).alias(name) for name in ("latest", "success", "stored")
        ]
        with cached(combined_df.groupBy(*_TASK_KEY).agg(*aggregates)) as updated_df:
            errors_df = batch_df.filter(f"latest.{IS_ERROR}").select(
                *_TASK_KEY, "latest"
            )
            self.open_failures.append(
                _filter_failures_after_success(errors_df, updated_df), batch_label
            )

            # The stored failure streak continues if the last success is unchanged. A new success
            # resets it, or forces a recount if that success predates the last stored attempt.
            streak_continues = expr("success <=> stored.success")
            needs_recount = ~streak_continues & expr(
                "(success < stored.latest) IS TRUE"
            )
            failures_df = _filter_failures_after_success(
                errors_df, updated_df.filter(~needs_recount)
            )
            if not updated_df.filter(needs_recount).isEmpty():
                recounted_df = _filter_failures_after_success(
                    self.open_failures.read(), updated_df.filter(needs_recount)
                )
                failures_df = failures_df.union(recounted_df)
            prior_failures = zeroifnull(
                when(streak_continues, col("stored.failures_since_success"))
            )
            state_df = updated_df.join(
                failures_df.groupBy(*_TASK_KEY).count(), _TASK_KEY, "left"
            ).select(
                *batch_df.columns,
                (prior_failures + zeroifnull("count")).alias("failures_since_success"),
            )
            self.table.upsert(state_df, batch_label)
        if self.open_failures.is_due_for_compaction():
            self.open_failures.replace(
                _filter_failures_after_success(
                    self.open_failures.read(), self.table.read()
                )
            )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "config_id",
            "attempts",
            "latest.created_at AS last_attempt",
            "latest.event_type AS last_outcome",
            "success.created_at AS last_success",
            "success.rows_loaded AS last_rows_loaded",
            "failures_since_success",
        )


def _filter_failures_after_success(
    failures_df: DataFrame, tasks_df: DataFrame
) -> DataFrame:
    """Return the given tasks' failures since their last `success`, or all if they have none."""
    joined_df = lookup_join(
        failures_df, tasks_df.select(*_TASK_KEY, "success"), _TASK_KEY
    )
    return joined_df.filter("success IS NULL OR latest > success").drop("success")


class StreamTaskCatalog(StreamJob):
    """Maintains each loader's most recently fetched task list, regardless of arrival order.

    The table stores the full list in one row per loader. A newer snapshot therefore removes any
    tasks it omits, and an empty snapshot still supersedes older ones that arrive late.
    """

    inputs = ("config_snapshots",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = StoredTable(spark, f"{path}/table")

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        return snapshots_df.select("token", "fetched_at", "snapshot_id", "configs")

    def create_tables(self, empty_batch_df: DataFrame) -> None:
        self.table.create(empty_batch_df.schema, TableLayout(["token"]))

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        order_columns = ["fetched_at", "snapshot_id"]
        stored_df = self.table.read().select(
            "token", struct(*order_columns).alias("stored")
        )
        latest_df = null_safe_join(
            last_per_key(batch_df, ["token"], order_columns),
            stored_df,
            ["token"],
            "left",
        )
        updates_df = latest_df.filter(
            isnull("stored") | (struct(*order_columns) > col("stored"))
        )
        self.table.upsert(updates_df.drop("stored"), batch_label)

    def read(self) -> DataFrame:
        entries_df = explode_task_entries(self.table.read(), "token").selectExpr(
            "token",
            "config_id",
            "snapshot_id",
            "load_table",
            "upsert_keys",
            f"nvl(schedule_seconds, {DEFAULT_SCHEDULE_SECONDS}) AS schedule_seconds",
            "active IS NOT FALSE AS active",
            "list_position",
        )
        return deduplicate_task_entries(entries_df).drop("list_position")
