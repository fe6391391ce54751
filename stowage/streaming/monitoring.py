"""Streaming jobs that incrementally compute monitoring metrics from the logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, when

from stowage.functions.text import null_to_empty
from stowage.functions.times import MINUTE, interval, period_index
from stowage.operators.merge import last_per_key
from stowage.plans.ingest.requests import parse_acknowledgements
from stowage.plans.monitoring.logs import (
    IS_ERROR,
    IS_HTTP_ERROR,
    IS_PENDING_ERROR,
    IS_RUN,
)
from stowage.plans.monitoring.status import run_outcome_aggregates
from stowage.sources.scratch import cached
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import TableLayout
from stowage.streaming.job import CatalogProvider, StreamJob, PartialAggregateJob


class StreamClientStatus(StreamJob):
    """Maintains request and run totals per company.

    The totals are a streaming aggregation with one state row per token. Each micro-batch upserts
    only the companies whose totals changed; the first also inserts companies with no activity.
    """

    inputs = ("activity_log", "client_events")
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, catalog: CatalogProvider):
        super().__init__(spark, path)
        self.table = StoredTable(spark, f"{path}/table")
        self.catalog = catalog

    def prepare(self, requests_df: DataFrame, events_df: DataFrame) -> DataFrame:
        combined_df = requests_df.selectExpr(
            "token", "status_code", "created_at AS seen_at"
        ).unionByName(
            events_df.selectExpr(
                "token", "event_type", "is_acknowledged", "created_at AS run_at"
            ),
            allowMissingColumns=True,
        )
        return combined_df.groupBy("token").agg(
            expr("count(seen_at) AS requests_total"),
            expr(f"count_if({IS_HTTP_ERROR}) AS http_errors_total"),
            expr("max(seen_at) AS last_seen"),
            expr("count(run_at) AS executions_total"),
            expr(f"count_if({IS_ERROR}) AS exec_errors_total"),
            expr(f"count_if({IS_PENDING_ERROR}) AS exec_errors_pending"),
            expr("max(run_at) AS last_execution"),
        )

    def create_tables(self, empty_batch_df: DataFrame) -> None:
        self.table.create(
            self._status(empty_batch_df, "left").schema, TableLayout(["company_id"])
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as totals_df:
            # Force evaluation, even on a replay: aggregation state only advances if the batch is computed.
            totals_df.write.format("noop").mode("append").save()
            join_type = "inner" if self.table.last_load() else "left"
            self.table.upsert(self._status(totals_df, join_type), batch_label)

    def read(self) -> DataFrame:
        stored_df = self.table.read().drop("company_name")
        return (
            self._companies()
            .drop("token")
            .join(stored_df, "company_id", "left")
            .fillna(0)
        )

    def _status(self, totals_df: DataFrame, join_type: str) -> DataFrame:
        return (
            self._companies()
            .join(totals_df, "token", join_type)
            .drop("token")
            .fillna(0)
        )

    def _companies(self) -> DataFrame:
        companies_df = self.catalog().company_lineage
        return companies_df.selectExpr(
            "company_token AS token", "company_id", "company_name"
        )


class StreamErrorWindows(PartialAggregateJob):
    """Counts run and request errors per token in one-hour windows that slide every 15 minutes."""

    inputs = ("activity_log", "client_events")

    def prepare(self, requests_df: DataFrame, events_df: DataFrame) -> DataFrame:
        http_errors_df = requests_df.filter(IS_HTTP_ERROR).selectExpr(
            "token", "created_at", "false AS is_run"
        )
        return http_errors_df.union(
            events_df.filter(IS_ERROR).selectExpr("token", "created_at", "true")
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        window = F.window("created_at", "1 hour", "15 minutes")
        return (
            batch_df.groupBy(null_to_empty("token").alias("token"), window)
            .agg(
                count_if("is_run").alias("runs"), expr("count_if(NOT is_run) AS calls")
            )
            .selectExpr(
                "token",
                "window.start AS window_start",
                "window.end AS window_end",
                "runs AS exec_errors",
                "calls AS http_errors",
            )
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("token", "window_start", "window_end").agg(
            F.sum("exec_errors").alias("exec_errors"),
            F.sum("http_errors").alias("http_errors"),
        )


class StreamLoadCycles(PartialAggregateJob):
    """Sessionizes each loader's runs into cycles, with consecutive runs at most `gap` apart.

    Runs in the same tumbling period of length `gap` always belong to one cycle, so only their
    partial aggregate is stored. Adjacent periods are merged into cycles on read. This lets a late
    run merge two cycles, and limits even the busiest loader to one row per period.
    """

    inputs = ("client_events",)

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = MINUTE):
        super().__init__(spark, path)
        self.gap = gap

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return events_df.filter(IS_RUN).select(
            "token", "created_at", "event_type", "rows_loaded"
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        event_time = col("created_at")
        return batch_df.groupBy(
            "token", period_index(event_time, self.gap).alias("period")
        ).agg(
            F.min(event_time).alias("cycle_start"),
            F.max(event_time).alias("cycle_end"),
            *run_outcome_aggregates(),
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("token", "period").agg(
            F.min("cycle_start").alias("cycle_start"),
            F.max("cycle_end").alias("cycle_end"),
            *(
                F.sum(name).alias(name)
                for name in ("succeeded", "failed", "rows_loaded")
            ),
        )

    def read(self) -> DataFrame:
        token_window = Window.partitionBy("token").orderBy("period")
        idle_time = col("cycle_start") - lag("cycle_end").over(token_window)
        is_new_cycle = idle_time.isNull() | (idle_time > interval(self.gap))
        first_period = F.max(when(is_new_cycle, col("period"))).over(token_window)
        return self.combine(super().read().withColumn("period", first_period)).drop(
            "period"
        )


class StreamPendingAlerts(StreamJob):
    """Maintains the table of open alerts: pending errors that no operator has acknowledged.

    An error and its acknowledgement upsert separate columns of the same row, so they can arrive in
    either order, and a micro-batch never reads or rewrites existing data.
    """

    inputs = ("client_events", "api_requests")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = StoredTable(spark, f"{path}/table")

    def prepare(self, events_df: DataFrame, requests_df: DataFrame) -> DataFrame:
        alert_columns = (
            "id",
            "created_at",
            "group_name",
            "company_name",
            "config_id",
            "task_name",
        )
        alerts_df = events_df.filter(IS_PENDING_ERROR).selectExpr(
            *alert_columns, "true AS opens"
        )
        acks_df = parse_acknowledgements(requests_df).selectExpr("id", "false AS opens")
        return alerts_df.unionByName(acks_df, allowMissingColumns=True)

    def create_tables(self, empty_batch_df: DataFrame) -> None:
        schema = empty_batch_df.withColumnRenamed("opens", "is_closed").schema
        self.table.create(schema, TableLayout(["id"]))

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        closed_df = batch_df.filter("NOT opens").selectExpr("id", "true AS is_closed")
        self.table.upsert(closed_df.distinct(), f"{batch_label}-closed")
        opened_df = batch_df.filter("opens").drop("opens")
        self.table.upsert(last_per_key(opened_df, ["id"], ()), f"{batch_label}-opened")

    def read(self) -> DataFrame:
        return self.table.read().filter("is_closed IS NULL").drop("is_closed")
