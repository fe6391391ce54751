"""Task run checks: schedule adherence, redundant runs and load volume anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    struct,
)

from stowage.functions.times import (
    SECOND,
    timestamp_literal,
    interval,
    interval_to_units,
)
from stowage.operators.joins import lookup_join
from stowage.operators.ordered import OrderedGroups, compute_lower_medians
from stowage.plans.catalog.model import Catalog
from stowage.plans.monitoring.logs import IS_SUCCESS, HAS_TASK_ID
from stowage.sources.scratch import materialize


def compute_schedule_adherence(
    catalog: Catalog, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare the gaps between each active task's runs with its schedule interval.

    A gap is early if it is under half the interval and late if it is over twice the interval.
    A task is stale if it has not succeeded within two intervals of `as_of`.
    """
    runs = events.selectExpr(
        "config_id", "created_at", "id", f"{IS_SUCCESS} AS succeeded"
    )
    active_tasks = catalog.tasks.filter("is_active").select(
        "config_id", "task_id", "schedule_seconds"
    )
    scheduled_runs = lookup_join(runs, active_tasks, ["config_id"]).drop("config_id")
    run_stats = (
        OrderedGroups.of(scheduled_runs, ["task_id"], ["created_at", "id"])
        .preceding(previous=(F.max, col("created_at")))
        .rows.withColumn(
            "gap", interval_to_units(expr("created_at - previous"), SECOND)
        )
        .groupBy("task_id")
        .agg(
            count("*").alias("runs"),
            expr("count_if(2 * gap < schedule_seconds) AS early_gaps"),
            expr("count_if(gap > 2L * schedule_seconds) AS late_gaps"),
            F.max("gap").alias("longest_gap_seconds"),
            expr("max(created_at) FILTER (WHERE succeeded) AS last_success"),
        )
    )
    time_since_success = timestamp_literal(as_of) - col("last_success")
    is_fresh = time_since_success <= interval(2 * SECOND) * col("schedule_seconds")
    return (
        active_tasks.drop("config_id")
        .join(run_stats, "task_id", "left")
        .fillna(0, ["runs", "early_gaps", "late_gaps"])
        .withColumn("is_stale", ~is_fresh.eqNullSafe(True))
    )


def find_double_run_tasks(catalog: Catalog, events: DataFrame) -> DataFrame:
    """Find tasks that succeeded less than one schedule interval after another loader's success.

    The latest prior success under a different token is the one just before the most recent token
    change, which avoids a pairwise comparison of runs.
    """
    successes = events.filter(IS_SUCCESS).select(
        "config_id", "created_at", "id", "token", "rows_loaded"
    )
    multi_loader_tasks = materialize(
        successes.groupBy("config_id")
        .agg(count("*").alias("successes"), count_distinct("token").alias("loaders"))
        .filter("loaders > 1")
        .join(
            catalog.tasks.select("config_id", "task_id", "schedule_seconds"),
            "config_id",
        )
    )
    other_loader_run_at = expr("if(previous.token != token, previous.created_at, NULL)")
    multi_loader_runs = lookup_join(successes, multi_loader_tasks, ["config_id"])
    history = (
        OrderedGroups.of(multi_loader_runs, ["task_id"], ["created_at", "id"])
        .preceding(previous=(F.max, struct("created_at", "id", "token")))
        .preceding(last_handover=(F.max, other_loader_run_at))
    )
    time_since_other_loader = col("created_at") - greatest(
        other_loader_run_at, "last_handover"
    )
    return (
        history.rows.filter(
            time_since_other_loader < interval(SECOND) * col("schedule_seconds")
        )
        .groupBy("task_id", "successes", "loaders")
        .agg(
            count("*").alias("redundant_runs"),
            F.sum("rows_loaded").alias("redundant_rows"),
            F.max("created_at").alias("last_redundant_at"),
        )
    )


def detect_load_volume_anomalies(
    events: DataFrame, min_runs: int = 10, tolerance: int = 5
) -> DataFrame:
    """Find successful runs whose row count is more than `tolerance` MADs from the task's median.

    The median absolute deviation (MAD) is floored at 1 for the comparison. Medians are exact and,
    unlike means, are robust to the outliers being detected.
    """
    runs = events.filter(f"{IS_SUCCESS} AND {HAS_TASK_ID}")
    task_key = ["config_id"]
    volume_counts = materialize(
        runs.groupBy(*task_key, "rows_loaded").agg(count("*").alias("runs"))
    )
    median_volumes = materialize(
        compute_lower_medians(volume_counts, task_key, "rows_loaded", "runs")
        .filter(col("size") >= min_runs)
        .selectExpr(*task_key, "median AS usual_rows")
    )
    # Cast to decimal because the difference between two BIGINT values can overflow BIGINT.
    deviation = expr("abs(CAST(rows_loaded AS DECIMAL(20)) - usual_rows)")
    deviations = lookup_join(volume_counts, median_volumes, task_key).withColumn(
        "deviation", deviation
    )
    baselines = materialize(
        compute_lower_medians(
            deviations, [*task_key, "usual_rows"], "deviation", "runs"
        )
    )
    return (
        lookup_join(runs, baselines, task_key)
        .filter(deviation > greatest("median", lit(1)) * tolerance)
        .selectExpr(
            "id",
            "config_id",
            "created_at",
            "rows_loaded",
            "usual_rows",
            "bigint(median) AS spread",
            "if(rows_loaded > usual_rows, 'high', 'low') AS direction",
        )
    )
