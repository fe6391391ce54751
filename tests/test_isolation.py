"""Tests for isolating failing tasks from healthy ones. All failures are simulated."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from stowage.plans.loading.cycle_parts import AGENCY_ID, TASK, Cycle
from stowage.plans.loading.incremental import START, join_incremental_rows
from stowage.plans.loading.isolation import store_with_failure_isolation
from tests.support.compare import assert_rows_equal


@pytest.fixture
def cycle(spark, tmp_path, monkeypatch):
    """Return a cycle with no catalog, and therefore no secrets to redact."""
    monkeypatch.setattr(Cycle, "spark", spark)
    monkeypatch.setattr(Cycle, "describe", lambda _, error: type(error).__name__)
    return Cycle(None, "label", str(tmp_path), datetime(2025, 1, 1), False)


def create_one_task_per_agency(spark, count):
    return spark.range(0, count, 1, 1).selectExpr(f"id AS {AGENCY_ID}", f"id AS {TASK}")


def test_many_interleaved_failures_do_not_affect_healthy_tasks(spark, cycle):
    tasks_df = create_one_task_per_agency(spark, 160)
    value = expr(f"if({TASK} % 2 = 0, raise_error('broken'), {TASK}) AS value")
    error_col = store_with_failure_isolation(
        cycle, "rows", tasks_df, lambda cond: tasks_df.filter(cond).select(value)
    )
    expected = [(task_id,) for task_id in range(1, 160, 2)]
    assert cycle.stored("rows").count() == len(expected)
    assert_rows_equal(cycle.stored("rows"), expected)
    assert_rows_equal(tasks_df.filter(error_col.isNull()).select(TASK), expected)


def test_job_level_error_fails_all_tasks_without_bisecting(spark, cycle):
    tasks_df = create_one_task_per_agency(spark, 8)
    attempts = []

    def build_rows(task_filter):
        attempts.append(task_filter)
        return tasks_df.filter(task_filter).select("missing")

    error_col = store_with_failure_isolation(cycle, "rows", tasks_df, build_rows)
    assert len(attempts) == 2 and tasks_df.filter(error_col.isNull()).isEmpty()


def test_scan_skips_rows_of_many_failed_agencies(spark):
    tasks_df = create_one_task_per_agency(spark, 1_000).withColumn(
        START, lit(None).cast("long")
    )
    is_failed = col(AGENCY_ID) % 2 == 0
    source_df = spark.range(1_000).selectExpr(
        "id AS idagency", "if(id % 2 = 0, raise_error('broken'), id) AS value"
    )
    healthy_df = tasks_df.filter(~is_failed)
    failed_df = tasks_df.filter(is_failed)
    result_df = join_incremental_rows(
        source_df.repartition(2), healthy_df, col("idagency"), failed_df
    )
    assert_rows_equal(
        result_df.select("value"), [(agency_id,) for agency_id in range(1, 1_000, 2)]
    )
