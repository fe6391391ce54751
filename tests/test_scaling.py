"""Tests for the query plan properties that let jobs scale to very large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct

from stowage.operators import joins
from stowage.operators.joins import null_safe_join, lookup_join
from stowage.operators.merge import last_per_key
from stowage.operators.ordered import OrderedGroups
from stowage.plans.catalog import tasks
from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import read_extract
from stowage.plans.loading.incremental import extract_for_tasks
from stowage.plans.monitoring import queries as monitoring
from stowage.plans.quality import queries as quality
from stowage.plans.security import queries as security
from tests.support.compare import assert_rows_equal, get_executed_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
NUM_ROWS = 60_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half the rows have a null key."""
    return spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        "id", "if(id % 2 = 0, NULL, int(id % 999)) AS k"
    )


def max_partition_fraction(df):
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(struct("*"))).collect()
    )
    return max(stats[1] for stats in partition_stats) / NUM_ROWS


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark, lopsided):
    lookup_df = spark.range(900).selectExpr("nullif(id, 0) AS k", "id * 2 AS v")
    expected = null_safe_join(lopsided, lookup_df, ["k"], "left").collect()
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        joined_df = lookup_join(lopsided, lookup_df, ["k"], "left")
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert_rows_equal(joined_df, expected)
        assert (
            max_partition_fraction(joined_df)
            < 0.25
            < max_partition_fraction(null_safe_join(lopsided, lookup_df, ["k"], "left"))
        )


def test_aqe_skew_handling_applies_to_join_with_aggregate(spark, lopsided):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert "skew=true" in get_executed_plan(
            null_safe_join(lopsided, lopsided.groupBy("k").count(), ["k"])
        )


def test_hot_key_is_deduplicated_before_shuffle(lopsided):
    plan = get_executed_plan(last_per_key(lopsided, ["k"], ["id"]))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_running_totals_distribute_skewed_group_across_partitions(spark, lopsided):
    with settings(spark, NO_AQE_CONF):
        groups = OrderedGroups.of(lopsided, ["k"], ["id"], stretch_rows=500)
        assert (
            max_partition_fraction(groups.preceding(total=(F.sum, col("id"))).rows)
            < 0.25
        )


def test_client_status_scans_each_log_once_and_prunes_detail_columns(spark, sample_dir):
    plan = get_executed_plan(monitoring.client_status(spark, sample_dir)).split(
        "Initial Plan"
    )[0]
    assert (
        plan.count("client_events.parquet"),
        plan.count("activity_log.parquet"),
    ) == (1, 1)
    assert "detail" not in plan


def test_pagination_pushes_down_min_id_filter(spark, sample_dir):
    assert "GreaterThanOrEqual(id," in get_executed_plan(
        monitoring.event_detail(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [quality.clean_text_cells, quality.null_invalid_dates, security.redact_secrets],
)
def test_cleaning_and_redaction_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert "Python" not in plan and "ShuffleQueryStage" not in plan


def test_large_catalog_pushes_filters_to_all_five_scans_and_never_samples_join_output(
    spark, sample_dir, monkeypatch
):
    sampled_dfs = []
    monkeypatch.setattr(
        joins, "_most_frequent", lambda df, _: sampled_dfs.append(df) or [0]
    )
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        plan = get_executed_plan(Catalog.read(spark, sample_dir).runnable_tasks)
        assert sampled_dfs and not any(
            "Join" in get_executed_plan(df) for df in sampled_dfs
        )
    assert "_salt" in plan
    assert (
        len(re.findall(r"PushedFilters: \[[^]]*(?:is_enabled|is_active),true", plan))
        == 5
    )


def test_task_numbering_does_not_materialize_text_columns(spark, sample_dir):
    files = tasks.company_tasks(Catalog.read(spark, sample_dir)).inputFiles()
    scratch_files = [
        file for file in files if spark.conf.get("spark.checkpoint.dir") in file
    ]
    assert spark.read.parquet(*scratch_files).columns == [
        "task_id",
        "company_id",
        "_stretch",
    ]


def test_extract_pushes_down_agency_ids_and_earliest_watermark(spark, sample_dir):
    tasks_df = spark.range(7, 9).selectExpr(
        "id AS task_id",
        "id AS agency_id",
        "'{last_run}' AS extract_sql",
        "make_timestamp_ntz(2025, 3, int(id), 0, 0, 0) AS last_run_at",
    )
    plan = get_executed_plan(
        extract_for_tasks(read_extract(spark, sample_dir, "services"), tasks_df)
    )
    assert (
        "In(idagency, [7,8])" in plan
        and "GreaterThanOrEqual(modified_at,2025-03-07T" in plan
    )
