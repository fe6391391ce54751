"""Validate every built-in job against an independent reference on two datasets."""

import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest

from stowage import sample
from stowage.cli import discover_jobs
from tests.support import brute_force, datasets, fernet
from tests.support.brute_force import group_by, get_fields
from tests.support.compare import assert_schema_matches, assert_rows_equal, get_sql_path

JOBS = discover_jobs()
JOBS_WITH_SQL_REFERENCE = [
    name for name, job in JOBS.items() if get_sql_path(job).exists()
]
JOBS_WITH_GENERATED_IDS = ["sync_customers", "append_keyless_invoices"]
JOBS_WITH_PYTHON_REFERENCE = [name for name in JOBS if hasattr(brute_force, name)]
JOBS_WITH_PROPERTY_TESTS = [
    "assign_surrogate_ids",
    "approx_key_profile",
    "approx_latency_percentiles",
    "rotate_credentials",
    "predict_run_failure",
    "cluster_error_causes",
]


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, awkward_dir):
    """Yield a function that returns a job's rows after validating its output schema.

    Small jobs leave cores idle, so results are precomputed in background threads.
    """

    def run_job(name, input_dir):
        df = JOBS[name](spark, input_dir)
        assert_schema_matches(df, name, Path(__file__).with_name("result_columns.toml"))
        return df.collect()

    pool = ThreadPoolExecutor(3)
    cases = product(
        JOBS_WITH_SQL_REFERENCE + JOBS_WITH_PYTHON_REFERENCE, (sample_dir, awkward_dir)
    )
    futures = {case: pool.submit(run_job, *case) for case in reversed(list(cases))}

    def get_result(*case):
        return (
            futures[case].result()
            if case in futures and not futures[case].cancel()
            else run_job(*case)
        )

    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_REFERENCE)
def test_job_matches_sql_reference(result_of, data_dir, name):
    sql = get_sql_path(JOBS[name]).read_text(encoding="utf-8")
    assert_rows_equal(result_of(name, data_dir), datasets.run_sql(data_dir, sql))


@pytest.mark.parametrize("name", JOBS_WITH_PYTHON_REFERENCE)
def test_job_matches_python_reference(result_of, data_dir, name):
    rows = result_of(name, data_dir)
    if name in JOBS_WITH_GENERATED_IDS:
        assert len({row.id for row in rows} - {None}) == len(rows)
        rows = [row[1:] for row in rows]
    assert_rows_equal(rows, getattr(brute_force, name)(datasets.load(data_dir)))


@pytest.mark.parametrize(
    "name",
    [
        "sync_customers",
        "sync_invoices_incremental",
        "create_declared_target",
        "assign_surrogate_ids",
        "backfill_until_caught_up",
        "run_load_cycle",
        "isolate_failed_loads",
        "load_group_warehouses",
        "apply_queued_requests",
        "load_into_database",
        "ingest_run_events",
        "monitor_dashboard",
        "link_customer_identities",
        "predict_run_failure",
        "cluster_error_causes",
    ],
)
def test_empty_input_produces_empty_result(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_surrogate_ids_are_stable_unique_and_increase_across_batches(
    result_of, data_dir
):
    rows = result_of("assign_surrogate_ids", data_dir)
    orders = datasets.load(data_dir).dms_services
    source_keys = {get_fields(row, "batch_no idagency order_no") for row in orders}
    assert_rows_equal([row[:3] for row in rows], source_keys)

    first_assignments = []
    for history in group_by(rows, lambda row: row[1:3]).values():
        first, *later = sorted(history, key=lambda row: row.batch_no)
        assert first.is_new and all(
            row.id == first.id and not row.is_new for row in later
        )
        first_assignments.append((first.batch_no, first.id))
    ids = [surrogate_id for _, surrogate_id in sorted(first_assignments)]
    assert ids == sorted(set(ids)) and ids[0] > 0


def test_key_profile_has_exact_row_counts_and_distinct_counts_within_five_percent(
    result_of, data_dir
):
    data = datasets.load(data_dir)
    profiles = result_of("approx_key_profile", data_dir)
    assert len(profiles) == 6 * 4
    for profile in profiles:
        rows = getattr(data, f"dms_{profile.load_table}")
        batch_key_pairs = [
            (row.batch_no, get_fields(row, profile.key_columns.replace(",", " ")))
            for row in rows
        ]
        batch_keys = [
            key for batch_no, key in batch_key_pairs if batch_no == profile.batch_no
        ]
        cumulative_keys = [
            key for batch_no, key in batch_key_pairs if batch_no <= profile.batch_no
        ]
        assert profile.rows_extracted == len(batch_keys)
        assert profile.rows_null_key == sum(None in key for key in batch_keys)
        exact_counts = [
            len({key for key in keys if None not in key})
            for keys in (batch_keys, cumulative_keys)
        ]
        estimates = [profile.distinct_keys, profile.distinct_keys_so_far]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_latency_percentiles_are_observed_values_within_rank_tolerance(
    result_of, data_dir
):
    calls_by_route = group_by(
        datasets.load(data_dir).activity_log,
        lambda call: (
            call.created_at.date(),
            call.method,
            re.sub("[0-9]+", "#", call.endpoint),
        ),
    )
    rows = result_of("approx_latency_percentiles", data_dir)
    assert_rows_equal([row[:3] for row in rows], calls_by_route)
    for row in rows:
        latencies = sorted(call.response_ms for call in calls_by_route[row[:3]])
        assert (row.requests, row.max_ms) == (len(latencies), latencies[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(latencies)), 1)
            assert (
                estimate
                in latencies[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(latencies)) + 1
                ]
            )


def test_rotated_credentials_decrypt_only_with_new_key(result_of, data_dir):
    credentials = dict(brute_force.iter_credential_cells(datasets.load(data_dir)))
    rows = result_of("rotate_credentials", data_dir)
    assert_rows_equal([row[:3] for row in rows], credentials)
    value_counts = Counter(row.new_value for row in rows)
    for row in rows:
        old_value = credentials[row[:3]]
        plaintext = fernet.decrypt(old_value)
        if not old_value or plaintext is None:
            assert row[3:] == ("failed" if old_value else "empty", old_value, None)
            continue
        assert row.action == (
            "rotated" if old_value.startswith("ENC:") else "encrypted"
        )
        assert fernet.decrypt(row.new_value, sample.NEXT_SECRET_KEY) == plaintext
        assert fernet.decrypt(row.new_value) is None
        assert (row.plaintext_length, value_counts[row.new_value]) == (
            len(plaintext),
            1,
        )
