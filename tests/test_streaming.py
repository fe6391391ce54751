"""Streaming tests with late, duplicate and out-of-order rows. Each delivery restarts the job."""

import uuid
from contextlib import nullcontext
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stowage.plans.catalog.model import Catalog
from stowage.sources.dataset import read_table_stream, read_table
from stowage.sources.stored_table import StoredTable
from stowage.streaming import loading, monitoring, tasks
from tests.support import datasets
from tests.support.compare import assert_rows_equal


def at(seconds):
    return datetime(2025, 3, 9, 2) + timedelta(seconds=seconds)


def make_event(event_id, seconds, event_type="error"):
    defaults = {
        "token": "t",
        "config_id": "1",
        "rows_loaded": event_id,
        "is_acknowledged": 0,
    }
    return {
        "id": event_id,
        "created_at": at(seconds),
        "event_type": event_type,
    } | defaults


def request(request_id, method="POST", endpoint="/client-event", body="{}"):
    metadata = {
        "request_id": request_id,
        "started_at": at(0),
        "finished_at": at(1),
        "x_token": "t",
    }
    return metadata | {"method": method, "endpoint": endpoint, "request_body": body}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    companies = [{"id": 1, "company_token": "t"}, {"id": 2, "company_token": "idle"}]
    catalog_dir = datasets.write(
        tmp_path_factory.mktemp("catalog"),
        client_group=[{"id": 1, "name": "g"}],
        company=[company | {"group_id": 1, "name": "c"} for company in companies],
    )
    return lambda: Catalog.read(spark, catalog_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes input rows per table, then runs and returns a new job instance.

    With `crash`, the job fails after applying the micro-batch but before Spark commits it.
    """

    def run_job(job_class, *job_args, crash=False, **tables):
        for name in job_class.inputs:
            file = tmp_path / name / f"{uuid.uuid4().hex}.parquet"
            datasets.write_rows(file, name, tables.get(name, []))
        job = job_class(spark, str(tmp_path / "job"), *job_args)
        if crash:
            original_apply = job.apply
            job.apply = lambda *args: (original_apply(*args), 1 / 0)
        streams = [
            read_table_stream(spark, str(tmp_path / name), name)
            for name in job_class.inputs
        ]
        query = job.start(*streams)
        with pytest.raises(StreamingQueryException) if crash else nullcontext():
            query.awaitTermination()
        return job

    return run_job


def test_later_micro_batch_overwrites_earlier_and_each_logs_one_event(deliver):
    order = {"seq": 1, "batch_no": 1, "order_no": 7}
    newer = {"vin": "a", "modified_at": at(9)}
    older = {"km": 5, "modified_at": at(0)}
    deliver(loading.StreamSync, dms_services=[order | newer], crash=True)
    job = deliver(loading.StreamSync, dms_services=[order | older])
    assert_rows_equal(job.read().select("order_no", "vin", "kms"), [(7, None, 5)])
    assert_rows_equal(
        job.sync.read_events().select("event_type", "rows_loaded"),
        [("ok", 1), ("ok", 1)],
    )


@pytest.mark.parametrize(
    "kind, ids",
    [(loading.StreamActivity, [1, 2, 3]), (loading.StreamRunEvents, [1, 3])],
)
def test_duplicate_requests_are_logged_once(deliver, catalog, kind, ids):
    malformed_request = request(2, body="[]")
    deliver(
        kind,
        catalog,
        api_requests=[request(1), request(1), malformed_request],
        crash=True,
    )
    job = deliver(
        kind, catalog, api_requests=[request(3), malformed_request, request(1)]
    )
    assert_rows_equal(job.read().select("request_id"), zip(ids))


def test_company_totals_count_replayed_micro_batch_once(deliver, catalog):
    failed_call = {"token": "t", "created_at": at(5), "status_code": 500}
    job_class = monitoring.StreamClientStatus
    deliver(
        job_class,
        catalog,
        activity_log=[failed_call],
        client_events=[make_event(1, 9)],
        crash=True,
    )
    job = deliver(job_class, catalog, client_events=[make_event(2, 0, "ok")])
    idle_company_row = (2, "c", 0, 0, None, 0, 0, 0, None)
    assert_rows_equal(
        job.read(), [(1, "c", 1, 1, at(5), 2, 1, 1, at(9)), idle_company_row]
    )


def test_event_arriving_days_late_updates_its_four_sliding_windows(
    deliver, monkeypatch
):
    job_class = monitoring.StreamErrorWindows
    monkeypatch.setattr(job_class, "compact_after", 1)
    deliver(
        job_class, client_events=[make_event(1, 0), make_event(2, 500_000)], crash=True
    )
    job = deliver(job_class, client_events=[make_event(3, 899)])
    updated_windows_df = job.read().filter("exec_errors = 2").select("window_start")
    assert_rows_equal(updated_windows_df, [(at(-900 * step),) for step in range(4)])
    assert len(job.subtotals.live_folders()) == 1


def test_late_event_merges_two_load_cycles(deliver):
    job_class = monitoring.StreamLoadCycles
    job = deliver(
        job_class,
        client_events=[make_event(1, 0), make_event(2, 120), make_event(3, 180.000001)],
    )
    assert job.read().count() == 3
    job = deliver(job_class, client_events=[make_event(4, 60, "ok")])
    last_cycle = ("t", at(180.000001), at(180.000001), 0, 1, 0)
    assert_rows_equal(job.read(), [("t", at(0), at(120), 1, 2, 4), last_cycle])


def test_acknowledgement_closes_alert_regardless_of_arrival_order(deliver):
    def make_ack(event_id):
        return request(event_id, "PUT", f"/monitor/events/0{event_id}/ack")

    job_class = monitoring.StreamPendingAlerts
    job = deliver(
        job_class,
        client_events=[make_event(1, 0), make_event(3, 0)],
        api_requests=[make_ack(2)],
        crash=True,
    )
    assert_rows_equal(job.read().select("id"), [(1,), (3,)])
    job = deliver(
        job_class,
        client_events=[make_event(2, 0)],
        api_requests=[make_ack(1), make_ack(1)],
    )
    assert_rows_equal(job.read().select("id"), [(3,)])


def test_late_success_shortens_consecutive_failure_count(deliver):
    job_class = tasks.StreamTaskState
    deliver(
        job_class,
        client_events=[make_event(1, 10), make_event(5, 20), make_event(3, 30)],
        crash=True,
    )
    job = deliver(job_class, client_events=[make_event(4, 20, "ok"), make_event(6, 0)])
    assert_rows_equal(job.read(), [("1", 5, at(30), "error", at(20), 4, 2)])


def test_task_list_is_fully_replaced_only_by_newer_snapshot(deliver):
    def make_snapshot(token, seconds, *task_ids):
        metadata = {"snapshot_id": seconds, "fetched_at": at(seconds), "token": token}
        return metadata | {"configs": [{"id": task_id} for task_id in task_ids]}

    job_class = tasks.StreamTaskCatalog
    deliver(
        job_class,
        config_snapshots=[make_snapshot("a", 1, "1", "2"), make_snapshot("b", 4)],
        crash=True,
    )
    job = deliver(
        job_class,
        config_snapshots=[make_snapshot("a", 2, "2", "3"), make_snapshot("b", 3, "9")],
    )
    assert_rows_equal(job.read().select("token", "config_id"), [("a", "2"), ("a", "3")])


def test_token_issued_while_job_runs_is_resolved_in_next_micro_batch(spark, tmp_path):
    job = loading.StreamActivity(
        spark, str(tmp_path / "job"), lambda: Catalog.read(spark, input_dir)
    )
    job.log.create()
    for request_id, token in enumerate(["old", "t"]):
        input_dir = datasets.write(
            tmp_path / token,
            client_group=[{"id": 1, "name": "g"}],
            company=[{"id": 1, "group_id": 1, "name": "c", "company_token": token}],
            api_requests=[request(request_id)],
        )
        job.apply(read_table(spark, input_dir, "api_requests"), token)
    assert_rows_equal(
        job.read().select("request_id", "company_name"), [(0, ""), (1, "c")]
    )


@pytest.mark.parametrize(
    "kind", [monitoring.StreamPendingAlerts, tasks.StreamTaskState]
)
def test_small_micro_batch_writes_few_rows_regardless_of_state_size(deliver, kind):
    deliver(
        kind,
        client_events=[
            make_event(n, n) | {"config_id": str(n % 50)} for n in range(2000)
        ],
    )
    job = deliver(kind, client_events=[make_event(2000, 2000)])
    tables = (table for table in vars(job).values() if isinstance(table, StoredTable))
    loads = [
        load
        for table in tables
        for load in table.loads()
        if "increment-1" in load.label
    ]
    assert 1 <= sum(load.rows for load in loads) <= 2
