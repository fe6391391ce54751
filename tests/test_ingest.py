"""Tests for ingestion output and idempotency."""

import pytest

from stowage.plans.catalog.model import Catalog
from stowage.plans.ingest import acknowledgements, queries
from stowage.plans.ledger import Ledger
from stowage.plans.monitoring import pages
from stowage.sample import AS_OF
from stowage.sources.dataset import read_table
from stowage.sources.stored_table import StoredTable
from tests.support import datasets
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("job", [queries.ingest_activity, queries.ingest_run_events])
def test_rerun_does_not_append_duplicates(spark, awkward_dir, tmp_path, job):
    first_run_rows = job(spark, awkward_dir, str(tmp_path)).collect()
    assert_rows_equal(job(spark, awkward_dir, str(tmp_path)), first_run_rows)


def test_rejected_reports_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    queries.ingest_run_events(spark, awkward_dir, str(tmp_path))
    quarantine_df = StoredTable(spark, str(tmp_path / "quarantine")).read()
    assert_rows_equal(quarantine_df, queries.rejected_run_reports(spark, awkward_dir))


def test_advance_watermarks_updates_only_watermark_column(spark, awkward_dir, tmp_path):
    queries.advance_watermarks(spark, awkward_dir, str(tmp_path))
    stored_df = StoredTable(spark, str(tmp_path / "agency_task")).read()
    original_df = read_table(spark, awkward_dir, "agency_task")
    assert stored_df.dtypes == original_df.dtypes
    assert_rows_equal(stored_df.drop("last_run_at"), original_df.drop("last_run_at"))


def test_acknowledge_all_errors_returns_count_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    events_df = read_table(spark, awkward_dir, "client_events")
    event_log = StoredTable(spark, str(tmp_path))
    rows = datasets.load(awkward_dir).client_events
    states = [(row.event_type, row.is_acknowledged) for row in rows]
    assert acknowledgements.acknowledge_all_errors(
        event_log, events_df
    ) == states.count(("error", 0))
    assert acknowledgements.acknowledge_all_errors(event_log) == 0
    assert_rows_equal(
        event_log.read().drop("is_acknowledged"), events_df.drop("is_acknowledged")
    )


def test_acknowledge_by_id_updates_only_flag_column(spark, awkward_dir, tmp_path):
    queries.acknowledge_events(spark, awkward_dir, str(tmp_path))
    stored_df = StoredTable(spark, str(tmp_path)).read()
    original_df = read_table(spark, awkward_dir, "client_events")
    assert stored_df.dtypes == original_df.dtypes
    assert_rows_equal(
        stored_df.drop("is_acknowledged"), original_df.drop("is_acknowledged")
    )


def test_acknowledge_writes_only_changed_flags_to_existing_log(spark, frame, tmp_path):
    events_df = frame(
        "id long, event_type string, is_acknowledged int", (1, "warn", 0), (2, "ok", 1)
    )
    event_log = StoredTable(spark, str(tmp_path))
    acknowledgements.acknowledge_all_errors(event_log, events_df)
    assert (
        acknowledgements.acknowledge_events(
            event_log, frame("id long", (1,), (2,), (3,))
        )
        == 1
    )
    assert (event_log.loads()[-1].rows, event_log.loads()[-1].columns) == (
        1,
        ["id", "is_acknowledged"],
    )
    assert_rows_equal(event_log.read(), [(1, "warn", 1), (2, "ok", 1)])


def test_event_detail_returns_only_errors_and_other_ids_are_reported_missing(
    spark, awkward_dir
):
    rows = datasets.load(awkward_dir).client_events
    error_id = next(
        row.id for row in rows if (row.event_type, row.detail) == ("error", "one")
    )
    success_id = next(row.id for row in rows if row.event_type == "ok")
    events_df = read_table(spark, awkward_dir, "client_events")
    ids = [error_id, success_id, -1]
    assert pages.find_missing_error_ids(events_df, ids) == [success_id, -1]
    assert_rows_equal(
        pages.get_event_detail(events_df, ids).select("id", "line_text"),
        [(error_id, "one")],
    )


def test_queued_requests_are_applied_exactly_once_after_interruption(spark, tmp_path):
    # The token is fake. The acknowledgement references the ID that the report will be assigned.
    base_request = {
        "x_token": "t",
        "started_at": AS_OF,
        "finished_at": AS_OF,
        "request_body": "{}",
    }
    calls = [
        "POST /client-event",
        "PUT /monitor/events/1/ack",
        "PUT /configs/9/last_run",
    ]
    data_dir = datasets.write(
        tmp_path / "data",
        client_group=[{"id": 1, "name": "g"}],
        company=[{"id": 1, "group_id": 1, "name": "c", "company_token": "t"}],
        api_requests=[
            base_request
            | dict(
                zip(("request_id", "method", "endpoint"), (request_id, *call.split()))
            )
            for request_id, call in enumerate(calls)
        ],
    )
    requests_df = read_table(spark, data_dir, "api_requests")
    failing_ledger = Ledger(spark, str(tmp_path))
    failing_ledger.publish(Catalog.read(spark, data_dir))
    failing_ledger.activity_log.append = lambda *_, **__: 1 / 0
    with pytest.raises(ZeroDivisionError):
        failing_ledger.apply(requests_df)

    ledger = Ledger(spark, str(tmp_path))
    for _ in range(2):
        ledger.apply(requests_df)
    assert_rows_equal(
        ledger.client_events.read().select("request_id", "is_acknowledged"), [(0, 0)]
    )
    assert_rows_equal(
        ledger.refused_marks.read().select("task_id", "reason"), [(9, "not_found")]
    )
    assert ledger.activity_log.read().select("id").distinct().count() == 3
