"""Tests for load failures, recovery and idempotency. All tokens and passwords are fake."""

import math
import random
from bisect import bisect_right
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count, expr, raise_error

from stowage.plans.loading.backfill import Backfill
from stowage.plans.loading.incremental import IncrementalSync
from stowage.plans.loading.spec import LoadSpec
from stowage.plans.loading.sync import LoadReport, TableSync
from tests.support.compare import assert_rows_equal

KEYED_LOAD_SPEC = LoadSpec("things", order_by=["seq"], keys=["K"])
TIMESTAMPED_SCHEMA = "seq int, idagency long, k int, modified_at timestamp_ntz"


def day(day_of_month):
    """Return a sub-millisecond timestamp on the given day, finer than watermarks sent to sources."""
    return datetime(2025, 1, day_of_month, microsecond=1500)


def stop(*_):
    raise InterruptedError


def test_load_reports_counts_and_quarantines_rejected_rows(spark, frame, tmp_path):
    ddl = "CREATE TABLE things (k INT, v VARCHAR(2))"
    spec = replace(
        KEYED_LOAD_SPEC,
        definition=ddl,
        primary_key=True,
        checks={"polite": "v != 'no'"},
    )
    rows = [(1, "1", "a"), (2, "01", "b")]
    rows += [(3, None, "c"), (4, "x", "d"), (5, "2", "abc"), (6, "3", "no")]
    sync = TableSync(spark, str(tmp_path), spec)
    report = sync.load(frame("seq int, k string, v string", *rows), "one")
    assert report == LoadReport(
        "one", 6, rows_refused=4, rows_duplicate=1, rows_loaded=1
    )
    assert_rows_equal(sync.read(), [(1, "b", 2)])
    assert_rows_equal(
        sync.quarantine.read().select("seq", "refused_by"),
        [("3", "key_not_null"), ("4", "k_type"), ("5", "v_length"), ("6", "polite")],
    )
    assert_rows_equal(
        sync.read_events().select("label", "event_type", "rows_loaded"),
        [("one", "ok", 1)],
    )


def test_load_ignores_ddl_for_other_table_and_reports_added_columns(
    spark, frame, tmp_path
):
    sync = TableSync(
        spark,
        str(tmp_path),
        replace(KEYED_LOAD_SPEC, definition="CREATE TABLE other (k INT)"),
    )
    sync.load(frame("seq int, k string", (1, "x")), "one")
    assert sync.load(
        frame("SEQ int, K string, v int", (1, "y", 5)), "two"
    ).added_columns == ["v"]
    assert_rows_equal(sync.read(), [(1, "x", None), (1, "y", 5)])


def test_extract_without_columns_loads_nothing(spark, tmp_path):
    sync = TableSync(spark, str(tmp_path), KEYED_LOAD_SPEC)
    assert sync.load(spark.range(3).drop("id"), "one").rows_loaded == 0
    assert not sync.table.exists()


def test_failed_load_logs_redacted_error_and_records_no_progress(spark, tmp_path):
    sync = TableSync(spark, str(tmp_path), KEYED_LOAD_SPEC, secrets=["hunter2"])
    failing_df = spark.range(1).selectExpr(
        "id seq", "id k", "string(raise_error('PWD=hunter2')) v"
    )
    with pytest.raises(Exception, match="PWD"):
        sync.load(failing_df, "one")
    (event,) = sync.read_events().collect()
    assert event.event_type == "error" and "PWD=***REDACTED***" in event.detail
    assert "hunter2" not in event.detail and "one" not in sync.progress


@pytest.mark.parametrize("step", ["progress", "events"])
def test_load_interrupted_after_commit_does_not_append_duplicates(
    spark, frame, tmp_path, step
):
    source_df = frame("batch_no int, seq int", (1, 1), (1, 2), (2, 3))
    interrupted_sync = TableSync(spark, str(tmp_path), LoadSpec("things"))
    getattr(interrupted_sync, step).record = stop
    with pytest.raises(InterruptedError):
        interrupted_sync.load_batches(source_df)

    restarted_sync = TableSync(
        spark, str(tmp_path), LoadSpec("things"), totals={"size": count("*")}
    )
    for _ in range(2):
        restarted_sync.load_batches(source_df)
    assert_rows_equal(restarted_sync.read(), source_df)
    success_events_df = restarted_sync.read_events().filter("event_type = 'ok'")
    assert_rows_equal(success_events_df.select("rows_loaded", "size"), [(2, 2), (1, 3)])


def test_watermarks_are_per_source_and_unchanged_by_empty_or_failed_runs(
    spark, frame, tmp_path
):
    job = IncrementalSync(spark, str(tmp_path), KEYED_LOAD_SPEC)
    job.run(
        frame(
            TIMESTAMPED_SCHEMA, (1, 1, 1, day(5)), (2, None, 2, day(2)), (3, 1, 3, None)
        ),
        "first",
    )
    job.run(frame(TIMESTAMPED_SCHEMA), "empty")
    failing_job = IncrementalSync(spark, str(tmp_path), KEYED_LOAD_SPEC)
    failing_job.sync.table.upsert = stop
    with pytest.raises(InterruptedError):
        failing_job.run(frame(TIMESTAMPED_SCHEMA, (4, 1, 4, day(9))), "failed")
    assert_rows_equal(job.watermarks.read(), [(1, day(5)), (None, day(2))])

    job.run(
        frame(
            TIMESTAMPED_SCHEMA,
            (5, 1, 5, day(5)),
            (6, 1, 6, day(4)),
            (7, None, 7, day(4)),
        ),
        "second",
    )
    assert_rows_equal(job.sync.read().select("k"), [(1,), (2,), (5,), (7,)])


def test_run_interrupted_after_watermark_update_reports_all_rows_on_retry(
    spark, frame, tmp_path
):
    source_df = frame(TIMESTAMPED_SCHEMA, (1, 1, 1, day(1)), (2, 1, 2, day(2)))
    interrupted_job = IncrementalSync(spark, str(tmp_path), KEYED_LOAD_SPEC)
    interrupted_job.sync.progress.record = stop
    with pytest.raises(InterruptedError):
        interrupted_job.run(source_df, "one")
    report = IncrementalSync(spark, str(tmp_path), KEYED_LOAD_SPEC).run(
        source_df, "one"
    )
    assert report == LoadReport("one", rows_extracted=2, rows_loaded=2)


def test_interrupted_backfill_resumes_from_stored_watermarks(spark, frame, tmp_path):
    days = [1, 2, 2, 2, 3, 4, 5, 6, 7]
    source_df = frame(
        TIMESTAMPED_SCHEMA,
        *((seq, 1, seq % 6, day(day_num)) for seq, day_num in enumerate(days))
    )
    interrupted_job = Backfill(spark, str(tmp_path), KEYED_LOAD_SPEC, shares=3)
    original_append = interrupted_job.watermarks.append
    interrupted_job.watermarks.append = lambda *args: (
        stop() if args[1] == "batch-2" else original_append(*args)
    )
    with pytest.raises(InterruptedError):
        interrupted_job.run(source_df)

    resumed_job = Backfill(spark, str(tmp_path), KEYED_LOAD_SPEC, shares=3)
    resumed_job.run(source_df)
    expected_batches = [
        (1, 1, 4, day(2), 4),
        (1, 2, 3, day(5), 6),
        (1, 3, 2, day(7), 6),
    ]
    assert_rows_equal(resumed_job.report(), expected_batches)
    assert_rows_equal(
        resumed_job.sync.read().select("k", "seq"),
        [(seq % 6, seq) for seq in range(3, 9)],
    )


def test_backfill_batches_match_sequential_reference_per_agency(spark, frame, tmp_path):
    rng = random.Random(5)
    num_batches = 4
    rows = []
    expected = []
    for agency_id in range(120):
        num_rows = rng.choice([1, 3, 17, 90, 400])
        offsets = rng.choices(
            range(rng.choice([2, num_rows, 5 * num_rows, 10**6])), k=num_rows
        )
        remaining = sorted(day(1) + timedelta(seconds=offset) for offset in offsets)
        rows += [(0, agency_id, 0, timestamp) for timestamp in remaining]
        for batch_no in range(1, num_batches + 1):
            if remaining:
                watermark = remaining[: math.ceil(num_rows / num_batches)][-1]
                batch_size = bisect_right(remaining, watermark)
                expected.append((agency_id, batch_no, batch_size, watermark))
                remaining = remaining[batch_size:]
    backfill = Backfill(spark, str(tmp_path), KEYED_LOAD_SPEC, num_batches)
    backfill.run(frame(TIMESTAMPED_SCHEMA, *rows))
    assert_rows_equal(backfill.watermarks.read(), expected)


def test_completed_batch_is_not_read_again(spark, frame, tmp_path):
    spec = LoadSpec("cars", keys=["vin"], order_by=["modified_at"])
    source_df = frame("idagency long, vin string", (1, "a"), (1, "b"))
    source_df = source_df.withColumn(
        "modified_at", expr("TIMESTAMP_NTZ '2025-03-01 00:00:00'")
    )
    report = IncrementalSync(spark, str(tmp_path), spec).run(source_df, "first")

    restarted_job = IncrementalSync(spark, str(tmp_path), spec)
    unreadable_df = source_df.filter(raise_error("vin").isNull())
    assert report.rows_loaded == 2
    assert (
        restarted_job.run(unreadable_df, "first")
        == restarted_job.sync.load(unreadable_df, "first")
        == report
    )
