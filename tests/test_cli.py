"""Tests for the command-line interface."""

import base64
import json
import sqlite3

import pytest

from stowage import sample
from stowage.cli import main
from stowage.sources import dbapi
from stowage.streaming.tasks import StreamTaskState
from tests.support import datasets
from tests.support.compare import assert_rows_equal


def test_list_describes_jobs_and_streams(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert "sync_customers" in output and "pending_alerts" in output


def test_run_reads_secret_key_only_from_environment(
    spark, awkward_dir, tmp_path, monkeypatch
):
    command = ["run", "decrypt_credentials", "--data-dir", awkward_dir]
    monkeypatch.delenv("STOWAGE_SECRET_KEY", raising=False)
    with pytest.raises(Exception, match="no secret key is set"):
        main(command)
    monkeypatch.setenv(
        "STOWAGE_SECRET_KEY", base64.urlsafe_b64encode(sample.SECRET_KEY).decode()
    )
    main([*command, "--result", str(tmp_path / "result")])
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .filter("state = 'decrypted'")
        .count()
        > 0
    )


def test_load_and_compact_produce_plain_parquet(spark, tmp_path, capsys):
    spec = {"table": "cars", "keys": ["vin"], "order_by": ["kms"]}
    spec_file = tmp_path / "spec.json"
    spec_file.write_text(json.dumps(spec | {"cleaning": {"max_lengths": {"vin": 1}}}))
    options = [
        "--format",
        "csv",
        "--spec",
        str(spec_file),
        "--output-dir",
        str(tmp_path),
    ]
    for label, lines in {"one": "a1,1\na2,2\nb,3", "two": "b,0"}.items():
        (tmp_path / label).write_text(f"vin,kms\n{lines}")
        main(["load", "--source", str(tmp_path / label), "--label", label, *options])
    main(["compact", str(tmp_path / "table")])
    assert_rows_equal(
        spark.read.parquet(capsys.readouterr().out.strip()), [("a", "2"), ("b", "0")]
    )


def test_stream_processes_available_landing_files(spark, tmp_path):
    event = {
        "id": 1,
        "created_at": sample.AS_OF,
        "config_id": "7",
        "event_type": "error",
    }
    datasets.write_rows(
        tmp_path / "client_events" / "a.parquet", "client_events", [event]
    )
    output_dir = str(tmp_path / "job")
    main(
        ["stream", "task_state", "--landing", str(tmp_path), "--output-dir", output_dir]
    )
    state_df = StreamTaskState(spark, output_dir).read()
    assert_rows_equal(
        state_df.select("config_id", "failures_since_success"), [("7", 1)]
    )


def test_run_accepts_filter_and_limit_options(spark, awkward_dir, tmp_path):
    options = ["--event-type", "ok", "--limit", "3", "--result", str(tmp_path / "page")]
    main(["run", "recent_events", "--data-dir", awkward_dir, *options])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "page")).select("event_type"), [("ok",)] * 3
    )


def test_ledger_reflects_cycles_and_client_events_in_task_and_monitor_queries(
    spark, tmp_path, monkeypatch
):
    # The token and hosts are synthetic.
    tenant = {"id": 1, "name": "n", "is_enabled": True, "group_id": 1, "company_id": 1}
    sql = "SELECT 1 AS k, '2025-03-09 10:00:00' AS modified_at -- {last_run}"
    task = {
        "agency_id": 1,
        "object_catalog_id": 1,
        "is_active": True,
        "run_on_company_token": True,
    }
    request = {
        "request_id": 5,
        "x_token": "t",
        "method": "POST",
        "endpoint": "/client-event",
    }
    request |= {
        "started_at": sample.AS_OF,
        "finished_at": sample.AS_OF,
        "request_body": "{}",
    }
    data_dir = datasets.write(
        tmp_path / "data",
        client_group=[tenant | {"warehouse_host": "w"}],
        company=[tenant | {"company_token": "t", "source_host": "s"}],
        agency=[tenant],
        object_catalog=[tenant | {"destination_table": "things"}],
        agency_task=[task | {"id": 1, "extract_sql": sql}],
        api_requests=[request],
    )
    monkeypatch.setattr(dbapi, "connect", lambda login: sqlite3.connect(":memory:"))
    ledger_dir = str(tmp_path / "ledger")

    def query_ledger(command, *options):
        result_path = str(tmp_path / "-".join([command, *options]))
        main([command, ledger_dir, *options, "--result", result_path])
        return spark.read.parquet(result_path)

    main(["publish", ledger_dir, "--data-dir", data_dir])
    main(["cycle", ledger_dir])
    main(["publish", ledger_dir, "--data-dir", data_dir])
    tasks_df = query_ledger("tasks", "--scope", "company")
    assert_rows_equal(tasks_df.select("last_run_at"), [("2025-03-09T10:00:00",)])

    main(["apply", ledger_dir, "--data-dir", data_dir])
    (pending_event,) = query_ledger(
        "events", "--event-type", "error", "--only-unacknowledged"
    ).collect()
    main(["acknowledge", ledger_dir, "--ids", str(pending_event.id)])
    totals_df = query_ledger("status").select(
        "requests_total", "executions_total", "exec_errors_pending"
    )
    assert_rows_equal(totals_df, [(1, 2, 0)])
    assert_rows_equal(
        query_ledger("activity", "--only-errors").select("status_code"), [(500,)]
    )
