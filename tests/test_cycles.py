"""Tests for load cycles on tables and databases. All tokens, hosts and passwords are synthetic."""

import sqlite3
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import read_extracts
from stowage.plans.loading.catalog_sql import CatalogSqlRun, DatabaseSource
from stowage.plans.loading.cycle import LoadCycle
from stowage.plans.loading.cycle_parts import GROUP, Changes, Cycle, IncompleteLoadError
from stowage.plans.loading.parquet_warehouse import ParquetWarehouse
from stowage.plans.loading.queries import load_group_warehouses
from stowage.plans.loading.sql_warehouse import EmbeddedWarehouse
from stowage.plans.loading.task_sources import TableSource
from stowage.sources import dbapi
from stowage.sources.dataset import read_table
from stowage.sources.stored_table import StoredTable
from tests.support import datasets
from tests.support.compare import assert_rows_equal

COUNT_COLUMNS = ("task_id", "rows_extracted", "rows_loaded")
INVOICES_DDL = "CREATE TABLE invoices (amount DECIMAL(4,1), currency VARCHAR(3))"


def day(day_of_month):
    """Return a timestamp on the given day of January 2025.

    It has a sub-millisecond component, unlike the watermarks passed to sources.
    """
    return datetime(2025, 1, day_of_month, microsecond=1500)


def write_tenant_dataset(folder, objects, tasks, **extracts):
    """Write a dataset of three groups with one agency each.

    `tasks` maps each task ID to (agency ID, object ID, extract SQL).
    """
    tenants = [
        {"id": n, "name": "n", "is_enabled": True, "group_id": n, "company_id": n}
        | {"group_token": f"group-{n}", "source_password": f"pass-{n}"}
        | {"warehouse_host": "w", "source_host": "s"}
        for n in (1, 2, 3)
    ]
    task_columns = ("agency_id", "object_catalog_id", "extract_sql")
    return datasets.write(
        folder,
        **dict.fromkeys(("client_group", "company", "agency"), tenants),
        object_catalog=[
            dict(
                zip(
                    ("destination_table", "upsert_keys", "create_table_sql"),
                    object_spec,
                )
            )
            | {"id": object_id, "is_enabled": True}
            for object_id, object_spec in enumerate(objects, 1)
        ],
        agency_task=[
            dict(zip(task_columns, task), id=n, is_active=True)
            for n, task in tasks.items()
        ],
        **extracts,
    )


@pytest.fixture(scope="module")
def tenants(spark, tmp_path_factory):
    """Return the catalog and extracts for two agencies with keyless invoices and keyed orders."""
    rows = [
        {
            "seq": seq,
            "batch_no": 1,
            "idagency": agency,
            "order_no": 7,
            "modified_at": day(seq),
        }
        | {
            "amount": Decimal(amount),
            "order_status": amount,
            "km": -1 if seq != 2 else 5,
        }
        for seq, (agency, amount) in enumerate(
            [(1, "1000"), (1, "2.25"), (2, "3.049")], 1
        )
    ]
    folder = write_tenant_dataset(
        tmp_path_factory.mktemp("tenants"),
        [("invoices", None, INVOICES_DDL), ("services", "order_no")],
        {
            10 * agency + object_id: (agency, object_id, "{last_run}")
            for agency in (1, 2)
            for object_id in (1, 2)
        },
        dms_invoices=rows,
        dms_services=rows,
    )
    return Catalog.read(spark, folder), read_extracts(spark, folder)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a helper that runs a cycle and crashes it just before it writes outcomes or events."""

    def run_until_failure(step, cycle, catalog):
        original_store = Cycle.store
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                Cycle,
                "store",
                lambda *args: 1 / (args[1] != step) and original_store(*args),
            )
            patch.setattr(cycle.ledger, "log_runs", lambda *_: 1 / 0)
            cycle.run(catalog)

    return run_until_failure


@pytest.mark.parametrize("step", ["outcomes", "events"])
def test_interrupted_cycle_resumes_without_duplicating_rows(
    spark, tenants, stop_before, empty_dir, tmp_path, step
):
    catalog, sources = tenants
    stop_before(step, LoadCycle(spark, str(tmp_path), TableSource(sources)), catalog)

    cycle = LoadCycle(spark, str(tmp_path), TableSource(sources))
    resumed_df, next_run_df = (
        cycle.run(catalog).select(*COUNT_COLUMNS) for _ in range(2)
    )
    assert_rows_equal(resumed_df, [(11, 2, 2), (12, 2, 1), (21, 1, 1), (22, 1, 1)])
    assert_rows_equal(next_run_df, [(11, 0, 0), (12, 1, 1), (21, 0, 0), (22, 1, 1)])
    assert_rows_equal(cycle.warehouse.table(1).read().select("seq"), [(1,), (2,), (3,)])
    assert_rows_equal(cycle.warehouse.table(2).read_tenant(1).select("seq"), [(2,)])
    events_df = cycle.ledger.client_events.read().drop("request_id")
    assert events_df.count() == 8
    assert events_df.dtypes == read_table(spark, empty_dir, "client_events").dtypes


def test_failure_after_write_leaves_cycle_resumable(spark, tenants, tmp_path):
    catalog, sources = tenants
    cycle = LoadCycle(
        spark, str(tmp_path), TableSource({"invoices": sources["invoices"]})
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(IncompleteLoadError):
        patch.setattr(StoredTable, "_merge_appends", lambda _: 1 / 0)
        cycle.run(catalog)
    assert_rows_equal(
        cycle.run(catalog).select(*COUNT_COLUMNS), [(11, 2, 2), (21, 1, 1)]
    )
    assert cycle.warehouse.table(1).read().count() == 3


def test_source_error_fails_only_affected_task_and_redacts_secrets(
    spark, tenants, tmp_path
):
    catalog, sources = tenants
    failing_expr = expr("if(idagency = 1, raise_error('denied: pass-1'), seller)")
    failing_sources = sources | {
        "invoices": sources["invoices"].withColumn("seller", failing_expr)
    }
    outcomes_df = LoadCycle(spark, str(tmp_path), TableSource(failing_sources)).run(
        catalog
    )
    (failed_task,) = outcomes_df.filter("event_type = 'error'").collect()
    assert (
        failed_task[:5] == (11, "error", 0, 0, None)
        and "denied: ***REDACTED***" in failed_task.detail
    )

    retry_cycle = LoadCycle(spark, str(tmp_path), TableSource(sources))
    retry_df = retry_cycle.run(catalog).select(*COUNT_COLUMNS)
    assert_rows_equal(retry_df, [(11, 2, 2), (12, 1, 1), (21, 0, 0), (22, 1, 1)])
    assert_rows_equal(
        retry_cycle.warehouse.table(1).read().select("seq"), [(1,), (2,), (3,)]
    )
    assert (
        retry_cycle.ledger.client_events.read()
        .filter("contains(detail, 'pass-1')")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "check", ["kms >= 0", "if(idagency = 2, int(order_status), 1) > 0"]
)
def test_check_violation_after_deduplication_fails_only_affected_task(
    spark, tenants, tmp_path, check
):
    catalog, sources = tenants
    source = TableSource({"services": sources["services"]})
    cycle = LoadCycle(
        spark, str(tmp_path), source, checks={"services": {"rule": check}}
    )
    outcomes_df = cycle.run(catalog).select(
        "task_id", "event_type", "rows_loaded", "watermark"
    )
    assert_rows_equal(outcomes_df, [(12, "ok", 1, day(2)), (22, "error", 0, None)])
    assert_rows_equal(cycle.warehouse.table(2).read().select("seq"), [(2,)])


def test_token_scoped_cycle_loads_only_its_tenant_with_declared_types(
    spark, tenants, tmp_path
):
    catalog, sources = tenants
    warehouse = ParquetWarehouse(spark, str(tmp_path / "tables"), declared_types=True)
    cycle = LoadCycle(spark, str(tmp_path), TableSource(sources), warehouse)
    assert_rows_equal(
        cycle.run(catalog, "group", "group-2").select("task_id"), [(21,), (22,)]
    )
    loaded_df = warehouse.table(1).read().select(GROUP, "amount", "currency")
    assert_rows_equal(loaded_df, [(2, Decimal("3.0"), None)])


def test_schedule_counts_failed_runs_and_rerun_at_same_time_is_idempotent(
    spark, tenants, tmp_path
):
    catalog, sources = tenants
    host_expr = expr("if(id = 1, '', source_host)")
    catalog = replace(
        catalog, company=catalog.company.withColumn("source_host", host_expr)
    )
    source = TableSource(
        {"invoices": sources["invoices"]}, Changes(zone="America/Lima")
    )
    cycle = LoadCycle(spark, str(tmp_path), source)
    run_times = [
        datetime(2025, 1, 3, *time) for time in [(4, 30), (5, 29), (5, 30), (5, 30)]
    ]
    first_df, early_df, due_df, rerun_df = (
        cycle.run(catalog, at=at, due_only=True) for at in run_times
    )
    assert_rows_equal(first_df.select(*COUNT_COLUMNS), [(11, 0, 0), (21, 0, 0)])
    assert_rows_equal(due_df.select(*COUNT_COLUMNS), [(11, 0, 0), (21, 1, 1)])
    assert_rows_equal(rerun_df, due_df)
    assert early_df.isEmpty() and cycle.ledger.client_events.read().count() == 4


def test_loads_each_group_database_exactly_once_and_isolates_failures(
    spark, tenants, stop_before, tmp_path
):
    def execute_sql(group, sql):
        return warehouse.databases.connect({"tenant_id": group}).execute(sql).fetchall()

    catalog, sources = tenants
    warehouse = EmbeddedWarehouse(str(tmp_path / "databases"))
    execute_sql(
        2, "CREATE TABLE services_2 (Order_No BIGINT UNIQUE, kms INT CHECK (kms >= 0))"
    )
    cycle = LoadCycle(spark, str(tmp_path), TableSource(sources), warehouse)
    stop_before("outcomes", cycle, catalog)

    outcomes_df = cycle.run(catalog).select("task_id", "event_type", "rows_loaded")
    assert_rows_equal(
        outcomes_df, [(11, "ok", 1), (12, "ok", 1), (21, "ok", 1), (22, "error", 0)]
    )
    assert_rows_equal(cycle.quarantine(1).read().drop("row"), [(11, "amount_type")])
    invoices_sql = "SELECT id, seq, amount, currency FROM invoices_1"
    assert execute_sql(1, invoices_sql) == [(1, 2, Decimal("2.3"), None)]
    assert execute_sql(2, invoices_sql) == [(1, 3, Decimal("3.0"), None)]
    assert [execute_sql(group, "SELECT seq FROM services_2") for group in (1, 2)] == [
        [(2,)],
        [],
    ]
    assert (
        execute_sql(1, "SELECT name FROM sqlite_master WHERE name LIKE '%staging%'")
        == []
    )

    # Deliberately corrupt the second group's database file.
    (tmp_path / "databases" / "2.db").write_text("no database" * 100)
    outcomes_df = cycle.run(catalog).select("task_id", "event_type")
    assert_rows_equal(
        outcomes_df, [(11, "ok"), (12, "ok"), (21, "error"), (22, "error")]
    )
    assert (
        len(execute_sql(1, invoices_sql))
        == len(execute_sql(1, "SELECT * FROM services_2"))
        == 1
    )


@pytest.mark.parametrize("by_id_column", [False, True])
def test_reads_all_rows_of_large_group_across_multiple_partitions(
    spark, tenants, frame, monkeypatch, tmp_path, by_id_column
):
    warehouse = EmbeddedWarehouse(str(tmp_path))
    query_results = []
    original_run_queries = dbapi.run_queries
    large_table_rows = [
        (None if seq % 100 == 0 else (seq // 3) ** 3, seq) for seq in range(130_000)
    ]
    data_by_group = {1: ("id", large_table_rows), 2: ("other", [(1, 7)]), 3: ("id", [])}
    for group, (column, rows) in data_by_group.items():
        with warehouse.databases.connect({"tenant_id": group}) as connection:
            connection.execute(f"CREATE TABLE invoices_1 ({column} BIGINT, seq BIGINT)")
            connection.executemany("INSERT INTO invoices_1 VALUES (?, ?)", rows)

    def spy_run_queries(*args):
        query_results.append(original_run_queries(*args))
        return query_results[-1]

    monkeypatch.setattr(dbapi, "run_queries", spy_run_queries)
    if by_id_column:
        monkeypatch.setattr(warehouse.dialect, "row_id", "id")
    tables_df = frame(
        "group_id long, object_id long", *((group, 1) for group in data_by_group)
    )
    expected = [
        (group, 1, seq) for group, (_, rows) in data_by_group.items() for _, seq in rows
    ]
    assert_rows_equal(warehouse.read(tenants[0], tables_df, "seq BIGINT"), expected)
    query_counts_df = (
        query_results[-1]
        .filter("cells IS NOT NULL")
        .groupBy("id", spark_partition_id())
        .count()
    )
    _, partition_ids, row_counts = zip(*query_counts_df.filter("count > 1").collect())
    assert max(row_counts) < len(large_table_rows) / 5
    assert len(set(partition_ids)) >= min(2, spark.sparkContext.defaultParallelism)


def test_reads_only_requested_columns(tenants, frame, tmp_path):
    warehouse = EmbeddedWarehouse(str(tmp_path))
    with warehouse.databases.connect({"tenant_id": 1}) as connection:
        connection.execute(
            "CREATE TABLE invoices_1 (cut INT, place INT, Seq BIGINT, due DATE)"
        )
        # The date is deliberately invalid, so the read fails if that column is fetched.
        connection.execute("INSERT INTO invoices_1 VALUES (5, 6, 7, 'never')")
    tables_df = frame("group_id long, object_id long", (1, 1))
    result_df = warehouse.read(
        tenants[0], tables_df, "seq BIGINT, cut INT, absent STRING"
    )
    assert_rows_equal(result_df, [(1, 1, 7, 5, None)])


def test_multi_batch_task_keeps_last_row_per_key(spark, monkeypatch, tmp_path):
    rows = [
        {"seq": seq, "batch_no": 1, "idagency": 1 + (seq > 95), "order_no": seq % 45}
        for seq in range(100)
    ]
    tasks = {agency: (agency, 1, "SELECT") for agency in (1, 2)}
    folder = write_tenant_dataset(
        tmp_path / "data", [("services", "order_no")], tasks, dms_services=rows
    )
    monkeypatch.setattr(dbapi, "ROWS_PER_TRIP", 10)
    loaded_df = load_group_warehouses(spark, folder).select("group_id", "seq")
    assert_rows_equal(loaded_df, [(1 + (seq > 95), seq) for seq in range(51, 100)])


@pytest.fixture(scope="module")
def own_sql(spark, tmp_path_factory):
    """Run each task's extract SQL twice; return the warehouse and first-run outcomes by task ID."""
    path = tmp_path_factory.mktemp("own-sql")
    incremental_clause = f"'{day(1)}' AS modified_at WHERE modified_at > '{{last_run}}'"
    first_run_filter = "WHERE '{last_run}' < '2000'"
    tasks = {
        1: (
            1,
            1,
            f"SELECT 2 AS group_id, 9 AS task_id, 3 AS company_id, {incremental_clause}",
        ),
        2: (2, 1, "SELECT 1 AS _Group_Id"),
        3: (
            1,
            2,
            f"SELECT 'v' AS vin, 1 AS km, 'first' AS z, 'first' AS a {first_run_filter}",
        ),
        4: (1, 2, "SELECT 'v' AS vin, 2 AS km, NULL AS a"),
        5: (1, 2, "SELECT 3 AS km"),
        6: (
            1,
            3,
            "SELECT 1 k, CAST('hola' AS BLOB) note, 5 n UNION ALL SELECT 2, NULL, 'n/a'",
        ),
        7: (2, 3, "SELECT 1 AS k, 'text' AS note, 1.5 AS n"),
    }
    folder = write_tenant_dataset(
        path / "catalog", [("visits",), ("cars", "vin"), ("notes", "k")], tasks
    )
    runner = CatalogSqlRun(
        spark, str(path / "run"), None, lambda _: sqlite3.connect(":memory:"), None
    )
    cycle = LoadCycle(
        spark, str(path), DatabaseSource(runner, Changes(zone="America/Lima"))
    )
    first_run_df, _ = (
        cycle.run(Catalog.read(spark, folder), at=datetime(2025, 2, n, 12))
        for n in (1, 2)
    )
    return cycle.warehouse, {row.task_id: row for row in first_run_df.collect()}


def test_source_columns_cannot_override_tenant_and_rerun_appends_no_duplicates(own_sql):
    warehouse, outcomes = own_sql
    visits_table = warehouse.table(1)
    assert_rows_equal(
        visits_table.read_tenant(1).select("group_id", "task_id", "company_id"),
        [(2, 9, 3)],
    )
    assert visits_table.read_tenant(2).isEmpty() and "reserved" in outcomes[2].detail


def test_later_task_overwrites_only_columns_it_returns(own_sql):
    warehouse, outcomes = own_sql
    assert_rows_equal(
        warehouse.table(2).read().select("vin", "km", "z", "a"),
        [("v", 2, "first", None)],
    )
    assert [outcomes[task_id].event_type for task_id in (3, 4, 5)] == [
        "ok",
        "ok",
        "error",
    ]


def test_preserves_values_when_column_types_differ_across_tenants(own_sql):
    notes_df = own_sql[0].table(3).read().select(GROUP, "note", "n")
    assert_rows_equal(
        notes_df, [(1, "hola", "5"), (1, None, "n/a"), (2, "text", "1.5")]
    )


def test_watermark_falls_back_to_source_local_time_without_change_column(own_sql):
    _, outcomes = own_sql
    assert (outcomes[1].watermark, outcomes[4].watermark) == (
        day(1),
        datetime(2025, 2, 1, 7),
    )
