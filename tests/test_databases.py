"""Tests for SQL database I/O using embedded databases. All hosts, logins and keys are fake."""

import sqlite3
import sys
from datetime import UTC, date, datetime, time
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import collect_list, get, lit, sort_array, struct

from stowage import sample
from stowage.operators.portions import CHUNK_COLUMN, with_chunk_ids
from stowage.plans.catalog.importing import read_catalog
from stowage.plans.catalog.model import Catalog
from stowage.plans.loading.catalog_sql import CatalogSqlRun, DatabaseSource
from stowage.plans.loading.cycle import LoadCycle
from stowage.plans.loading.spec import LoadSpec
from stowage.plans.loading.sync import TableSync
from stowage.sources import dbapi
from stowage.sources.cells import encode, python_values
from stowage.sources.dialects import DIALECTS
from stowage.sources.embedded import EmbeddedDatabases
from stowage.sources.jdbc import Database, DatabaseError, extract_query
from stowage.sources.jdbc_table import JdbcTable
from stowage.sources.table import TableLayout
from tests.support import datasets, fernet
from tests.support.compare import assert_rows_equal

SCHEMA = "k int, v string"


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def keyed(spark, frame, database):
    return JdbcTable(spark, database, "things").create(
        frame(SCHEMA).schema, TableLayout(["k"])
    )


def test_upsert_evolves_schema_and_replay_is_idempotent(frame, keyed):
    first_df = frame(SCHEMA, (1, "a"), (2, "b"))
    keyed.upsert(first_df, "one")
    assert keyed.upsert(
        frame("K int, V string, w int", (1, None, 5)), "two"
    ).added_columns == ["w"]
    keyed.upsert(first_df, "one")
    assert_rows_equal(keyed.read(), [(1, None, 5), (2, "b", None)])


def test_insert_missing_skips_existing_keys(frame, keyed):
    keyed.append(frame(SCHEMA, (1, "a")), "one")
    assert (
        keyed.insert_missing(frame(SCHEMA, (1, "x"), (2, "b"), (2, "b")), "two").rows
        == 1
    )
    assert_rows_equal(keyed.read(), [(1, "a"), (2, "b")])


def test_rejected_or_empty_batch_has_no_side_effects(spark, frame, database, keyed):
    keyed.append(frame(SCHEMA, (1, "a")), "one")
    with pytest.raises(DatabaseError, match="duplicate key"):
        keyed.append(frame("k int, w int", (2, 0), (1, 0), (3, 0)), "refused")
    keyed.upsert(frame("k int, w int"), "empty")
    assert_rows_equal(keyed.read(), [(1, "a")])
    assert keyed.receipt("refused") is None and keyed.receipt("empty") is None
    with database.transaction(spark) as transaction:
        assert (
            transaction.scalar(
                "SELECT count(*) FROM sys.systables WHERE tabletype = 'T'"
            )
            == "2"
        )


def test_duplicate_staging_write_is_retried_in_new_table(frame, keyed, monkeypatch):
    original_save = DataFrameWriter.save
    staging_tables = []

    def save_twice_on_first_attempt(writer, **options):
        staging_tables.append(options["dbtable"])
        for _ in range(2 if len(staging_tables) == 1 else 1):
            original_save(writer, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_attempt)
    keyed.append(frame(SCHEMA, (1, "a")), "one")
    assert len(set(staging_tables)) == 2
    assert_rows_equal(keyed.read(), [(1, "a")])


def test_updates_preserve_database_generated_ids(spark, frame, database, tmp_path):
    spec = LoadSpec("things", order_by=["v"], keys=["k"], generate_id=True)
    sync = TableSync(spark, str(tmp_path), spec, JdbcTable(spark, database, "things"))
    sync.load(frame(SCHEMA, (7, "a"), (7, "b")), "one")
    sync.load(frame(SCHEMA, (7, "c"), (8, "d")), "two")
    assert_rows_equal(sync.read(), [(1, 7, "c"), (2, 8, "d")])


def test_extract_query_reads_range_partitions_from_watermark(spark, frame, database):
    rows = [
        (key, datetime(2025, 3, 9, hour, 30))
        for hour, key in enumerate([1, 2, 3, None, 50])
    ]
    changes_df = frame("k int, changed timestamp_ntz", *rows)
    JdbcTable(spark, database, "T").create(changes_df.schema).append(changes_df, "all")
    sql = """SELECT * FROM t WHERE "changed" >= '{last_run}' -- since the last run"""
    extracted_df = extract_query(
        spark, database, sql, "2025-03-08T20:30-06:00", "k", connections=3
    )
    assert extracted_df.rdd.getNumPartitions() == 3
    assert_rows_equal(extracted_df, rows[2:])
    assert_rows_equal(extract_query(spark, database, sql), rows)


def test_legacy_spanish_catalog_returns_company_tasks(spark, database):
    tables = {
        "grupo (id INT, nombre VARCHAR(9), enabled SMALLINT)": "1, 'G', 1",
        "razon_social (id INT, id_grupo INT, nombre CHAR, token CHAR, enabled INT)": (
            "2, 1, 'C', 't', 1"
        ),
        "agencia (id INT, id_razon_social INT, nombre CHAR, enabled INT)": "3, 2, 'A', 1",
        "catalogo_objeto (id INT, tabla_destino VARCHAR(9), enabled INT)": "4, 'cars', 1",
        "agencia_objeto (id INT, id_agencia INT, id_objeto INT, active INT)": "5, 3, 4, 1",
    }
    with database.transaction(spark) as transaction:
        for definition, values in tables.items():
            transaction.execute(f"CREATE TABLE {definition}")
            transaction.execute(
                f"INSERT INTO {definition.split()[0]} VALUES ({values})"
            )
    tasks_df = read_catalog(spark, database, spanish=True).tasks_served_to(
        "company", "t"
    )
    assert_rows_equal(
        tasks_df.select("task_id", "task_name", "destination"),
        [(5, "G | C | A", "cars")],
    )


def test_settings_are_validated_and_credentials_are_not_leaked(spark):
    with pytest.raises(ValueError, match="Unsupported"):
        Database.from_settings("flatfile", "db.example")
    with pytest.raises(ValueError, match="No host"):
        Database.from_settings("mysql", "")
    source = Database.from_settings(None, "db.example", 0, "a;b", "reader", "hunter2")
    assert source.url == "jdbc:sqlserver://db.example:1433;databaseName={a;b}"
    assert "hunter2" not in repr(source)
    with pytest.raises(DatabaseError) as exc_info:
        extract_query(
            spark,
            Database("jdbc:derby:memory:hunter2", "reader", "hunter2"),
            "VALUES 1",
        )
    assert "hunter2" not in str(exc_info.value) and exc_info.value.__suppress_context__


@pytest.mark.parametrize(
    "kind, updated, ending",
    [
        ("postgresql", ["v"], 'ON CONFLICT ("k") DO UPDATE SET "v" = EXCLUDED."v"'),
        ("postgresql", [], 'ON CONFLICT ("k") DO NOTHING'),
        ("mysql", ["v"], "ON DUPLICATE KEY UPDATE `v` = s.`v`"),
        ("mysql", [], "ON DUPLICATE KEY UPDATE `t`.`k` = `t`.`k`"),
    ],
)
def test_merge_generates_dialect_specific_upsert_sql(kind, updated, ending):
    assert (
        DIALECTS[kind]
        .merge("t", "staged", ["k", "v"], ["k"], updated)
        .endswith(f" s {ending}")
    )


def test_sql_server_connection_escapes_credentials_and_supports_dsn(monkeypatch):
    monkeypatch.setitem(sys.modules, "pyodbc", SimpleNamespace(connect=str))
    login = {
        "kind": "sqlserver",
        "dsn": " shop ",
        "host": "",
        "port": 0,
        "database": "",
    }
    login |= {"username": "reader", "password": "a;b}"}
    assert dbapi.connect(login) == "DSN=shop;UID={reader};PWD={a;b}}}"
    with pytest.raises(ValueError, match="No host"):
        dbapi.connect(login | {"kind": "mysql"})


@pytest.mark.parametrize(
    "client, sql, asked_for",
    [
        ("pymysql.connections", "CALL export(1)", ("unbuffered",)),
        ("psycopg2.extensions", "-- since\n/* then */ SELECT 1", ("stowage_extract",)),
        ("psycopg2.extensions", "CALL export(1) -- SELECT", ()),
        ("pyodbc", "SELECT 1", ()),
    ],
)
def test_streaming_cursor_uses_driver_specific_arguments(
    monkeypatch, client, sql, asked_for
):
    monkeypatch.setitem(
        sys.modules, "pymysql.cursors", SimpleNamespace(SSCursor="unbuffered")
    )
    stub = type(
        "Connection", (), {"__module__": client, "cursor": lambda _, *args: args}
    )
    assert dbapi.open_streaming_cursor(stub(), sql) == asked_for


def test_procedure_call_reaches_driver_unchanged_and_values_round_trip(spark):
    call_sql = "EXEC export_cars @agency = 7, @since = '2025-03-10 00:00:00.000'"
    values = (
        True,
        -(2**63),
        0.1 + 0.2,
        Decimal("1.000000000000000000001"),
        "a\0é",
        b"\xff\0",
    )
    values += (date(2025, 3, 9), datetime(2025, 3, 9, 2, 30, 0, 1500), None)
    conversions = {
        datetime(2025, 1, 1, tzinfo=UTC): datetime(2025, 1, 1),
        time(8): "08:00:00",
    }

    def connect(login):
        fetches = []
        cursor = SimpleNamespace(
            description=[("c",)] * 12, fetchmany=lambda _: fetches.pop()
        )
        cursor.execute = lambda sql: fetches.extend(
            [[], [(sql, *values, *conversions), (None,) * 12]]
        )
        return SimpleNamespace(cursor=lambda: cursor, close=list)

    query_df = spark.range(1).select(
        "id", struct("id").alias("login"), lit(call_sql).alias("sql")
    )
    fetched_df = dbapi.run_queries(query_df, connect)
    (data_types,) = fetched_df.filter("cells IS NULL").select("kinds").first()
    cells = (
        dbapi.decode_cell(get("cells", i), data_type)
        for i, data_type in enumerate(data_types)
    )
    decoded_df = fetched_df.filter("cells IS NOT NULL").select(*cells)
    assert_rows_equal(
        decoded_df, [(call_sql, *values, *conversions.values()), (None,) * 12]
    )


@pytest.fixture
def sent_for(spark, monkeypatch):
    """Return a function that collects the Arrow batches one task emits for given query results."""
    queries_df = spark.range(1).selectExpr(
        "id", "struct(id) AS login", "'SELECT' AS sql"
    )
    monkeypatch.setattr(type(queries_df), "mapInArrow", lambda _, func, schema: func)

    def collect_batches(results):
        def connect(login):
            fetches = [[], results[login["id"]]]
            cursor = SimpleNamespace(description=[("c",)], execute=str)
            cursor.fetchmany = lambda _: fetches.pop()
            return SimpleNamespace(cursor=lambda: cursor, close=list)

        query_rows = [
            {"id": n, "login": {"id": n}, "sql": "SELECT"} for n in range(len(results))
        ]
        return list(
            dbapi.run_queries(queries_df, connect)(
                [pa.RecordBatch.from_pylist(query_rows)]
            )
        )

    return collect_batches


def test_small_results_are_coalesced_into_bounded_batches(sent_for):
    batches = sent_for([[(n,), (-n,)] for n in range(6000)])
    assert len(batches) < 20 and max(map(len, batches)) <= dbapi.ROWS_PER_TRIP
    output_rows = pa.Table.from_batches(batches).to_pylist()
    data_rows = [
        (row["id"], row["seq"], int(row["cells"][0]))
        for row in output_rows
        if row["cells"]
    ]
    assert sorted(data_rows) == [
        row for n in range(6000) for row in [(n, 1, n), (n, 2, -n)]
    ]
    assert [row["id"] for row in output_rows if row["columns"]] == list(range(6000))


@pytest.mark.parametrize(
    "columns",
    [
        [[1, None], [None], [2**63 - 1]],
        [[1], [2**63], [1.5], ["a"], [b"\xff"], [True], [1, "a"]],
        [[Decimal("123.45"), None], [Decimal("-0.00")], [None], [Decimal("0.01")]],
        [[Decimal("0E-8")], [Decimal("1E-8")], [Decimal("9" * 30 + ".00000000")]],
        [[Decimal("1.5")], [Decimal("1.500")], [Decimal("1E+3")]],
        [[Decimal("1")], [Decimal("9" * 39)]],
        [[date(2025, 3, 9)], [datetime(2025, 3, 9, 2, 30)]],
        [
            [datetime.fromisoformat("2025-03-09T02:30-06:00")],
            [datetime(2025, 3, 9, 2, 30)],
        ],
    ],
)
def test_batching_preserves_types_and_cells_of_each_result(sent_for, columns):
    output_rows = pa.Table.from_batches(
        sent_for([list(zip(values)) for values in columns])
    ).to_pylist()
    for query_id, values in enumerate(columns):
        *data_rows, trailer = (row for row in output_rows if row["id"] == query_id)
        data_type, cells = encode(values)
        assert (
            trailer["kinds"] == [data_type]
            and [row["cells"][0] for row in data_rows] == cells.to_pylist()
        )


def test_encoding_error_fails_only_affected_query(sent_for):
    # The lone surrogate simulates corrupted text.
    output_rows = pa.Table.from_batches(
        sent_for([[("a",)], [("\ud800",)], [("b",)]])
    ).to_pylist()
    assert [row["id"] for row in output_rows if row["error"]] == [1]
    assert [row["cells"] for row in output_rows if row["cells"] and row["id"] != 1] == [
        [b"a"],
        [b"b"],
    ]


def test_chunking_splits_only_large_groups_into_contiguous_ranges(spark):
    df = spark.range(1000).selectExpr(
        "if(id % 10 = 0, id % 30, 1) AS owner", "id * id AS n"
    )
    chunked_df = with_chunk_ids(
        df.repartition(5), df.groupBy("owner").count(), "owner", ["n"], 100
    )
    assert_rows_equal(chunked_df.drop(CHUNK_COLUMN), df.collect())
    chunks = (
        chunked_df.groupBy("owner", CHUNK_COLUMN)
        .agg(sort_array(collect_list("n")))
        .collect()
    )
    assert sorted(owner for owner, _, _ in chunks if owner != 1) == [0, 10, 20]
    large_group = sorted(values for owner, _, values in chunks if owner == 1)
    assert max(map(len, large_group)) <= 100 and sum(large_group, []) == [
        n * n for n in range(1000) if n % 10
    ]


@pytest.mark.parametrize(
    "kinds, common",
    [
        (["decimal(5,1)", "decimal(4,3)", None], "decimal(7,3)"),
        (["decimal(3,2)", "bigint"], "decimal(21,2)"),
        (["decimal(30,0)", "decimal(30,30)"], "string"),
        (["bigint", "double"], "double"),
        (["date", "timestamp_ntz"], "timestamp_ntz"),
        (["binary", "string"], "string"),
    ],
)
def test_mixed_types_widen_to_common_type(kinds, common):
    assert dbapi.common_kind(kinds) == common


def test_embedded_databases_reject_remote_path_and_missing_file(tmp_path):
    with pytest.raises(ValueError, match="mounted folder"):
        EmbeddedDatabases.at("hdfs://cluster/databases")
    with pytest.raises(sqlite3.OperationalError):
        EmbeddedDatabases.at(tmp_path.as_uri()).connect_to_read({"tenant_id": 1})


def test_immutable_database_is_read_without_waiting_for_locks(tmp_path):
    databases = EmbeddedDatabases.at(str(tmp_path / "50% é"))
    login = {"tenant_id": 1}
    lock_holder = databases.connect(login)
    lock_holder.executescript("CREATE TABLE cars AS SELECT 7; BEGIN EXCLUSIVE")
    assert databases.connect_to_frozen(login).execute(
        "SELECT * FROM cars"
    ).fetchall() == [(7,)]
    lock_holder.close()
    with pytest.raises(sqlite3.OperationalError):
        databases.connect_to_frozen({"tenant_id": 2})


@pytest.mark.parametrize(
    "structs",
    [
        [{"a": "x", "b": None}, {"a": None, "b": 2**63 - 1}],
        [{"a": 1}, None],
        [{"a": [{"b": 1}]}],
    ],
)
def test_python_values_converts_structs_to_dicts(structs):
    assert list(python_values(pa.array(structs))) == structs


@pytest.fixture
def tenants(spark, tmp_path):
    """Return a catalog of valid and failing tasks, and a runner backed by SQLite files."""

    def connect_sqlite(login):
        if login["password"] == "stale-password":
            raise PermissionError(f"refused {login['password']}")
        return sqlite3.connect(tmp_path / login["host"])

    sqlite3.connect(tmp_path / "dealer").executescript(
        "CREATE TABLE cars (vin, km, photo, seen);"
        "INSERT INTO cars VALUES ('a', 1, NULL, '2020');"
        "INSERT INTO cars VALUES ('b', 2, x'41', '2022'), ('b', 3, x'42', '2022')"
    )
    defaults = {
        "name": "n",
        "is_enabled": True,
        "source_host": fernet.encrypt(b"dealer"),
    }
    defaults |= {"destination_table": "services", "upsert_keys": "VIN"}
    incremental_sql = (
        "SELECT vin, km, photo FROM cars WHERE seen > '{last_run}' ORDER BY km DESC"
    )
    tasks = [
        (1, 1, incremental_sql),
        (1, 1, "EXEC nothing"),
        (2, 1, incremental_sql),
        (1, 2, incremental_sql),
    ]
    tasks += [(1, 1, "SELECT vin AS Vin, seen FROM cars")]
    catalog_dir = datasets.write(
        tmp_path / "catalog",
        client_group=[{"id": 1, "warehouse_host": "warehouse", **defaults}],
        company=[
            {"id": 1, "group_id": 1, **defaults},
            {"id": 2, "group_id": 1, "source_password": "stale-password", **defaults},
        ],
        agency=[
            {"id": agency_id, "company_id": agency_id, **defaults}
            for agency_id in (1, 2)
        ],
        object_catalog=[
            {
                "id": 1,
                "create_table_sql": "CREATE TABLE IF NOT EXISTS cars (vin)",
                **defaults,
            }
            | {"create_constraint_sql": "ALTER nothing"},
            {"id": 2, "create_table_sql": "CREATE nonsense", **defaults},
        ],
        agency_task=[
            {
                "id": task_id,
                "agency_id": agency_id,
                "object_catalog_id": object_id,
                "extract_sql": sql,
            }
            | {"is_active": True, "last_run_at": datetime(2021, 1, 1)}
            for task_id, (agency_id, object_id, sql) in enumerate(tasks, 1)
        ],
    )
    runner = CatalogSqlRun(
        spark, str(tmp_path / "run"), sample.SECRET_KEY, connect_sqlite, connect_sqlite
    )
    return Catalog.read(spark, catalog_dir), runner


def test_catalog_sql_runs_verbatim_on_tenant_databases(tenants, tmp_path):
    catalog, runner = tenants
    succeeded, bad_sql, bad_login, bad_ddl, _ = sorted(runner.run(catalog).collect())
    assert (succeeded.event_type, succeeded.rows_extracted) == (
        "ok",
        2,
    ) and succeeded.constraint_error
    assert {row.event_type for row in (bad_sql, bad_login, bad_ddl)} == {"error"}
    assert "EXEC" in bad_sql.detail and "nonsense" in bad_ddl.detail
    assert bad_login.detail == "PermissionError: refused ***REDACTED***"
    assert (
        sqlite3.connect(tmp_path / "warehouse")
        .execute("SELECT vin FROM cars")
        .fetchall()
        == []
    )


def test_load_cycle_merges_extract_schemas_and_advances_watermarks(
    spark, tenants, tmp_path
):
    catalog, runner = tenants
    cycle = LoadCycle(spark, str(tmp_path / "cycles"), DatabaseSource(runner))
    first_run_df, second_run_df = (
        cycle.run(catalog)
        .filter("event_type = 'ok'")
        .select("task_id", "rows_extracted")
        for _ in range(2)
    )
    assert_rows_equal(first_run_df, [(1, 2), (5, 3)])
    assert_rows_equal(second_run_df, [(1, 0), (5, 3)])
    stored_df = (
        cycle.warehouse.table(1).read_tenant(1).select("vin", "kms", "photo", "seen")
    )
    assert_rows_equal(stored_df, [("a", None, None, "2020"), ("b", 2, "A", "2022")])
