"""Tests for the SQLite file shared by executors. All rows, valid or malformed, are synthetic."""

import operator
import subprocess
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from stowage.plans.loading.queries import load_into_database
from stowage.sources import sqlite_file
from stowage.sources.jdbc import DatabaseError, extract_query, read_relation
from stowage.sources.jdbc_table import JdbcTable
from stowage.sources.sqlite_file import SqliteFile, create_scratch_database
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import TableLayout
from tests.support import datasets
from tests.support.compare import assert_rows_equal
from tests.support.processes import query_in_subprocess, list_scratch_databases

SCHEMA = "k int, v string"


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


def test_round_trip_preserves_values_and_types(spark, frame, database):
    columns_ddl = (
        "k bigint, `a.b` string, n decimal(38,8), x double, y boolean, z binary, d date"
    )
    large_decimal = Decimal("9" * 30 + ".00000001")
    noon = datetime(1582, 10, 10, 12, 0, 0, 100_000)
    rows = [
        (
            2**63 - 1,
            " É😀\t ",
            large_decimal,
            0.1 + 0.2,
            True,
            b"\xff\0",
            date.max,
            datetime.max,
        ),
        (
            -(2**63),
            "",
            Decimal("-0.00000001"),
            -1e300,
            False,
            b"",
            date.min,
            datetime.min,
        ),
        (0, "007", Decimal(0), 1.0, None, None, noon.date(), noon),
        (1, "a\0b", None, None, None, None, None, datetime(2025, 3, 9, 2, 30, 0, 1500)),
        (None,) * 8,
    ]
    source_df = frame(f"{columns_ddl}, t timestamp_ntz", *rows)
    database.write(source_df, "things")
    result_df = read_relation(spark, database, "things", split_by="k")
    hex_exprs = [f"hex(string(`{name}`))" for name in source_df.columns]
    assert_rows_equal(
        result_df.selectExpr(*hex_exprs), source_df.selectExpr(*hex_exprs)
    )
    empty_df = extract_query(
        spark, database, "SELECT * FROM things WHERE k = 5", split_by="k"
    )
    assert (
        result_df.dtypes == empty_df.dtypes == source_df.dtypes
        and empty_df.collect() == []
    )


@pytest.mark.parametrize(
    "sign, holds", [(">=", operator.ge), (">", operator.gt), ("=", operator.eq)]
)
def test_watermark_comparison_has_microsecond_precision(
    spark, frame, database, sign, holds
):
    watermark = datetime(2025, 3, 4)
    rows = [
        (watermark + timedelta(microseconds=offset),)
        for offset in (-1, 0, 1, 1000, 500_000, 10**6)
    ]
    database.write(frame("changed timestamp_ntz", *rows, (None,)), "things")
    sql = f"SELECT * FROM things WHERE changed {sign} '{{last_run}}' -- since the last run"
    extracted_df = extract_query(spark, database, sql, "2025-03-03T18:00:00-06:00")
    assert_rows_equal(extracted_df, [row for row in rows if holds(row[0], watermark)])


@pytest.mark.parametrize("split_by", ["k", "n", "d", "t"])
def test_range_partitioned_read_distributes_all_rows(spark, frame, database, split_by):
    rows = [
        (k, Decimal(k), date(2025, 1, k), datetime(2025, 1, k)) for k in range(1, 13)
    ]
    rows += [rows[0], (None,) * 4]
    database.write(
        frame("k int, n decimal(5,2), d date, t timestamp_ntz", *rows), "things"
    )
    result_df = read_relation(spark, database, "things", split_by, connections=3)
    assert result_df.rdd.glom().map(len).collect() == [6, 4, 4]
    assert_rows_equal(result_df, rows)


def test_computed_column_types_are_inferred_from_values(spark, frame, database):
    database.write(frame("k int", (1,), (2,)), "things")
    sql = (
        "SELECT k + 1 AS a, iif(k = 1, 1, 0.5) AS b, iif(k = 1, 1, 'x') AS c, NULL AS d"
    )
    extracted_df = extract_query(spark, database, f"{sql} FROM things", split_by="a")
    assert [dtype for _, dtype in extracted_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows_equal(extracted_df, [(2, 1.0, "1", None), (3, 0.5, "x", None)])


def test_retried_partitions_are_written_exactly_once(spark, database, monkeypatch):
    df = spark.range(30_000, numPartitions=6).selectExpr("id % 100 AS k")
    original_collect = type(df).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(df),
            "collect",
            lambda self: original_collect(self) + original_collect(self),
        )
        database.write(df, "things")
    assert_rows_equal(read_relation(spark, database, "things"), df)
    database.write(df, "things", connections=2)
    assert read_relation(spark, database, "things").count() == 60_000


def test_out_of_range_and_malformed_values_raise(spark, database):
    with pytest.raises(DatabaseError, match="not from 0 to 9999"):
        database.write(spark.sql("SELECT DATE '+10000-01-01' AS due"), "things")
    with database.transaction(spark) as transaction:
        assert transaction.execute("INSERT INTO things VALUES (?)", "soon") == 1
    with pytest.raises(PythonException, match="soon"):
        read_relation(spark, database, "things").collect()


def test_executor_functions_unpickle_without_package_installed(
    spark, database, monkeypatch
):
    df, executor_funcs = spark.range(3), []
    map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda *args: executor_funcs.append(args[1]) or map_in_arrow(*args),
    )
    database.write(df, "things")
    read_relation(spark, database, "things")
    script = "import pickle, sys; sys.modules['stowage'] = None; _, _ = pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_funcs),
        check=True,
    )


def test_remote_checkpoint_dir_is_supported_only_in_local_mode(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(
        sqlite_file, "scratch_folder", lambda *_: "hdfs://store.example/scratch"
    )
    in_memory_db = create_scratch_database(spark)
    in_memory_db.write(frame("k int", (1,)), "things")
    assert_rows_equal(
        extract_query(spark, in_memory_db, "SELECT * FROM things"), [(1,)]
    )
    with pytest.raises(ValueError, match="mounted folder"):
        create_scratch_database(
            SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
        )


def test_invoice_load_is_visible_to_other_processes_and_idempotent(spark, tmp_path):
    column_names = ("seq", "batch_no", "idagency", "invoice_no", "order_no")
    source_rows = [
        (1, 1, 7, "a", 1),
        (2, 1, 7, "A", 2),
        (3, 1, None, "a", 3),
        (4, 2, 7, "a\0 ", None),
    ]
    input_dir = datasets.write(
        tmp_path / "data",
        dms_invoices=[dict(zip(column_names, row)) for row in source_rows],
    )
    existing_files = list_scratch_databases(spark)
    loaded_rows = load_into_database(spark, input_dir).collect()
    assert_rows_equal([row[:3] for row in loaded_rows], [(7, "A", 2), (7, "a", None)])
    (db_file,) = list_scratch_databases(spark) - existing_files
    assert_rows_equal(
        query_in_subprocess(db_file, "SELECT * FROM invoices"), loaded_rows
    )
    primary_key_sql = (
        "SELECT name FROM pragma_table_info('invoices') WHERE pk ORDER BY pk"
    )
    assert query_in_subprocess(db_file, primary_key_sql) == [
        ["idagency"],
        ["invoice_no"],
    ]

    reopened_db = SqliteFile.at(str(db_file.parent))
    assert_rows_equal(
        load_into_database(spark, input_dir, reopened_db, f"{tmp_path}/again"),
        loaded_rows,
    )
    quarantined_df = StoredTable(spark, f"{tmp_path}/again/quarantine").read()
    assert_rows_equal(quarantined_df.select("order_no"), [("3",)])


def test_rejected_or_empty_batch_leaves_no_rows_columns_or_receipt(
    spark, frame, database
):
    table = JdbcTable(spark, database, "things").create(
        frame(SCHEMA).schema, TableLayout(["k"])
    )
    table.append(frame(SCHEMA, (1, "a")), "one")
    with pytest.raises(DatabaseError, match="UNIQUE constraint"):
        table.append(frame("k int, w int", (2, 0), (1, 0), (3, 0)), "refused")
    table.upsert(frame("k int, w int"), "empty")
    assert_rows_equal(table.read(), [(1, "a")])
    assert table.receipt("refused") is None and table.receipt("empty") is None
    with database.transaction(spark) as transaction:
        assert not transaction.scalar(
            "SELECT name FROM sqlite_master WHERE name LIKE '%staging%'"
        )


def test_load_modes_preserve_generated_ids_and_report_row_counts(
    spark, frame, database
):
    layout = TableLayout(["k"], generated_id=True)
    table = JdbcTable(spark, database, "things").create(frame(SCHEMA).schema, layout)
    assert table.append(frame(SCHEMA, (7, "a")), "one").rows == 1
    assert (
        table.insert_missing(frame(SCHEMA, (7, "x"), (8, "b"), (8, "b")), "two").rows
        == 1
    )
    assert table.upsert(frame("K int, w int", (7, 5), (9, 6)), "three").rows == 2
    assert_rows_equal(
        table.read(), [(1, 7, "a", 5), (2, 8, "b", None), (3, 9, None, 6)]
    )
