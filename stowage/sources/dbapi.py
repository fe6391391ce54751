"""Run SQL verbatim against many databases from the executors, using DB-API clients.

Spark's JDBC reader handles one database per job and wraps its SQL in a subquery, which rules out
stored procedure calls. Here each DataFrame row holds a login and a unit of work, so a single job
can process thousands of databases through their Python clients: pyodbc, pymysql or psycopg2.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass, field
from importlib import import_module
from itertools import chain, groupby, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from stowage.functions.masking import format_redacted_error
from stowage.functions.text import decode_utf8
from stowage.sources.cells import (
    MAX_DECIMAL_PRECISION,
    encode,
    encode_segments,
    python_values,
)

Login = dict[str, Any]
"""`kind`, `dsn`, `host`, `port`, `database`, `username`, `password` and the owner's `tenant_id`."""

Connector = Callable[[Login], Any]
"""Opens a DB-API connection."""

Job = dict[str, Any]
Batches = Iterator[pa.RecordBatch]

ROWS_PER_TRIP = 5000
_STRING_LIST_TYPE = pa.list_(pa.string())
_OUTCOME_SCHEMA = pa.schema({"id": pa.int64(), "error": pa.string()})
_QUERY_RESULT_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "cells": pa.list_(pa.binary()),
        "columns": _STRING_LIST_TYPE,
        "kinds": _STRING_LIST_TYPE,
        "error": pa.string(),
    }
)
_QUERY_PATTERN = re.compile(
    r"(?:\s|--[^\n]*|/\*.*?\*/)*+\(*(?:SELECT|WITH|VALUES|TABLE)\b", re.I | re.S
)


def connect(login: Login) -> Any:
    """Connect to SQL Server, MySQL or PostgreSQL. ODBC DSNs are supported only for SQL Server."""
    db_type = login["kind"]
    dsn = (login["dsn"] or "").strip()
    if db_type not in ("sqlserver", "mysql", "postgresql"):
        raise ValueError(f"Unsupported database type {db_type!r}.")
    if not login["host"] and not (db_type == "sqlserver" and dsn):
        raise ValueError(f"No host is set for the {db_type} database.")
    if db_type == "sqlserver":
        return import_module("pyodbc").connect(
            _build_odbc_connection_string(login, dsn)
        )
    param_names = [
        name for name in ("host", "port", "database", "password") if login[name]
    ]
    client = import_module("pymysql" if db_type == "mysql" else "psycopg2")
    return client.connect(
        user=login["username"], **{name: login[name] for name in param_names}
    )


def open_streaming_cursor(connection: Any, sql: str) -> Any:
    """Open a cursor that streams rows from the server as they are fetched.

    The default pymysql and psycopg2 cursors buffer the entire result. PostgreSQL supports
    server-side cursors only for queries, so procedure calls use the default cursor.
    """
    client_name = type(connection).__module__.partition(".")[0]
    if client_name == "pymysql":
        return connection.cursor(import_module("pymysql.cursors").SSCursor)
    if client_name == "psycopg2" and _QUERY_PATTERN.match(sql):
        return connection.cursor("stowage_extract")
    return connection.cursor()


def run_transactions(
    jobs_df: DataFrame,
    handler: Callable[[Any, Job], Any],
    connector: Connector = connect,
    per_commit: int = 1,
) -> DataFrame:
    """Call `handler(cursor, row)` for each row, in a transaction on that row's `login`.

    Rows are processed in order within each partition. Returns each `id` with its `error`, which is
    null on success. Rows are retried if an executor is lost, so `handler` must be idempotent.
    Arrays of structs are passed to it as lists of tuples, ready for `executemany`.

    Up to `per_commit` consecutive rows with the same login share a transaction. If it fails, the
    rows are retried individually to isolate the failures.
    """

    def process_partition(batches: Batches) -> Batches:
        jobs_by_login = groupby(_iter_jobs(batches), lambda job: job["login"])
        outcomes = chain.from_iterable(
            _execute_jobs(login, jobs, handler, connector, per_commit)
            for login, jobs in jobs_by_login
        )
        while chunk := list(islice(outcomes, ROWS_PER_TRIP)):
            yield pa.RecordBatch.from_pylist(chunk, _OUTCOME_SCHEMA)

    return jobs_df.mapInArrow(process_partition, from_arrow_schema(_OUTCOME_SCHEMA))


def run_queries(
    queries: DataFrame, connector: Connector = connect, labels: Sequence[str] = ()
) -> DataFrame:
    """Run each row's `sql` against the database in its `login` and stream back the results.

    Each fetched row carries the query's `id` and `labels` columns, a 1-based row number in `seq`,
    and its values in `cells`, which `decode_cell` decodes. Each query ends with a trailer row that
    has no cells. On success, it holds the row count in `seq`, the column names in `columns` and
    their Spark types in `kinds`. On failure, it holds the `error`, and the query's rows must be
    discarded.

    Small results are encoded and emitted together to minimize per-query overhead.
    """
    passthrough_schema = to_arrow_schema(
        queries.select(queries["id"].cast("long"), *labels).schema.toNullable()
    )
    schema = pa.schema([*passthrough_schema, *_QUERY_RESULT_SCHEMA])

    def process_partition(batches: Batches) -> Batches:
        fetches = chain.from_iterable(
            _iter_fetches(query, connector) for query in _iter_jobs(batches)
        )
        for fetch_group in _group_fetches(fetches):
            fetches_by_columns = defaultdict(list)
            for fetch in fetch_group:
                fetches_by_columns[fetch.result.columns if fetch.rows else None].append(
                    fetch
                )
            end_markers = fetches_by_columns.pop(None, ())
            yield from (
                _to_record_batch(group, schema) for group in fetches_by_columns.values()
            )
            yield pa.RecordBatch.from_pylist(
                [marker.result.last_row() for marker in end_markers], schema
            )

    return queries.select(*passthrough_schema.names, "login", "sql").mapInArrow(
        process_partition, from_arrow_schema(schema)
    )


def decode_cell(cell: Column, kind: str | None) -> Column:
    """Decode a fetched cell as `kind`: its original type or a wider one from `common_kind`."""
    return cell if kind == "binary" else decode_utf8(cell).try_cast(kind or "string")


def common_kind(kinds: Iterable[str | None]) -> str | None:
    """Return a common supertype of the given Spark types, falling back to string."""
    kinds = set(kinds) - {None}
    if len(kinds) <= 1:
        return next(iter(kinds), None)
    if kinds in ({"date", "timestamp_ntz"}, {"bigint", "double"}):
        return max(kinds)
    matches = [
        re.fullmatch(r"decimal\((\d+),(\d+)\)", kind) for kind in kinds - {"bigint"}
    ]
    if not all(matches):
        return "string"
    integer_digits = max(
        19 * ("bigint" in kinds), *(int(match[1]) - int(match[2]) for match in matches)
    )
    scale = max(int(match[2]) for match in matches)
    precision = integer_digits + scale
    return (
        f"decimal({precision},{scale})"
        if precision <= MAX_DECIMAL_PRECISION
        else "string"
    )


def widen_type(kind: str | None) -> str | None:
    """Widen a decimal type to maximum precision so later values fit. Other types are unchanged."""
    return kind and re.sub(r"(?<=decimal\()\d+", str(MAX_DECIMAL_PRECISION), kind)


def _build_odbc_connection_string(login: Login, dsn: str) -> str:
    """Build a connection string, brace-escaping values so a password can't inject attributes."""
    settings = {"UID": login["username"], "PWD": login["password"]}
    if not dsn:
        settings["Driver"] = "ODBC Driver 18 for SQL Server"
        settings["Server"] = f"{login['host']},{login['port'] or 1433}"
        settings["Database"] = login["database"]
    parts = [
        name + "={" + value.replace("}", "}}") + "}"
        for name, value in settings.items()
        if value
    ]
    return ";".join([f"DSN={dsn}", *parts] if dsn else parts)


def _iter_jobs(batches: Batches) -> Iterator[Job]:
    for batch in batches:
        names = batch.schema.names
        yield from (
            dict(zip(names, row)) for row in zip(*map(python_values, batch.columns))
        )


def _execute_jobs(
    login: Login,
    jobs: Iterator[Job],
    handler: Callable[[Any, Job], Any],
    connector: Connector,
    per_commit: int,
) -> Iterator[Job]:
    """Run the jobs for one login and yield each job's outcome.

    After a failure, closing the connection rolls back the open transaction.
    """
    connection = None

    def try_transaction(job_batch: Sequence[Job]) -> str | None:
        nonlocal connection
        try:
            connection = connection or connector(login)
            for job in job_batch:
                with closing(connection.cursor()) as cursor:
                    handler(cursor, job)
            connection.commit()
        except Exception as error:
            with suppress(Exception):
                connection.close()
            connection = None
            return _format_redacted_error(error, login)
        return None

    while job_batch := list(islice(jobs, per_commit)):
        is_committed = len(job_batch) > 1 and try_transaction(job_batch) is None
        yield from (
            {"id": job["id"], "error": None if is_committed else try_transaction([job])}
            for job in job_batch
        )
    if connection is not None:
        connection.close()


@dataclass
class _QueryResult:
    """Accumulated state of a query's result. `kinds` holds the column types seen across fetches."""

    query: Job
    size: int = 0
    columns: tuple[str, ...] = ()
    kinds: set[tuple[str | None, ...]] = field(default_factory=set)
    error: str | None = None

    def fail(self, error: Exception) -> None:
        self.error = self.error or _format_redacted_error(error, self.query["login"])

    def last_row(self) -> Job:
        if self.error:
            return self.query | {"seq": 0, "error": self.error}
        first_types, *other_types = self.kinds or [[None] * len(self.columns)]
        column_types = (
            list(map(common_kind, zip(first_types, *other_types)))
            if other_types
            else first_types
        )
        return self.query | {
            "seq": self.size,
            "columns": self.columns,
            "kinds": column_types,
        }


class _FetchBatch(NamedTuple):
    """A batch of `rows` at row offset `earlier` in a `result`. An empty batch is the end marker."""

    result: _QueryResult
    earlier: int
    rows: Sequence[Sequence[Any]]


def _iter_fetches(query: Job, connector: Connector) -> Iterator[_FetchBatch]:
    """Run the query and yield its rows one fetch at a time, followed by an end marker."""
    result = _QueryResult(query)
    try:
        with closing(connector(query["login"])) as connection:
            cursor = open_streaming_cursor(connection, query["sql"])
            cursor.execute(query["sql"])
            # A named (server-side) cursor populates `description` only after the first fetch.
            has_result_set = cursor.description or getattr(cursor, "name", None)
            rows = has_result_set and cursor.fetchmany(ROWS_PER_TRIP)
            result.columns = tuple(column[0] for column in cursor.description or ())
            while rows and not result.error:
                yield _FetchBatch(result, result.size, rows)
                result.size += len(rows)
                rows = cursor.fetchmany(ROWS_PER_TRIP)
    except Exception as error:
        result.fail(error)
    yield _FetchBatch(result, result.size, ())


def _group_fetches(fetches: Iterable[_FetchBatch]) -> Iterator[list[_FetchBatch]]:
    """Combine consecutive fetches into groups of roughly `ROWS_PER_TRIP` rows."""
    group, row_count = [], 0
    for fetch in fetches:
        group.append(fetch)
        row_count += len(fetch.rows) or 1
        if row_count >= ROWS_PER_TRIP:
            yield group
            group, row_count = [], 0
    yield group


def _to_record_batch(
    fetches: Sequence[_FetchBatch], schema: pa.Schema
) -> pa.RecordBatch:
    """Encode fetches that have the same columns as one record batch.

    Also records the inferred column types on each fetch's result.
    """
    row_counts = np.array([len(fetch.rows) for fetch in fetches])
    offsets = np.cumsum(row_counts) - row_counts
    fetch_indices = np.repeat(np.arange(len(row_counts)), row_counts)
    raw_columns = zip(*chain.from_iterable(fetch.rows for fetch in fetches))
    column_types, columns = zip(
        *(
            encode_segments(values, offsets) or _encode_per_fetch(fetches, column_index)
            for column_index, values in enumerate(raw_columns)
        )
    )
    for fetch, fetch_types in zip(fetches, zip(*column_types)):
        fetch.result.kinds.add(fetch_types)

    num_rows = len(fetch_indices)
    num_columns = len(columns)
    row_major_cells = pa.concat_arrays(columns).take(
        np.arange(num_rows * num_columns).reshape(num_columns, num_rows).T.ravel()
    )
    seq_offsets = np.array([fetch.earlier for fetch in fetches]) - offsets
    queries = pa.RecordBatch.from_pylist(
        [fetch.result.query for fetch in fetches], schema
    )
    data_columns = {
        "seq": seq_offsets[fetch_indices] + 1 + np.arange(num_rows),
        "cells": pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * num_columns, row_major_cells
        ),
    }
    query_columns = dict(zip(schema.names, queries.take(fetch_indices).columns))
    return pa.RecordBatch.from_pydict(query_columns | data_columns, schema)


def _encode_per_fetch(
    fetches: Sequence[_FetchBatch], column_index: int
) -> tuple[Sequence[str | None], pa.Array]:
    """Encode one column separately for each fetch, so an encoding error fails only its query."""

    def encode_fetch(fetch: _FetchBatch) -> tuple[str | None, pa.Array]:
        try:
            return encode([row[column_index] for row in fetch.rows])
        except Exception as error:
            fetch.result.fail(error)
            return None, pa.nulls(len(fetch.rows), pa.binary())

    type_names, cells = zip(*map(encode_fetch, fetches))
    return type_names, pa.concat_arrays(cells)


def _format_redacted_error(error: Exception, login: Login) -> str:
    return format_redacted_error(error, [login.get("password"), login.get("username")])
