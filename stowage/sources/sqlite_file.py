"""A SQL database that all executors share without a server: a SQLite file in a mounted folder.

Spark ships no JDBC client for SQLite, so tasks reach the file through Python's. They read ranges
and prepare writes side by side, but only one at a time can change the file.
"""

from __future__ import annotations

import re
import sqlite3
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, length, lit, raise_error, substr, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from stowage.sources.cells import encode, python_values
from stowage.sources.dbapi import Batches, common_kind
from stowage.sources.dialects import DIALECTS
from stowage.sources.embedded import EmbeddedDatabases
from stowage.sources.jdbc import ROWS_PER_ROUND_TRIP, Database, Transaction
from stowage.sources.scratch import scratch_folder

_SCHEME = "file:sqlite:"
_LOGIN = {"tenant_id": "main"}
_DIALECT = DIALECTS["sqlite"]
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_WATERMARK_TEMPLATE = "0000-00-00 00:00:00.000"
# Map SQLite's declared column types and per-value storage classes to Spark types.
_DECLARED_TYPE_MAP = {
    "BOOLEAN": "boolean",
    "SMALLINT": "smallint",
    "INT": "int",
    "INTEGER": "bigint",
    "BIGINT": "bigint",
    "REAL": "float",
    "DOUBLE PRECISION": "double",
    "TEXT": "string",
    "BLOB": "binary",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
_STORAGE_CLASS_MAP = {
    "integer": "bigint",
    "real": "double",
    "text": "string",
    "blob": "binary",
}


def create_scratch_database(spark: SparkSession) -> Database:
    """Create an empty database for trial loads that all of the session's tasks can access.

    The database is a file in the checkpoint directory. If that directory is remote, a local session
    falls back to an in-memory database and a cluster session raises `ValueError`.
    """
    try:
        return SqliteFile.at(scratch_folder(spark, "database"))
    except ValueError:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise
        return Database.embedded(spark)


class SqliteFile(Database):
    """A `Database` in a directory that is mounted on every executor and supports file locking.

    Decimals, dates and timestamps are stored losslessly as text. Queries must cast decimals before
    comparing them.
    """

    @classmethod
    def at(cls, location: str) -> SqliteFile:
        """Open the database in a directory, creating it if needed. Raises `ValueError` if remote."""
        return cls(f"{_SCHEME}{EmbeddedDatabases.at(location).folder}")

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        with self._connection() as connection, connection:
            # Begin explicitly, or sqlite3 would run DDL statements outside the transaction.
            connection.execute("BEGIN IMMEDIATE")
            yield _SqliteTransaction(connection)

    def read(
        self,
        spark: SparkSession,
        relation: str,
        split_by: str | None = None,
        connections: int = 8,
    ) -> DataFrame:
        with self._connection() as connection:
            schema, predicates = _infer_schema(connection, relation), ["true"]
            if split_by is not None:
                predicates = _build_range_predicates(
                    connection, relation, schema[split_by], connections
                )
        # Unary plus hides the declared type from sqlite3, which avoids per-value conversion.
        query = f"SELECT {_DIALECT.listed(schema.names, '+{0}')} FROM {relation}"
        arrow_schema = to_arrow_schema(schema)

        def read_partition(id_batches: Batches) -> Batches:
            with self.redacting_errors(), closing(
                self._files.connect_to_read(_LOGIN)
            ) as reader:
                for range_id in (
                    range_id
                    for batch in id_batches
                    for range_id in batch["id"].to_pylist()
                ):
                    cursor = reader.execute(f"{query} WHERE {predicates[range_id]}")
                    while rows := cursor.fetchmany(ROWS_PER_ROUND_TRIP):
                        arrays = list(
                            map(_to_arrow_array, zip(*rows), arrow_schema.types)
                        )
                        yield pa.record_batch(arrays, schema=arrow_schema)

        return spark.range(len(predicates), numPartitions=len(predicates)).mapInArrow(
            read_partition, schema
        )

    def write(
        self, rows: DataFrame, table: str, connections: int | None = None
    ) -> None:
        """See `Database.write`. Each partition is written only once, even if its task is retried."""
        column_defs = ", ".join(map(_DIALECT.column, rows.schema))
        with self.transaction(rows.sparkSession) as transaction:
            transaction.execute(f"CREATE TABLE IF NOT EXISTS {table} ({column_defs})")
            transaction.execute(
                "CREATE TABLE IF NOT EXISTS stowage_parts (part TEXT PRIMARY KEY)"
            )
        stage_sql = (
            f"INSERT INTO temp.pending VALUES ({', '.join('?' * len(rows.columns))})"
        )
        column_list = _DIALECT.listed(rows.columns)
        write_id = uuid.uuid4().hex
        insert_sql = (
            f"INSERT INTO main.{table} ({column_list}) SELECT * FROM temp.pending"
        )
        claim_partition_sql = "INSERT OR IGNORE INTO stowage_parts VALUES (?)"

        def write_partition(batches: Batches) -> Batches:
            idempotency_key = f"{write_id}-{TaskContext.get().partitionId()}"
            with self._connection() as connection:
                connection.execute(f"CREATE TEMP TABLE pending ({column_defs})")
                # The temp table is private to this task, so filling it does not block other tasks.
                with connection:
                    connection.execute("BEGIN DEFERRED")
                    for batch in batches:
                        connection.executemany(
                            stage_sql, zip(*map(python_values, batch.columns))
                        )
                with connection:
                    if connection.execute(
                        claim_partition_sql, [idempotency_key]
                    ).rowcount:
                        connection.execute(insert_sql)
            yield from ()

        encoded_df = rows.select(
            *(
                _to_sqlite_value(field).alias(f"c{i}")
                for i, field in enumerate(rows.schema)
            )
        )
        output_df = encoded_df.coalesce(connections) if connections else encoded_df
        with self.redacting_errors():
            output_df.mapInArrow(write_partition, "nothing BOOLEAN").collect()

    @property
    def _files(self) -> EmbeddedDatabases:
        return EmbeddedDatabases(Path(self.url.removeprefix(_SCHEME)))

    @contextmanager
    def _connection(self) -> Iterator[sqlite3.Connection]:
        with self.redacting_errors(), closing(
            self._files.connect(_LOGIN)
        ) as connection:
            yield connection


class _SqliteTransaction(Transaction):
    def execute(self, sql: str, *parameters: str) -> int:
        return max(self._connection.execute(sql, parameters).rowcount, 0)

    def scalar(self, sql: str, *parameters: str) -> str | None:
        with closing(self._connection.execute(sql, parameters)) as cursor:
            value, *_ = cursor.fetchone() or [None]
        return None if value is None else str(value)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists. SQLite table names are case-insensitive, even if quoted."""
        query = "SELECT 1 FROM sqlite_master WHERE type = 'table' AND name = ? COLLATE NOCASE"
        return self.scalar(query, name) is not None


def _to_sqlite_value(field: StructField) -> Column:
    """Convert a column to its SQLite format, in which dates and timestamps sort correctly as text.

    This requires a four-digit year and at least three fractional digits, as watermarks always have.
    Without the padding, a row modified exactly at the watermark would sort before it.
    """
    value = _DIALECT.parameter(field)
    if not isinstance(field.dataType, _TEMPORAL_TYPES):
        return value
    is_year_out_of_range = value.startswith("+") | value.startswith("-")
    if not isinstance(field.dataType, DateType):
        value = concat(value, substr(lit(_WATERMARK_TEMPLATE), length(value) + 1))
    range_error = raise_error(f"{field.name} has a year that is not from 0 to 9999.")
    return when(is_year_out_of_range, range_error).otherwise(value)


def _to_arrow_array(values: Sequence[Any], kind: pa.DataType) -> pa.Array:
    """Convert a fetched column to an Arrow array. Raises if a value cannot be cast to `kind`."""
    _, encoded = encode(values)
    return encoded if kind == pa.binary() else encoded.cast(pa.string()).cast(kind)


def _infer_schema(connection: sqlite3.Connection, relation: str) -> StructType:
    """Infer a relation's schema. Computed columns have no declared type, so their values are used."""
    connection.execute(
        f"CREATE TEMP VIEW stowage_described AS SELECT * FROM {relation}"
    )
    table_info = connection.execute(
        "SELECT name, type FROM pragma_table_info('stowage_described')"
    )
    schema = StructType()
    for name, declared_type in table_info.fetchall():
        if decimal_match := re.fullmatch(
            r"DECIMAL_TEXT(\(.+\))", declared_type.upper()
        ):
            spark_type = f"decimal{decimal_match[1]}"
        elif not (spark_type := _DECLARED_TYPE_MAP.get(declared_type.upper())):
            typeof_sql = (
                f"SELECT DISTINCT typeof({_DIALECT.quote(name)}) FROM {relation}"
            )
            spark_type = common_kind(
                _STORAGE_CLASS_MAP.get(t) for (t,) in connection.execute(typeof_sql)
            )
        schema.add(name, DataType.fromDDL(spark_type or "string"))
    return schema


def _build_range_predicates(
    connection: sqlite3.Connection,
    relation: str,
    field: StructField,
    num_partitions: int,
) -> list[str]:
    """Build up to `num_partitions` equal-width range predicates. Each row matches exactly one."""
    split_expr = _DIALECT.quote(field.name)
    if isinstance(field.dataType, _TEMPORAL_TYPES):
        split_expr = f"julianday({split_expr})"
    elif not isinstance(field.dataType, IntegralType):
        split_expr = f"CAST({split_expr} AS REAL)"
    bounds_sql = f"SELECT MIN({split_expr}), MAX({split_expr}) FROM {relation}"
    lower_bound, upper_bound = connection.execute(bounds_sql).fetchone()
    if lower_bound == upper_bound or num_partitions < 2:
        return ["true"]
    splits = [
        lower_bound + (upper_bound - lower_bound) * i / num_partitions
        for i in range(1, num_partitions)
    ]
    inner_predicates = [
        f"{split_expr} >= {low} AND {split_expr} < {high}"
        for low, high in pairwise(splits)
    ]
    return [
        f"{split_expr} < {splits[0]} OR {split_expr} IS NULL",
        *inner_predicates,
        f"{split_expr} >= {splits[-1]}",
    ]
