"""Warehouse tables backed by a SQL database.

Executors write each batch to a staging table in parallel. A single transaction then applies it to
the target table with one set-based statement and records the load receipt, so loads are atomic and
idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from stowage.operators.keys import ID
from stowage.operators.schema import align_to_schema, find_missing_columns
from stowage.sources.dialects import DIALECTS
from stowage.sources.jdbc import Database, DatabaseError, Transaction, read_relation
from stowage.sources.scratch import materialize
from stowage.sources.sqlite_file import SqliteFile
from stowage.sources.table import TableLayout, LoadReceipt, drop_temp_columns

_SUPPORTED_DIALECTS = ("derby", "postgresql", "mysql")
_RECEIPTS_TABLE = "stowage_receipts"
_MAX_STAGING_ATTEMPTS = 3


class JdbcTable:
    """A `Table` in PostgreSQL, MySQL, Derby or a `SqliteFile`, with its keys as the primary key.

    Call `create` before loading, even if the table exists, to set the key columns on this instance.
    """

    def __init__(
        self, spark: SparkSession, database: Database, name: str, connections: int = 8
    ):
        if database.kind not in _SUPPORTED_DIALECTS and not isinstance(
            database, SqliteFile
        ):
            raise ValueError(
                f"A warehouse must be one of {_SUPPORTED_DIALECTS}, not {database.kind!r}."
            )
        self.spark = spark
        self.database = database
        self.name = name
        self.connections = connections
        self.layout = TableLayout()
        self._dialect = DIALECTS[database.kind]
        self._table = self._dialect.quote(name)
        self._receipts = self._dialect.quote(_RECEIPTS_TABLE)

    def create(
        self, schema: StructType, layout: TableLayout = TableLayout()
    ) -> JdbcTable:
        """Create an empty table if none exists. An existing table keeps its data and schema."""
        dialect, layout = self._dialect, layout.spelled_as(schema)
        definitions = (
            [f"{dialect.quote(ID)} {dialect.generated_id}"]
            if layout.generated_id
            else []
        )
        definitions += [
            dialect.column(field, field.name in layout.keys)
            for field in schema
            if not (layout.generated_id and field.name == ID)
        ]
        constraint = dialect.key_beside_id if layout.generated_id else "PRIMARY KEY"
        definitions += (
            [f"{constraint} ({dialect.listed(layout.keys)})"] if layout.keys else []
        )
        with self._transaction() as transaction:
            if not transaction.has_table(self.name):
                transaction.execute(
                    f"CREATE TABLE {self._table} ({', '.join(definitions)})"
                )
            if not transaction.has_table(_RECEIPTS_TABLE):
                transaction.execute(
                    f"CREATE TABLE {self._receipts} (table_name VARCHAR(128), label VARCHAR(255), "
                    "receipt VARCHAR(8000), PRIMARY KEY (table_name, label))"
                )
        self.layout = layout.spelled_as(self.schema)
        return self

    @property
    def schema(self) -> StructType:
        """The table schema as read by Spark."""
        return read_relation(self.spark, self.database, self._table).schema

    def receipt(self, label: str) -> LoadReceipt | None:
        """Return the receipt of the committed load with this label, or None."""
        query = (
            f"SELECT receipt FROM {self._receipts} WHERE table_name = ? AND label = ?"
        )
        with self._transaction() as transaction:
            receipt_json = transaction.scalar(query, self.name, label)
        return LoadReceipt(**json.loads(receipt_json)) if receipt_json else None

    def append(self, rows: DataFrame, label: str) -> LoadReceipt:
        """Append all rows to the table."""
        return self._load("append", rows, label)

    def upsert(self, rows: DataFrame, label: str) -> LoadReceipt:
        """Insert new keys and update existing ones. Keys must be unique within `rows`."""
        return self._load("upsert", rows, label)

    def insert_missing(self, rows: DataFrame, label: str) -> LoadReceipt:
        """Deduplicate `rows` by key and insert those whose key is not yet in the table."""
        return self._load(
            "insert_missing", rows.dropDuplicates(self.layout.keys), label
        )

    def read(self) -> DataFrame:
        """Read the table, using parallel range partitions if it has an integral column.

        A composite key starts with the tenant column, which may be heavily skewed, so that column
        is the last choice for partitioning.
        """
        integral_cols = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, IntegralType)
        ]
        tenant_cols = self.layout.keys[:-1][:1]
        key_cols = (ID, *self.layout.keys)
        split_by = min(
            integral_cols,
            key=lambda name: (name in tenant_cols, name not in key_cols),
            default=None,
        )
        return read_relation(
            self.spark, self.database, self._table, split_by, self.connections
        )

    def _load(self, mode: str, rows: DataFrame, label: str) -> LoadReceipt:
        keys, dialect = self.layout.keys, self._dialect
        if mode != "append" and not keys:
            raise ValueError(f"{self.name} has no key to match rows on.")
        if existing_receipt := self.receipt(label):
            return existing_receipt
        table_schema = self.schema
        # Materialize first so that the connection limit throttles only the write, not the compute.
        batch_df = materialize(align_to_schema(drop_temp_columns(rows), table_schema))
        row_count = batch_df.count()
        if not row_count:
            return LoadReceipt(label, 0, [])

        new_fields = find_missing_columns(table_schema, batch_df.schema)
        immutable_cols = (
            batch_df.columns
            if mode == "insert_missing"
            else [*keys, *self.layout.fixed]
        )
        update_cols = [name for name in batch_df.columns if name not in immutable_cols]
        with self._staged(
            batch_df, row_count
        ) as staging_table, self._transaction() as transaction:
            for field in new_fields:
                transaction.execute(
                    f"ALTER TABLE {self._table} ADD {dialect.column(field)}"
                )
            affected_count = transaction.execute(
                dialect.insert(self.name, staging_table, batch_df.columns)
                if mode == "append"
                else dialect.merge(
                    self.name, staging_table, batch_df.columns, keys, update_cols
                )
            )
            loaded_count = affected_count if mode == "insert_missing" else row_count
            receipt = LoadReceipt(
                label, loaded_count, [field.name for field in new_fields]
            )
            receipt_row = (self.name, label, json.dumps(asdict(receipt)))
            transaction.execute(
                f"INSERT INTO {self._receipts} VALUES (?, ?, ?)", *receipt_row
            )
        return receipt

    @contextmanager
    def _staged(self, batch_df: DataFrame, expected_count: int) -> Iterator[str]:
        """Write the batch to a new staging table, yield its name and drop it on exit.

        If an executor is lost right after committing, the retried task writes duplicate rows. A row
        count check detects this, and the batch is then staged again in a new table.
        """
        column_defs = ", ".join(
            self._dialect.column(field, field.name in self.layout.keys)
            for field in batch_df.schema
        )
        for _ in range(_MAX_STAGING_ATTEMPTS):
            name = f"stowage_staging_{uuid.uuid4().hex[:16]}"
            quoted_name = self._dialect.quote(name)
            with self._transaction() as transaction:
                transaction.execute(f"CREATE TABLE {quoted_name} ({column_defs})")
            try:
                self.database.write(batch_df, quoted_name, self.connections)
                with self._transaction() as transaction:
                    staged_count = int(
                        transaction.scalar(f"SELECT COUNT(*) FROM {quoted_name}")
                    )
                if staged_count == expected_count:
                    yield name
                    return
            finally:
                with self._transaction() as transaction:
                    transaction.execute(f"DROP TABLE {quoted_name}")
        raise DatabaseError(
            f"The batch for {self.name} could not be staged exactly once."
        )

    def _transaction(self) -> AbstractContextManager[Transaction]:
        return self.database.transaction(self.spark)
