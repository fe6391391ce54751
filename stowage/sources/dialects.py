"""SQL dialects for the supported warehouse databases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stowage.operators.columns import quote
from stowage.operators.constraints import MAX_KEY_LENGTH


class Dialect:
    """Base dialect: standard SQL as implemented by Apache Derby."""

    quote_mark = '"'
    placeholder = "?"
    limits_keys = True
    generated_id = "BIGINT GENERATED BY DEFAULT AS IDENTITY"
    key_beside_id = "PRIMARY KEY"
    # Derby measures length in UTF-16 code units, and one character can take two.
    key_text = f"VARCHAR({2 * MAX_KEY_LENGTH})"
    type_names = {
        "string": "CLOB",
        "binary": "BLOB",
        "tinyint": "SMALLINT",
        "float": "REAL",
        "double": "DOUBLE PRECISION",
        "timestamp_ntz": "TIMESTAMP",
    }

    def quote(self, name: str) -> str:
        """Quote an identifier."""
        quote_char = self.quote_mark
        return quote_char + name.replace(quote_char, 2 * quote_char) + quote_char

    def listed(
        self, names: Sequence[str], template: str = "{0}", separator: str = ", "
    ) -> str:
        """Quote each identifier, format it with `template` and join the results."""
        return separator.join(template.format(self.quote(name)) for name in names)

    def column(self, field: StructField, is_key: bool = False) -> str:
        """Return the DDL column definition for a field."""
        return f"{self.quote(field.name)} {self.sql_type(field, is_key)}"

    def sql_type(self, field: StructField, is_key: bool = False) -> str:
        """Return the SQL type for a field, with NOT NULL if it is a key column."""
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            raise TypeError(f"{field.name} is nested; load it with a SQL type profile.")
        base_type, paren, type_args = field.dataType.simpleString().partition("(")
        type_name = (
            self.key_text
            if is_key and base_type == "string"
            else self.type_names.get(base_type, base_type)
        )
        return f"{type_name.upper()}{paren}{type_args}{' NOT NULL' if is_key else ''}"

    def parameter(self, field: StructField) -> Column:
        """Return the column in a form that the database's Python client can bind as a parameter."""
        return col(quote(field.name))

    def insert(
        self,
        target: str,
        staging: str,
        columns: Sequence[str],
        where: str | None = None,
    ) -> str:
        """Build an INSERT that copies staged rows to `target`, optionally filtered by `where`."""
        column_list = self.listed(columns)
        select_sql = f"SELECT {column_list} FROM {self.quote(staging)} s{f' WHERE {where}' if where else ''}"
        return f"INSERT INTO {self.quote(target)} ({column_list}) {select_sql}"

    def merge(
        self,
        target: str,
        staging: str,
        columns: Sequence[str],
        keys: Sequence[str],
        update_columns: Sequence[str],
    ) -> str:
        """Build an upsert that inserts new staged rows and sets `update_columns` on key matches."""
        update_clause = f"WHEN MATCHED THEN UPDATE SET {self.listed(update_columns, '{0} = s.{0}')} "
        return (
            f"MERGE INTO {self.quote(target)} t USING {self.quote(staging)} s "
            f"ON {self.listed(keys, 't.{0} = s.{0}', ' AND ')} {update_clause if update_columns else ''}"
            f"WHEN NOT MATCHED THEN INSERT ({self.listed(columns)}) "
            f"VALUES ({self.listed(columns, 's.{0}')})"
        )


class OnConflictDialect(Dialect):
    """Base dialect for databases that upsert with INSERT ... ON CONFLICT or an equivalent."""

    placeholder = "%s"
    # Left unquoted so that every database raises an error if the column is missing.
    row_id = "id"

    def cuts(self, table: str, chunk_size: int) -> str:
        """Build a query for chunk boundaries: the `row_id` of every `chunk_size`-th row, in order.

        The table's columns are appended as nulls so that the result also exposes their names.
        """
        row_number = f"ROW_NUMBER() OVER (ORDER BY {self.row_id})"
        numbered_sql = f"SELECT {self.row_id} AS cut, {row_number} AS place FROM {self.quote(table)}"
        return (
            f"SELECT numbered.cut, own.* FROM ({numbered_sql}) numbered "
            f"LEFT JOIN (SELECT * FROM {self.quote(table)} LIMIT 0) own ON 1 = 1 "
            f"WHERE numbered.place % {chunk_size} = 0 ORDER BY numbered.place"
        )

    def on_conflict(
        self, target: str, keys: Sequence[str], update_columns: Sequence[str]
    ) -> str:
        """Build the conflict clause that sets `update_columns`, or does nothing if it is empty."""
        assignments = self.listed(update_columns, "{0} = EXCLUDED.{0}")
        action = f"DO UPDATE SET {assignments}" if update_columns else "DO NOTHING"
        return f"ON CONFLICT ({self.listed(keys)}) {action}"

    def merge(
        self,
        target: str,
        staging: str,
        columns: Sequence[str],
        keys: Sequence[str],
        update_columns: Sequence[str],
        where: str | None = None,
    ) -> str:
        conflict_clause = self.on_conflict(target, keys, update_columns)
        return f"{self.insert(target, staging, columns, where)} {conflict_clause}"

    def insert_new(self, target: str, num_columns: int, keys: Sequence[str]) -> str:
        """Build a parameterized INSERT that skips the row if its key already exists."""
        placeholders = ", ".join([self.placeholder] * num_columns)
        conflict_clause = self.on_conflict(target, keys, ())
        return f"INSERT INTO {self.quote(target)} VALUES ({placeholders}) {conflict_clause}"


class PostgreSQL(OnConflictDialect):
    """PostgreSQL dialect."""

    key_text = "TEXT"
    limits_keys = False
    type_names = Dialect.type_names | {
        "string": "TEXT",
        "binary": "BYTEA",
        "timestamp": "TIMESTAMPTZ",
    }


class MySQL(OnConflictDialect):
    """MySQL dialect."""

    quote_mark = "`"
    generated_id = "BIGINT AUTO_INCREMENT UNIQUE"
    key_text = f"VARCHAR({MAX_KEY_LENGTH})"
    type_names = {
        "string": "LONGTEXT",
        "binary": "LONGBLOB",
        "timestamp_ntz": "DATETIME(6)",
    }

    def on_conflict(
        self, target: str, keys: Sequence[str], update_columns: Sequence[str]
    ) -> str:
        # Assigning a key to itself skips duplicates. INSERT IGNORE would also hide other errors.
        target_key = f"{self.quote(target)}.{self.quote(keys[0])}"
        assignments = (
            self.listed(update_columns, "{0} = s.{0}") or f"{target_key} = {target_key}"
        )
        return f"ON DUPLICATE KEY UPDATE {assignments}"


class SQLite(OnConflictDialect):
    """SQLite dialect.

    Dates and timestamps are stored as text, as are decimals to avoid floating-point rounding.
    """

    placeholder = "?"
    generated_id = "INTEGER PRIMARY KEY"
    key_beside_id = "UNIQUE"
    row_id = "_rowid_"
    key_text = "TEXT"
    limits_keys = False
    type_names = Dialect.type_names | {"string": "TEXT", "decimal": "DECIMAL_TEXT"}

    def parameter(self, field: StructField) -> Column:
        types_stored_as_text = (DecimalType, DateType, TimestampType, TimestampNTZType)
        value = super().parameter(field)
        return (
            value.cast("string")
            if isinstance(field.dataType, types_stored_as_text)
            else value
        )

    def insert(
        self,
        target: str,
        staging: str,
        columns: Sequence[str],
        where: str | None = None,
    ) -> str:
        # Without a WHERE clause, SQLite would parse a trailing ON CONFLICT as a join condition.
        return super().insert(target, staging, columns, where or "true")


DIALECTS = {
    "derby": Dialect(),
    "postgresql": PostgreSQL(),
    "mysql": MySQL(),
    "sqlite": SQLite(),
}
