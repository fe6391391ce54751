"""The common interface for warehouse tables backed by Parquet or a SQL database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

Metrics = Mapping[str, Column]
"""Numeric aggregate expressions, keyed by metric name."""

TEMP_COLUMN_PREFIX = "_stowage_"
"""Prefix for temporary columns, which are available during a load but never stored."""


@dataclass(frozen=True)
class TableLayout:
    """A table's keys and physical layout, fixed when the table is created.

    Attributes:
        keys: the columns that uniquely identify a row.
        fixed: immutable columns, which upserts never update after the initial insert.
        generated_id: whether each new row gets a monotonically increasing surrogate `id`.
        tenant: a column that reads filter on by a single value. Rows are hash-partitioned on it
            into `shards` directories and sorted by it, because one directory per value would
            produce too many small files.
    """

    keys: list[str] = field(default_factory=list)
    fixed: list[str] = field(default_factory=list)
    generated_id: bool = False
    tenant: str | None = None
    shards: int = 1

    def spelled_as(self, schema: StructType) -> TableLayout:
        """Return a copy whose `keys` and `fixed` column names match the casing in `schema`."""
        canonical_names = {name.lower(): name for name in schema.names}
        keys = [canonical_names.get(name.lower(), name) for name in self.keys]
        fixed = [canonical_names.get(name.lower(), name) for name in self.fixed]
        return replace(self, keys=keys, fixed=fixed)


@dataclass(frozen=True)
class LoadReceipt:
    """Metadata for a committed load."""

    label: str
    rows: int
    added_columns: list[str]


class Table(Protocol):
    """A table with atomic loads that are idempotent by label.

    Loads match columns by name, case-insensitively. New columns are added to the schema, and the
    rest are cast to the table's types. A load never drops a column or changes its type.
    """

    @property
    def schema(self) -> StructType:
        """The current table schema, with declared column types."""

    def create(self, schema: StructType, layout: TableLayout = ...) -> Table:
        """Create an empty table if none exists. An existing table keeps its data and schema."""

    def receipt(self, label: str) -> LoadReceipt | None:
        """Return the receipt of the committed load with this label, or None."""

    def append(self, rows: DataFrame, label: str) -> LoadReceipt:
        """Append all rows to the table."""

    def upsert(self, rows: DataFrame, label: str) -> LoadReceipt:
        """Insert new keys and, for existing keys, update the columns present in `rows`."""

    def insert_missing(self, rows: DataFrame, label: str) -> LoadReceipt:
        """Deduplicate `rows` by key and insert those whose key is not yet in the table."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""


def drop_temp_columns(df: DataFrame) -> DataFrame:
    """Drop the columns whose names start with `TEMP_COLUMN_PREFIX`."""
    return df.drop(
        *(name for name in df.columns if name.startswith(TEMP_COLUMN_PREFIX))
    )
