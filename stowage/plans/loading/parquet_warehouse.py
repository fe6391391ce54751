"""A Parquet warehouse with one table per object, in which each group can be read separately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_contains, coalesce, lit, max_by, struct, when
from pyspark.sql.types import StructType

from stowage.operators.columns import quote
from stowage.operators.definitions import parse_table_schema
from stowage.operators.joins import null_safe_join, union_all
from stowage.operators.keys import ID
from stowage.operators.merge import last_per_key, aggregate_per_key
from stowage.operators.schema import find_missing_columns
from stowage.plans.loading.cycle_parts import (
    COLUMNS,
    COMPANY,
    GROUP,
    POSITION,
    TASK,
    Cycle,
    Extract,
    IncompleteLoadError,
)
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import TableLayout

_LOAD_ORDER = (COMPANY, TASK, POSITION)


class ParquetWarehouse:
    """A `Warehouse` under `path`. Each row also stores its `GROUP` and the last `TASK` to write it.

    A new table takes its types from the first extract, or from its DDL if `declared_types` is set.
    """

    def __init__(self, spark: SparkSession, path: str, declared_types: bool = False):
        self.spark = spark
        self.path = path
        self.declared_types = declared_types

    def table(self, object_id: int) -> StoredTable:
        """Return an object's table. Use its `read_tenant(group_id)` to read a single group."""
        return StoredTable(self.spark, f"{self.path}/{object_id}")

    def stored_key(self, kind: Row) -> Sequence[str] | None:
        """Return the key columns of the object's table, excluding `GROUP`, if the table exists."""
        table = self.table(kind.object_id)
        return table.layout.keys[1:] if table.exists() else None

    def target(
        self, kind: Row, extract: Extract
    ) -> tuple[StructType, dict[str, Column]]:
        """Create the object's table if it does not exist, and return its schema."""
        declared_schema = self.declared_types and parse_table_schema(
            kind.create_table_sql, kind.destination
        )
        schema = declared_schema or StructType()
        incoming_schema = _select_stored_columns(extract, extract.rows).schema
        schema = StructType([*schema, *find_missing_columns(schema, incoming_schema)])
        layout = TableLayout(
            keys=[GROUP, *extract.key.columns] if extract.key.columns else [],
            generated_id=ID not in map(str.lower, incoming_schema.names),
            tenant=GROUP,
            shards=self.spark.sparkContext.defaultParallelism,
        )
        return self.table(kind.object_id).create(schema, layout).schema, {}

    def load(self, cycle: Cycle, kind: Row, tasks: DataFrame, extract: Extract) -> None:
        """Commit all tasks' rows as a single load, resolving key conflicts before the write."""
        table = self.table(kind.object_id)
        keys = [*extract.key.columns[::-1], GROUP]
        if not extract.key.columns:
            write, df = table.append, extract.rows
        elif extract.partial:
            write = table.upsert
            df = _merge_partial_rows(table, extract, keys)
        else:
            write = table.upsert
            df = last_per_key(extract.rows, keys, _LOAD_ORDER, may_tie=False)
        try:
            write(_select_stored_columns(extract, df), cycle.label)
        except Exception as error:
            if table.receipt(cycle.label):
                raise IncompleteLoadError(cycle.describe(error)) from None
            raise


def _select_stored_columns(extract: Extract, df: DataFrame) -> DataFrame:
    return df.select(*map(quote, extract.schema.names), GROUP, TASK)


def _merge_partial_rows(
    table: StoredTable, extract: Extract, keys: Sequence[str]
) -> DataFrame:
    """Per key, take each column from the last task that returns it, or keep the stored value."""
    incoming_df = extract.rows.select(
        *map(quote, extract.schema.names), GROUP, *_LOAD_ORDER, COLUMNS
    )
    existing_df = null_safe_join(
        table.read(), incoming_df.select(*map(quote, keys)), keys, "left_semi"
    )
    existing_df = existing_df.select(
        *(quote(name) for name in existing_df.columns if name in incoming_df.columns)
    )

    def get_latest_value(name: str) -> Column:
        has_column = coalesce(array_contains(COLUMNS, name.lower()), lit(True))
        return max_by(quote(name), when(has_column, struct(*_LOAD_ORDER)))

    partial_columns = [
        name for name in extract.schema.names if name.lower() in extract.partial
    ]
    aggs = {name: get_latest_value(name) for name in partial_columns}
    return aggregate_per_key(
        union_all([incoming_df, existing_df]), keys, _LOAD_ORDER, aggs
    )
