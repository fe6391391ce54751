"""SQL database warehouses, one per group, all loaded by the same Spark jobs.

Executors write rows to a staging table in their group's database in chunks, so a large group has
many parallel writers. One statement per task then moves the rows to the target table, in the same
transaction as the task's receipt. Each task is therefore applied atomically and only once, and a
database failure does not affect other groups' tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stowage.functions.text import empty_to_null
from stowage.operators.columns import quote
from stowage.operators.constraints import key_is_not_null, primary_key_checks
from stowage.operators.definitions import parse_table_schema
from stowage.operators.encryption import SecretKey
from stowage.operators.joins import lookup_join, union_all
from stowage.operators.keys import ID
from stowage.operators.merge import last_per_key
from stowage.operators.portions import CHUNK_COLUMN, with_chunk_ids
from stowage.operators.schema import conform_types, find_missing_columns
from stowage.plans.catalog.logins import with_warehouse_login
from stowage.plans.catalog.model import Catalog, digest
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
from stowage.sources import dbapi
from stowage.sources.dialects import DIALECTS, OnConflictDialect
from stowage.sources.embedded import EmbeddedDatabases
from stowage.sources.scratch import materialize

log = logging.getLogger(__name__)

_RECEIPTS_TABLE = "stowage_task_receipts"
_JOBS_PER_COMMIT = 8
_ROWS_PER_RANGE = 4 * dbapi.ROWS_PER_TRIP
# Values that need no escaping in a SQL string literal. Only these are used as range bounds.
_PLAIN_VALUE_PATTERN = r"\A[\w .:/-]+\z"


class SqlWarehouse:
    """A `Warehouse` backed by the database configured for each group in the catalog.

    Missing tables are created with their declared types. Undeclared decimals use (18,4). Objects
    that share a table are loaded concurrently, in no guaranteed order.

    Args:
        key: the key used to decrypt the catalog's credentials.
        kind: the database type: 'postgresql', 'mysql' or 'sqlite'.
        table_name: a table name template, formatted with the object's `destination` and
            `object_id`.
        connector: opens a database connection.
    """

    def __init__(
        self,
        key: SecretKey,
        kind: str = "postgresql",
        table_name: str = "{destination}",
        connector: dbapi.Connector = dbapi.connect,
    ):
        self.key = key
        self.kind = kind
        self.dialect = DIALECTS[kind]
        self.table_name = table_name
        self.connector = connector

    def stored_key(self, kind: Row) -> None:
        """Return None (unknown). A key mismatch in a database fails only that database's tasks."""

    def target(
        self, kind: Row, extract: Extract
    ) -> tuple[StructType, dict[str, Column]]:
        """Return the target schema (declared types take precedence) and the key checks."""
        declared_schema = (
            parse_table_schema(kind.create_table_sql, kind.destination) or StructType()
        )
        extract_schema = conform_types(
            extract.rows.select(*map(quote, extract.schema.names)), "money"
        ).schema
        schema = StructType(
            [*declared_schema, *find_missing_columns(declared_schema, extract_schema)]
        )
        keys = extract.key.columns
        if keys and self.dialect.limits_keys:
            return schema, primary_key_checks(extract.schema, keys)
        return schema, {"key_not_null": key_is_not_null(keys)} if keys else {}

    def load(
        self, cycle: Cycle, kind: Row, tasks: DataFrame, extract: Extract
    ) -> DataFrame:
        """Create or evolve each group's table, stage its rows, and apply them per task."""
        table = self.table_name.format(**kind.asDict())
        column_names = extract.schema.names
        schema, _ = self.target(kind, extract)
        keys = [
            name
            for name in column_names
            if name.lower() in map(str.lower, extract.key.columns)
        ]
        staging_table = (
            f"stowage_staging_{digest(f'{cycle.label} {kind.object_id}')[:16]}"
        )
        loader = _TableLoader(
            self.dialect, table, staging_table, cycle.label, schema, column_names, keys
        )

        def run_jobs(
            jobs: DataFrame, handler: Callable, *partition_cols: str
        ) -> DataFrame:
            jobs = self._with_logins(jobs, cycle.catalog, partition_cols)
            results = dbapi.run_transactions(
                jobs, handler, self.connector, _JOBS_PER_COMMIT
            )
            return materialize(results.filter("error IS NOT NULL"))

        groups = tasks.selectExpr(f"{GROUP} AS group_id").distinct()
        prepare_errors = run_jobs(
            groups.withColumn("id", col("group_id")), loader.prepare
        )
        extracted_cols = (
            col(COLUMNS)
            if extract.partial
            else lit([name.lower() for name in column_names])
        )
        by_task = extract.rows.groupBy(
            GROUP, COMPANY, TASK, extracted_cols.alias(COLUMNS)
        )
        row_counts = materialize(by_task.count())
        stage_errors = run_jobs(
            self._portions(extract, row_counts), loader.stage, "portion"
        )

        task_errors = (
            tasks.join(prepare_errors.toDF(GROUP, "of_group"), GROUP, "left")
            .join(stage_errors.toDF(TASK, "of_task"), TASK, "left")
            .select(TASK, coalesce("of_group", "of_task").alias("problem"))
            .filter("problem IS NOT NULL")
        )
        staged_tasks = row_counts.join(task_errors, TASK, "left_anti").selectExpr(
            f"{GROUP} AS group_id",
            f"{TASK} AS id",
            f"struct({COMPANY}, {TASK}) AS turn",
            COLUMNS,
        )
        try:
            apply_errors = run_jobs(
                union_all([staged_tasks, groups]), loader.apply
            ).toDF(TASK, "problem")
        except Exception as error:
            raise IncompleteLoadError(cycle.describe(error)) from None
        return task_errors.union(apply_errors.filter(isnotnull(TASK)))

    def read(self, catalog: Catalog, tables: DataFrame, schema_ddl: str) -> DataFrame:
        """Read all rows of `tables`, returning `group_id`, `object_id` and the requested columns.

        Columns in `schema_ddl` that a table lacks are null. An unreadable table fails the job.
        Tables are read in id ranges, each on its own connection, so do not read them while a cycle
        is loading.
        """
        read_schema = StructType.fromDDL(schema_ddl)
        queries = self._range_queries(catalog, tables, read_schema.names)
        jobs = self._with_logins(queries, catalog, ["id"])
        results = materialize(dbapi.run_queries(jobs, self.connector))
        if failure := results.filter("error IS NOT NULL").first():
            raise OSError(f"A warehouse could not be read: {failure.error}")

        column_names = transform("columns", lower)
        column_indexes = array(
            *(
                array_position(column_names, name.lower()) - 1
                for name in read_schema.names
            )
        )
        metadata = results.filter("columns IS NOT NULL").join(queries, "id")
        metadata = metadata.select(
            "id",
            "group_id",
            "object_id",
            column_indexes.cast("array<int>").alias("places"),
        )
        rows = results.filter("cells IS NOT NULL").select("id", "cells")
        decoded_cols = (
            dbapi.decode_cell(
                get("cells", get("places", index)), field.dataType.simpleString()
            ).alias(field.name)
            for index, field in enumerate(read_schema)
        )
        return lookup_join(rows, materialize(metadata), ["id"]).select(
            "group_id", "object_id", *decoded_cols
        )

    def _range_queries(
        self, catalog: Catalog, tables: DataFrame, columns: list[str]
    ) -> DataFrame:
        """Build range queries (`id`, `sql`) that together read each row of `tables` exactly once.

        Each query selects the requested `columns` that exist in its table, or all columns if the
        table's schema is unknown.
        """
        table_names = {
            obj.object_id: self.table_name.format(**obj.asDict())
            for obj in catalog.objects.select("object_id", "destination").collect()
        }

        def sql_per_table(build_sql: Callable[[str], str]) -> Column:
            cases = (
                when(col("object_id") == object_id, build_sql(name))
                for object_id, name in table_names.items()
            )
            return coalesce(*cases, lit(""))

        tables = tables.select("group_id", "object_id").distinct()
        tables = _numbered(
            tables, sql_per_table(lambda name: self.dialect.cuts(name, _ROWS_PER_RANGE))
        )
        jobs = self._with_logins(tables, catalog, ["id"])
        results = materialize(dbapi.run_queries(jobs, self.connector))
        if failure := results.filter("error IS NOT NULL").first():
            log.warning(
                "A table could not be split by id, and is read whole: %s", failure.error
            )

        split_points = (
            results.withColumn("cut", dbapi.decode_cell(get("cells", 0), "string"))
            .filter(col("cut").rlike(_PLAIN_VALUE_PATTERN))
            .groupBy("id")
            .agg(sort_array(collect_list(struct("seq", "cut")))["cut"].alias("cuts"))
        )
        bounds_expr = (
            "inline_outer(arrays_zip(array_prepend(cuts, NULL), array_append(cuts, NULL))) "
            "AS (low, high)"
        )
        table_cols = F.slice("columns", 2, size("columns"))
        matching_cols = F.filter(
            table_cols, lambda name: lower(name).isin(*map(str.lower, columns))
        )
        quote_char = self.dialect.quote_mark
        escaped_cols = transform(
            matching_cols,
            lambda name: replace(name, lit(quote_char), lit(2 * quote_char)),
        )
        column_list = empty_to_null(
            array_join(escaped_cols, f"{quote_char}, {quote_char}")
        ).alias("listed")
        ranges = (
            tables.join(split_points, "id", "left")
            .join(
                results.filter("columns IS NOT NULL").select("id", column_list),
                "id",
                "left",
            )
            .selectExpr("group_id", "object_id", "listed", bounds_expr)
        )
        projection = coalesce(
            concat(lit(quote_char), "listed", lit(quote_char)), lit("*")
        )
        select_sql = format_string(
            "SELECT %s FROM %s", projection, sql_per_table(self.dialect.quote)
        )
        return _numbered(
            ranges,
            concat_ws(" WHERE ", select_sql, _id_range_predicate(self.dialect.row_id)),
        )

    def _portions(self, extract: Extract, row_counts: DataFrame) -> DataFrame:
        """Collect each task's latest row per key into `rows` chunks of about one round trip."""
        keys = extract.key.columns
        deduplicate = partial(
            last_per_key, keys=[TASK, *keys], order_by=[POSITION], may_tie=False
        )
        position = col(POSITION).cast("string")
        param_cols = (self.dialect.parameter(field) for field in extract.schema)
        rows = with_chunk_ids(
            extract.rows,
            row_counts,
            TASK,
            [position],
            dbapi.ROWS_PER_TRIP,
            deduplicate if keys else None,
        )
        return (
            rows.select(GROUP, TASK, CHUNK_COLUMN, struct(TASK, position, *param_cols))
            .toDF("group_id", "id", "portion", "row")
            .groupBy("group_id", "id", "portion")
            .agg(collect_list("row").alias("rows"))
        )

    def _with_logins(
        self, jobs: DataFrame, catalog: Catalog, partition_cols: Sequence[str]
    ) -> DataFrame:
        return with_warehouse_login(
            jobs, catalog, self.key, self.kind, _make_job_partitioner(partition_cols)
        )


class EmbeddedWarehouse(SqlWarehouse):
    """A `SqlWarehouse` of SQLite files in a mounted folder, with a table for each object."""

    def __init__(self, folder: str):
        self.databases = EmbeddedDatabases.at(folder)
        super().__init__(
            None, "sqlite", "{destination}_{object_id}", self.databases.connect
        )

    def _with_logins(
        self, jobs: DataFrame, catalog: Catalog, partition_cols: Sequence[str]
    ) -> DataFrame:
        return _make_job_partitioner(partition_cols)(jobs).selectExpr(
            "*", "struct(group_id AS tenant_id) AS login"
        )


def _numbered(tables: DataFrame, sql: Column) -> DataFrame:
    query_id = monotonically_increasing_id().alias("id")
    return materialize(
        tables.select("group_id", "object_id", query_id, sql.alias("sql"))
    )


def _id_range_predicate(row_id: str) -> Column:
    """Build SQL for ids in (`low`, `high`], if either is set. The first range includes null ids."""
    lower_bound = concat(lit(f"{row_id} > '"), "low", lit("'"))
    upper_bound = concat(lit(f"{row_id} <= '"), "high", lit("'"))
    first_range = concat(upper_bound, lit(f" OR {row_id} IS NULL"))
    return coalesce(
        concat(lower_bound, lit(" AND "), upper_bound), first_range, lower_bound
    )


def _make_job_partitioner(
    partition_cols: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that partitions jobs by group and `partition_cols`, sorted by `turn`."""

    def partition_jobs(jobs: DataFrame) -> DataFrame:
        num_partitions = jobs.sparkSession.sparkContext.defaultParallelism
        job_order = [asc_nulls_last("turn")] if "turn" in jobs.columns else []
        partitioned = jobs.repartition(num_partitions, "group_id", *partition_cols)
        # Sort by hash first, or all writers would contend for a large group's database at once.
        return partitioned.sortWithinPartitions(
            xxhash64("group_id", *partition_cols), "group_id", *job_order
        )

    return partition_jobs


@dataclass(frozen=True)
class _TableLoader:
    """Runs the SQL that loads one object into one database. Each step is idempotent."""

    dialect: OnConflictDialect
    table: str
    staging: str
    label: str
    schema: StructType
    names: Sequence[str]
    keys: Sequence[str]

    def prepare(self, cursor: Any, job: dbapi.Job) -> None:
        """Create the target table or add its missing columns, and create the staging table."""
        dialect = self.dialect
        table = self.dialect.quote(self.table)
        sql_types = {
            field.name: dialect.sql_type(field, field.name in self.keys)
            for field in self.schema
        }
        definitions = [
            f"{dialect.quote(name)} {sql_type}" for name, sql_type in sql_types.items()
        ]
        if ID not in map(str.lower, sql_types):
            definitions.insert(0, f"{dialect.quote(ID)} {dialect.generated_id}")
        if self.keys:
            definitions.append(f"UNIQUE ({dialect.listed(self.keys)})")
        cursor.execute(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(definitions)})")

        existing_names = self._spelling(cursor, self.table)
        for name in (name for name in self.names if name.lower() not in existing_names):
            cursor.execute(
                f"ALTER TABLE {table} ADD {dialect.quote(name)} {sql_types[name]}"
            )
        staging_definitions = (
            f"{dialect.quote(existing_names.get(name.lower(), name))} {sql_types[name]}"
            for name in self.names
        )
        cursor.execute(
            f"CREATE TABLE IF NOT EXISTS {self.staging} ({TASK} BIGINT, {POSITION} VARCHAR(100), "
            f"{', '.join(staging_definitions)}, PRIMARY KEY ({TASK}, {POSITION}))"
        )
        cursor.execute(
            f"CREATE TABLE IF NOT EXISTS {_RECEIPTS_TABLE} "
            "(label VARCHAR(100), task_id BIGINT, PRIMARY KEY (label, task_id))"
        )

    def stage(self, cursor: Any, job: dbapi.Job) -> None:
        """Insert a chunk of rows into the staging table, skipping rows that are already staged."""
        sql = self.dialect.insert_new(
            self.staging, 2 + len(self.names), [TASK, POSITION]
        )
        cursor.executemany(sql, job["rows"])

    def apply(self, cursor: Any, job: dbapi.Job) -> None:
        """Upsert or append a task's staged rows. A job with no task id drops the staging table."""
        if job["id"] is None:
            cursor.execute(f"DROP TABLE IF EXISTS {self.staging}")
            return
        receipt_sql = self.dialect.insert_new(_RECEIPTS_TABLE, 2, ["label", "task_id"])
        cursor.execute(receipt_sql, (self.label, job["id"]))
        if cursor.rowcount == 0:
            return
        staging_names = self._spelling(cursor, self.staging)
        columns = [
            staging_names[name]
            for name in map(str.lower, self.names)
            if name in job[COLUMNS]
        ]
        keys = [staging_names[key.lower()] for key in self.keys]
        task_filter = f"{TASK} = {job['id']}"
        update_cols = [name for name in columns if name not in keys]
        if keys:
            cursor.execute(
                self.dialect.merge(
                    self.table, self.staging, columns, keys, update_cols, task_filter
                )
            )
        else:
            cursor.execute(
                self.dialect.insert(self.table, self.staging, columns, task_filter)
            )

    def _spelling(self, cursor: Any, table: str) -> dict[str, str]:
        cursor.execute(f"SELECT * FROM {self.dialect.quote(table)} WHERE 1 = 0")
        cursor.fetchall()
        return {column[0].lower(): column[0] for column in cursor.description}
