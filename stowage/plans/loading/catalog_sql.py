"""Execute the SQL stored in the catalog, as written, against each tenant's own databases."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    exists,
    expr,
    get,
    isnull,
    lit,
    lower,
    reverse,
    transform,
    when,
    xxhash64,
)

from stowage.functions.text import empty_to_null
from stowage.functions.times import timestamp_literal, iso_text
from stowage.functions.watermarks import (
    bind_watermark,
    is_incremental,
    normalize_watermark,
)
from stowage.operators.columns import get_table_synonyms
from stowage.operators.encryption import SecretKey
from stowage.operators.joins import lookup_join
from stowage.operators.keys import ResolvedKey
from stowage.plans.catalog.logins import with_source_login, with_warehouse_login
from stowage.plans.catalog.model import (
    SOURCE_CREDENTIALS,
    WAREHOUSE_CREDENTIALS,
    Catalog,
)
from stowage.plans.dealership import NATURAL_KEYS, COLUMN_ALIASES
from stowage.plans.loading.cycle_parts import (
    CHANGED_AT,
    COLUMNS,
    IS_REREAD,
    LINEAGE_COLUMNS,
    POSITION,
    RESERVED_PREFIX,
    TASK,
    Changes,
    Cycle,
    Extract,
    resolve_extract_key,
)
from stowage.plans.loading.task_sources import connection_settings_error
from stowage.sources import dbapi
from stowage.sources.scratch import materialize
from stowage.sources.stored_table import StoredTable

# No SQL warehouse supports wider tables. Caps the column metadata a cycle collects to the driver.
_MAX_COLUMNS = 4096
# Use several tasks per core so that other cores pick up the rest while one reads a large extract.
_TASKS_PER_CORE = 4


class CatalogSqlRun:
    """Runs every task's table DDL, constraint DDL and extract, and lands the rows under `path`.

    DDL runs once per warehouse rather than per task, and is skipped if `open_warehouse` is None. A
    table DDL failure fails the table's tasks. A constraint DDL failure is only reported, since it
    usually means that the constraint already exists. Extracts are distributed across `connections`
    Spark tasks, each with one open cursor at a time.

    Credentials are never persisted and are redacted from error messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: SecretKey,
        open_source: dbapi.Connector = dbapi.connect,
        open_warehouse: dbapi.Connector | None = dbapi.connect,
        warehouse_type: str = "postgresql",
        connections: int | None = None,
    ):
        self.key = key
        self.open_source = open_source
        self.open_warehouse = open_warehouse
        self.warehouse_type = warehouse_type
        self.connections = (
            connections or _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        self.landed = StoredTable(spark, f"{path}/landed")
        self.outcomes = StoredTable(spark, f"{path}/outcomes")

    def run(self, catalog: Catalog, tasks: DataFrame | None = None) -> DataFrame:
        """Run all runnable tasks, or only those whose `task_id` is in `tasks`.

        Returns each task's `event_type`, `rows_extracted`, `columns`, `kinds` (column types),
        `detail` (failure reason), `constraint_error`, and `since` (the starting watermark, if the
        extract is incremental).
        """
        planned = self._after_ddl(catalog, self._plan(catalog, tasks))
        queries = planned.filter("problem IS NULL").selectExpr(
            "task_id AS id", "company_id", "object_id", "sql"
        )

        # Cluster landed rows by object so that a scan for one object can skip the others' pages.
        def cluster_by_object(df: DataFrame) -> DataFrame:
            return df.repartition(self.connections, "id").sortWithinPartitions(
                "object_id", "id"
            )

        queries = with_source_login(queries, catalog, self.key, cluster_by_object)
        fetched = dbapi.run_queries(queries, self.open_source, ["object_id"])
        self.landed.replace(fetched.withColumnRenamed("id", "task_id"))

        status_rows = self.landed.read().filter(
            "columns IS NOT NULL OR error IS NOT NULL"
        )
        self.outcomes.replace(
            planned.join(status_rows.drop("object_id"), "task_id", "left").selectExpr(
                *("task_id", "group_id", "object_id"),
                "if(problem IS NULL AND error IS NULL, 'ok', 'error') AS event_type",
                "nvl(seq, 0) AS rows_extracted",
                *("columns", "kinds"),
                "coalesce(problem, error, '') AS detail",
                *("constraint_error", "since"),
            )
        )
        return self.outcomes.read()

    def _plan(self, catalog: Catalog, selected_tasks: DataFrame | None) -> DataFrame:
        """Return each task's SQL statements, with any connection settings error in `problem`."""
        tasks = catalog.decrypted(self.key).runnable_tasks
        if selected_tasks is not None:
            tasks = tasks.join(selected_tasks.select("task_id"), "task_id", "left_semi")
        decryption_failed = exists(
            array(*SOURCE_CREDENTIALS, *WAREHOUSE_CREDENTIALS), isnull
        )
        error = coalesce(
            when(decryption_failed, "A credential can't be decrypted."),
            connection_settings_error(),
        )
        sql = col("extract_sql")
        watermark = col("last_run_at")
        return materialize(
            tasks.select(
                *("task_id", "company_id", "group_id", "object_id"),
                empty_to_null("create_table_sql").alias("table_sql"),
                empty_to_null("create_constraint_sql").alias("constraint_sql"),
                bind_watermark(sql, normalize_watermark(iso_text(watermark))).alias(
                    "sql"
                ),
                when(is_incremental(sql), watermark).alias("since"),
                error.alias("problem"),
            )
        )

    def _after_ddl(self, catalog: Catalog, tasks: DataFrame) -> DataFrame:
        """Run each warehouse's DDL, tables before constraints, and join any errors to its tasks."""
        if self.open_warehouse is None:
            return tasks.withColumn("constraint_error", lit(None).cast("string"))

        def partition_and_sort(df: DataFrame) -> DataFrame:
            partitioned = df.repartition(self.connections, "group_id")
            return partitioned.sortWithinPartitions("group_id", "turn", "sql")

        statements = (
            tasks.filter("problem IS NULL")
            .selectExpr(
                "group_id",
                "posexplode(array(table_sql, constraint_sql)) AS (turn, sql)",
            )
            .dropna()
            .distinct()
            .withColumn("id", xxhash64("group_id", "sql"))
        )
        jobs = with_warehouse_login(
            statements, catalog, self.key, self.warehouse_type, partition_and_sort
        )
        results = dbapi.run_transactions(
            jobs, lambda cursor, job: cursor.execute(job["sql"]), self.open_warehouse
        )
        errors = materialize(results.groupBy("id").agg(F.max("error").alias("error")))
        for ddl_type in ("table", "constraint"):
            keyed_tasks = tasks.withColumn(
                "id", xxhash64("group_id", f"{ddl_type}_sql")
            )
            tasks = lookup_join(
                keyed_tasks, errors.toDF("id", f"{ddl_type}_error"), ["id"], "left"
            ).drop("id")
        return tasks.withColumn("problem", coalesce("problem", "table_error"))


class DatabaseSource:
    """A `TaskSource` that extracts a load cycle's rows by running each task's own SQL.

    Tasks for the same object may return different schemas. Their rows are merged into one extract
    with the union of all columns, each widened to a type that holds every task's values losslessly.

    A task's new watermark is the latest change time in its rows. Without a change time column, it
    is the cycle's start in the source's local time, so that concurrent changes are read again.
    """

    progress = "last_run_at"

    def __init__(self, runner: CatalogSqlRun, changes: Changes = Changes()):
        self.run = runner
        self.changes = changes

    def start(self, cycle: Cycle, tasks: DataFrame) -> DataFrame:
        """Run the tasks' SQL and land their rows. Failures are reported in `problem`."""
        column_names = transform("columns", lower)
        reserved_name = get(
            F.filter(column_names, lambda name: name.startswith(RESERVED_PREFIX)), 0
        )
        reserved_error = concat(
            lit("A column's name is reserved for the loader: "), reserved_name
        )
        has_change_time = array_contains(column_names, self.changes.column.lower())
        cycle_start = timestamp_literal(self.changes.local(cycle.at))
        outcomes = self.run.run(cycle.catalog, tasks).select(
            "task_id",
            coalesce(empty_to_null("detail"), reserved_error).alias("problem"),
            when(~has_change_time, cycle_start).alias("reached"),
        )
        return tasks.join(outcomes, "task_id")

    def extract(
        self,
        cycle: Cycle,
        catalog_object: Row,
        tasks: DataFrame,
        stored_key: Sequence[str] | None,
    ) -> Extract | None:
        """Return one object's landed rows. Tasks missing the table's key are reported as errors."""
        matches_object = col("object_id") == catalog_object.object_id
        results = (
            self.run.outcomes.read()
            .filter(matches_object)
            .filter("rows_extracted > 0")
            .select(
                col("task_id").alias(TASK),
                _canonical_column_names(catalog_object).alias(COLUMNS),
                "kinds",
                "since",
            )
        )
        schemas = materialize(results.join(tasks.select(*LINEAGE_COLUMNS), TASK))
        if (
            resolved := _resolve_common_key(catalog_object, schemas, stored_key)
        ) is None:
            return None
        key, has_key = resolved
        missing_key_error = lit(
            f"The extract doesn't give the key {key.columns}."
        ).alias("problem")
        errors = schemas.filter(~has_key).select(TASK, missing_key_error)
        schemas = schemas.filter(has_key)

        columns = _collect_column_metadata(schemas)
        slots = [(column.name, n) for column in columns for n in range(column.repeats)]
        positions = array(
            *(get(_column_positions(name), n) for name, n in slots)
        ).alias("places")
        layouts = schemas.select(COLUMNS).distinct().select(COLUMNS, positions)
        landed = (
            self.run.landed.read().filter(matches_object).filter("cells IS NOT NULL")
        )
        df = lookup_join(
            landed.selectExpr(f"task_id AS {TASK}", f"seq AS {POSITION}", "cells"),
            materialize(
                lookup_join(
                    schemas.select(*LINEAGE_COLUMNS, COLUMNS, "since"),
                    layouts,
                    [COLUMNS],
                )
            ),
            [TASK],
        )
        slot_values = {
            slot: get("cells", get("places", i)) for i, slot in enumerate(slots)
        }
        cells = {
            column.name: coalesce(
                *(slot_values[column.name, n] for n in range(column.repeats))
            )
            for column in columns
        }
        dtypes = (
            dbapi.widen_type(dbapi.common_kind(column.kinds)) for column in columns
        )
        raw_change_time = cells.get(self.changes.column.lower(), lit(None))
        changed_at = dbapi.decode_cell(raw_change_time, "timestamp_ntz")
        df = df.select(
            *(
                dbapi.decode_cell(cells[name], dtype).alias(name)
                for name, dtype in zip(cells, dtypes)
            ),
            *(*LINEAGE_COLUMNS, POSITION, COLUMNS),
            changed_at.alias(CHANGED_AT),
            (changed_at <= df["since"]).eqNullSafe(True).alias(IS_REREAD),
        )
        optional_cols = [column.name for column in columns if not column.is_everywhere]
        return Extract(df, key, optional_cols, errors)


def _canonical_column_names(catalog_object: Row) -> Column:
    """Lowercase a task's `columns` and map synonyms to their canonical names."""
    synonyms = get_table_synonyms(catalog_object.destination, COLUMN_ALIASES)

    def canonicalize(name: Column) -> Column:
        cases = (
            when(lower(name) == alias, canonical)
            for alias, canonical in synonyms.items()
        )
        return coalesce(*cases, lower(name))

    return transform("columns", canonicalize)


def _column_positions(name: str) -> Column:
    """Return the positions of `name` in a task's column list, from right to left."""
    positions = transform(COLUMNS, lambda col_name, i: when(col_name == name, i))
    return reverse(array_compact(positions))


def _resolve_common_key(
    catalog_object: Row, schemas: DataFrame, stored_key: Sequence[str] | None
) -> tuple[ResolvedKey, Column] | None:
    """Return the stored key (or else the most common one) and a predicate for tasks that have it."""
    candidate_cols = [
        *(catalog_object.upsert_keys or "").lower().split(","),
        *NATURAL_KEYS.get(catalog_object.destination, ()),
    ]
    available_cols = array_intersect(
        lit([name.strip() for name in candidate_cols]), COLUMNS
    )
    # Collects only one row per distinct subset of the object's key columns found among the tasks.
    subsets = sorted(schemas.groupBy(available_cols).count().collect())
    if not subsets:
        return None
    key_counts = Counter()
    for subset, num_tasks in subsets:
        key_counts[
            tuple(resolve_extract_key(catalog_object, subset).columns)
        ] += num_tasks
    target_key = (
        max(key_counts, key=key_counts.get)
        if stored_key is None
        else tuple(map(str.lower, stored_key))
    )
    matching = [
        subset
        for subset, _ in subsets
        if set(resolve_extract_key(catalog_object, subset).columns) == set(target_key)
    ]
    if not matching:
        raise ValueError(f"No extract gives the key {list(target_key)}.")
    return resolve_extract_key(catalog_object, matching[0]), array_join(
        available_cols, ","
    ).isin(*map(",".join, matching))


def _collect_column_metadata(schemas: DataFrame) -> list[Row]:
    """Collect each extracted column's `name`, types (`kinds`) and maximum `repeats` in one task."""
    distinct_schemas = schemas.groupBy(COLUMNS, "kinds").agg(F.min(TASK).alias(TASK))
    columns = (
        distinct_schemas.selectExpr(
            TASK, "kinds", f"posexplode({COLUMNS}) AS (place, name)"
        )
        .groupBy(TASK, "name")
        .agg(
            expr("collect_set(kinds[place]) AS kinds"),
            expr("count(*) AS repeats"),
            expr("min(place) AS place"),
        )
        .groupBy("name")
        .agg(
            expr("flatten(collect_set(kinds)) AS kinds"),
            expr("max(repeats) AS repeats"),
            expr("min(place) AS place"),
            (count("*") == distinct_schemas.count()).alias("is_everywhere"),
        )
        .orderBy("place", "name")
        .take(_MAX_COLUMNS + 1)
    )
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(
            f"The extracts have more than {_MAX_COLUMNS} columns between them."
        )
    return columns
