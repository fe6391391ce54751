"""Snapshots of the connection settings and task lists that loaders have cached over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, struct

from stowage.functions.json_objects import parse_object
from stowage.functions.watermarks import bind_watermark, normalize_watermark
from stowage.operators.diff import diff_tables
from stowage.operators.joins import null_safe_join
from stowage.operators.merge import last_per_key
from stowage.operators.ordered import OrderedGroups
from stowage.plans.catalog.model import (
    DEFAULT_SCHEDULE_SECONDS,
    DEFAULT_SOURCE_TYPE,
    Catalog,
)
from stowage.plans.catalog.tasks import format_tasks_for_loaders

# Maps each connection setting to its JSON field aliases (in precedence order) and its default.
CONNECTION_FIELDS: dict[str, tuple[list[str], str | int]] = {
    "source_type": (["origen_tipo", "source_type"], DEFAULT_SOURCE_TYPE),
    "source_host": (["origen_ip", "source_host"], ""),
    "source_port": (["origen_port", "source_port"], 1433),
    "source_database": (["origen_db", "source_db", "source_database"], ""),
    "source_username": (["origen_user", "source_user", "source_username"], ""),
    "source_password": (["origen_pass", "source_pass", "source_password"], ""),
    "source_dsn": (["dsn_odbc", "source_dsn"], ""),
    "warehouse_host": (["dwh_host", "warehouse_host"], ""),
    "warehouse_port": (["dwh_port", "warehouse_port"], 5432),
    "warehouse_database": (["dwh_db", "warehouse_db", "warehouse_database"], ""),
    "warehouse_username": (["dwh_user", "warehouse_user", "warehouse_username"], ""),
    "warehouse_password": (["dwh_pass", "warehouse_pass", "warehouse_password"], ""),
}

# Fields that affect a cached task's behavior. The task name and watermark are excluded.
TRACKED_TASK_FIELDS = (
    "schedule_seconds",
    "extract_sql",
    "load_table",
    "upsert_keys",
    "query_tabla_destino",
    "constraint_nombre",
    "query_constraint",
    "active",
)


def normalize_connection_settings(snapshots: DataFrame) -> DataFrame:
    """Parse each snapshot's JSON `settings` into a common schema, resolving field aliases.

    Null, '' and numeric 0 are treated as missing. Malformed JSON is treated as an empty object.
    """
    schema_ddl = ", ".join(
        f"{alias} VARIANT"
        for aliases, _ in CONNECTION_FIELDS.values()
        for alias in aliases
    )
    parsed = snapshots.select(
        "snapshot_id", parse_object("settings", schema_ddl).alias("record")
    )
    settings = [
        _coalesce_aliases(aliases, default).alias(name)
        for name, (aliases, default) in CONNECTION_FIELDS.items()
    ]
    return parsed.select("snapshot_id", *settings).withColumn(
        "source_type", lower("source_type")
    )


def explode_task_entries(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each task list into one row per non-null entry, with a 1-based `list_position`."""
    return (
        snapshots.selectExpr(
            "snapshot_id", *extra_cols, "posexplode(configs) AS (place, entry)"
        )
        .filter("entry IS NOT NULL")
        .selectExpr("snapshot_id", *extra_cols, "place + 1 AS list_position", "entry.*")
        .withColumnRenamed("id", "config_id")
    )


def deduplicate_task_entries(entries: DataFrame) -> DataFrame:
    """Keep the last entry for each snapshot and task, dropping entries with no `config_id`."""
    entries_with_id = entries.filter("config_id IS NOT NULL")
    return last_per_key(
        entries_with_id, ["snapshot_id", "config_id"], ["list_position"]
    )


def bind_extract_sql(snapshots: DataFrame) -> DataFrame:
    """Return the SQL that each cached task would run on its source, with its watermark bound."""
    return (
        explode_task_entries(snapshots)
        .withColumn("watermark", normalize_watermark(col("last_run_at")))
        .withColumn("bound_sql", bind_watermark(col("extract_sql"), col("watermark")))
        .select("snapshot_id", "list_position", "config_id", "watermark", "bound_sql")
    )


def detect_task_changes(snapshots: DataFrame) -> DataFrame:
    """Diff each snapshot against the loader's previous one for added, removed or changed tasks."""
    order_by = ["fetched_at", "snapshot_id"]
    snapshot_pairs = (
        OrderedGroups.of(snapshots.select("token", *order_by), ["token"], order_by)
        .preceding(previous=(F.max, struct(*order_by)))
        .rows.filter("previous IS NOT NULL")
        .selectExpr(
            "snapshot_id AS newer_id",
            "explode(array(previous.snapshot_id, snapshot_id)) AS side",
        )
        .withColumnRenamed("side", "snapshot_id")
    )
    entries = deduplicate_task_entries(
        explode_task_entries(snapshots).drop("name", "last_run_at")
    )
    paired_entries = null_safe_join(entries, snapshot_pairs, ["snapshot_id"])
    changes = diff_tables(
        paired_entries.filter("snapshot_id != newer_id"),
        paired_entries.filter("snapshot_id = newer_id"),
        ["newer_id", "config_id"],
        TRACKED_TASK_FIELDS,
    )
    return changes.withColumnRenamed("newer_id", "snapshot_id")


def detect_task_list_drift(snapshots: DataFrame, catalog: Catalog) -> DataFrame:
    """Diff each loader's latest cached task list against the list it would be served now.

    Changes are from the cache to the catalog: a 'removed' task is one that the loader still runs
    but shouldn't. If a loader's token is unknown or disabled, all its tasks are reported removed.
    """
    fields = ["schedule_seconds", "extract_sql", "load_table", "upsert_keys"]
    order_by = ["fetched_at", "snapshot_id"]
    latest = last_per_key(snapshots.select("token", *order_by), ["token"], order_by)
    entries = explode_task_entries(snapshots.join(latest, "snapshot_id", "left_semi"))
    cached_tasks = deduplicate_task_entries(
        entries.select("snapshot_id", "config_id", "list_position", *fields)
    )
    tokens_expr = "array(group_token, agency_token, if(run_on_company_token, company_token, NULL))"
    current_tasks = (
        format_tasks_for_loaders(catalog.runnable_tasks)
        .selectExpr(
            f"explode(array_distinct({tokens_expr})) AS token", "config_id", *fields
        )
        .filter("token != ''")
    )
    return diff_tables(
        cached_tasks.fillna(DEFAULT_SCHEDULE_SECONDS, "schedule_seconds"),
        null_safe_join(current_tasks, latest, ["token"]),
        ["snapshot_id", "config_id"],
        fields,
    )


def _coalesce_aliases(aliases: list[str], default: str | int) -> Column:
    sql_type = "INT" if isinstance(default, int) else "STRING"
    template = (
        "if(to_json(record.{0}) IN ('0', '\"\"'), NULL, try_cast(record.{0} AS {1}))"
    )
    return coalesce(
        *(expr(template.format(alias, sql_type)) for alias in aliases), lit(default)
    )
