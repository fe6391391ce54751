"""Build the task lists and settings served to loaders, and determine which tasks are due."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    nullifzero,
    struct,
    when,
)

from stowage.functions.text import empty_to_null, null_to_empty, split_list
from stowage.functions.times import SECOND, timestamp_literal, interval, iso_text
from stowage.operators.encryption import SecretKey, decrypt_columns
from stowage.operators.joins import lookup_join, union_all
from stowage.operators.ordered import with_row_number
from stowage.plans.catalog.model import (
    DEFAULT_REFRESH_SECONDS,
    DEFAULT_SCHEDULE_SECONDS,
    SOURCE_CREDENTIALS,
    WAREHOUSE_CREDENTIALS,
    Catalog,
    access_state,
    tenant_identity_exprs,
)

_DDL_FIELDS = ("create_table_sql", "constraint_name", "create_constraint_sql")
_TASK_FIELDS = (
    "task_name",
    "load_table",
    "upsert_keys",
    *_DDL_FIELDS,
    "extract_sql",
    "schedule_seconds",
    "last_run_at",
    "updated_at",
)


def format_tasks_for_loaders(tasks: DataFrame) -> DataFrame:
    """Format runnable tasks for loaders: upsert keys as an array and timestamps as ISO strings."""
    return tasks.withColumns(
        {
            "load_table": col("destination_table"),
            "upsert_keys": split_list("upsert_keys"),
            "last_run_at": iso_text(col("last_run_at")),
            "updated_at": null_to_empty(iso_text(col("updated_at"))),
        }
        | {name: empty_to_null(name) for name in _DDL_FIELDS}
    )


def company_tasks(catalog: Catalog, token: str | None = None) -> DataFrame:
    """Return the task list for every company loader, or only for `token`."""
    return _with_list_position(
        catalog.tasks_served_to("company", token), ["company_id"], _TASK_FIELDS
    )


def agency_tasks(catalog: Catalog, token: str | None = None) -> DataFrame:
    """Return the task list for every agency loader, or only for `token`."""
    fields = ("run_on_company_token", *_TASK_FIELDS)
    return _with_list_position(
        catalog.tasks_served_to("agency", token), ["agency_id"], fields
    )


def group_tasks(
    catalog: Catalog, key: SecretKey, token: str | None = None
) -> DataFrame:
    """Return the task list for every group loader, or only for `token`, numbered in company order.

    A group loader reads many sources, so each task includes its company's decrypted connection.
    Credentials that can't be decrypted are null; see `find_groups_with_undecryptable_credentials`.
    """
    fields = (
        "task_name",
        "load_table",
        "upsert_keys",
        "extract_sql",
        "schedule_seconds",
    )
    tasks = _with_list_position(
        catalog.tasks_served_to("group", token), ["group_id", "company_id"], fields
    )
    sources = catalog.companies.select(
        "company_id", "source_type", "source_port", *SOURCE_CREDENTIALS
    )
    return lookup_join(
        tasks, decrypt_columns(sources, SOURCE_CREDENTIALS, key), ["company_id"]
    )


def find_groups_with_undecryptable_credentials(
    catalog: Catalog, key: SecretKey
) -> DataFrame:
    """Return groups with undecryptable credentials (their own or their companies'), with counts."""

    def explode_credentials(
        tenants: DataFrame, credential_cols: tuple[str, ...]
    ) -> DataFrame:
        return tenants.select(
            "group_id", explode(array(*credential_cols)).alias("cell")
        )

    credentials = explode_credentials(catalog.groups, WAREHOUSE_CREDENTIALS).union(
        explode_credentials(catalog.company_lineage, SOURCE_CREDENTIALS)
    )
    return (
        decrypt_columns(credentials, ["cell"], key)
        .groupBy("group_id")
        .agg(expr("count_if(cell IS NULL) AS unreadable_credentials"))
        .filter("unreadable_credentials > 0")
    )


def aggregate_group_settings(catalog: Catalog) -> DataFrame:
    """Aggregate each group loader's settings from the companies whose tasks it runs.

    Logging is verbose if any company enables it, and the shortest non-zero refresh interval wins.
    """
    aggregates = catalog.runnable_tasks.groupBy("group_id").agg(
        count("*").alias("runnable_tasks"),
        bool_or("verbose_logging").alias("log_verbose"),
        F.min(nullifzero("refresh_seconds")).alias("refresh_seconds"),
    )
    return catalog.groups.join(aggregates, "group_id", "left").selectExpr(
        "group_id",
        "group_name",
        "nvl(runnable_tasks, 0) AS runnable_tasks",
        "log_verbose IS TRUE AS log_verbose",
        f"nvl(refresh_seconds, {DEFAULT_REFRESH_SECONDS}) AS refresh_seconds",
    )


def build_loader_settings(catalog: Catalog, key: SecretKey) -> DataFrame:
    """Build the logging, refresh and connection settings served to each enabled loader.

    Credentials are decrypted, or null if decryption fails. A group loader has no source of its own.
    """
    decrypted = catalog.decrypted(key)
    inherited_cols = {
        "log_verbose": expr("verbose_logging IS TRUE"),
        "refresh_seconds": coalesce("refresh_seconds", lit(DEFAULT_REFRESH_SECONDS)),
    }
    tenants_by_scope = {
        "group": decrypted.groups.join(
            aggregate_group_settings(catalog).drop("group_name"), "group_id"
        ),
        "company": decrypted.company_lineage.withColumns(inherited_cols),
        "agency": decrypted.agency_lineage.withColumns(inherited_cols),
    }
    enabled_tenant_dfs = (
        df.filter(access_state(scope) == "ok").selectExpr(
            "*", *tenant_identity_exprs(scope)
        )
        for scope, df in tenants_by_scope.items()
    )
    return (
        union_all(enabled_tenant_dfs)
        .filter("token != ''")
        .select(
            "scope",
            "tenant_id",
            *inherited_cols,
            "warehouse_port",
            *WAREHOUSE_CREDENTIALS,
            "source_type",
            "source_port",
            *SOURCE_CREDENTIALS,
        )
    )


def get_due_tasks(
    catalog: Catalog, events: DataFrame, snapshots: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the runnable tasks that are due at `as_of`, with the `reason`.

    The reason is 'never_run', 'schedule_changed' (the interval differs from the last cached one) or
    'elapsed'. A failed run counts as an attempt, so a failing task also waits its full interval.
    """
    now = timestamp_literal(as_of)
    last_attempts = (
        events.filter(col("created_at") <= now)
        .groupBy("config_id")
        .agg(F.max("created_at").alias("last_attempt"))
    )
    cached_schedules = (
        snapshots.filter(col("fetched_at") <= now)
        .selectExpr(
            "fetched_at",
            "snapshot_id",
            "posexplode(arrays_zip(configs.id, configs.schedule_seconds)) AS (place, entry)",
        )
        .groupBy(col("entry.id").alias("config_id"))
        .agg(
            max_by(
                coalesce("entry.schedule_seconds", lit(DEFAULT_SCHEDULE_SECONDS)),
                struct("fetched_at", "snapshot_id", "place"),
            ).alias("cached_seconds")
        )
    )
    schedule = col("schedule_seconds")
    last_attempt = col("last_attempt")
    reason = (
        when(last_attempt.isNull(), "never_run")
        .when(col("cached_seconds") != schedule, "schedule_changed")
        .when(now - last_attempt >= interval(SECOND) * schedule, "elapsed")
    )
    return (
        catalog.runnable_tasks.join(last_attempts, "config_id", "left")
        .join(cached_schedules, "config_id", "left")
        .select("task_id", schedule, last_attempt, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _with_list_position(
    tasks: DataFrame, owner_cols: list[str], fields: Sequence[str]
) -> DataFrame:
    """Add `list_position`, partitioned by the first owner column, ordered by the rest and task id.

    Only the ids are sorted and numbered. The large text columns are joined back afterwards.
    """
    ids = tasks.select("task_id", *owner_cols)
    numbered = with_row_number(
        ids, owner_cols[:1], [*owner_cols[1:], "task_id"], "place"
    )
    joined = (
        format_tasks_for_loaders(tasks)
        .select("task_id", *fields)
        .join(numbered, "task_id")
    )
    return joined.selectExpr(
        "task_id", *owner_cols, "int(place) AS list_position", *fields
    )
