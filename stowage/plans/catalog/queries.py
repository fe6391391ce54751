"""Predefined catalog jobs that run against a dataset directory."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stowage import sample
from stowage.operators.encryption import SecretKey
from stowage.plans.catalog import checks, snapshots, tasks, tenants
from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import NATURAL_KEYS, VEHICLE_LINK_KEY, read_extracts
from stowage.sources.dataset import read_table
from stowage.sources.scratch import scratch_folder
from stowage.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def company_tasks(
    spark: SparkSession, data_dir: str, token: str | None = None
) -> DataFrame:
    """Build the task list for every company loader, or for one company token."""
    return tasks.company_tasks(Catalog.read(spark, data_dir), token)


def agency_tasks(
    spark: SparkSession, data_dir: str, token: str | None = None
) -> DataFrame:
    """Build the task list for every single-dealership loader, or for one agency token."""
    return tasks.agency_tasks(Catalog.read(spark, data_dir), token)


def group_tasks(
    spark: SparkSession,
    data_dir: str,
    token: str | None = None,
    key: SecretKey = sample.SECRET_KEY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the task lists for group loaders, including each task's decrypted source connection.

    Groups with credentials that `key` can't decrypt are written to `unreadable_credentials`.
    """
    catalog = Catalog.read(spark, data_dir)
    task_lists = tasks.group_tasks(catalog, key, token)
    output_dir = output_dir or scratch_folder(spark, "group-tasks")
    report = StoredTable(spark, f"{output_dir}/unreadable_credentials")
    if group_count := report.replace(
        tasks.find_groups_with_undecryptable_credentials(catalog, key)
    ).rows:
        log.warning(
            "%d groups have credentials that can't be decrypted: %s",
            group_count,
            report.path,
        )
    return task_lists


def group_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each group loader's logging and refresh settings from its companies."""
    return tasks.aggregate_group_settings(Catalog.read(spark, data_dir))


def loader_settings(
    spark: SparkSession, data_dir: str, key: SecretKey = sample.SECRET_KEY
) -> DataFrame:
    """Build the settings and decrypted connections served to each loader along with its tasks."""
    return tasks.build_loader_settings(Catalog.read(spark, data_dir), key)


def due_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = sample.AS_OF
) -> DataFrame:
    """List the runnable tasks that are due, with the reason."""
    return tasks.get_due_tasks(
        Catalog.read(spark, data_dir),
        read_table(spark, data_dir, "client_events"),
        read_table(spark, data_dir, "config_snapshots"),
        as_of,
    )


def tenant_profiles(
    spark: SparkSession, data_dir: str, key: SecretKey = sample.SECRET_KEY
) -> DataFrame:
    """Denormalize every tenant with its inherited connection settings and token state."""
    return tenants.build_tenant_profiles(Catalog.read(spark, data_dir), key)


def normalize_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize cached connection records with Spanish or English field names to one schema."""
    return snapshots.normalize_connection_settings(
        read_table(spark, data_dir, "config_snapshots")
    )


def bind_extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the SQL that each cached task would run, with its watermark bound."""
    return snapshots.bind_extract_sql(read_table(spark, data_dir, "config_snapshots"))


def detect_task_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks added, removed or changed between each loader's consecutive task lists."""
    return snapshots.detect_task_changes(
        read_table(spark, data_dir, "config_snapshots")
    )


def task_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each loader's latest cached task list has drifted from the catalog."""
    config_snapshots = read_table(spark, data_dir, "config_snapshots")
    return snapshots.detect_task_list_drift(
        config_snapshots, Catalog.read(spark, data_dir)
    )


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog entries that would cause loads to fail or prevent tasks from running."""
    return checks.validate_catalog(Catalog.read(spark, data_dir))


def resolve_upsert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each task's effective upsert key, and any key names that match no column."""
    columns = {
        table: df.columns for table, df in read_extracts(spark, data_dir).items()
    }
    columns["customer_vehicle"] = list(VEHICLE_LINK_KEY)
    return checks.resolve_upsert_keys(
        Catalog.read(spark, data_dir), columns, NATURAL_KEYS
    )
