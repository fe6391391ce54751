"""Predefined jobs that load the dealership tables from a dataset directory.

Each job writes its tables under `output_dir`, or to a new scratch directory if none is given.
Rerunning a job with the same `output_dir` resumes from the state stored there.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rtrim

from stowage import sample
from stowage.functions.text import strip_nul
from stowage.functions.times import timestamp_literal
from stowage.operators.joins import lookup_join, union_all
from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import (
    AGENCY_COL,
    BATCH_COL,
    CHANGE_TIME_COL,
    CONSTRAINTS,
    CURSOR_COL,
    INVOICE_KEY,
    ORDER_KEY,
    read_extract,
    read_extracts,
    read_sources,
)
from stowage.plans.ledger import Ledger
from stowage.plans.loading import consolidation, tables
from stowage.plans.loading.backfill import Backfill
from stowage.plans.loading.cycle import LoadCycle
from stowage.plans.loading.cycle_parts import GROUP, Changes
from stowage.plans.loading.incremental import IncrementalSync, extract_for_tasks
from stowage.plans.loading.spec import LoadSpec
from stowage.plans.loading.sql_warehouse import EmbeddedWarehouse, SqlWarehouse
from stowage.plans.loading.sync import TableSync, format_batch_label, list_batch_numbers
from stowage.plans.loading.task_sources import BatchSource, TableSource
from stowage.sources.jdbc import Database
from stowage.sources.jdbc_table import JdbcTable
from stowage.sources.scratch import scratch_folder
from stowage.sources.sqlite_file import create_scratch_database
from stowage.sources.stored_table import StoredTable

_BATCH_RUN_SCHEMA = """
    batch_no INT, task_id BIGINT, event_type STRING, rows_loaded BIGINT, loaded_through INT,
    table_rows BIGINT"""
_WAREHOUSE_SCHEMA = """
    seq BIGINT, idagency BIGINT, ndclientdms STRING, order_no BIGINT, invoice_no STRING,
    amount DECIMAL(20,6), total DECIMAL(20,6), modified_at TIMESTAMP_NTZ"""


def sync_table(
    extracts: DataFrame, spec: LoadSpec, output_dir: str | None = None
) -> DataFrame:
    """Load all batches of an extract according to `spec`, and return the resulting table."""
    spark = extracts.sparkSession
    sync = TableSync(spark, output_dir or scratch_folder(spark, spec.table), spec)
    sync.load_batches(extracts)
    return sync.read()


def sync_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean customers and upsert them on their natural key, with stable surrogate ids."""
    return sync_table(
        read_extract(spark, data_dir, "customers"), tables.CUSTOMERS, output_dir
    )


def sync_customers_mysql_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customers with MySQL semantics: a case- and accent-insensitive primary key."""
    customers = read_extract(spark, data_dir, "customers")
    return sync_table(customers, tables.CUSTOMERS_BY_MYSQL_RULES, output_dir)


def sync_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load workshop orders from sources that use different column names."""
    return sync_table(
        read_extract(spark, data_dir, "services"), tables.SERVICES, output_dir
    )


def sync_customer_vehicle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the customer-vehicle links that do not exist yet."""
    links = read_extract(spark, data_dir, "services").withColumn(
        "first_batch", col(BATCH_COL)
    )
    return sync_table(links, tables.CUSTOMER_VEHICLE, output_dir)


def sync_last_customer_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest seller, from invoices ordered by issue time."""
    invoices = read_extract(spark, data_dir, "invoices")
    return sync_table(invoices, tables.LAST_CUSTOMER_SELLER, output_dir)


def append_keyless_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every cleaned invoice row to a table that has no business key."""
    invoices = read_extract(spark, data_dir, "invoices")
    return sync_table(invoices, tables.KEYLESS_INVOICES, output_dir)


def create_declared_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load invoices into a table created from DDL, quarantining rows that violate its schema."""
    invoices = read_extract(spark, data_dir, "invoices")
    return sync_table(invoices, tables.DECLARED_INVOICES, output_dir)


def assign_surrogate_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign surrogate ids to workshop orders, and return each batch's ids as of that batch."""
    orders = read_extract(spark, data_dir, "services").withColumn(
        "first_batch", col(BATCH_COL)
    )
    path = output_dir or scratch_folder(spark, "order-ids")
    table = StoredTable(spark, f"{path}/table")
    TableSync(spark, path, tables.ORDER_IDS, table).load_batches(orders)
    snapshots = (
        table.read(through=format_batch_label(batch_no)).filter(
            col(BATCH_COL) == batch_no
        )
        for batch_no in list_batch_numbers(orders)
    )
    return union_all([table.read().limit(0), *snapshots]).selectExpr(
        BATCH_COL, *ORDER_KEY, "id", f"first_batch = {BATCH_COL} AS is_new"
    )


def sync_invoices_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync invoices incrementally, loading each batch's changes since the agency's watermark."""
    invoices = read_extract(spark, data_dir, "invoices")
    job = IncrementalSync(
        spark, output_dir or scratch_folder(spark, "invoices"), tables.INVOICES
    )
    job.run_batches(invoices)
    return job.sync.read()


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that each workshop task would extract, given its watermark."""
    catalog = Catalog.read(spark, data_dir)
    service_objects = catalog.objects.filter("destination = 'services'")
    tasks = lookup_join(catalog.tasks, service_objects, ["object_id"], "left_semi")
    extracted = extract_for_tasks(read_extract(spark, data_dir, "services"), tasks)
    return extracted.select(
        "task_id", CURSOR_COL, "is_full", *ORDER_KEY, "vin", CHANGE_TIME_COL
    )


def backfill_until_caught_up(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill workshop orders one eighth at a time, and report each agency's steps."""
    backfill = Backfill(
        spark, output_dir or scratch_folder(spark, "services"), tables.SERVICES
    )
    backfill.run(read_extract(spark, data_dir, "services"))
    return backfill.report()


def consolidate_group_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the vehicles of all companies in a group into a single table per group."""
    orders = read_extract(spark, data_dir, "services")
    catalog = Catalog.read(spark, data_dir)
    vehicles = consolidation.consolidate_sources(orders, catalog, tables.GROUP_VEHICLES)
    table = StoredTable(spark, output_dir or scratch_folder(spark, "group-vehicles"))
    consolidation.upsert_by_group(vehicles, tables.GROUP_VEHICLES, table)
    return table.read()


def run_load_cycle(
    spark: SparkSession,
    data_dir: str,
    scope: str | None = None,
    token: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one load cycle for all tenants, or for one token, and return each task's outcome."""
    path = output_dir or scratch_folder(spark, "warehouse")
    cycle = LoadCycle(spark, path, TableSource(read_extracts(spark, data_dir)))
    return cycle.run(Catalog.read(spark, data_dir), scope, token).drop("detail")


def run_due_cycles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = sample.AS_OF,
    cycles: int = 4,
    every: timedelta = timedelta(hours=8),
    changes: Changes = Changes(),
    output_dir: str | None = None,
) -> DataFrame:
    """Populate empty warehouses with cycles of due tasks up to `as_of`, and return the runs."""
    path = output_dir or scratch_folder(spark, "warehouse")
    catalog = Catalog.read(spark, data_dir)
    reset_tasks = catalog.agency_task.drop("last_run_at")
    Ledger(spark, path).publish(replace(catalog, agency_task=reset_tasks))
    source = TableSource(
        read_sources(spark, data_dir), changes, check_connections=False
    )

    def run_cycle(cycle_time: datetime) -> DataFrame:
        cycle = LoadCycle(spark, path, source)
        outcomes = cycle.run(cycle.ledger.catalog(), at=cycle_time, due_only=True)
        return outcomes.select(
            timestamp_literal(cycle_time).alias("cycle_at"), "*"
        ).drop("event_type", "detail")

    return union_all(
        run_cycle(as_of - every * offset) for offset in reversed(range(cycles))
    )


def isolate_failed_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load workshop orders batch by batch, failing only the tasks that violate a constraint."""
    path = output_dir or scratch_folder(spark, "warehouse")
    catalog = Catalog.read(spark, data_dir)
    orders = read_extract(spark, data_dir, "services")
    lineage = catalog.task_lineage.selectExpr(
        "task_id", "group_id", "object_id", "agency_id"
    )
    objects = (
        catalog.objects.filter("destination = 'services'").select("object_id").collect()
    )
    empty_counts = (
        lineage.drop("task_id").withColumn("count", lit(0).cast("long")).limit(0)
    )

    def run_batch(batch_no: int) -> DataFrame:
        source = BatchSource(
            {"services": orders}, batch_no, keys={"services": ORDER_KEY}
        )
        cycle = LoadCycle(spark, path, source, checks=CONSTRAINTS)
        outcomes = cycle.run(catalog).join(lineage, "task_id")
        count_dfs = (
            table.read()
            .groupBy(GROUP, lit(row.object_id).cast("long"), AGENCY_COL)
            .count()
            for row in objects
            if (table := cycle.warehouse.table(row.object_id)).exists()
        )
        row_counts = reduce(DataFrame.union, count_dfs, empty_counts)
        return outcomes.join(row_counts, lineage.columns[1:], "left").selectExpr(
            f"int({batch_no}) AS {BATCH_COL}",
            *("task_id", "event_type", "rows_loaded"),
            "watermark AS loaded_through",
            "nvl(count, 0) AS table_rows",
        )

    runs = [run_batch(batch_no) for batch_no in list_batch_numbers(orders)]
    return union_all(runs) if runs else spark.createDataFrame([], _BATCH_RUN_SCHEMA)


def load_group_warehouses(
    spark: SparkSession,
    data_dir: str,
    warehouse: SqlWarehouse | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all extracts into each group's SQL database (embedded by default) and read them back."""
    path = output_dir or scratch_folder(spark, "warehouse")
    warehouse = warehouse or EmbeddedWarehouse(f"{path}/databases")
    catalog = Catalog.read(spark, data_dir)
    source = TableSource(
        read_extracts(spark, data_dir), check_connections=False, in_full=True
    )
    cycle = LoadCycle(spark, path, source, warehouse)
    # A second full load would append duplicate rows to the keyless tables.
    if (outcomes := cycle.last_outcomes(catalog)) is None:
        outcomes = cycle.run(catalog)
    loaded_tasks = outcomes.filter("event_type = 'ok'").join(
        catalog.task_lineage, "task_id"
    )
    return warehouse.read(catalog, loaded_tasks, _WAREHOUSE_SCHEMA)


def load_into_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert invoices into a SQL database (embedded by default) and read the table back."""
    spec = replace(
        tables.INVOICES,
        columns=(*INVOICE_KEY, "order_no", "amount", "paid", "issued_at"),
        primary_key=True,
    )
    # SQL pads strings with spaces when comparing, so trailing spaces can't distinguish two keys.
    invoices = read_extract(spark, data_dir, "invoices").withColumn(
        "invoice_no", rtrim(strip_nul("invoice_no"))
    )
    if database is None:
        # Ignore `output_dir`: load progress must not outlive the scratch database it describes.
        database = create_scratch_database(spark)
        output_dir = None
    table = JdbcTable(spark, database, spec.table)
    sync = TableSync(
        spark, output_dir or scratch_folder(spark, spec.table), spec, table
    )
    sync.load_batches(invoices)
    return sync.read()
