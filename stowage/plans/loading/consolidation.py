"""Consolidate source data from all companies in a group into a single group table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stowage.operators.cleaning import clean_cells
from stowage.operators.columns import canonicalize_columns
from stowage.operators.joins import lookup_join
from stowage.operators.keys import resolve_key
from stowage.operators.merge import last_per_key
from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import AGENCY_COL
from stowage.plans.loading.spec import LoadSpec
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import TableLayout, LoadReceipt


def consolidate_sources(
    source: DataFrame, catalog: Catalog, spec: LoadSpec
) -> DataFrame:
    """Deduplicate rows by group and key, for agencies that have a runnable task for `spec.table`.

    A group's tasks load in company and task ID order with last-write-wins semantics, so task order
    takes precedence over row recency. Only each agency's last task is joined, which avoids fan-out.
    """
    last_tasks = (
        catalog.runnable_tasks.filter(col("destination") == spec.table.strip().lower())
        .groupBy("group_id", "company_id", col("agency_id").alias(AGENCY_COL))
        .agg(F.max("task_id").alias("task_id"))
    )
    cleaned = clean_cells(
        canonicalize_columns(source, spec.table, spec.synonyms), spec.cleaning
    )
    columns = list(spec.columns or cleaned.columns)
    keys = ["group_id", *resolve_key(columns, spec.keys, spec.natural_key).columns]
    output_cols = list(dict.fromkeys([*keys, "company_id", "task_id", *columns]))
    order_cols = ["company_id", "task_id", *spec.order_by]
    joined = lookup_join(cleaned, last_tasks, [AGENCY_COL])
    return last_per_key(
        joined.select(*dict.fromkeys([*output_cols, *order_cols])), keys, order_cols
    ).select(*output_cols)


def upsert_by_group(df: DataFrame, spec: LoadSpec, table: StoredTable) -> LoadReceipt:
    """Upsert consolidated rows so that `table.read_tenant(group_id)` reads only that group."""
    keys = ["group_id", *resolve_key(df.columns, spec.keys, spec.natural_key).columns]
    num_shards = df.sparkSession.sparkContext.defaultParallelism
    return table.create(
        df.schema, TableLayout(keys, tenant="group_id", shards=num_shards)
    ).upsert(df)
