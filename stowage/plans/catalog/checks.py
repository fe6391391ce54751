"""Validation checks that catch invalid catalog entries before a load runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    forall,
    get,
    lit,
    lower,
    nullif,
    transform,
    when,
)

from stowage.functions.text import is_non_empty, split_list, strip
from stowage.operators.constraints import Checks, find_violations
from stowage.operators.joins import lookup_join, union_all
from stowage.operators.keys import ID
from stowage.plans.catalog.model import SOURCE_TYPES, Catalog


def validate_catalog(catalog: Catalog) -> DataFrame:
    """Return one row per `entity`, `entity_id` and `problem` that makes loads fail or never start."""

    def run_checks(entity: str, df: DataFrame, checks: Checks) -> DataFrame:
        return _build_findings(
            entity, find_violations(df, checks=checks), col("constraint_name")
        )

    def find_orphans(
        entity: str, child_df: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        problem = "missing_object" if key == "object_id" else "missing_parent"
        return _build_findings(
            entity, lookup_join(child_df, parent_df, [key], "left_anti"), lit(problem)
        )

    source_type = col("source_type")
    has_dsn = (source_type == "sqlserver") & is_non_empty(strip("source_dsn"))
    source_checks = {
        "unsupported_source": source_type.isin(*SOURCE_TYPES),
        "no_source_host": is_non_empty("source_host") | has_dsn,
    }
    has_loader = (
        is_non_empty("group_token")
        | is_non_empty("agency_token")
        | (is_non_empty("company_token") & col("run_on_company_token"))
    )
    findings = [
        run_checks(
            "group",
            catalog.groups,
            {"no_warehouse_host": is_non_empty("warehouse_host")},
        ),
        run_checks("company", catalog.companies, source_checks),
        run_checks("task", catalog.task_lineage, {"no_loader": has_loader}),
        find_orphans("company", catalog.companies, catalog.groups, "group_id"),
        find_orphans("agency", catalog.agencies, catalog.companies, "company_id"),
        find_orphans("task", catalog.tasks, catalog.agencies, "agency_id"),
        find_orphans("task", catalog.tasks, catalog.objects, "object_id"),
    ]
    return union_all(findings)


def resolve_upsert_keys(
    catalog: Catalog,
    extract_columns: Mapping[str, Sequence[str]],
    natural_keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return each task's effective upsert key and any configured key names that match no column.

    This is the catalog-wide equivalent of `resolve_key`. Both mappings are keyed by lowercase
    destination; tasks whose destination is missing from `extract_columns` are excluded.
    """
    columns = col("columns")
    configured_keys = col("names")
    key = col("key")

    def resolve_column(name: Column) -> Column:
        return get(F.filter(columns, lambda column: lower(column) == lower(name)), 0)

    def resolve_columns(names: Column) -> Column:
        return array_distinct(array_compact(transform(names, resolve_column)))

    natural_key = _lookup_by_destination(natural_keys)
    has_natural_key = forall(
        natural_key, lambda name: array_contains(key, resolve_column(name))
    )
    resolved_df = (
        catalog.objects.withColumns(
            {
                "columns": _lookup_by_destination(extract_columns),
                "names": split_list("upsert_keys"),
            }
        )
        .filter(columns.isNotNull())
        .withColumn(
            "key",
            coalesce(
                nullif(resolve_columns(configured_keys), array()),
                resolve_columns(natural_key),
            ),
        )
        .withColumns(
            {
                "unmatched_keys": F.filter(
                    configured_keys, lambda name: resolve_column(name).isNull()
                ),
                "drops_source_id": has_natural_key.eqNullSafe(True),
            }
        )
        .selectExpr(
            "object_id",
            "destination AS load_table",
            f"nvl(if(drops_source_id, filter(key, name -> lower(name) != '{ID}'), key), array())"
            " AS key_columns",
            "unmatched_keys",
            "drops_source_id",
            "CASE size(key_columns) WHEN 0 THEN 'append' WHEN size(columns) THEN 'insert_missing'"
            " ELSE 'upsert' END AS load_mode",
        )
    )
    tasks_df = catalog.tasks.select("task_id", "object_id")
    return lookup_join(tasks_df, resolved_df, ["object_id"]).drop("object_id")


def _build_findings(entity: str, df: DataFrame, problem: Column) -> DataFrame:
    findings_df = df.select(lit(entity), f"{entity}_id", problem)
    return findings_df.toDF("entity", "entity_id", "problem")


def _lookup_by_destination(mapping: Mapping[str, Sequence[str]]) -> Column:
    destination = col("destination")
    cases = [
        when(destination == name, lit(list(values))) for name, values in mapping.items()
    ]
    return coalesce(*cases, lit(None).cast("array<string>"))
