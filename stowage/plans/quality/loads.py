"""Dry-run analysis of how loading a series of batches would affect the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnull,
    lag,
    max_by,
    struct,
    when,
)

from stowage.functions.times import timestamp_literal
from stowage.functions.watermarks import INITIAL_WATERMARK
from stowage.operators.cleaning import NUL_ONLY, clean_cells
from stowage.operators.joins import lookup_join
from stowage.operators.merge import last_per_key
from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import (
    AGENCY_COL,
    BATCH_COL,
    CHANGE_TIME_COL,
    CURSOR_COL,
    LOAD_ORDER,
)
from stowage.sources.scratch import materialize


def compute_table_state(
    extract: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `columns` of the table that results from upserting all batches."""
    versions = extract.select(*keys, *columns, *LOAD_ORDER)
    return last_per_key(versions, keys, LOAD_ORDER).drop(*LOAD_ORDER)


def count_upsert_effects(
    extract: DataFrame, keys: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Count inserted, updated and unchanged keys per batch and agency.

    Rows are compared on `compare_columns` and the change time. `regressed` counts updates that
    overwrote a newer row with an older one.
    """
    versions = extract.select(
        *keys, *LOAD_ORDER, struct(*compare_columns, CHANGE_TIME_COL).alias("sent")
    )
    # After deduplication a key has at most one row per batch, so the window is small for any key.
    previous_version = lag("sent").over(Window.partitionBy(*keys).orderBy(BATCH_COL))
    return (
        last_per_key(versions, [*keys, BATCH_COL], [CURSOR_COL])
        .withColumn("stored", previous_version)
        .groupBy(BATCH_COL, AGENCY_COL)
        .agg(
            expr("count_if(stored IS NULL) AS inserted"),
            expr("count_if(stored != sent) AS updated"),
            expr("count_if(stored = sent) AS unchanged"),
            expr(
                f"count_if(sent.{CHANGE_TIME_COL} < stored.{CHANGE_TIME_COL}) AS regressed"
            ),
        )
    )


def find_watermark_missed_rows(extract: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the rows skipped by incremental extraction with per-agency watermarks.

    `effect` is 'missing' if the key never reaches the warehouse, 'stale' if the warehouse keeps an
    earlier version, or 'superseded' if a later row is extracted.
    """
    prior_batches_window = (
        Window.partitionBy(AGENCY_COL)
        .orderBy(BATCH_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermark = greatest(
        F.max("latest").over(prior_batches_window), timestamp_literal(INITIAL_WATERMARK)
    )
    watermarks = materialize(
        extract.groupBy(AGENCY_COL, BATCH_COL)
        .agg(F.max(CHANGE_TIME_COL).alias("latest"))
        .select(AGENCY_COL, BATCH_COL, watermark.alias("watermark"))
    )
    rows = lookup_join(
        extract.select(CURSOR_COL, BATCH_COL, *keys, CHANGE_TIME_COL),
        watermarks,
        [AGENCY_COL, BATCH_COL],
    )
    is_extracted = expr(f"({CHANGE_TIME_COL} >= watermark) IS TRUE")
    load_position = struct(*LOAD_ORDER)
    last_extracted = (
        rows.filter(is_extracted)
        .groupBy(*keys)
        .agg(F.max(load_position).alias("last_place"))
    )
    effect = (
        when(isnull("last_place"), "missing")
        .when(col("last_place") > load_position, "superseded")
        .otherwise("stale")
    )
    reason = when(isnull(CHANGE_TIME_COL), "no_stamp").otherwise("late")
    return (
        lookup_join(rows.filter(~is_extracted), last_extracted, keys, "left")
        .withColumns({"reason": reason, "effect": effect})
        .drop("last_place")
    )


def find_orphan_references(
    children: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find child rows whose parent is absent ('missing') or in a later batch ('arrives_later').

    As in SQL, a null foreign key is not a violation.
    """

    def select_clean_keys(extract: DataFrame) -> DataFrame:
        return clean_cells(
            extract.select(CURSOR_COL, BATCH_COL, *key).dropna(subset=list(key)),
            NUL_ONLY,
        )

    first_parent_batches = (
        select_clean_keys(parents)
        .groupBy(*key)
        .agg(F.min(BATCH_COL).alias("parent_batch"))
    )
    return (
        lookup_join(select_clean_keys(children), first_parent_batches, key, "left")
        .filter(f"parent_batch IS NULL OR parent_batch > {BATCH_COL}")
        .selectExpr(
            CURSOR_COL,
            BATCH_COL,
            AGENCY_COL,
            "nvl2(parent_batch, 'arrives_later', 'missing') AS problem",
            "parent_batch",
        )
    )


def find_source_key_collisions(
    extract: DataFrame, catalog: Catalog, key: str
) -> DataFrame:
    """Find `key` values shared by multiple agencies in a group, and whose row would be kept."""
    key_counts = extract.groupBy(col(AGENCY_COL).alias("agency_id"), key).count()
    company_counts = (
        lookup_join(key_counts, catalog.agency_lineage, ["agency_id"])
        .groupBy("group_id", key, "company_id")
        .agg(
            count("*").alias("agencies"),
            F.sum("count").alias("source_rows"),
            F.max("agency_id").alias("last_agency_id"),
        )
    )
    return (
        company_counts.groupBy("group_id", key)
        .agg(
            F.sum("agencies").alias("agencies"),
            count("*").alias("companies"),
            F.sum("source_rows").alias("source_rows"),
            max_by("last_agency_id", "company_id").alias("winning_agency_id"),
        )
        .filter("agencies > 1")
    )
