"""Merge row versions by key: deduplication, upsert and insert-missing.

All key comparisons are null-safe, so rerunning a load never adds rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    row_number,
    struct,
    when,
)

from stowage.operators.columns import quote
from stowage.operators.joins import fits_broadcast, null_safe_join, lookup_join
from stowage.operators.schema import align_to_schema

VERSION_COLUMN = "_version"
_RANK_COLUMN = "_rank"


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], may_tie: bool = True
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row in `order_by` order (nulls sort first).

    Spark also applies the rank filter before the shuffle, so each input partition emits at most one
    row per key. If `may_tie` is set, the remaining columns act as tiebreakers, which makes the
    result independent of partitioning. If `keys` is empty, all rows are kept.
    """
    if not keys:
        return rows
    sort_columns = _total_order(rows, order_by) if may_tie else order_by
    order_sql = ", ".join(f"{quote(name)} DESC" for name in sort_columns)
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(map(quote, keys))} ORDER BY {order_sql})"
    return (
        rows.selectExpr("*", f"{rank_sql} AS {_RANK_COLUMN}")
        .filter(f"{_RANK_COLUMN} = 1")
        .drop(_RANK_COLUMN)
    )


def aggregate_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate like `last_per_key`, adding or replacing columns with per-key aggregates.

    Partial aggregation before the shuffle makes this equally robust to hot keys, but it is slower.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *aggregates)]
    sort_columns = [name for name in _total_order(rows, order_by) if name not in keys]
    sort_key = struct(*map(quote, sort_columns))
    last_row = (
        F.max(sort_key)
        if set(value_columns) <= set(sort_columns)
        else max_by(struct("*"), sort_key)
    )
    return (
        rows.groupBy(*map(quote, keys))
        .agg(
            last_row.alias("_last"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .select(
            *(
                f"_last.{quote(name)}" if name in value_columns else quote(name)
                for name in dict.fromkeys([*rows.columns, *aggregates])
            )
        )
    )


def merge_versions(
    versions_df: DataFrame,
    keys: Sequence[str],
    columns_by_version: Mapping[int, Collection[str]],
    insert_only_columns: Collection[str] = (),
    base_version: int | None = None,
) -> DataFrame:
    """Merge versioned, deduplicated batches in one pass, equivalent to upserting them in order.

    Args:
        versions_df: the rows of all batches, with the batch number in `VERSION_COLUMN`.
        keys: the columns that identify a row. A key has at most one row per version.
        columns_by_version: the columns present in each batch. A batch overwrites those columns,
            even with nulls, and leaves the rest unchanged.
        insert_only_columns: columns that keep the value they were inserted with.
        base_version: the first batch's version, if its rows should pass through unchanged unless
            a later batch has the same key.
    """
    window = Window.partitionBy(*map(quote, keys)).orderBy(desc(VERSION_COLUMN))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_untouched = (rank().over(window) == 1) & col(VERSION_COLUMN).eqNullSafe(
        base_version
    )
    merge_exprs = {
        _RANK_COLUMN: when(is_untouched, 1).otherwise(row_number().over(window))
    }
    for name in set(versions_df.columns) - {VERSION_COLUMN}:
        source_versions = [
            version
            for version, columns in columns_by_version.items()
            if name in columns
        ]
        if source_versions and (
            name in insert_only_columns
            or len(source_versions) < len(columns_by_version)
        ):
            # Wrap in a struct to distinguish an explicit null from a column missing from the batch.
            wrapped = struct(col(quote(name)).alias("value"))
            value = when(col(VERSION_COLUMN).isin(source_versions), wrapped)
            merged = (last if name in insert_only_columns else first)(
                value, ignorenulls=True
            ).over(full_window)
            merge_exprs[name] = when(is_untouched, wrapped).otherwise(merged)["value"]
    return (
        versions_df.withColumns(merge_exprs)
        .filter(f"{_RANK_COLUMN} = 1")
        .drop(_RANK_COLUMN, VERSION_COLUMN)
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    insert_only_columns: Collection[str] = (),
) -> DataFrame:
    """Return `target_df` with the batch's new keys inserted and its existing keys updated.

    Both inputs must be unique on `keys`. Columns found only in the batch are added; columns found
    only in the target keep their values.
    """
    batch_df = align_to_schema(batch_df, target_df.schema.toNullable())
    versions_df = target_df.withColumn(VERSION_COLUMN, lit(0)).unionByName(
        batch_df.withColumn(VERSION_COLUMN, lit(1)), allowMissingColumns=True
    )
    return merge_versions(
        versions_df,
        keys,
        {0: target_df.columns, 1: batch_df.columns},
        insert_only_columns,
    )


def find_new_rows(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each key in the batch that is missing from `target_df`."""
    existing_keys_df = target_df.select(*map(quote, keys))
    if fits_broadcast(batch_df) and not fits_broadcast(target_df):
        # Filter the large target with a broadcast semi join to avoid shuffling all of it.
        existing_keys_df = lookup_join(
            existing_keys_df, batch_df.select(*map(quote, keys)), keys, "left_semi"
        )
    return null_safe_join(
        last_per_key(batch_df, keys, ()), existing_keys_df, keys, "left_anti"
    )


def with_generated_ids(rows: DataFrame, id_column: str, after: int) -> DataFrame:
    """Prepend a column of unique ids, all greater than `after`.

    Each partition assigns ids from its own range, which avoids a shuffle but leaves gaps. The ids
    are nondeterministic until written, so materialize the result before using them.
    """
    return rows.select(
        (monotonically_increasing_id() + (after + 1)).alias(id_column), "*"
    )


def _total_order(rows: DataFrame, order_by: Sequence[str]) -> list[str]:
    """Return `order_by` followed by all other sortable columns as tiebreakers."""
    sortable = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return list(dict.fromkeys([*order_by, *sortable]))
