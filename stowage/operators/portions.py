"""Split each owner's rows into chunks that are written to a database one at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stowage.operators.joins import lookup_join
from stowage.sources.scratch import materialize

CHUNK_COLUMN = "_portion"


def with_chunk_ids(
    df: DataFrame,
    counts_df: DataFrame,
    owner_key: str,
    order_by: Sequence[Column | str],
    chunk_size: int,
    filter_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Assign chunk ids in `CHUNK_COLUMN`, with at most `chunk_size` rows per owner and chunk.

    `counts_df` holds each owner's row `count`, or an upper bound on it. Owners that fit in one chunk
    get id 0. Larger owners are split into contiguous ranges in `order_by` order, so each chunk
    touches only a few pages of an index with that order. Unsorted rows would rewrite more and more
    pages as the index grows.

    `filter_fn` filters the rows before ids are assigned. It receives all of an owner's rows together.
    """
    large_owners_df = materialize(
        counts_df.filter(col("count") > chunk_size).select(owner_key)
    )
    small_df = lookup_join(df, large_owners_df, [owner_key], "left_anti")
    small_df = (
        filter_fn(small_df.repartition(owner_key)) if filter_fn else small_df
    ).withColumn(CHUNK_COLUMN, expr("0L"))
    if large_owners_df.isEmpty():
        return small_df
    large_df = lookup_join(df, large_owners_df, [owner_key], "left_semi")
    # Sorting reads its input twice, so materialize first to avoid rescanning all owners' rows.
    sorted_df = materialize(filter_fn(large_df) if filter_fn else large_df).orderBy(
        owner_key, *order_by
    )
    chunk_id = expr(f"monotonically_increasing_id() DIV {chunk_size} + 1")
    return small_df.unionByName(sorted_df.withColumn(CHUNK_COLUMN, chunk_id))
