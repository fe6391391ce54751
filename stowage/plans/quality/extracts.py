"""Data profiling for raw source extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    is_valid_utf8,
    lit,
    struct,
    when,
    xxhash64,
)

from stowage.functions import text
from stowage.functions.times import starts_with_invalid_date
from stowage.operators.cleaning import NUL_ONLY, clean_cells
from stowage.operators.columns import Synonyms, canonical_names, quote
from stowage.operators.constraints import key_is_not_null
from stowage.plans.dealership import AGENCY_COL, BATCH_COL

# 2^14 registers, for a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_load_stats(extract: DataFrame, key: str) -> DataFrame:
    """Count rows extracted, dropped as duplicates on `key`, and loaded, per batch and agency."""
    key_counts = (
        clean_cells(extract, NUL_ONLY, [key])
        .groupBy(BATCH_COL, AGENCY_COL, key)
        .count()
    )
    return key_counts.groupBy(BATCH_COL, AGENCY_COL).agg(
        expr("sum(count) AS rows_extracted"),
        expr("sum(count - 1) AS rows_duplicate"),
        expr("count(*) AS rows_loaded"),
        expr(f"sum(if({key} IS NULL, count, 0)) AS rows_null_key"),
    )


def profile_candidate_keys(
    extract: DataFrame, candidate_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Count rows, rows with a null key column, and distinct keys per candidate key and batch.

    Distinct counts are HyperLogLog estimates. All sketches are built in one scan and merged across
    batches for the cumulative count, so key values are never shuffled.
    """

    def build_key_profile(key: Sequence[str]) -> Column:
        has_key = key_is_not_null(key)
        sketch = hll_sketch_agg(when(has_key, xxhash64(*key)), _SKETCH_PRECISION)
        return struct(
            lit(",".join(key)).alias("key_columns"),
            count("*").alias("rows_extracted"),
            count_if(~has_key).alias("rows_null_key"),
            sketch.alias("sketch"),
        )

    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("key_columns").orderBy(BATCH_COL)
    )
    return (
        extract.groupBy(BATCH_COL)
        .agg(inline(array(*map(build_key_profile, candidate_keys))))
        .select(
            "key_columns",
            BATCH_COL,
            "rows_extracted",
            "rows_null_key",
            hll_sketch_estimate("sketch").alias("distinct_keys"),
            hll_sketch_estimate(cumulative_sketch).alias("distinct_keys_so_far"),
        )
    )


def measure_cleaning_impact(customers: DataFrame) -> DataFrame:
    """Count the customer values and keys that cleaning would change, per agency."""
    birth_date = text.strip("birth_date")
    notes = col("notes").cast("string")
    string_columns = [
        col(name) for name, dtype in customers.dtypes if dtype == "string"
    ]
    metric_conditions = {
        "rows_extracted": lit(True),
        "dates_blank": birth_date == "",
        "dates_impossible": starts_with_invalid_date(birth_date),
        "notes_not_utf8": ~is_valid_utf8(notes),
        "rows_with_nul": reduce(
            Column.__or__,
            (column.contains("\x00") for column in [*string_columns, notes]),
        ),
    }
    counts_per_key = customers.groupBy(AGENCY_COL, "ndclientdms").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    keys_merged = count("ndclientdms") - count_distinct(text.strip_nul("ndclientdms"))
    return counts_per_key.groupBy(AGENCY_COL).agg(
        *(F.sum(name).alias(name) for name in metric_conditions),
        keys_merged.alias("keys_merged"),
    )


def detect_column_alias_drift(
    extract: DataFrame, table: str, synonyms: Synonyms
) -> DataFrame:
    """Report when each column alias was populated and how often it was overridden, per agency."""
    aliases_by_name: dict[str, list[str]] = {}
    for column, canonical_name in zip(
        extract.columns, canonical_names(extract.columns, table, synonyms)
    ):
        aliases_by_name.setdefault(canonical_name, []).append(column)

    def build_alias_stats(column: str, canonical_name: str) -> Column:
        value = col(quote(column))
        coalesced_value = coalesce(
            *map(quote, reversed(aliases_by_name[canonical_name]))
        )
        populated_batch = when(value.isNotNull(), col(BATCH_COL))
        return struct(
            lit(column).alias("source_column"),
            lit(canonical_name).alias("warehouse_column"),
            count(value).alias("rows_filled"),
            F.min(populated_batch).alias("first_batch"),
            F.max(populated_batch).alias("last_batch"),
            count_if(value != coalesced_value).alias("rows_overridden"),
        )

    alias_stats = [
        build_alias_stats(column, canonical_name)
        for canonical_name, aliases in aliases_by_name.items()
        for column in aliases
        if aliases != [canonical_name]
    ]
    return (
        extract.groupBy(AGENCY_COL)
        .agg(inline(array(*alias_stats)))
        .filter("rows_filled > 0")
    )
