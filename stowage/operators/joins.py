"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stowage.operators.columns import quote

_SALT_COLUMN = "_salt"
# Any key outside the 100 most frequent accounts for less than 1% of the rows.
_MAX_SALTED_KEYS = 100
_SAMPLE_FRACTION = 0.01
# Plan operators that are too expensive to recompute just for sampling.
_EXPENSIVE_PLAN_PATTERNS = ("JOIN", "AGGREGATE", "WINDOW", "PYTHON_UDF")


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `rows`.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

    Adaptive query execution (AQE) only splits a skewed partition when both sides come directly from
    a shuffle, which is not the case for a side just aggregated on the join key. Null-safe keys hash
    differently from grouping keys, so this join always meets that condition.
    """
    right_keys = {key: f"_other_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote(key)} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined_df = rows.join(right_df.withColumnsRenamed(right_keys), expr(condition), how)
    return joined_df.drop(*right_keys.values())


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table, or the total of its inputs, is within the session's broadcast threshold.

    Total input size bounds a table built from filters, aggregates and many-to-one joins, which Spark
    would estimate as the product of the input sizes. An input of unknown size never fits.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    query_execution = table._jdf.queryExecution()
    leaves = query_execution.analyzed().collectLeaves()

    def estimate_size(plan: Any) -> int:
        return int(str(plan.stats().sizeInBytes()))

    input_size = sum(
        estimate_size(leaves.apply(index)) for index in range(leaves.size())
    )
    return (
        input_size <= threshold
        or estimate_size(query_execution.optimizedPlan()) <= threshold
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a large DataFrame to a much smaller lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with hot
    keys spread across tasks. If `rows` is a plain scan, its most frequent keys are detected by
    sampling and salted. For other plans, AQE handles the skew, as in `null_safe_join`.
    """
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), keys, how)

    key_hash = xxhash64(
        *(col(quote(key)).try_cast(rows.schema[key].dataType) for key in keys)
    )
    if not _is_plain_scan(rows) or not (
        hot_key_hashes := _most_frequent(rows, key_hash)
    ):
        return null_safe_join(rows, table, keys, how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(key_hash.isin(hot_key_hashes), 4 * num_partitions).otherwise(1)
    salted_df = rows.withColumn(
        _SALT_COLUMN, pmod(_deterministic_salt(rows, keys), num_salts)
    )
    replicated_df = table.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, recording each row's source name in the column named by `label`."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )


def _is_plain_scan(rows: DataFrame) -> bool:
    tree_pattern = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    plan = rows._jdf.queryExecution().optimizedPlan()
    return not any(
        plan.containsPattern(tree_pattern.withName(name))
        for name in _EXPENSIVE_PLAN_PATTERNS
    )


def _most_frequent(rows: DataFrame, value: Column) -> list[int]:
    sample_df = rows.select(value.alias("value")).sample(_SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.groupBy("value").count().filter("count > 1")
    return [
        row.value for row in counts_df.orderBy(desc("count")).take(_MAX_SALTED_KEYS)
    ]


def _deterministic_salt(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies across a key's rows but is stable across task retries.

    It hashes the first non-key BIGINT column, usually an id, or else the first non-key string column.
    Because it depends only on column values, it doesn't block predicate pushdown.
    """
    non_key_columns = [
        (dtype, quote(name)) for name, dtype in rows.dtypes if name not in keys
    ]
    candidates = [
        name
        for target in ("bigint", "string")
        for dtype, name in non_key_columns
        if dtype == target
    ]
    return F.hash(lit(0), *candidates[:1])
