"""Validate table constraints with queries that report which rows a database would reject and why."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    length,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructType

from stowage.operators.columns import quote
from stowage.operators.joins import lookup_join

Checks = Mapping[str, Column | str]
"""Named conditions, as Columns or SQL expressions. As with SQL CHECK, a null result passes."""

MAX_KEY_LENGTH = 255


def key_is_not_null(keys: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return expr(" AND ".join(f"{quote(key)} IS NOT NULL" for key in keys))


def primary_key_checks(schema: StructType, keys: Sequence[str]) -> dict[str, Column]:
    """Return row-level primary key checks: no nulls, and strings short enough to index."""
    return {"key_not_null": key_is_not_null(keys)} | {
        f"{key}_key_length": length(quote(key)) <= MAX_KEY_LENGTH
        for key in keys
        if isinstance(schema[key].dataType, StringType)
    }


def first_failed_check(checks: Checks) -> Column:
    """Return the name of the first check that a row fails, or null if it passes them all."""
    return coalesce(*_failure_columns(checks), lit(None).cast("string"))


def find_violations(
    df: DataFrame,
    keys: Sequence[str] = (),
    checks: Checks | None = None,
    unique_within: Sequence[str] = (),
) -> DataFrame:
    """Return each row once per constraint it violates, identified by `constraint_name`.

    Passing `keys` adds two constraints to `checks`: 'key_not_null', and 'key_unique' within each
    group of `unique_within` values. All rows with a duplicate key are reported.
    """
    columns = [quote(name) for name in df.columns]
    checks = dict(checks or {})
    if keys:
        unique_columns = [*unique_within, *keys]
        duplicate_keys = (
            df.filter(key_is_not_null(keys))
            .groupBy(*map(quote, unique_columns))
            .agg(count("*").alias("_repeats"))
            .filter("_repeats > 1")
        )
        df = lookup_join(df, duplicate_keys, unique_columns, "left")
        checks |= {
            "key_not_null": key_is_not_null(keys),
            "key_unique": "_repeats IS NULL",
        }
    violation = explode(array(*_failure_columns(checks))).alias("constraint_name")
    return df.select(*columns, violation).filter("constraint_name IS NOT NULL")


def _failure_columns(checks: Checks) -> list[Column]:
    return [
        when(~(expr(check) if isinstance(check, str) else check), name)
        for name, check in checks.items()
    ]
