"""Diff two snapshots of a keyed table. Key and value comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    expr,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from stowage.operators.columns import quote


def diff_keys(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys found in only one snapshot, with `change_type` 'added' or 'removed'."""
    key_columns = [quote(key) for key in keys]
    combined_df = old_df.select(*key_columns, lit(False).alias("_is_new")).union(
        new_df.select(*key_columns, lit(True))
    )
    return (
        combined_df.groupBy(*key_columns)
        .agg(
            bool_and("_is_new").alias("_only_new"), bool_or("_is_new").alias("_in_new")
        )
        .filter("_only_new OR NOT _in_new")
        .selectExpr(*key_columns, "if(_only_new, 'added', 'removed') AS change_type")
    )


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return all changes between two snapshots, each of which must be unique on `keys`.

    A key in only one snapshot yields one 'added' or 'removed' row with `field_name` ''. A key in
    both yields one 'changed' row per differing field. Values are compared in their native types and
    reported as strings in `old_value` and `new_value`, with array elements joined by commas.
    """

    def pack_structs(df: DataFrame, alias: str) -> DataFrame:
        key = struct(*map(quote, keys))
        values = struct(*map(quote, fields))
        return df.select(key.alias("_key"), values.alias(alias))

    joined_df = pack_structs(old_df, "_old").join(
        pack_structs(new_df, "_new"), "_key", "full"
    )
    changes = when(
        expr("_old IS NOT NULL AND _new IS NOT NULL"),
        array(*(_field_change(name, new_df.schema) for name in fields)),
    )
    return (
        joined_df.filter("NOT _old <=> _new")
        .select(
            "_key",
            expr(
                "nvl2(_old, nvl2(_new, 'changed', 'removed'), 'added') AS change_type"
            ),
            inline_outer(changes),
        )
        .filter("differs IS NOT FALSE")
        .selectExpr(
            "_key.*",
            "nvl(field_name, '') AS field_name",
            "change_type",
            "old_value",
            "new_value",
        )
    )


def diff_fields(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return each changed field's old and new values as strings, for keys in both snapshots."""
    return (
        diff_tables(old_df, new_df, keys, fields)
        .filter("change_type = 'changed'")
        .drop("change_type")
    )


def _field_change(name: str, schema: StructType) -> Column:
    old_ref = f"_old.{quote(name)}"
    new_ref = f"_new.{quote(name)}"
    is_array = isinstance(schema[name].dataType, ArrayType)
    cast_template = (
        "array_join(CAST({} AS ARRAY<STRING>), ',')"
        if is_array
        else "CAST({} AS STRING)"
    )
    return struct(
        lit(name).alias("field_name"),
        expr(f"{cast_template.format(old_ref)} AS old_value"),
        expr(f"{cast_template.format(new_ref)} AS new_value"),
        expr(f"NOT {old_ref} <=> {new_ref} AS differs"),
    )
