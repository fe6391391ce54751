"""Derive warehouse types from an extract and align later extracts to the stored schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, to_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from stowage.operators.columns import quote

_MONEY_TYPE = DecimalType(18, 4)
_SQL_TYPES = {
    BooleanType: BooleanType(),
    DecimalType: _MONEY_TYPE,
    TimestampType: TimestampNTZType(),
    TimestampNTZType: TimestampNTZType(),
    DateType: DateType(),
}
# Source-to-warehouse type mappings. The first match wins; unmatched types are left unchanged.
TYPE_PROFILES: dict[str, dict[type, DataType]] = {
    "native": {NullType: StringType()},
    "money": {NullType: StringType(), DecimalType: _MONEY_TYPE},
    "postgresql": _SQL_TYPES | {DataType: StringType()},
    "mysql": _SQL_TYPES
    | {IntegralType: IntegerType(), NumericType: DoubleType(), DataType: StringType()},
}


def conform_types(df: DataFrame, profile: str, keep: Collection[str] = ()) -> DataFrame:
    """Cast all columns except those in `keep` according to a profile in `TYPE_PROFILES`.

    Target types depend only on the schema, so empty and non-empty extracts get the same types.
    Decimals are rounded half away from zero and become null on overflow.
    """
    if profile not in TYPE_PROFILES:
        raise ValueError(
            f"Unknown type profile {profile!r}; use one of {list(TYPE_PROFILES)}."
        )
    casts = {}
    for field in df.schema:
        source_type, value = field.dataType, col(quote(field.name))
        matches = (
            dtype
            for cls, dtype in TYPE_PROFILES[profile].items()
            if isinstance(source_type, cls)
        )
        target_type = next(matches, source_type)
        if target_type == source_type or field.name in keep:
            continue
        if isinstance(source_type, (ArrayType, MapType, StructType)):
            casts[field.name] = to_json(value)
        elif isinstance(source_type, DecimalType):
            casts[field.name] = value.try_cast(target_type)
        else:
            casts[field.name] = value.cast(target_type)
    return df.withColumns(casts)


def find_missing_columns(
    target_schema: StructType, source_schema: StructType
) -> list[StructField]:
    """Return the source fields that are missing from the target schema, ignoring case."""
    existing_names = {field.name.lower() for field in target_schema}
    return [
        StructField(field.name, field.dataType)
        for field in source_schema.toNullable()
        if field.name.lower() not in existing_names
    ]


def storage_type(declared_type: DataType) -> DataType:
    """Return the type used to store values. CHAR and VARCHAR lengths are checked at load time instead."""
    return (
        StringType()
        if isinstance(declared_type, (VarcharType, CharType))
        else declared_type
    )


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Match column casing and types to `target_schema`. Columns not in it pass through."""
    target_fields = {field.name.lower(): field for field in target_schema}
    output_fields = [
        target_fields.get(field.name.lower(), field) for field in df.schema
    ]
    if [
        (field.name, storage_type(field.dataType).simpleString())
        for field in output_fields
    ] == df.dtypes:
        return df
    return df.select(
        *(
            col(quote(name)).cast(storage_type(field.dataType)).alias(field.name)
            for name, field in zip(df.columns, output_fields)
        )
    )


def build_type_checks(
    source_schema: StructType, target_schema: StructType
) -> dict[str, Column]:
    """Build named predicates that check whether a row's values fit the target types."""
    target_types = {field.name.lower(): field.dataType for field in target_schema}
    checks = {}
    for field in source_schema.toNullable():
        target_type = target_types.get(field.name.lower(), field.dataType)
        if target_type == field.dataType:
            continue
        value = col(quote(field.name))
        if isinstance(target_type, (VarcharType, CharType)):
            checks[f"{field.name}_length"] = (
                length(value.cast("string")) <= target_type.length
            )
        elif isinstance(field.dataType, FractionalType) and isinstance(
            target_type, IntegralType
        ):
            checks[f"{field.name}_type"] = value.try_cast(target_type).eqNullSafe(value)
        else:
            checks[f"{field.name}_type"] = (
                value.isNull() | value.try_cast(target_type).isNotNull()
            )
    return checks
