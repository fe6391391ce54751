"""Column-wise conversion between Arrow arrays and the Python values used by database clients."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from itertools import chain, islice
from types import NoneType
from typing import Any

import numpy as np
import pyarrow as pa

MAX_DECIMAL_PRECISION = 38

_ROWS_PER_CHUNK = 2000
_ARROW_TYPES = {
    NoneType: pa.null(),
    bool: pa.bool_(),
    int: pa.int64(),
    float: pa.float64(),
    str: pa.string(),
    bytes: pa.binary(),
    date: pa.date32(),
    datetime: pa.timestamp("us"),
}
# Spark type names for the Arrow types of fetched values. Decimals are handled separately.
_SPARK_TYPE_NAMES = {
    pa.null(): None,
    pa.bool_(): "boolean",
    pa.int64(): "bigint",
    pa.float64(): "double",
    pa.string(): "string",
    pa.binary(): "binary",
    pa.date32(): "date",
    pa.timestamp("us"): "timestamp_ntz",
}


def python_values(column: pa.Array) -> Iterable[Any]:
    """Convert an Arrow array to Python values.

    A list of structs becomes a list of tuples, or an empty list if it is null.
    """
    arrow_type = column.type
    if pa.types.is_list(arrow_type) and pa.types.is_struct(arrow_type.value_type):
        return _iter_tuple_lists(column)
    if (
        pa.types.is_struct(arrow_type)
        and arrow_type.num_fields
        and not column.null_count
    ):
        names = [field.name for field in arrow_type]
        fields = column.flatten()
        if not any(pa.types.is_nested(field.type) for field in fields):
            return (dict(zip(names, row)) for row in zip(*map(python_values, fields)))
    if arrow_type in (pa.string(), pa.binary(), pa.bool_()):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(arrow_type) or pa.types.is_floating(arrow_type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_pylist()


def encode(values: Sequence[Any]) -> tuple[str | None, pa.Array]:
    """Return a fetched column's Spark type name and its values encoded as binary cells.

    Bytes pass through unchanged; other values are serialized losslessly as text.
    """
    with suppress(pa.ArrowException, OverflowError, KeyError):
        column = pa.array(values)
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        if pa.types.is_decimal128(column.type):
            type_name = f"decimal({column.type.precision},{column.type.scale})"
        else:
            type_name = _SPARK_TYPE_NAMES[column.type]
        return type_name, _to_binary_cells(column)
    passthrough_types = (bytes, bytearray, memoryview, NoneType)
    serialized = [
        value if isinstance(value, passthrough_types) else str(value)
        for value in values
    ]
    return "string", pa.array(serialized, pa.binary())


def encode_segments(
    values: Sequence[Any], offsets: np.ndarray
) -> tuple[list[str | None], pa.Array] | None:
    """Encode the segments starting at `offsets` together, as if calling `encode` on each one.

    Returns one type name per segment and the concatenated cells, or None if the values are so
    heterogeneous that one segment could affect the inferred type or encoding of another.
    """
    value_type, *other_types = set(map(type, values)) - {NoneType} or {NoneType}
    if other_types:
        return None
    with suppress(pa.ArrowException, OverflowError, KeyError, UnicodeError):
        if value_type is Decimal:
            return _encode_decimals(values, offsets)
        column = pa.array(values, _ARROW_TYPES[value_type])
        has_values = np.maximum.reduceat(
            column.is_valid().to_numpy(zero_copy_only=False), offsets
        )
        type_name = _SPARK_TYPE_NAMES[column.type]
        return [
            type_name if has_value else None for has_value in has_values.tolist()
        ], _to_binary_cells(column)
    return None


def _encode_decimals(
    values: Sequence[Decimal | None], offsets: np.ndarray
) -> tuple[list[str | None], pa.Array] | None:
    non_null = [value for value in values if value is not None]
    if not non_null[0].is_finite() or not all(map(non_null[0].same_quantum, non_null)):
        return None
    scale = -non_null[0].as_tuple().exponent
    integer_digits = [
        -1 if value is None else max(value.adjusted() + 1, 0) for value in values
    ]
    max_digits = np.maximum.reduceat(integer_digits, offsets).tolist()
    if scale < 0 or max(max_digits) + scale > MAX_DECIMAL_PRECISION:
        return None
    strings = pa.array(
        [None if value is None else str(value) for value in values], pa.string()
    )
    type_names = [
        None if digits < 0 else f"decimal({digits + scale},{scale})"
        for digits in max_digits
    ]
    return type_names, _to_binary_cells(
        strings.cast(pa.decimal128(MAX_DECIMAL_PRECISION, scale))
    )


def _to_binary_cells(column: pa.Array) -> pa.Array:
    return (
        column
        if column.type == pa.binary()
        else column.cast(pa.string()).view(pa.binary())
    )


def _iter_tuple_lists(column: pa.ListArray) -> Iterator[list[tuple]]:
    rows = column.flatten()
    chunks = (
        rows.slice(start, _ROWS_PER_CHUNK)
        for start in range(0, len(rows), _ROWS_PER_CHUNK)
    )
    tuples = chain.from_iterable(
        zip(*map(python_values, chunk.flatten())) for chunk in chunks
    )
    return (
        list(islice(tuples, size or 0))
        for size in python_values(column.value_lengths())
    )
