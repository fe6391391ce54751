"""Sanitize an extract's string and binary values for storage in a single projection."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, when
from pyspark.sql.types import BinaryType, StringType, StructField

from stowage.functions import text
from stowage.functions.times import starts_with_invalid_date
from stowage.operators.columns import quote

# Matches date-like column names. `timestamp_hex` is excluded: it is a row version, not a time.
_DATE_LIKE = re.compile(
    r"(?!.*timestamp_hex).*(date|timestamp|_at\Z)", re.IGNORECASE | re.DOTALL
)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for string and binary columns, applied in the order listed.

    Attributes:
        null_invalid_dates: replace blank and invalid dates with null in date-like string columns.
        decode_binary: decode bytes as UTF-8, replacing invalid sequences with U+FFFD.
        max_lengths: truncate the named columns to the given number of characters.
        strip_nul: remove NUL characters (U+0000).
    """

    null_invalid_dates: bool = False
    decode_binary: bool = False
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    strip_nul: bool = False


NO_CLEANING = CleaningRules()
NUL_ONLY = CleaningRules(strip_nul=True)
FULL_CLEANING = CleaningRules(
    null_invalid_dates=True, decode_binary=True, strip_nul=True
)


def is_date_like(name: str) -> bool:
    """Return whether a column name suggests that the column holds dates."""
    return _DATE_LIKE.match(name) is not None


def null_if_invalid_date(value: Column) -> Column:
    """Return null for a blank or invalid date, and any other string unchanged."""
    trimmed = text.strip(value)
    return when((trimmed != "") & ~starts_with_invalid_date(trimmed), value)


def clean_cells(
    df: DataFrame, rules: CleaningRules, columns: Collection[str] | None = None
) -> DataFrame:
    """Apply `rules` to the given string and binary columns, or to all of them by default."""
    target_types = (StringType, BinaryType) if rules.decode_binary else StringType
    return df.withColumns(
        {
            column.name: _clean_column(column, rules)
            for column in df.schema
            if isinstance(column.dataType, target_types)
            and (columns is None or column.name in columns)
        }
    )


def _clean_column(column: StructField, rules: CleaningRules) -> Column:
    value = col(quote(column.name))
    if isinstance(column.dataType, BinaryType):
        value = text.decode_utf8(value)
    elif rules.null_invalid_dates and is_date_like(column.name):
        value = null_if_invalid_date(value)
    for name, max_length in rules.max_lengths.items():
        if name.lower() == column.name.lower():
            value = substring(value, 1, max_length)
    return text.strip_nul(value) if rules.strip_nul else value
