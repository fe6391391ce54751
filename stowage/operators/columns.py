"""Quote column names and map source column names to canonical warehouse names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

Synonyms = Mapping[str, Mapping[str, str]]
"""Per-table mappings from source column name to warehouse column name."""


def quote(name: str) -> str:
    """Quote a column name for Spark, so that it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_table_synonyms(table: str, synonyms: Synonyms) -> dict[str, str]:
    """Return a table's synonyms, keyed by lowercased source column name.

    The table lookup ignores case and surrounding whitespace.
    """
    by_table = {name.strip().lower(): mapping for name, mapping in synonyms.items()}
    mapping = by_table.get(table.strip().lower(), {})
    return {source.lower(): target for source, target in mapping.items()}


def canonical_names(
    columns: Sequence[str], table: str, synonyms: Synonyms
) -> list[str]:
    """Return the warehouse name of each source column. Names without a synonym are unchanged."""
    mapping = get_table_synonyms(table, synonyms)
    return [mapping.get(column.lower(), column) for column in columns]


def merge_duplicate_columns(df: DataFrame) -> DataFrame:
    """Coalesce columns with the same case-insensitive name into one, at the leftmost position.

    In each row, the rightmost non-null value takes precedence.
    """
    names = df.columns
    indices_by_name: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        indices_by_name.setdefault(name.lower(), []).append(i)
    if len(indices_by_name) == len(names):
        return df
    return df.toDF(*(f"_{i}" for i in range(len(names)))).select(
        *(
            coalesce(*(f"_{i}" for i in reversed(indices))).alias(names[indices[0]])
            for indices in indices_by_name.values()
        )
    )


def canonicalize_columns(df: DataFrame, table: str, synonyms: Synonyms) -> DataFrame:
    """Rename an extract's columns using the synonyms for `table`, then merge any duplicates."""
    return merge_duplicate_columns(
        df.toDF(*canonical_names(df.columns, table, synonyms))
    )
