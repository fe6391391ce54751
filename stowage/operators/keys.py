"""Resolve configured key names against the columns of an extract."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

ID = "id"


@dataclass(frozen=True)
class ResolvedKey:
    """The resolved key for a load.

    Attributes:
        columns: the key columns, with the casing used in the extract.
        unmatched: configured names that match no column in the extract.
        drops_source_id: whether the natural key identifies rows, in which case the source's own
            `id` is dropped to avoid collisions with ids from other sources.
    """

    columns: list[str]
    unmatched: list[str]
    drops_source_id: bool


def resolve_key(
    columns: Sequence[str],
    configured_keys: Sequence[str],
    natural_key: Sequence[str] = (),
    strict: bool = True,
) -> ResolvedKey:
    """Match key names to `columns`, ignoring case, surrounding whitespace, blanks and duplicates.

    Falls back to `natural_key` when no name matches. An unmatched name makes the key coarser than
    intended, causing distinct rows to overwrite each other, so it raises `ValueError` if `strict`.
    """
    column_lookup = {column.lower(): column for column in columns}
    names = [name.strip() for name in configured_keys if name.strip()]
    unmatched = [name for name in names if name.lower() not in column_lookup]
    if unmatched and strict:
        raise ValueError(
            f"The key names {unmatched} match none of the columns {list(columns)}."
        )

    natural_names = [name.lower() for name in natural_key]
    key_names = [
        name.lower() for name in names if name not in unmatched
    ] or natural_names
    key_columns = {
        name: column_lookup[name] for name in key_names if name in column_lookup
    }
    drops_source_id = bool(natural_names) and key_columns.keys() >= set(natural_names)
    if drops_source_id:
        key_columns.pop(ID, None)
    return ResolvedKey(list(key_columns.values()), unmatched, drops_source_id)
