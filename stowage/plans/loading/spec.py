"""Configuration for a table load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from stowage.operators.cleaning import FULL_CLEANING, CleaningRules
from stowage.operators.columns import Synonyms


@dataclass(frozen=True)
class LoadSpec:
    """Settings for loading extracts into a warehouse table, listed in the order they apply.

    Attributes:
        table: the table name, used to look up its synonyms and to match it in `definition`.
        order_by: the extract's sort order. Deduplication keeps the last row per key in each batch,
            or the row with the greatest values if no order is given.
        order_is_unique: whether `order_by` has no ties, which avoids tie-breaking on values.
        synonyms: source aliases of column names, by table.
        columns: the columns to load, by their warehouse names; None for all.
        cleaning: the cleaning rules for string and binary values.
        keys: the names of the key columns. Without any key, rows are appended.
        natural_key: the fallback key if `keys` matches nothing. Using it drops the source's `id`.
        strict_keys: whether a key name that matches no column is an error.
        types: the profile used to infer column types; see `operators.schema.TYPE_PROFILES`.
        definition: a CREATE TABLE statement whose types override inferred ones.
        primary_key: whether to reject rows whose key is null or too long.
        checks: SQL conditions by name. A row is rejected if any of them is false.
        fold_keys: whether string keys match ignoring case and accents. The first spelling is kept.
        fixed: insert-only columns, which are never updated.
        generate_id: whether to generate a surrogate `id` for new rows if the extract has none.
    """

    table: str
    order_by: Sequence[str] = ()
    order_is_unique: bool = False
    synonyms: Synonyms = field(default_factory=dict)
    columns: Sequence[str] | None = None
    cleaning: CleaningRules = FULL_CLEANING
    keys: Sequence[str] = ()
    natural_key: Sequence[str] = ()
    strict_keys: bool = True
    types: str = "native"
    definition: str | None = None
    primary_key: bool = False
    checks: Mapping[str, str] = field(default_factory=dict)
    fold_keys: bool = False
    fixed: Sequence[str] = ()
    generate_id: bool = False

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> LoadSpec:
        """Build a spec from a mapping, such as parsed JSON. `cleaning` is a nested mapping."""
        spec = cls(**settings)
        if "cleaning" in settings:
            return replace(spec, cleaning=CleaningRules(**settings["cleaning"]))
        return spec
