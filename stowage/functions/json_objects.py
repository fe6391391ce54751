"""Strict parsing of JSON objects."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str, schema_ddl: str) -> Column:
    """Parse text into a struct with `schema_ddl`; return null unless it is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text
    is parsed as the first element of an array and accepted only if the sole other element is an
    appended sentinel. The sentinel is random, so a sender cannot forge it.
    """
    sentinel = secrets.token_hex(16)
    items = from_json(
        concat(lit("["), text, lit(f', {{"_end": "{sentinel}"}}]')),
        f"ARRAY<STRUCT<{schema_ddl}, _end STRING>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(parsed: Column) -> Column:
        is_single_object = (size(parsed) == 2) & (get(parsed, 1)["_end"] == sentinel)
        return when(is_single_object, get(parsed, 0).dropFields("_end"))

    # Transform a single-element array so the text is parsed once rather than once per reference.
    return transform(array(items), extract_object)[0]
