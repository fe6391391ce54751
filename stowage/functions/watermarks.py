"""Normalize watermarks for incremental extracts and bind them into the extract SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from stowage.functions.text import empty_to_null, strip
from stowage.functions.times import MILLISECOND, floor_time, timestamp_literal

# The watermark placeholder in extract SQL, and the default watermark for a task that has never run.
WATERMARK_PLACEHOLDER = "{last_run}"
INITIAL_WATERMARK = datetime(1900, 1, 1)

_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_8601 = (
    r"\A(?<year>(?!0000)\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    rf"(?:[T ](?<time>{_HOURS_MINUTES}(?::[0-5]\d(?:\.\d+)?)?)"
    rf"(?:Z|(?<offset>[+-]{_HOURS_MINUTES}))?)?\z"
)


def is_incremental(extract_sql: Column) -> Column:
    """Return whether the SQL has a watermark placeholder. Without one, every run is a full extract."""
    return extract_sql.contains(WATERMARK_PLACEHOLDER)


def extract_start_time(last_run_at: Column) -> Column:
    """Return a task's watermark truncated to milliseconds, the precision sent to sources."""
    return coalesce(
        floor_time(last_run_at, MILLISECOND), timestamp_literal(INITIAL_WATERMARK)
    )


def normalize_watermark(text: Column) -> Column:
    """Convert ISO 8601 text to UTC 'YYYY-MM-DD HH:MM:SS.mmm', which every SQL dialect accepts.

    Null or blank text returns the initial watermark. Any other text is only trimmed, leaving
    validation to the source database.
    """
    trimmed = strip(text)
    local_time = regexp_replace(trimmed, _ISO_8601, "${year}-${month}-${day} ${time}")
    offset = coalesce(
        empty_to_null(regexp_replace(trimmed, _ISO_8601, "${offset}")), lit("00:00")
    )
    utc_time = local_time.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )
    padded = regexp_replace(
        utc_time.cast("string"), r"(:\d\d)(?:\.(\d+))?$", r"$1.$2\0\0\0"
    )
    literal = regexp_extract(padded, r"^((?!0000)\d{4}-.{18})", 1)
    return coalesce(
        when(trimmed.rlike(_ISO_8601), empty_to_null(literal)),
        empty_to_null(trimmed),
        lit(INITIAL_WATERMARK.isoformat(" ")),
    )


def bind_watermark(extract_sql: Column, watermark: Column) -> Column:
    """Replace every placeholder in the SQL with the watermark, escaping single quotes by doubling.

    The SQL must supply the enclosing quotes.
    """
    escaped = replace(watermark, lit("'"), lit("''"))
    return replace(extract_sql, lit(WATERMARK_PLACEHOLDER), escaped)
