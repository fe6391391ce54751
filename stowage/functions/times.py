"""Expressions for wall-clock timestamps (TIMESTAMP_NTZ) and date strings.

Spark's `date_trunc`, `date_format` and `timestampdiff` convert these timestamps through the session
time zone, which shifts values that fall in a daylight saving gap. These functions use interval
arithmetic instead, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, rpad, substring, translate, when

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def interval(duration: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def interval_to_units(elapsed: Column, unit: timedelta) -> Column:
    """Return the number of whole `unit`s in an interval, truncated toward zero."""
    return call_function("div", elapsed, interval(unit))


def period_index(time: Column, duration: timedelta) -> Column:
    """Return the index of the clock-aligned period of `duration` that contains the timestamp."""
    return interval_to_units(time - timestamp_literal(datetime.min), duration)


def floor_time(time: Column, unit: timedelta) -> Column:
    """Truncate a timestamp to a whole `unit`."""
    return timestamp_literal(datetime.min) + interval(unit) * period_index(time, unit)


def iso_text(time: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS, with a six-digit fraction if it is nonzero."""
    text = translate(time.cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def starts_with_invalid_date(text: Column) -> Column:
    """Return whether the text has a prefix shaped like YYYY-MM-DD that is not a date in years 1-9999."""
    prefix = substring(text, 1, 10)
    is_valid_date = (
        prefix.rlike(r"^(?!0000)\d{4}-\d\d-\d\d") & prefix.try_cast("date").isNotNull()
    )
    return prefix.like("____-__-__") & ~is_valid_date
