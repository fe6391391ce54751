"""Acknowledge run log events, which removes them from the monitor's list of pending errors.

By default, only the changed flags are upserted into the stored log. If `events` is passed, the
acknowledgements are applied to it and the result overwrites the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from stowage.plans.monitoring.logs import IS_PENDING_ERROR
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import TEMP_COLUMN_PREFIX, TableLayout, drop_temp_columns

_IS_REQUESTED = f"{TEMP_COLUMN_PREFIX}is_named"
_WAS_CHANGED = f"{TEMP_COLUMN_PREFIX}was_changed"


def acknowledge_events(
    run_log: StoredTable, ids: DataFrame, events: DataFrame | None = None
) -> int:
    """Acknowledge events of any type by `id`, and return the number of rows changed."""
    requested_ids = ids.selectExpr("id", f"true AS {_IS_REQUESTED}").distinct()
    if events is not None:
        return _publish(
            run_log,
            events.join(requested_ids, "id", "left"),
            _IS_REQUESTED,
            is_stored=False,
        )
    # Ids increase in arrival order, so a range filter lets the scan skip most of a large log.
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return 0
    events_in_range = run_log.read().filter(col("id").between(min_id, max_id))
    return _publish(
        run_log,
        events_in_range.join(requested_ids, "id"),
        _IS_REQUESTED,
        is_stored=True,
    )


def acknowledge_all_errors(
    run_log: StoredTable, events: DataFrame | None = None
) -> int:
    """Acknowledge every pending error, and return the number of rows changed."""
    current_events = run_log.read() if events is None else events
    return _publish(run_log, current_events, IS_PENDING_ERROR, is_stored=events is None)


def get_acknowledgement_outcomes(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the outcome of acknowledging each `id`: 'acknowledged', 'already' or 'not_found'."""
    return (
        ids.select("id")
        .distinct()
        .join(events.select("id", "is_acknowledged"), "id", "left")
        .selectExpr(
            "id",
            "CASE WHEN is_acknowledged IS NULL THEN 'not_found'"
            " WHEN is_acknowledged = 0 THEN 'acknowledged' ELSE 'already' END AS outcome",
        )
    )


def _publish(
    run_log: StoredTable, events: DataFrame, condition: str, is_stored: bool
) -> int:
    updated = events.withColumns(
        {
            _WAS_CHANGED: expr(f"{condition} AND is_acknowledged = 0"),
            "is_acknowledged": expr(f"if({condition}, 1, is_acknowledged)"),
        }
    )
    if is_stored:
        return run_log.upsert(
            updated.filter(_WAS_CHANGED).select("id", "is_acknowledged")
        ).rows
    run_log.create(drop_temp_columns(updated).schema, TableLayout(["id"]))
    return run_log.replace(
        updated, metrics={"changed": count_if(_WAS_CHANGED)}
    ).metrics["changed"]
