"""Parse raw requests and identify their senders. Requests may be delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from stowage.functions.json_objects import parse_object
from stowage.functions.text import parse_number
from stowage.sources.table import TableLayout

REQUEST_ID_LAYOUT = TableLayout(keys=["request_id"])
TOKEN_HEADERS = {
    "group": "x_group_token",
    "agency": "x_agency_token",
    "company": "x_token",
}

# Precedence when a request has several token headers: the broadest scope identifies the sender,
# and the narrowest scope must own any task that the request modifies.
IDENTITY_PRECEDENCE = ("group", "agency", "company")
OWNERSHIP_PRECEDENCE = ("agency", "company", "group")

# Loaders send numbers and strings interchangeably, so every report field is parsed as a string.
REPORT_BODY_SCHEMA = "config_id STRING, task_name STRING, event_type STRING, detail STRING, rows_loaded STRING"


def with_sender(
    requests: DataFrame, precedence: Sequence[str] = IDENTITY_PRECEDENCE
) -> DataFrame:
    """Add `scope` and `token` from the first non-empty token header, or null and '' if none."""
    cases = " ".join(
        f"WHEN {TOKEN_HEADERS[scope]} != '' THEN '{scope}'" for scope in precedence
    )
    tokens = ", ".join(f"nullif({TOKEN_HEADERS[scope]}, '')" for scope in precedence)
    sender_exprs = f"CASE {cases} END AS scope", f"coalesce({tokens}, '') AS token"
    return requests.selectExpr("*", *sender_exprs)


def parse_run_reports(requests: DataFrame) -> DataFrame:
    """Return run reports with their sender and parsed `body` (null if not a JSON object)."""
    reports = with_sender(
        requests.filter("method = 'POST' AND endpoint = '/client-event'")
    )
    # The generator blocks predicate pushdown, so downstream filters don't each re-parse the body.
    body = explode(array(parse_object("request_body", REPORT_BODY_SCHEMA)))
    return reports.withColumn("body", body)


def parse_last_run_marks(requests: DataFrame) -> DataFrame:
    """Return the requests that mark a task as run, with the parsed `task_id`."""
    return _parse_put_requests_with_id(requests, "/configs/", "/last_run", "task_id")


def parse_acknowledgements(requests: DataFrame) -> DataFrame:
    """Return the requests that acknowledge a run log event, with the parsed event `id`."""
    return _parse_put_requests_with_id(requests, "/monitor/events/", "/ack", "id")


def get_request_id_range(requests: DataFrame) -> tuple[int, int] | None:
    """Return the minimum and maximum `request_id`, or None if there are no requests.

    IDs increase over time, so this range lets duplicate checks skip most of a large log.
    """
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    return None if min_id is None else (min_id, max_id)


def _parse_put_requests_with_id(
    requests: DataFrame, prefix: str, suffix: str, id_col: str
) -> DataFrame:
    return (
        requests.filter(f"method = 'PUT' AND startswith(endpoint, '{prefix}')")
        .withColumn(id_col, parse_number("endpoint", f"{prefix}([0-9]+){suffix}"))
        .filter(f"{id_col} IS NOT NULL")
    )
