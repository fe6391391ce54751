"""Build and store the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from stowage.functions.text import decode_utf8, null_to_empty
from stowage.functions.times import MILLISECOND, interval_to_units
from stowage.plans.catalog.model import Catalog
from stowage.plans.catalog.tenants import resolve_identity
from stowage.plans.ingest.requests import (
    REQUEST_ID_LAYOUT,
    get_request_id_range,
    with_sender,
)
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import LoadReceipt

LOG_ENTRY_SCHEMA = """
    request_id BIGINT, created_at TIMESTAMP_NTZ, token STRING, group_name STRING,
    company_name STRING, method STRING, endpoint STRING, status_code INT, response_ms BIGINT,
    error_detail STRING, client_ip STRING"""


def build_log_entries(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Build a log entry for each raw request.

    A request whose handler crashed has no status and is logged as a 500. The response body is only
    kept for failed requests, because a successful response may contain credentials.
    """
    status = coalesce("status_code", lit(500))
    return resolve_identity(with_sender(requests), catalog).select(
        "request_id",
        col("finished_at").alias("created_at"),
        "token",
        null_to_empty("group_name").alias("group_name"),
        null_to_empty("company_name").alias("company_name"),
        "method",
        "endpoint",
        status.alias("status_code"),
        interval_to_units(expr("finished_at - started_at"), MILLISECOND).alias(
            "response_ms"
        ),
        when(status >= 400, null_to_empty(decode_utf8(col("response_body")))).alias(
            "error_detail"
        ),
        null_to_empty("client_ip").alias("client_ip"),
    )


class RequestLog:
    """A stored request log with idempotent ingestion: redelivered requests are logged only once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, f"{path}/table")

    def create(self) -> RequestLog:
        """Create the log table if it does not exist."""
        self.table.create(StructType.fromDDL(LOG_ENTRY_SCHEMA), REQUEST_ID_LAYOUT)
        return self

    def ingest(
        self, requests: DataFrame, catalog: Catalog, label: str | None = None
    ) -> LoadReceipt:
        """Append entries for requests that are not already in the log."""
        entries = build_log_entries(requests, catalog)
        return self.table.insert_missing(entries, label, get_request_id_range(requests))
