"""Streaming ingestion of extracts and raw API requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stowage.plans.ingest.activity import RequestLog
from stowage.plans.ingest.run_reports import RunLog
from stowage.plans.ledger import Ledger
from stowage.plans.loading.spec import LoadSpec
from stowage.plans.loading.sync import TableSync
from stowage.plans.loading.tables import STREAMED_SERVICES
from stowage.streaming.job import CatalogProvider, StreamJob


class StreamSync(StreamJob):
    """Syncs a warehouse table from a stream, running one load per micro-batch.

    The later micro-batch wins, even if its change timestamp is older. A successful load logs an
    'ok' event. A failed load logs an 'error' event with `secrets` redacted and then fails the
    query, so that the micro-batch is replayed.
    """

    inputs = ("dms_services",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: LoadSpec = STREAMED_SERVICES,
        secrets: Iterable[str] = (),
    ):
        super().__init__(spark, path)
        self.sync = TableSync(spark, path, spec, secrets=secrets)

    def create_tables(self, empty_batch_df: DataFrame) -> None:
        self.sync.create_table(empty_batch_df)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.sync.load(batch_df, batch_label)

    def read(self) -> DataFrame:
        return self.sync.read()


class _StreamIngest(StreamJob):
    """Ingests raw requests into a log. The log itself drops duplicates, however late they arrive."""

    inputs = ("api_requests",)
    log_type: type[RequestLog] | type[RunLog]

    def __init__(self, spark: SparkSession, path: str, catalog: CatalogProvider):
        super().__init__(spark, path)
        self.catalog = catalog
        self.log = self.log_type(spark, path)

    def create_tables(self, empty_batch_df: DataFrame) -> None:
        self.log.create()

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.log.ingest(batch_df, self.catalog(), batch_label)

    def read(self) -> DataFrame:
        return self.log.table.read()


class StreamActivity(_StreamIngest):
    """Streams deduplicated requests into the request log."""

    log_type = RequestLog


class StreamRunEvents(_StreamIngest):
    """Streams deduplicated run reports into the run log and quarantines rejected ones."""

    log_type = RunLog


class StreamRequests(StreamJob):
    """Applies incoming requests to the ledger at `path`, using the currently stored catalog.

    Issuing or revoking a token therefore takes effect in the next micro-batch, without a restart.
    """

    inputs = ("api_requests",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ledger = Ledger(spark, path)

    def create_tables(self, empty_batch_df: DataFrame) -> None:
        """Do nothing, since the ledger creates its tables lazily."""

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.ledger.apply(batch_df)

    def read(self) -> DataFrame:
        """Return the request log, with `in_run_log` flagging requests that are also in the run log."""
        reports_df = self.ledger.client_events.read().selectExpr(
            "request_id", "true AS in_run_log"
        )
        requests_df = self.ledger.activity_log.read().join(
            reports_df, "request_id", "left"
        )
        return requests_df.fillna({"in_run_log": False})
