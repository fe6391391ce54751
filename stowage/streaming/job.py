"""Base classes for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowage.plans.catalog.model import Catalog
from stowage.sources.stored_table import StoredTable

CatalogProvider = Callable[[], Catalog]
"""Returns the current catalog. Jobs call it on every micro-batch to pick up catalog changes."""


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under `path`.

    Spark commits a micro-batch only after `apply` returns, and replays it with the same label after
    a failure. Table writes are idempotent per label, so every row takes effect exactly once.
    """

    inputs: tuple[str, ...]
    """Names of the dataset tables that the job reads as streams, in argument order."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint.

        Trigger at interval `every` if given; otherwise process the available data and stop.
        """
        stream_df = self.prepare(*streams)
        self.create_tables(self.spark.createDataFrame([], stream_df.schema))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"increment-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the single stream whose micro-batches are passed to `apply`."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def create_tables(self, empty_batch_df: DataFrame) -> None:
        """Create any missing tables so that the result is readable before data arrives."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""


class PartialAggregateJob(StreamJob):
    """A job that stores partial aggregates, which `combine` can merge in any order.

    Each micro-batch appends only its own partial aggregates, so late data updates an earlier total
    without a rewrite. The table is compacted periodically to keep reads cheap.
    """

    compact_after = 32

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.subtotals = StoredTable(spark, f"{path}/table", self.compact_after)

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates of one micro-batch."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates, preserving their columns."""

    def create_tables(self, empty_batch_df: DataFrame) -> None:
        self.subtotals.create(self.summarize(empty_batch_df).schema)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.subtotals.append(self.summarize(batch_df), batch_label)
        if self.subtotals.is_due_for_compaction():
            self.subtotals.replace(self.combine(self.subtotals.read()))

    def read(self) -> DataFrame:
        return self.combine(self.subtotals.read())
