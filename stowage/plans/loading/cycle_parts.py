"""Types and constants shared by a load cycle, its source and its warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Protocol, TypeVar
from zoneinfo import ZoneInfo

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from stowage.operators.keys import ResolvedKey, resolve_key
from stowage.plans.catalog.model import Catalog
from stowage.plans.dealership import CHANGE_TIME_COL, NATURAL_KEYS
from stowage.plans.security.redaction import describe_shared_failure
from stowage.sources.journal import Journal

Item, Result = TypeVar("Item"), TypeVar("Result")

RESERVED_PREFIX = "_"
"""Prefix of internal columns. Source columns may not use it, so data cannot spoof its tenant."""

GROUP = "_group_id"
COMPANY = "_company_id"
AGENCY_ID = "_agency_id"
TASK = "_task_id"
LINEAGE_COLUMNS = (GROUP, COMPANY, AGENCY_ID, TASK)
OBJECT_COLUMNS = ("object_id", "destination", "upsert_keys", "create_table_sql")
# Task columns that a cycle checkpoints. They contain no credentials.
PLAN_COLUMNS = (*LINEAGE_COLUMNS, *OBJECT_COLUMNS)
# Row metadata: position in the task's result, change time, whether an earlier run already read
# the row, and the lowercase names of the columns that the task returns.
POSITION = "_position"
CHANGED_AT = "_changed_at"
IS_REREAD = "_is_reread"
COLUMNS = "_columns"


class IncompleteLoadError(RuntimeError):
    """A load failed after possibly writing rows. Its cycle stays open for the next run."""


@dataclass(frozen=True)
class Changes:
    """A source's change timestamp `column` and the time `zone` of its clock."""

    column: str = CHANGE_TIME_COL
    zone: str = "UTC"

    def local(self, utc_time: datetime) -> datetime:
        """Convert a UTC time to the source's local time."""
        return (
            utc_time.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(self.zone))
            .replace(tzinfo=None)
        )


@dataclass(frozen=True)
class Cycle:
    """A load cycle at UTC time `at`. With `cuts_off`, later source table changes are excluded."""

    catalog: Catalog
    label: str
    folder: str
    at: datetime
    cuts_off: bool

    @property
    def spark(self) -> SparkSession:
        """The Spark session."""
        return self.catalog.agency_task.sparkSession

    def stored(self, step: str) -> DataFrame | None:
        """Read a step's checkpoint, if this run or an interrupted one has written it."""
        if (entry := self._steps.get(step)) is None:
            return None
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(f"{self.folder}/{entry['name']}")

    def store(
        self, step: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Checkpoint a step's result so that a resumed cycle continues from the same rows."""
        dir_name = uuid.uuid4().hex
        df.write.parquet(f"{self.folder}/{dir_name}", partitionBy=partition_by)
        self._steps.record(step, {"name": dir_name, "schema": df.schema.jsonValue()})
        return self.stored(step)

    def describe(self, error: BaseException) -> str:
        """Format an error message with all tenants' secrets redacted."""
        return describe_shared_failure(error, self.catalog.runnable_tasks)

    def in_parallel(
        self, func: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Apply `func` to each item in a thread pool so that their Spark jobs run concurrently."""
        with_session = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(8) as pool:
            futures = [pool.submit(with_session(func), item) for item in items]
        return [future.result() for future in futures]

    @cached_property
    def _steps(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/steps")


@dataclass(frozen=True)
class Extract:
    """The rows extracted by all tasks of one object, with warehouse column names.

    Attributes:
        rows: the source columns, then `LINEAGE_COLUMNS`, `POSITION`, `CHANGED_AT` and `IS_REREAD`.
        key: the columns that identify a row.
        partial: the columns that only some tasks return. If non-empty, `rows` includes `COLUMNS`.
        problems: the `TASK` and `problem` of tasks whose rows can't be loaded with the others.
    """

    rows: DataFrame
    key: ResolvedKey
    partial: Sequence[str] = ()
    problems: DataFrame | None = None

    @property
    def schema(self) -> StructType:
        """The schema of the source columns, excluding internal columns."""
        return StructType(
            [
                field
                for field in self.rows.schema
                if not field.name.startswith(RESERVED_PREFIX)
            ]
        )


class TaskSource(Protocol):
    """Extracts the rows of many tasks at once."""

    progress: str
    """The name of the task table column that tracks each task's progress."""

    def start(self, cycle: Cycle, tasks: DataFrame) -> DataFrame:
        """Read and stage the rows of the tasks that this source covers, and return those tasks.

        Adds `problem` (null on success) and `reached` (progress, if not derivable from the rows).
        """

    def extract(
        self,
        cycle: Cycle,
        kind: Row,
        tasks: DataFrame,
        stored_key: Sequence[str] | None,
    ) -> Extract | None:
        """Return one object's staged rows, or None if there are none to infer a schema from."""


class Warehouse(Protocol):
    """A load target with one table per group and object."""

    def stored_key(self, kind: Row) -> Sequence[str] | None:
        """Return the key columns of an object's existing tables, if known."""

    def target(
        self, kind: Row, extract: Extract
    ) -> tuple[StructType, dict[str, Column]]:
        """Return the target schema and the checks that rows must pass in addition to type checks."""

    def load(
        self, cycle: Cycle, kind: Row, tasks: DataFrame, extract: Extract
    ) -> DataFrame | None:
        """Write rows once per cycle, applying each task atomically in company and task id order.

        Returns the `TASK` and `problem` of tasks that failed individually. Any exception other
        than `IncompleteLoadError` means that nothing was written.
        """


def resolve_extract_key(kind: Row, columns: Sequence[str]) -> ResolvedKey:
    """Resolve an extract's key from the object's `upsert_keys` and `destination`."""
    natural_key = NATURAL_KEYS.get(kind.destination, ())
    return resolve_key(
        columns, (kind.upsert_keys or "").split(","), natural_key, strict=False
    )
