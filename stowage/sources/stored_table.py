"""Parquet tables with atomic, incremental batch loads.

Plain Parquet does not support updates, and appends are visible while still in progress. Each load
therefore writes to its own directory and is then committed by a receipt that references it:

- Readers only follow receipts, so they never see a partial or abandoned load.
- Labeled loads are idempotent, so replaying a batch is a no-op.
- Upserts are merge-on-read and write only the batch, regardless of table size. Once pending upserts
  reach a significant fraction of the table, it is compacted with a full rewrite.
- Appends use tiered compaction, 12 loads per level by default, and each receipt lists the live
  loads. The time to open a table therefore does not grow with its history.

A table supports one writer at a time. This module never deletes data: a retention job can call
`live_folders` to find the directories that are still in use.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from stowage.operators.columns import quote
from stowage.operators.joins import null_safe_join
from stowage.operators.keys import ID
from stowage.operators.merge import (
    VERSION_COLUMN,
    merge_versions,
    find_new_rows,
    with_generated_ids,
)
from stowage.operators.schema import align_to_schema, find_missing_columns, storage_type
from stowage.sources.journal import Journal
from stowage.sources.table import TableLayout, Metrics, LoadReceipt, drop_temp_columns

_ATTEMPT_COL = "_attempt"
_SHARD_COL = "_shard"
# Salts each shard to reduce skew from very large tenants. AQE coalesces or splits these further.
_WRITERS_PER_SHARD = 8
# Upserts up to this fraction of the table are joined to it, so unchanged rows skip the merge.
_SMALL_CHANGE_RATIO = 0.05
# Beyond this many pending loads, file listing is too slow no matter how small they are.
_MAX_PENDING_LOADS = 1000
# Label lookups scan this many recent loads. Older loads are found through the label index.
_MAX_UNINDEXED_LOADS = 8

Span = tuple[int, int]
"""A load's minimum and maximum value in a column that increases over time."""

_UNBOUNDED_SPAN = (-(2**63), 2**63 - 1)
EMPTY_SPAN = _UNBOUNDED_SPAN[::-1]


@dataclass(frozen=True)
class StoredLoad(LoadReceipt):
    """A load receipt with the load's location, its columns and the resulting table schema.

    `metrics` are observed in the write stage, which avoids a second pass and counts retried tasks
    only once. `live` lists the numbers of the loads that make up the table after this one. `level`
    is the compaction level: how many times the load's rows have been merged with other appends.
    """

    metrics: dict[str, Any]
    number: int
    mode: str
    folder: str
    columns: list[str]
    schema: dict[str, Any]
    live: list[int]
    level: int
    last_id: int

    @property
    def span(self) -> Span:
        """The load's min/max range, or an unbounded range if none was recorded."""
        return self.metrics.get("lowest", _UNBOUNDED_SPAN[0]), self.metrics.get(
            "highest", _UNBOUNDED_SPAN[1]
        )


class StoredTable:
    """A `Table` stored as Parquet files under `path`. Key comparisons are null-safe.

    If `create` is not called, the first load creates the table without a key.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 12):
        self.spark = spark
        self.path = path
        self.compact_after = compact_after
        self._journal = Journal(spark, f"{path}/receipts")
        self._definition: dict[str, Any] | None = None
        self._labels = Journal(spark, f"{path}/labels")
        self._loads: dict[int, StoredLoad] = {}

    def exists(self) -> bool:
        """Return whether the table has been created."""
        self._definition = self._definition or self._journal.get("definition")
        return self._definition is not None

    def create(
        self, schema: StructType, layout: TableLayout = TableLayout()
    ) -> StoredTable:
        """Create an empty table if none exists. An existing table keeps its data and schema."""
        if not self.exists():
            id_schema = StructType(
                [StructField(ID, LongType())] if layout.generated_id else []
            )
            table_schema = StructType(
                [*id_schema, *find_missing_columns(id_schema, schema)]
            )
            layout = layout.spelled_as(table_schema)
            definition = {"schema": table_schema.jsonValue(), "layout": asdict(layout)}
            self._journal.record("definition", definition)
        elif _lowercase_names(layout.keys) != _lowercase_names(self.layout.keys):
            raise ValueError(
                f"{self.path} is keyed on {self.layout.keys}, not on {layout.keys}."
            )
        return self

    @property
    def layout(self) -> TableLayout:
        """The layout that the table was created with."""
        return TableLayout(**self._defined("layout"))

    @property
    def schema(self) -> StructType:
        """The current table schema, with declared column types."""
        return self._schema_after(self.last_load())

    def last_load(self) -> StoredLoad | None:
        """Return the latest committed load, or None if there are no loads."""
        number = self._journal.last_number(max(self._loads, default=0))
        return self._numbered(number) if number else None

    def loads(self) -> list[StoredLoad]:
        """Return the full history of committed loads, oldest first."""
        latest = self.last_load()
        return (
            [self._numbered(number) for number in range(1, latest.number + 1)]
            if latest
            else []
        )

    def load_before(self, label: str) -> StoredLoad | None:
        """Return the load preceding `label`, or the latest load if `label` is not committed yet."""
        if (load := self.receipt(label)) is None:
            return self.last_load()
        return self._numbered(load.number - 1) if load.number > 1 else None

    def receipt(self, label: str) -> StoredLoad | None:
        """Return the receipt of the committed load with this label, or None."""
        latest = self.last_load()
        cached_load = next(
            (load for load in self._loads.values() if load.label == label), None
        )
        if cached_load or latest is None:
            return cached_load
        if latest.number > _MAX_UNINDEXED_LOADS and (
            entry := self._labels.get(_hash_label(label))
        ):
            return self._numbered(entry["number"])
        recent_loads = map(
            self._numbered, range(latest.number, 0, -1)[:_MAX_UNINDEXED_LOADS]
        )
        return next((load for load in recent_loads if load.label == label), None)

    def live_folders(self) -> list[str]:
        """Return the data directories referenced by the current snapshot."""
        return [f"{self.path}/{load.folder}" for load in self._live(self.last_load())]

    def append(
        self, rows: DataFrame, label: str | None = None, metrics: Metrics | None = None
    ) -> StoredLoad:
        """Append all rows. Raises `ValueError` if a keyed table would end up with duplicate keys."""
        receipt = self._load("append", rows, label, metrics, check_keys=True)
        self._merge_appends()
        return receipt

    def replace(
        self, rows: DataFrame, label: str | None = None, metrics: Metrics | None = None
    ) -> StoredLoad:
        """Overwrite the table with `rows`, which may be derived from the table itself.

        Raises `ValueError` if the table is keyed and `rows` contains duplicate keys.
        """
        return self._load("replace", rows, label, metrics, check_keys=True)

    def upsert(
        self, rows: DataFrame, label: str | None = None, metrics: Metrics | None = None
    ) -> StoredLoad:
        """Insert new keys and, for existing keys, update the columns present in `rows`.

        Keys must be unique within `rows`.
        """
        self._require_columns(rows, self.layout.keys)
        receipt = self._load("upsert", rows, label, metrics)
        if self.is_due_for_compaction():
            self.compact()
        return receipt

    def unseen(
        self, rows: DataFrame, span: Span | None = None, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per key that is not yet in the table. `on` overrides the key columns.

        If the first key column is numeric and increases over time, pass its min and max in `rows`
        as `span` to skip loads whose range does not overlap.
        """
        on = on or self.layout.keys
        latest = self.last_load()
        self._require_columns(rows, on)
        loads, span_filter = self._live(latest), None
        if span is not None:
            loads = [
                load
                for load in loads
                if load.span[0] <= span[1] and load.span[1] >= span[0]
            ]
            span_filter = col(quote(on[0])).between(*span)
        schema = self._schema_after(latest)
        return find_new_rows(
            self._scan(loads, schema, span_filter), align_to_schema(rows, schema), on
        )

    def insert_missing(
        self,
        rows: DataFrame,
        label: str | None = None,
        span: Span | None = None,
        on: Sequence[str] | None = None,
    ) -> StoredLoad:
        """Append the rows returned by `unseen`, and record `span` for data skipping."""
        receipt = self._load(
            "append", self.unseen(rows, span, on), label, span and span_metrics(span)
        )
        self._merge_appends()
        return receipt

    def is_due_for_compaction(self) -> bool:
        """Return whether at least `compact_after` loads are pending and justify a full rewrite.

        The size check keeps frequent small batches from rewriting a large table every few minutes.
        """
        loads = self._live(self.last_load())
        base_loads = [load for load in loads[:1] if not load.level]
        pending_loads = loads[len(base_loads) :]
        batch_count = sum(self.compact_after**load.level for load in pending_loads)
        needs_rewrite = (
            not _are_changes_small(pending_loads, base_loads)
            or len(pending_loads) >= _MAX_PENDING_LOADS
        )
        return batch_count >= self.compact_after and needs_rewrite

    def compact(self) -> StoredLoad:
        """Rewrite the whole table so that reads become a plain scan of one directory."""
        return self._load(
            "replace",
            self.read(),
            None,
            _merge_span_metrics(self._live(self.last_load())),
        )

    def read(self, through: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the load labeled `through`."""
        return self._content(
            self.last_load() if through is None else self._published(through)
        )

    def read_tenant(self, tenant: Any) -> DataFrame:
        """Read one tenant's current rows, pruning to its shard and skipping data by sort order."""
        tenant_col = self.layout.tenant
        if tenant_col is None:
            raise ValueError(f"{self.path} is not arranged by tenant.")
        tenant_value = lit(tenant).cast(storage_type(self.schema[tenant_col].dataType))
        shard_filter = col(_SHARD_COL) == self._shard_of(tenant_value)
        return self._content(
            self.last_load(),
            shard_filter & col(quote(tenant_col)).eqNullSafe(tenant_value),
        )

    def read_load(self, label: str) -> DataFrame:
        """Read the rows written by a single load."""
        load = self._published(label)
        return self._scan([load] if load.rows else [], self._schema_after(load)).drop(
            VERSION_COLUMN
        )

    def _load(
        self,
        mode: str,
        rows: DataFrame,
        label: str | None,
        metrics: Metrics | None,
        check_keys: bool = False,
        merges: Sequence[StoredLoad] = (),
    ) -> StoredLoad:
        if label is not None and (existing_receipt := self.receipt(label)):
            return existing_receipt
        if not self.exists():
            self.create(drop_temp_columns(rows).schema)
        latest, layout = self.last_load(), self.layout
        number, last_id = (latest.number + 1, latest.last_id) if latest else (1, 0)
        table_schema = self._schema_after(latest)
        rows = self._arranged(align_to_schema(rows, table_schema))
        has_generated_keys = (
            layout.generated_id and ID in layout.keys and ID not in rows.columns
        )
        metric_exprs = [metric.alias(name) for name, metric in (metrics or {}).items()]
        if layout.generated_id:
            rows = self._with_ids(rows, mode == "replace" or bool(merges), last_id)
            metric_exprs.append(F.max(ID).alias("last_id"))
        observation = Observation()
        rows = rows.observe(observation, expr("count(1) AS rows"), *metric_exprs)
        rows = drop_temp_columns(rows)

        folder = (
            f"data/{VERSION_COLUMN}={number}/{_ATTEMPT_COL}=a{uuid.uuid4().hex[:12]}"
        )
        self._write(rows, f"{self.path}/{folder}")

        observed_metrics = dict(observation.get)
        row_count = observed_metrics.pop("rows")
        batch_schema = StructType(
            [field for field in rows.schema if field.name != _SHARD_COL]
        )
        new_fields = find_missing_columns(table_schema, batch_schema)
        retained_loads = (
            []
            if mode == "replace"
            else [prior for prior in self._live(latest) if prior not in merges]
        )
        load = StoredLoad(
            label=label or f"{mode}-{number}",
            rows=row_count,
            added_columns=[field.name for field in new_fields],
            last_id=max(last_id, observed_metrics.pop("last_id", None) or 0),
            metrics=observed_metrics,
            number=number,
            mode=mode,
            folder=folder,
            columns=batch_schema.names,
            schema=StructType([*table_schema, *new_fields]).jsonValue(),
            live=[prior.number for prior in retained_loads]
            + ([number] if row_count else []),
            level=merges[0].level + 1 if merges else 0,
        )
        if check_keys and row_count and layout.keys and not has_generated_keys:
            self._refuse_repeated_keys([*retained_loads, load])
        self._publish(load)
        return self._numbered(number)

    def _publish(self, load: StoredLoad) -> None:
        """Index the label of the load leaving the recent window, then commit the new receipt."""
        if load.number > _MAX_UNINDEXED_LOADS:
            load_to_index = self._numbered(load.number - _MAX_UNINDEXED_LOADS)
            if _hash_label(load_to_index.label) not in self._labels:
                self._labels.record(
                    _hash_label(load_to_index.label), {"number": load_to_index.number}
                )
        self._journal.record(str(load.number), asdict(load))

    def _refuse_repeated_keys(self, loads: Sequence[StoredLoad]) -> None:
        df = self._scan(loads, self._schema_after(loads[-1]))
        key_counts_df = df.groupBy(*map(quote, self.layout.keys)).agg(
            count("*").alias("_rows")
        )
        if not key_counts_df.filter("_rows > 1").isEmpty():
            raise ValueError(
                f"{self.path} would hold a value of {self.layout.keys} twice."
            )

    def _merge_appends(self) -> None:
        """Compact the last `compact_after` loads while they are all appends at the same level."""
        while True:
            latest = self.last_load()
            recent_loads = self._live(latest)[-self.compact_after :]
            mergeable_loads = [
                load
                for load in recent_loads
                if (load.mode, load.level) == ("append", latest.level)
            ]
            if len(mergeable_loads) < max(self.compact_after, 2):
                return
            df = self._scan(recent_loads, self._schema_after(latest)).drop(
                VERSION_COLUMN
            )
            self._load(
                "append",
                df,
                None,
                _merge_span_metrics(recent_loads),
                merges=recent_loads,
            )

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, partitionBy=_SHARD_COL if self.layout.tenant else None)

    def _with_ids(self, rows: DataFrame, is_rewrite: bool, last_id: int) -> DataFrame:
        """Assign an increasing surrogate ID to each row. Existing keys keep their original ID."""
        if ID not in rows.columns:
            return with_generated_ids(rows, ID, after=last_id)
        if not is_rewrite and ID not in self.layout.keys:
            raise ValueError(
                f"{self.path} generates its ids, but the load brings its own."
            )
        return rows

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.layout.tenant is None:
            return rows
        tenant = col(quote(self.layout.tenant))
        salt = spark_partition_id() % _WRITERS_PER_SHARD
        return (
            rows.withColumns({_SHARD_COL: self._shard_of(tenant), "_writer": salt})
            .hint("rebalance", _SHARD_COL, "_writer")
            .drop("_writer")
            .sortWithinPartitions(_SHARD_COL, tenant)
        )

    def _shard_of(self, tenant: Column) -> Column:
        return pmod(xxhash64(tenant), self.layout.shards).cast("int")

    def _content(
        self, as_of: StoredLoad | None, predicate: Column | None = None
    ) -> DataFrame:
        """Build the snapshot as of a load. Change volume affects the query plan, not the result."""
        layout = self.layout
        schema = self._schema_after(as_of)
        loads = self._live(as_of)
        base_loads, delta_loads = loads[:1], loads[1:]
        if all(load.mode != "upsert" for load in delta_loads):
            return self._scan(loads, schema, predicate).drop(VERSION_COLUMN)

        def apply_upserts(versions_df: DataFrame) -> DataFrame:
            columns_by_version = {load.number: load.columns for load in loads}
            immutable_cols = (
                [*layout.fixed, ID] if layout.generated_id else layout.fixed
            )
            return merge_versions(
                versions_df,
                layout.keys,
                columns_by_version,
                immutable_cols,
                base_loads[0].number,
            )

        if not _are_changes_small(delta_loads, base_loads):
            return apply_upserts(self._scan(loads, schema, predicate))
        base_df, delta_df = (
            self._scan(group, schema, predicate) for group in (base_loads, delta_loads)
        )
        changed_keys_df = delta_df.select(*map(quote, layout.keys))
        unchanged_df = null_safe_join(
            base_df, changed_keys_df, layout.keys, "left_anti"
        ).drop(VERSION_COLUMN)
        matched_df = null_safe_join(base_df, changed_keys_df, layout.keys, "left_semi")
        return unchanged_df.unionByName(apply_upserts(matched_df.unionByName(delta_df)))

    def _scan(
        self,
        loads: Sequence[StoredLoad],
        schema: StructType,
        predicate: Column | None = None,
    ) -> DataFrame:
        read_schema = StructType(
            [StructField(field.name, storage_type(field.dataType)) for field in schema]
        )
        read_schema.add(VERSION_COLUMN, "integer")
        if not loads:
            return self.spark.createDataFrame([], read_schema).limit(0)
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/data"
        )
        df = reader.parquet(*(f"{self.path}/{load.folder}" for load in loads))
        return (df if predicate is None else df.filter(predicate)).drop(
            _ATTEMPT_COL, _SHARD_COL
        )

    def _schema_after(self, load: StoredLoad | None) -> StructType:
        return StructType.fromJson(load.schema if load else self._defined("schema"))

    def _numbered(self, number: int) -> StoredLoad:
        if number not in self._loads:
            self._loads[number] = StoredLoad(**self._journal.get(str(number)))
        return self._loads[number]

    def _live(self, as_of: StoredLoad | None) -> list[StoredLoad]:
        return [self._numbered(number) for number in as_of.live] if as_of else []

    def _defined(self, section: str) -> dict[str, Any]:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self._definition[section]

    def _published(self, label: str) -> StoredLoad:
        if load := self.receipt(label):
            return load
        raise KeyError(f"{self.path} has no load labelled {label!r}.")

    def _require_columns(self, rows: DataFrame, keys: Sequence[str]) -> None:
        if not keys or not _lowercase_names(keys) <= _lowercase_names(rows.columns):
            raise ValueError(
                f"The columns {rows.columns} can't be matched on the key {keys}."
            )


def span_metrics(span: Span) -> Metrics:
    """Build the metrics that record a load's min/max range."""
    return {"lowest": lit(span[0]), "highest": lit(span[1])}


def _merge_span_metrics(loads: Sequence[StoredLoad]) -> Metrics:
    lower_bounds, upper_bounds = zip(EMPTY_SPAN, *(load.span for load in loads))
    return span_metrics((min(lower_bounds), max(upper_bounds)))


def _hash_label(label: str) -> str:
    return hashlib.sha256(label.encode()).hexdigest()


def _are_changes_small(
    delta_loads: Sequence[StoredLoad], base_loads: Sequence[StoredLoad]
) -> bool:
    delta_count, base_count = (
        sum(load.rows for load in group) for group in (delta_loads, base_loads)
    )
    return delta_count <= _SMALL_CHANGE_RATIO * base_count


def _lowercase_names(names: Sequence[str]) -> set[str]:
    return {name.lower() for name in names}
