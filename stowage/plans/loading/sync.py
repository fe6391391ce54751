"""End-to-end load of one table: rename, clean, validate, deduplicate, write and report."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, min_by, struct
from pyspark.sql.types import StructType

from stowage.functions.masking import format_redacted_error
from stowage.functions.text import fold_case_and_accents
from stowage.operators import schema
from stowage.operators.cleaning import clean_cells
from stowage.operators.columns import canonicalize_columns, quote
from stowage.operators.constraints import first_failed_check, primary_key_checks
from stowage.operators.definitions import parse_table_schema
from stowage.operators.keys import ID, resolve_key
from stowage.operators.merge import last_per_key, aggregate_per_key
from stowage.plans.dealership import BATCH_COL
from stowage.plans.loading.spec import LoadSpec
from stowage.sources.journal import Journal
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import (
    TEMP_COLUMN_PREFIX,
    TableLayout,
    Metrics,
    LoadReceipt,
    Table,
    drop_temp_columns,
)

log = logging.getLogger(__name__)

_BATCH_COL = f"{TEMP_COLUMN_PREFIX}batch"
_REJECTED_BY_COL = f"{TEMP_COLUMN_PREFIX}refused_by"
_COUNT_EXPRS = ("count(1) AS extracted", f"count({_REJECTED_BY_COL}) AS refused")
_FOLDED_COL = "_folded"
_EVENT_SCHEMA = """
    created_at TIMESTAMP_NTZ, event_type STRING, detail STRING, label STRING, rows_extracted BIGINT,
    rows_refused BIGINT, rows_duplicate BIGINT, rows_loaded BIGINT, added_columns ARRAY<STRING>"""


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one batch. Upserted rows count as loaded even if they changed nothing."""

    label: str
    rows_extracted: int = 0
    rows_refused: int = 0
    rows_duplicate: int = 0
    rows_loaded: int = 0
    added_columns: list[str] = field(default_factory=list)


def list_batch_numbers(extracts: DataFrame, batch_column: str = BATCH_COL) -> list[Any]:
    """Return the distinct batch numbers in load order, one for each load to run."""
    return sorted(row[0] for row in extracts.select(batch_column).distinct().collect())


def format_batch_label(batch_number: Any) -> str:
    """Return the load label for a batch number."""
    return f"batch-{batch_number}"


class TableSync:
    """Loads batches into one warehouse table idempotently, so it is safe to restart at any point.

    A batch's data is published first, then its progress is recorded, then its event is logged.
    Completed steps are skipped, so a label must always identify the same rows.
    An extract is read more than once, so `materialize` it if it comes from a live database.

    Args:
        spark: the Spark session.
        path: the base directory for the table, quarantine, progress and events.
        spec: the load configuration.
        table: the target table. Defaults to Parquet files under `path`.
        totals: control totals computed over the whole table after each batch, for its event.
        secrets: strings to redact from error events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: LoadSpec,
        table: Table | None = None,
        totals: Metrics | None = None,
        secrets: Iterable[str] = (),
    ):
        self.spec = spec
        self.table = table or StoredTable(spark, f"{path}/table")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")
        self.progress = Journal(spark, f"{path}/progress")
        self.events = Journal(spark, f"{path}/events")
        self._totals = [total.alias(name) for name, total in (totals or {}).items()]
        self._secrets = list(secrets)
        self._order = [
            f"{TEMP_COLUMN_PREFIX}order_{index}" for index in range(len(spec.order_by))
        ]

    def load(
        self,
        extract: DataFrame,
        label: str,
        after_publish: Callable[[], Any] | None = None,
    ) -> LoadReport:
        """Load one batch. `after_publish` runs after the write, before progress is recorded."""
        if not extract.columns:
            return LoadReport(label)
        with self._logging_failure(label):
            df, layout = self._prepare(extract)
            if report := self.finished(label):
                return report
            return self._load(
                df, layout, label, df.selectExpr(*_COUNT_EXPRS).first(), after_publish
            )

    def load_batches(
        self,
        extracts: DataFrame,
        batch_column: str = BATCH_COL,
        after_publish: Callable[[Any], Any] | None = None,
    ) -> list[LoadReport]:
        """Load batches in `batch_column` order, stopping at the first failure.

        `after_publish` is called with each batch number after the batch is published and before
        its progress is recorded.
        """
        with self._logging_failure("setup"):
            df, layout = self._prepare(
                extracts.withColumn(_BATCH_COL, col(batch_column))
            )
            # This collects only one row of counts per batch to the driver.
            batch_counts = sorted(
                df.groupBy(_BATCH_COL).agg(*map(expr, _COUNT_EXPRS)).collect()
            )
        reports = []
        for counts in batch_counts:
            batch_number = counts[_BATCH_COL]
            label = format_batch_label(batch_number)
            callback = after_publish and partial(after_publish, batch_number)
            with self._logging_failure(label):
                batch_df = df.filter(col(_BATCH_COL) == batch_number)
                reports.append(self._load(batch_df, layout, label, counts, callback))
        return reports

    def finished(self, label: str) -> LoadReport | None:
        """Return the batch's report if all steps are complete, so its rows need not be reread."""
        return LoadReport(**self.progress.get(label)) if label in self.events else None

    def create_table(self, extract: DataFrame) -> None:
        """Create the table for this extract's schema if it doesn't exist, without loading rows."""
        self._prepare(extract)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        df = self.table.read()
        if self.spec.fold_keys:
            return df.drop(*(name for name in df.columns if name.endswith(_FOLDED_COL)))
        return df

    def read_events(self) -> DataFrame:
        """Return an 'ok' event per batch, with its report and totals, and an 'error' per failure."""
        totals_schema = (
            self.table.read().agg(*self._totals).schema if self._totals else []
        )
        return self.events.read(
            StructType([*StructType.fromDDL(_EVENT_SCHEMA), *totals_schema])
        )

    def _prepare(self, extract: DataFrame) -> tuple[DataFrame, TableLayout]:
        """Create the table if needed. Return the rows, with any rejection reason, and the layout."""
        spec = self.spec
        df, keys = self._shape(extract)
        string_keys = [
            name for name, dtype in df.dtypes if name in keys and dtype == "string"
        ]
        folded_cols = {key: key + _FOLDED_COL for key in string_keys if spec.fold_keys}
        for key, folded_col in folded_cols.items():
            df = df.withColumn(folded_col, fold_case_and_accents(quote(key)))
        incoming_schema = drop_temp_columns(df).schema
        layout = TableLayout(
            keys=[folded_cols.get(key, key) for key in keys],
            fixed=[*spec.fixed, *folded_cols],
            generated_id=spec.generate_id
            and ID not in map(str.lower, incoming_schema.names),
        )
        declared_schema = (
            parse_table_schema(spec.definition, spec.table) or incoming_schema
        )
        undeclared_fields = schema.find_missing_columns(
            declared_schema, incoming_schema
        )
        self.table.create(StructType([*declared_schema, *undeclared_fields]), layout)

        table_schema = self.table.schema
        checks = (
            primary_key_checks(incoming_schema, keys)
            if spec.primary_key and keys
            else {}
        )
        checks |= schema.build_type_checks(incoming_schema, table_schema) | dict(
            spec.checks
        )
        return df.withColumn(
            _REJECTED_BY_COL, first_failed_check(checks)
        ), layout.spelled_as(table_schema)

    def _shape(self, extract: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the extract with normalized names, values and types, and its key columns."""
        spec = self.spec
        order_cols = {
            alias: col(quote(name)) for alias, name in zip(self._order, spec.order_by)
        }
        df = canonicalize_columns(
            extract.withColumns(order_cols), spec.table, spec.synonyms
        )
        temp_cols = [name for name in df.columns if name.startswith(TEMP_COLUMN_PREFIX)]
        if spec.columns is not None:
            df = df.select(*map(quote, spec.columns), *temp_cols)
        data_cols = [name for name in df.columns if name not in temp_cols]
        key = resolve_key(data_cols, spec.keys, spec.natural_key, spec.strict_keys)
        if key.drops_source_id:
            df = df.drop(ID)
        cleaned_df = clean_cells(df, spec.cleaning, data_cols)
        return schema.conform_types(cleaned_df, spec.types, keep=temp_cols), key.columns

    def _load(
        self,
        df: DataFrame,
        layout: TableLayout,
        label: str,
        counts: Row,
        after_publish: Callable[[], Any] | None,
    ) -> LoadReport:
        if saved_report := self.progress.get(label):
            report = LoadReport(**saved_report)
        else:
            if counts.refused:
                self._set_aside(df.filter(isnotnull(_REJECTED_BY_COL)), label)
            receipt = self._store(df.filter(isnull(_REJECTED_BY_COL)), layout, label)
            report = LoadReport(
                label=label,
                rows_extracted=counts.extracted,
                rows_refused=counts.refused,
                rows_duplicate=counts.extracted - counts.refused - receipt.rows,
                rows_loaded=receipt.rows,
                added_columns=receipt.added_columns,
            )
            if after_publish is not None:
                after_publish()
            self.progress.record(label, asdict(report))
        if label not in self.events:
            totals = (
                self.table.read().agg(*self._totals).first().asDict()
                if self._totals
                else {}
            )
            detail = f"{report.rows_loaded} rows loaded into {self.spec.table}"
            self._log_event(label, "ok", detail, asdict(report) | totals)
            log.info("%s: %s", self.spec.table, report)
        return report

    def _set_aside(self, rejected_df: DataFrame, label: str) -> None:
        """Quarantine rejected rows as strings, since their types may have caused the rejection."""
        df = rejected_df.withColumnRenamed(_REJECTED_BY_COL, "refused_by")
        string_cols = {name: col(quote(name)).cast("string") for name in df.columns}
        self.quarantine.append(df.withColumns(string_cols), label)

    def _store(self, df: DataFrame, layout: TableLayout, label: str) -> LoadReceipt:
        """Append if there is no key, insert new keys if no column is updatable, or else upsert."""
        # Casting to the table's types can make keys equal, so cast before deduplicating.
        df = schema.align_to_schema(
            df.drop(_BATCH_COL, _REJECTED_BY_COL), self.table.schema
        )
        if not layout.keys:
            return self.table.append(df, label)
        first_value_aggs = {
            name: min_by(quote(name), struct(*self._order, quote(name)))
            for name in layout.fixed
            if name + _FOLDED_COL in layout.keys
        }
        if first_value_aggs:
            latest_df = aggregate_per_key(
                df, layout.keys, self._order, first_value_aggs
            )
        else:
            latest_df = last_per_key(
                df, layout.keys, self._order, not self.spec.order_is_unique
            )
        if set(df.columns) <= {*layout.keys, *layout.fixed, *self._order}:
            return self.table.insert_missing(latest_df, label)
        return self.table.upsert(latest_df, label)

    @contextmanager
    def _logging_failure(self, label: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            name = f"{label}-{uuid.uuid4().hex}"
            detail = format_redacted_error(error, self._secrets)
            self._log_event(name, "error", detail, asdict(LoadReport(label)))
            raise

    def _log_event(
        self, name: str, event_type: str, detail: str, extra_fields: dict[str, Any]
    ) -> None:
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        event = {"created_at": now, "event_type": event_type, "detail": detail}
        self.events.record(name, event | extra_fields)
