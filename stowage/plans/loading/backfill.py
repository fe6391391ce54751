"""Backfill historical data in bounded batches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stowage.operators.joins import null_safe_join, lookup_join, union_all
from stowage.operators.ordered import OrderedGroups
from stowage.plans.dealership import AGENCY_COL, CHANGE_TIME_COL
from stowage.plans.loading.spec import LoadSpec
from stowage.plans.loading.sync import TableSync, format_batch_label
from stowage.sources.scratch import materialize
from stowage.sources.stored_table import StoredTable

_PROGRESS_COLUMNS = (AGENCY_COL, "round_no", "rows_extracted", "watermark")


class Backfill:
    """Loads each agency's rows in change time order, about 1/`shares` of them per batch.

    Rows with the same change time stay in one batch, since a watermark can't distinguish them.
    Each batch commits its data and then its watermarks, and a new run resumes from the stored ones.
    A stored row keeps the `round_no` of the batch that inserted it.
    """

    def __init__(self, spark: SparkSession, path: str, spec: LoadSpec, shares: int = 8):
        backfill_spec = replace(
            spec,
            order_by=(CHANGE_TIME_COL, *spec.order_by),
            columns=spec.columns and (*spec.columns, "round_no"),
            fixed=(*spec.fixed, "round_no"),
        )
        self.sync = TableSync(spark, path, backfill_spec)
        self.watermarks = StoredTable(spark, f"{path}/watermarks")
        self.shares = shares

    def run(self, source: DataFrame) -> None:
        """Load all remaining rows that have a change time, for every agency."""
        timestamped = source.filter(col(CHANGE_TIME_COL).isNotNull())
        plan = self._plan(timestamped)
        progress = plan.select(*_PROGRESS_COLUMNS)
        self.watermarks.create(progress.schema)

        def commit_watermarks(round_no: int) -> None:
            self.watermarks.append(
                progress.filter(col("round_no") == round_no),
                format_batch_label(round_no),
            )

        pending = lookup_join(timestamped, plan, [AGENCY_COL]).filter(
            f"({CHANGE_TIME_COL} > previous_watermark) IS NOT FALSE AND {CHANGE_TIME_COL} <= watermark"
        )
        # Partition by batch up front to avoid a full scan of the source for every batch.
        partitioned = materialize(
            pending.select(*source.columns, "round_no"), partition_by="round_no"
        )
        self.sync.load_batches(partitioned, "round_no", commit_watermarks)

    def report(self) -> DataFrame:
        """Return rows extracted, the new watermark and table row count per agency and `round_no`."""
        insert_counts = self.sync.read().groupBy(AGENCY_COL, "round_no").count()
        running_total = F.sum("count").over(
            Window.partitionBy(AGENCY_COL).orderBy("round_no")
        )
        batches = null_safe_join(
            self.watermarks.read(), insert_counts, [AGENCY_COL, "round_no"], "left"
        )
        return batches.select(*_PROGRESS_COLUMNS, running_total.alias("table_rows"))

    def _plan(self, timestamped: DataFrame) -> DataFrame:
        """Compute each agency's remaining watermarks (at most `shares`) from change times alone.

        A batch ends at the change time that fills the agency's quota. Ties can push it over the
        quota, so each batch boundary depends on the previous one.
        """
        time_counts = timestamped.groupBy(AGENCY_COL, CHANGE_TIME_COL).agg(
            count("*").alias("tied")
        )
        ordered_counts = OrderedGroups.of(time_counts, [AGENCY_COL], [CHANGE_TIME_COL])
        batches = [materialize(self._starting_points(ordered_counts.rows))]
        boundaries = materialize(self._possible_stops(ordered_counts, batches[0]))
        for _ in range(self.shares):
            batch = (
                lookup_join(
                    boundaries, batches[-1].filter("taken < total"), [AGENCY_COL]
                )
                .filter(
                    "least(taken + quota, total) BETWEEN earlier + 1 AND earlier + tied"
                )
                .selectExpr(
                    AGENCY_COL,
                    "total",
                    "quota",
                    "round_no + 1 AS round_no",
                    "earlier + tied - taken AS rows_extracted",
                    "earlier + tied AS taken",
                    "watermark AS previous_watermark",
                    f"{CHANGE_TIME_COL} AS watermark",
                )
            )
            batches.append(materialize(batch))
        plan = union_all(batches[1:]).select(*_PROGRESS_COLUMNS, "previous_watermark")
        return materialize(plan.hint("rebalance"))

    def _starting_points(self, time_counts: DataFrame) -> DataFrame:
        """Return each agency's `total` rows, `quota`, stored `watermark` and rows `taken` so far."""
        if self.watermarks.last_load():
            by_agency = self.watermarks.read().groupBy(AGENCY_COL)
            latest_watermarks = by_agency.agg(F.max("watermark").alias("watermark"))
            time_counts = lookup_join(
                time_counts, latest_watermarks, [AGENCY_COL], "left"
            )
        else:
            time_counts = time_counts.withColumn(
                "watermark", lit(None).cast("timestamp_ntz")
            )
        num_completed = sum(
            load.mode == "append" and not load.level for load in self.watermarks.loads()
        )
        return time_counts.groupBy(AGENCY_COL, "watermark").agg(
            lit(num_completed).alias("round_no"),
            expr("sum(tied) AS total"),
            expr(f"(sum(tied) + {self.shares - 1}) div {self.shares} AS quota"),
            expr(f"sum(if({CHANGE_TIME_COL} <= watermark, tied, 0)) AS taken"),
            expr(
                f"least(sum(tied - 1), {self.shares} * max(tied - 1)) AS most_overshoot"
            ),
        )

    def _possible_stops(
        self, ordered_counts: OrderedGroups, initial_state: DataFrame
    ) -> DataFrame:
        """Return the candidate batch boundaries, each with its count of `earlier` rows.

        Candidates are the last change time and any that exceed a multiple of the quota by at most
        the maximum overshoot of all batches combined. This prunes most of a large agency's times.
        """
        cumulative = ordered_counts.preceding(earlier=(F.sum, col("tied"))).rows.fillna(
            0, "earlier"
        )
        is_near_quota = "(earlier + tied - taken) % quota < tied + most_overshoot"
        return (
            lookup_join(cumulative, initial_state, [AGENCY_COL])
            .filter(f"earlier >= taken AND ({is_near_quota} OR earlier + tied = total)")
            .select(*cumulative.columns)
        )
