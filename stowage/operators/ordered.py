"""Skew-resistant running totals, lag/lead values, row numbers and medians within groups.

A window partitioned by key sends all of a key's rows to one task, and a single busy tenant can
account for a third of a log. This module splits the sorted rows into fixed-size ranges, regardless
of group boundaries. Each window then spans only a group's rows within one range, and is seeded
with a single carry row that aggregates the group's earlier ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, isnull, lit, zeroifnull

from stowage.operators.joins import lookup_join
from stowage.sources.scratch import materialize

RunningAggregate = tuple[Callable[[str], Column], Column]
"""A function that can combine its own partial results (`F.sum`, `F.min`, `F.max`) and its input."""

_RANGE_COLUMN = "_stretch"
_IS_CARRY_COLUMN = "_is_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows that are grouped by `keys` and ordered by `order_by` within each group."""

    stretches: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        stretch_rows: int = 10_000,
    ) -> OrderedGroups:
        """Split sorted rows into ranges, materialized so the boundaries survive executor loss."""
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        range_id = expr(f"monotonically_increasing_id() div {stretch_rows}")
        return cls(
            materialize(sorted_df.withColumn(_RANGE_COLUMN, range_id)), keys, order_by
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, with all columns added so far."""
        return self.stretches.drop(_RANGE_COLUMN)

    def preceding(self, **totals: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the preceding rows in each group; null for a group's first row."""
        return self._accumulate(totals, asc)

    def following(self, **totals: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the following rows in each group; null for a group's last row."""
        return self._accumulate(totals, desc)

    def _accumulate(
        self, totals: dict[str, RunningAggregate], direction: Callable[[str], Column]
    ) -> OrderedGroups:
        def build_running_aggs(
            partition_by: Sequence[str], *sort_exprs: Column
        ) -> dict[str, Column]:
            window = Window.partitionBy(*partition_by).orderBy(*sort_exprs)
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: agg_fn(name).over(frame) for name, (agg_fn, _) in totals.items()
            }

        range_keys = [*self.keys, _RANGE_COLUMN]
        input_df = self.stretches.withColumns(
            {name: value for name, (_, value) in totals.items()}
        )
        carry_df = (
            input_df.groupBy(*range_keys)
            .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()))
            .withColumns(
                build_running_aggs(self.keys, direction(_RANGE_COLUMN))
                | {_IS_CARRY_COLUMN: lit(True)}
            )
        )
        accumulated_df = (
            input_df.unionByName(carry_df, allowMissingColumns=True)
            .withColumns(
                build_running_aggs(
                    range_keys, desc(_IS_CARRY_COLUMN), *map(direction, self.order_by)
                )
            )
            .filter(isnull(_IS_CARRY_COLUMN))
            .drop(_IS_CARRY_COLUMN)
        )
        return replace(self, stretches=accumulated_df)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = (
        OrderedGroups.of(df, keys, order_by)
        .preceding(**{output_column: (F.sum, lit(1))})
        .rows
    )
    return counted_df.withColumn(output_column, zeroifnull(output_column) + 1)


def compute_lower_medians(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's `size` and exact `median`, the value at position ceil(size / 2).

    Each row is weighted by the frequency in `weight_col`.
    """
    groups = OrderedGroups.of(
        histogram_df.select(*keys, value_col, weight_col), keys, [value_col]
    )
    sizes_df = groups.rows.groupBy(*keys).agg(F.sum(weight_col).alias("size"))
    cumulative_df = groups.preceding(_before=(F.sum, col(weight_col))).rows
    return (
        lookup_join(cumulative_df, sizes_df, keys)
        .filter("2 * nvl(_before, 0) < size")
        .groupBy(*keys, "size")
        .agg(F.max(value_col).alias("median"))
    )
