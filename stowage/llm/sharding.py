"""Balance shards with longest-processing-time-first (LPT) scheduling.

Each group, largest first, is assigned to the least-loaded shard. Groups of equal size are
interchangeable, so the shard heap processes a histogram of sizes and only determines how many
groups of each size a shard receives. Each group then derives its shard from its rank among groups
of that size. This is equivalent to running the heap over all groups, but T bytes of data have at
most sqrt(2T) distinct sizes (14 million for 100 TB), and these are streamed through the heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from stowage.llm.documents import (
    DOCUMENT_KEY,
    join_annotations,
    select_with_key,
    null_to_empty,
)
from stowage.operators.joins import null_safe_join, lookup_join, union_all
from stowage.operators.ordered import with_row_number
from stowage.sources.scratch import materialize


class ShardHeap:
    """A min-heap of shards, ordered by load and then by shard index."""

    def __init__(self, shards: int):
        if shards < 1:
            raise ValueError("There must be at least one shard.")
        self._heap = [(0, shard) for shard in range(shards)]

    def place(self, size: int, num_groups: int) -> list[int]:
        """Greedily assign `num_groups` groups of the given size and return the count per shard."""
        counts = [0] * len(self._heap)
        if size == 0:
            counts[self._heap[0][1]] = num_groups
        elif num_groups > len(counts):
            # Water-filling: compute the target load and bulk-assign all groups that fit under it.
            cumulative_loads = accumulate(sorted(load for load, _ in self._heap))
            target_load = min(
                (num_groups * size + load) // n
                for n, load in enumerate(cumulative_loads, 1)
            )
            for load, shard in self._heap:
                counts[shard] = max(target_load - load, 0) // size
            self._heap = sorted(
                (load + counts[shard] * size, shard) for load, shard in self._heap
            )
        for _ in range(num_groups - sum(counts)):
            load, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, shard))
            counts[shard] += 1
        return counts


def assign_shards(
    documents: DataFrame,
    shards: int,
    group: Column | None = None,
    size: Column | None = None,
    **extra_cols: Column,
) -> DataFrame:
    """Assign each row a `shard` and a zero-based `slot` within that shard.

    Returns the `DOCUMENT_KEY` columns, `size`, `extra_cols`, `shard` and `slot`.

    Rows with the same `group` value get the same shard and consecutive slots. By default, rows are
    grouped by text, with null treated as empty. `size` defaults to the text's UTF-8 byte length
    plus 1, and a null or negative size counts as 0. Ties are broken by group hash and then by ID,
    regardless of partitioning. Duplicate rows each get their own slot. The maximum shard load is at
    most 4/3 of the optimum.
    """
    group = null_to_empty(col("text") if group is None else group.cast("string"))
    size = octet_length(null_to_empty()) + 1 if size is None else greatest(size, lit(0))
    members = materialize(
        select_with_key(
            documents,
            group=unhex(sha2(group, 256)),
            size=size.cast("long"),
            **extra_cols,
        )
    )
    groups = materialize(
        members.groupBy("group").agg(F.sum("size").alias("group_size"))
    )
    ranked = with_row_number(groups, ["group_size"], ["group"], "rank")
    shard = F.size(F.filter("last_ranks", lambda last_rank: last_rank < col("rank")))
    group_shards = null_safe_join(
        ranked, _schedule_groups(groups, shards), ["group_size"]
    ).select("group", shard.alias("shard"))
    assigned = materialize(lookup_join(members, group_shards, ["group"]))
    numbered = with_row_number(assigned, ["shard"], ["group", *DOCUMENT_KEY], "slot")
    return numbered.select(
        *DOCUMENT_KEY, "size", *extra_cols, "shard", (col("slot") - 1).alias("slot")
    )


def write_shards(documents: DataFrame, output_dir: str, shards: int) -> None:
    """Write `slot` and `document` to Parquet, partitioned by shard and sorted by slot.

    Duplicate rows are all written, each with its own slot, so a shard's slots are contiguous.
    """
    slot_ranges = assign_shards(documents, shards).groupBy(*DOCUMENT_KEY, "shard")
    slot_ranges = materialize(
        slot_ranges.agg(F.min("slot").alias("slot"), count("*").alias("copies"))
    )
    # Order duplicates by input partition so that a heavily duplicated key is spread across tasks.
    keyed = select_with_key(
        documents, origin=spark_partition_id(), document=struct("*")
    )
    unique = join_annotations(keyed, slot_ranges.filter("copies = 1"), DOCUMENT_KEY)
    duplicates = materialize(
        join_annotations(keyed, slot_ranges.filter("copies > 1"), DOCUMENT_KEY)
    )
    duplicates = with_row_number(duplicates, DOCUMENT_KEY, ["origin"], "place")
    assigned = union_all(
        [unique, duplicates.withColumn("slot", expr("slot + place - 1"))]
    )
    ordered = assigned.select("shard", "slot", "document").orderBy("shard", "slot")
    ordered.write.parquet(output_dir, partitionBy="shard")


def _schedule_groups(groups: DataFrame, shards: int) -> DataFrame:
    """For each `group_size`, return the last rank assigned to each shard within that size."""
    heap = ShardHeap(shards)

    def assign_rank_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_counts = map(
                heap.place, batch["group_size"].to_pylist(), batch["count"].to_pylist()
            )
            last_ranks = [list(accumulate(counts)) for counts in shard_counts]
            yield pa.record_batch(
                {"group_size": batch["group_size"], "last_ranks": last_ranks}
            )

    histogram = groups.groupBy("group_size").count()
    sorted_histogram = histogram.repartition(1).sortWithinPartitions(desc("group_size"))
    return materialize(
        sorted_histogram.mapInArrow(
            assign_rank_ranges, "group_size BIGINT, last_ranks ARRAY<BIGINT>"
        )
    )
