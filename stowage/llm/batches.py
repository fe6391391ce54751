"""Helpers for running vectorized code over a text column in size-bounded slices.

Task memory usage scales with the slice size or the longest text, not with the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from stowage.llm.documents import null_to_empty

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 18
# Fixed overhead added to each row's size, which caps a slice of `SLICE_BYTES` at 4,096 rows.
_ROW_BYTES = 64
_COUNTERS_PER_BLOCK = 1 << 13


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an array of `to_utf8_bytes` values to strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a binary or list array into consecutive slices of about `limit` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    return stretches(sizes + _ROW_BYTES, limit)


def stretches(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totaling less than `limit` without its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def release_memory() -> None:
    """Release memory freed by this worker's earlier tasks to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to slices of the `text` column as an Arrow UDF that returns `return_type`."""

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            for chunk in iter_slices(texts):
                yield func(decode_texts(texts[chunk]))

    return map_slices(to_utf8_bytes(text))


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array, num_groups: int
) -> pa.ListArray:
    """Collect the values into one list for each of `num_groups` groups. `group_ids` must be sorted."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def aggregate_text_counts(
    df: DataFrame,
    index_fn: Callable[[list[str], pa.RecordBatch], np.ndarray],
    size: int,
) -> np.ndarray:
    """Count how often `index_fn` returns each of `size` counter indices over the `text` of all rows.

    `index_fn` receives a slice's texts and rows. Each task computes partial counts, which are merged
    by block in a shuffle, so only one vector of length `size` is collected to the driver.
    """

    def compress_counts(counts: np.ndarray) -> pa.RecordBatch:
        blocks = counts.reshape(-1, _COUNTERS_PER_BLOCK)
        nonzero_blocks = np.flatnonzero(blocks.any(axis=1))
        data = [
            pa.compress(blocks[block].data, "zstd", asbytes=True)
            for block in nonzero_blocks
        ]
        return pa.record_batch(
            {"block": nonzero_blocks, "counts": pa.array(data, pa.binary())}
        )

    def decompress_and_sum(batches: Batches) -> np.ndarray:
        blocks = np.zeros(size, np.int64).reshape(-1, _COUNTERS_PER_BLOCK)
        for batch in batches:
            for row in batch.to_pylist():
                data = pa.decompress(row["counts"], blocks[0].nbytes, "zstd")
                blocks[row["block"]] += np.frombuffer(data, np.int64)
        return blocks.ravel()

    def count_partition(batches: Batches) -> Batches:
        release_memory()
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                np.add.at(
                    counts,
                    index_fn(decode_texts(batch["text"][chunk]), batch[chunk]),
                    1,
                )
        yield compress_counts(counts)

    def merge_counts(batches: Batches) -> Batches:
        yield compress_counts(decompress_and_sum(batches))

    schema = "block BIGINT, counts BINARY"
    partial_df = df.withColumn("text", to_utf8_bytes("text")).mapInArrow(
        count_partition, schema
    )
    return decompress_and_sum(
        partial_df.repartition("block")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .to_batches()
    )
