"""Near-duplicate detection by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

When fingerprints are split into bands, two within Hamming distance r differ in at most r bands.
Each combination of all but r bands therefore keys one hash table, and any two close fingerprints
share a bucket in at least one table. The same holds for the bits outside a bucket's key, so
oversized buckets are recursively split by bands of those bits. Within a bucket, `bit_planes`
compares fingerprints in tiles of bounded size. Fingerprints are deduplicated first, and each task
emits a spanning forest instead of every matching pair. These optimizations preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
)

from stowage.llm.batches import Batches, apply_text_udf
from stowage.llm.bit_planes import find_close_pairs
from stowage.llm.documents import (
    DOCUMENT_KEY,
    select_with_key,
    deduplicate_by_group,
    document_sort_key,
)
from stowage.operators.components import connected_components, union_pairs
from stowage.operators.joins import null_safe_join, lookup_join, union_all
from stowage.sources.scratch import materialize

_SEED = 42
# Target mean bucket size. Use the fewest bands that meet it: more bands give longer keys, but also
# more tables.
_MEAN_BUCKET_SIZE = 1 << 10
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_TILE_KEY = ("mask", "key", "low", "high")


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose shingle fingerprints differ in at most `max_distance` bits.

    A bucket with more than `tile_rows` fingerprints is hashed into parts of about that size, and
    each pair of parts is compared in one tile. A bucket that would exceed `max_parts` parts is
    first split on additional bits. This bounds the work per task and per bucket without changing
    the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 4096
    max_parts: int = 16

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return a BIGINT with each bit set if it is set in over half of the shingles' XXH64 hashes.

        Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than
        a shingle counts as one shingle. A text that is null or has no words yields 0, which is
        matched like any other fingerprint.
        """
        return apply_text_udf(
            partial(_compute_fingerprints, self.shingle_words), "BIGINT", text
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) between distinct `fingerprint` values.

        The edges form the same connected components as the full set of close pairs.
        """
        tiles = (
            self.buckets(fingerprints)
            .withColumn("part", expr("pmod(xxhash64(fingerprint), parts)"))
            .withColumn("other", expr("explode(sequence(0, parts - 1))"))
            .withColumns(
                {"low": least("part", "other"), "high": greatest("part", "other")}
            )
            .select(*_TILE_KEY, "part", "fingerprint")
        )
        return (
            tiles.repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "part")
            .mapInArrow(
                partial(_find_spanning_edges, self.max_distance), "a BIGINT, b BIGINT"
            )
        )

    def buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Return a row per `fingerprint` and bucket, with its `mask`, `key` and `parts` count."""
        masks = _bigint_array_literal(
            build_table_masks(self.max_distance, fingerprints.count())
        )
        num_parts = ceil(count("*") / self.tile_rows).alias("parts")
        can_split = 64 - bit_count("mask") > self.max_distance
        needs_split = (col("parts") > self.max_parts) & can_split
        final_buckets = []
        while True:
            df = fingerprints.select("fingerprint", explode(masks).alias("mask"))
            df = df.withColumn("key", expr("fingerprint & mask"))
            large_buckets = materialize(
                df.groupBy("mask", "key").agg(num_parts).filter("parts > 1")
            )
            df = lookup_join(df, large_buckets, ["mask", "key"], "left").fillna(
                1, "parts"
            )
            final_buckets.append(df.filter(~needs_split))
            # Safe to collect: the number of masks depends on the radius, not on the corpus size.
            (skewed_masks,) = (
                large_buckets.filter(needs_split).agg(collect_set("mask")).first()
            )
            if not skewed_masks:
                return union_all(final_buckets)
            refined_masks = array(
                *(
                    _bigint_array_literal(refine_mask(mask, self.max_distance))
                    for mask in skewed_masks
                )
            )
            masks = map_from_arrays(_bigint_array_literal(skewed_masks), refined_masks)[
                col("mask")
            ]
            fingerprints = materialize(
                df.filter(needs_split).select("fingerprint", "mask")
            )


def find_near_duplicate_groups(
    documents: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Return `DOCUMENT_KEY`, `fingerprint`, `component_id`, `group_size` and `kept` for each row.

    A group is a connected component of matching documents. Its smallest id (nulls last) is the
    `component_id` and identifies the document to keep. Duplicate rows each count toward the group
    size, and are kept or dropped together.
    """
    fingerprinted = materialize(
        select_with_key(documents, fingerprint=method.fingerprint())
    )
    group_aggs = [
        F.min("first").alias("first"),
        F.sum("group_size").alias("group_size"),
    ]
    singletons = fingerprinted.withColumns(
        {"first": document_sort_key(), "group_size": lit(1)}
    )
    distinct_df = materialize(singletons.groupBy("fingerprint").agg(*group_aggs))

    components = connected_components(method.links(distinct_df)).withColumnRenamed(
        "node", "fingerprint"
    )
    duplicates = materialize(
        null_safe_join(distinct_df, components, ["fingerprint"], "left")
        .filter("component IS NOT NULL OR group_size > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    groups = lookup_join(
        duplicates.select("fingerprint", "component"),
        duplicates.groupBy("component").agg(*group_aggs),
        ["component"],
    )
    canonical_key = coalesce("first", document_sort_key())
    return lookup_join(fingerprinted, groups, ["fingerprint"], "left").select(
        *DOCUMENT_KEY,
        "fingerprint",
        canonical_key.doc_id.alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == document_sort_key()).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns."""
    groups = find_near_duplicate_groups(documents, method)
    return deduplicate_by_group(documents, groups.filter("group_size > 1"))


def build_table_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return the key bitmask of each hash table as a signed 64-bit integer."""
    if not 0 <= radius < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    num_bands = radius + 1
    while (
        num_bands < min(2 * radius, 64)
        and num_fingerprints >> 64 - 64 * radius // num_bands > _MEAN_BUCKET_SIZE
    ):
        num_bands += 1
    boundaries = [1 << 64 * band // num_bands for band in range(num_bands + 1)]
    key_bands = combinations(
        [high - low for low, high in pairwise(boundaries)], num_bands - radius
    )
    return _to_signed_int64(map(sum, key_bands))


def refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits round-robin into `radius` + 1 bands and extend `mask` with each one."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return _to_signed_int64(
        mask | sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)
    )


def _to_signed_int64(masks: Iterable[int]) -> list[int]:
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def _bigint_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")


def _compute_fingerprints(shingle_words: int, texts: list[str]) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    bin_offsets = np.arange(0, 8 * 256, 256)
    byte_to_bits = _BYTE_TO_BITS.astype(float)
    for i, text in enumerate(texts):
        words = text.encode().lower().split()
        shingles = map(
            b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bin_indices = (hashes.view(np.uint8).reshape(-1, 8) + bin_offsets).ravel()
        histograms = np.bincount(bin_indices, minlength=8 * 256).reshape(8, 256)
        majority_bits[i] = 2 * (histograms @ byte_to_bits).ravel() > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _iter_complete_tiles(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the sorted rows as 2D arrays, splitting only at tile boundaries."""
    pending = np.empty((0, len(_TILE_KEY) + 2), np.int64)
    for batch in batches:
        rows = np.vstack([pending, np.column_stack(batch.columns)])
        last_tile_start = (
            (rows[:, : len(_TILE_KEY)] == rows[-1, : len(_TILE_KEY)])
            .all(axis=1)
            .argmax()
        )
        pending = rows[last_tile_start:]
        yield rows[:last_tile_start]
    yield pending


def _find_run_ends(rows: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal rows."""
    ends = np.append(np.flatnonzero((rows[1:] != rows[:-1]).any(axis=1)) + 1, len(rows))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _find_spanning_edges(radius: int, batches: Batches) -> Batches:
    for rows in filter(len, _iter_complete_tiles(batches)):
        *_, low, high, _, fingerprints = rows.T
        # In a single-part tile, compare each row with the rows after it. In a two-part tile,
        # compare each row of the first part with the entire second part.
        starts = np.where(
            low == high, np.arange(len(rows)) + 1, _find_run_ends(rows[:, :-1])
        )
        ends = _find_run_ends(rows[:, : len(_TILE_KEY)])
        roots = np.arange(len(rows))
        for pairs in find_close_pairs(
            fingerprints.astype(np.uint64), starts, ends, radius
        ):
            roots = union_pairs(roots, np.column_stack(pairs))
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[has_edge], "b": fingerprints[roots][has_edge]}
        )
