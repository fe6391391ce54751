"""Incremental exact deduplication of a corpus that arrives in batches.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch is indexed as
an immutable snapshot of its digests, with one binary fuse filter per hash bucket. Duplicates within
a new batch are found by grouping its digests. To find duplicates in older snapshots, its digests
are probed against their filters, and only the positives are joined to the stored digests. Finally,
documents that share a digest are fetched and compared byte by byte. Each task shuffles each of
their distinct texts once, regardless of the number of copies, and no other text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    lit,
    pmod,
    replace,
    sha2,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from stowage.llm.batches import Batches
from stowage.llm.documents import (
    DOCUMENT_KEY,
    join_annotations,
    select_with_key,
    deduplicate_by_group,
    null_to_empty,
    document_sort_key,
)
from stowage.llm.fuse_filter import FuseFilter
from stowage.operators.joins import null_safe_join, union_all
from stowage.sources.journal import Journal
from stowage.sources.scratch import materialize, scratch_folder

_WHITESPACE = " \t\n\v\f\r"
_FILTER_SCHEMA = "bucket BIGINT, seed BIGINT, segment_length BIGINT, cells BINARY"


@dataclass(frozen=True)
class Snapshot:
    """A digest index of `documents`, stored in `folder`. The batch must not change once indexed."""

    documents: DataFrame
    folder: str
    rows: int
    buckets: int
    keys_per_filter: int

    @classmethod
    def seal(
        cls, documents: DataFrame, folder: str, keys_per_filter: int = 1 << 15
    ) -> Snapshot:
        """Index a batch in a new folder, building filters of about `keys_per_filter` keys each."""
        digest = unhex(sha2(normalize_text(), 256))
        digests = select_with_key(
            documents, digest=digest, length=length(null_to_empty())
        )
        digests.write.parquet(f"{folder}/digests")
        digests = documents.sparkSession.read.parquet(f"{folder}/digests")

        num_rows = digests.count()
        num_buckets = max(1, math.ceil(num_rows / keys_per_filter))
        filters = _collect_keys_by_partition(digests, num_buckets).mapInArrow(
            _build_filters, _FILTER_SCHEMA
        )
        filters.write.parquet(f"{folder}/filters")
        metadata = {
            "rows": num_rows,
            "buckets": num_buckets,
            "keys_per_filter": keys_per_filter,
        }
        Journal(documents.sparkSession, folder).record("sealed", metadata)
        return cls(documents, folder, **metadata)

    @classmethod
    def open(cls, documents: DataFrame, folder: str) -> Snapshot:
        """Open an existing snapshot. Raises `FileNotFoundError` if `seal` never completed."""
        if (metadata := Journal(documents.sparkSession, folder).get("sealed")) is None:
            raise FileNotFoundError(f"{folder} holds no sealed snapshot.")
        return cls(documents, folder, **metadata)

    @property
    def digests(self) -> DataFrame:
        """Each row's `DOCUMENT_KEY`, SHA-256 `digest` of the normalized text, and raw text `length`."""
        return self.documents.sparkSession.read.parquet(f"{self.folder}/digests")

    def screen(self, batch: Snapshot) -> DataFrame:
        """Return the filter `key` of each digest in `batch` that may be in this snapshot.

        Keys are joined to their bucket's filter in filter-sized chunks, so no broadcast is needed.
        """
        chunks_per_bucket = max(
            1, math.ceil(batch.rows / self.buckets / self.keys_per_filter)
        )
        keys = _collect_keys_by_partition(
            batch.digests, self.buckets * chunks_per_bucket
        )
        filters = keys.sparkSession.read.schema(_FILTER_SCHEMA).parquet(
            f"{self.folder}/filters"
        )
        keys_with_filters = keys.withColumn("bucket", col("part") % self.buckets).join(
            filters, "bucket"
        )
        return keys_with_filters.mapInArrow(_probe_filters, "key BIGINT")


def normalize_text(text: Column | str = "text") -> Column:
    """Remove ASCII whitespace from a text, treating null as an empty string."""
    text = null_to_empty(text)
    for char in _WHITESPACE:
        text = replace(text, lit(char))
    return text


def find_batch_duplicates(
    batch: Snapshot, previous_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Find the duplicate groups that a new batch creates or extends.

    Groups are defined as in `find_exact_duplicate_groups`. Only rows in groups of two or more are
    returned, including those from previous snapshots. A snapshot's documents are not read if it
    shares no digest with the batch.
    """
    overlaps = [
        (snapshot, materialize(_find_shared_digests(batch, snapshot)))
        for snapshot in previous_snapshots
    ]
    overlaps = [
        (snapshot, digests) for snapshot, digests in overlaps if not digests.isEmpty()
    ]
    snapshots, digests = zip(*overlaps, (batch, _find_repeated_digests(batch)))
    return _verify_duplicate_groups(union_all(digests), snapshots)


def find_exact_duplicate_groups(
    batches: Sequence[DataFrame], folder: str | None = None
) -> DataFrame:
    """Index each batch under `folder` and return, for every row, the document its group keeps.

    The result has `DOCUMENT_KEY`, `keep_id`, `group_size`, `kept` and `text_sha256`, and does not
    depend on how the documents are batched. Each group keeps the text with the most code points,
    breaking ties by smallest id with nulls last. Duplicate rows each count toward `group_size` and
    share the same `kept` value.
    """
    folder = folder or scratch_folder(batches[0].sparkSession, "snapshots")
    snapshots = [
        Snapshot.seal(batch, f"{folder}/{index}") for index, batch in enumerate(batches)
    ]
    duplicate_digests = [
        _find_shared_digests(batch, previous)
        for previous, batch in combinations(snapshots, 2)
    ]
    duplicate_digests += map(_find_repeated_digests, snapshots)
    groups = materialize(
        _verify_duplicate_groups(union_all(duplicate_digests), snapshots).distinct()
    )
    digests = union_all(snapshot.digests for snapshot in snapshots)
    return join_annotations(digests, groups, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        when(isnull("kept"), col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("kept", lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Keep one row per group of exact duplicates, with all its columns."""
    groups = find_exact_duplicate_groups(split_into_batches(documents, batches))
    return deduplicate_by_group(documents, groups.filter("group_size > 1"))


def split_into_batches(documents: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split documents into id ranges, which allows data skipping. Null ids go in the first batch."""
    doc_id = col("doc_id")
    min_id, max_id = documents.agg(
        zeroifnull(F.min(doc_id)), zeroifnull(F.max(doc_id))
    ).first()
    upper_bounds = [
        min_id + (max_id - min_id) * i // num_batches for i in range(1, num_batches + 1)
    ]
    range_predicates = [
        (doc_id > lower) & (doc_id <= upper) for lower, upper in pairwise(upper_bounds)
    ]
    return [
        documents.filter(predicate)
        for predicate in [
            doc_id.isNull() | (doc_id <= upper_bounds[0]),
            *range_predicates,
        ]
    ]


def _filter_key() -> Column:
    return xxhash64("digest")


def _collect_keys_by_partition(digests: DataFrame, num_partitions: int) -> DataFrame:
    """Collect the distinct filter keys into one array per hash partition.

    Partial aggregation deduplicates frequent digests before the shuffle.
    """
    partition_id = pmod(_filter_key(), num_partitions).alias("part")
    return digests.groupBy(partition_id).agg(collect_set(_filter_key()).alias("keys"))


def _build_filters(batches: Batches) -> Batches:
    for batch in batches:
        for bucket, keys in zip(batch["part"].to_pylist(), batch["keys"]):
            fuse_filter = FuseFilter.of(keys.values.to_numpy())
            yield pa.RecordBatch.from_pylist([{"bucket": bucket} | asdict(fuse_filter)])


def _probe_filters(batches: Batches) -> Batches:
    for batch in batches:
        filters = batch.select(["seed", "segment_length", "cells"]).to_pylist()
        for filter_fields, keys in zip(filters, batch["keys"]):
            is_positive = FuseFilter(**filter_fields).may_contain(
                keys.values.to_numpy()
            )
            yield pa.record_batch({"key": keys.values.filter(is_positive)})


def _find_repeated_digests(batch: Snapshot) -> DataFrame:
    """Return each `digest` that occurs more than once in the batch."""
    return batch.digests.groupBy("digest").count().filter("count > 1").select("digest")


def _find_shared_digests(batch: Snapshot, previous: Snapshot) -> DataFrame:
    """Return each `digest` in `previous` whose key matches one of the batch's filter positives."""
    previous_digests = previous.digests.select("digest", _filter_key().alias("key"))
    return null_safe_join(previous_digests, previous.screen(batch), ["key"]).select(
        "digest"
    )


def _verify_duplicate_groups(
    duplicate_digests: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Group the documents with a digest in `duplicate_digests` by their exact normalized text.

    Once a digest is verified to have no collisions, its rows are grouped without their text.
    """
    digests = union_all(snapshot.digests for snapshot in snapshots)
    candidates = materialize(
        null_safe_join(digests, duplicate_digests.distinct(), ["digest"])
    )
    texts = union_all(
        select_with_key(snapshot.documents, text=col("text")) for snapshot in snapshots
    )
    candidate_texts = join_annotations(
        texts, candidates.distinct(), DOCUMENT_KEY
    ).withColumn("text", normalize_text())
    texts_per_digest = (
        candidate_texts.select("digest", "text").distinct().groupBy("digest").count()
    )
    collisions = materialize(texts_per_digest.filter("count > 1").select("digest"))

    members = candidates.withColumn("text", lit(""))
    if not collisions.isEmpty():
        collision_free = null_safe_join(members, collisions, ["digest"], "left_anti")
        members = collision_free.unionByName(
            join_annotations(candidate_texts, collisions, ["digest"])
        )
    sort_key = document_sort_key((-col("length")).alias("shortness"))
    groups = members.groupBy("digest", "text").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    return null_safe_join(
        members, groups.filter("group_size > 1"), ["digest", "text"]
    ).select(
        *DOCUMENT_KEY,
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("first") == sort_key).alias("kept"),
    )
