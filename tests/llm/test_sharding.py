"""Test sharding against a reference min-heap that assigns one group at a time."""

import heapq
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stowage.llm import queries
from stowage.llm.sharding import ShardHeap, assign_shards, write_shards
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    read_rows,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, settings


def reference_shard_assignment(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    return [
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))[1] for size in sizes
    ]


@pytest.mark.parametrize("seed", range(20))
def test_batch_assignment_matches_sequential_assignment(seed):
    rng = random.Random(seed)
    sizes = sorted(
        {rng.choice([0, 10**5, *range(40)]) for _ in range(12)}, reverse=True
    )
    counts = [rng.choice([1, 2, 9, 500]) for _ in sizes]
    num_shards = rng.randrange(1, 12)
    group_sizes = [size for size, count in zip(sizes, counts) for _ in range(count)]
    expected = Counter(
        zip(group_sizes, reference_shard_assignment(group_sizes, num_shards))
    )
    heap = ShardHeap(num_shards)
    for size, count in zip(sizes, counts):
        assert heap.place(size, count) == [
            expected[size, shard] for shard in range(num_shards)
        ]


def test_shards_match_reference_and_slots_are_contiguous(spark, sample_dir, tmp_path):
    texts = [
        row["text"] for row in read_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += ["hot"] * 12_000 + [f"{i:05}" for i in range(12_000)]
    payloads = [(text or "").encode() for text in texts]
    group_sizes = Counter()
    for payload in payloads:
        group_sizes[payload] += len(payload) + 1
    sorted_sizes = sorted(group_sizes.values(), reverse=True)

    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    with settings(spark, NO_BROADCAST):
        rows = queries.shard_documents(spark, corpus_dir).collect()
    shard_by_payload = {payloads[row.doc_id]: row.shard for row in rows}
    expected = [
        (
            len(payload) + 1,
            zlib.crc32(payload),
            "bytes",
            shard_by_payload[payload],
            None,
        )
        for payload in payloads
    ]
    assert_rows_equal(
        [(row.doc_id, row[1:5] + row[6:]) for row in rows], enumerate(expected)
    )
    assignments = [
        (group_sizes[payload], shard) for payload, shard in shard_by_payload.items()
    ]
    assert_rows_equal(
        assignments, zip(sorted_sizes, reference_shard_assignment(sorted_sizes, 8))
    )
    for shard in range(8):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_assign_shards_accepts_custom_group_and_size_columns(frame):
    rows = [(1, "", "a", 5)] * 2 + [
        (None, "", None, 7),
        (3, "", "c", 4),
        (4, "", "d", None),
    ]
    documents_df = frame(f"{DOCUMENT_SCHEMA}, site string, tokens int", *rows)
    assigned_df = assign_shards(documents_df, 2, col("site"), col("tokens"))
    assert_rows_equal(
        assigned_df.select("doc_id", "shard"),
        [(1, 0), (1, 0), (None, 1), (3, 1), (4, 0)],
    )


def test_write_shards_writes_each_row_exactly_once(spark, frame, tmp_path):
    documents_df = frame(
        f"{DOCUMENT_SCHEMA}, shard string",
        (1, "aaaa", "x"),
        (2, "b", "y"),
        (2, "b", "y"),
    )
    write_shards(documents_df, str(tmp_path / "shards"), 2)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "shard", "slot", "document.*"
    )
    assert_rows_equal(
        written_df, [(0, 0, 1, "aaaa", "x"), (1, 0, 2, "b", "y"), (1, 1, 2, "b", "y")]
    )


def test_written_slots_match_assigned_slots_with_heavily_duplicated_rows(
    spark, frame, tmp_path
):
    hot_key_df = spark.range(0, 25_000, 1, 4).selectExpr(
        "7L AS doc_id", "'hot' AS text"
    )
    documents_df = frame(
        DOCUMENT_SCHEMA, *enumerate(EDGE_CASE_TEXTS), (None, None), (None, "")
    ).union(hot_key_df)
    with settings(spark, NO_BROADCAST):
        write_shards(documents_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assigned_rows = (
        assign_shards(documents_df, 3).select("shard", "slot", "doc_id").collect()
    )
    assert_rows_equal(
        written_df.select("shard", "slot", "document.doc_id"), assigned_rows
    )
