"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from stowage.llm import queries
from stowage.llm.bit_planes import find_close_pairs
from stowage.llm.simhash import SimHash, build_table_masks
from tests.llm.corpora import (
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, settings


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairwise_hamming_distances(fingerprints):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values)


def reference_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels.tolist()
        labels = next_labels


def generate_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints by flipping a few bits at a time, starting from boundary values among others."""
    rng = random.Random(seed)
    values = [0, 2**63, 2**64 - 1, 0x0123456789ABCDEF]
    while len(set(values)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 6)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.array(list(dict.fromkeys(values)), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 20])
def test_find_close_pairs_matches_brute_force_within_index_ranges(radius):
    values = np.tile(generate_clustered_fingerprints(700, radius), 2)
    rng = np.random.default_rng(radius)
    starts = rng.integers(0, 400, 1400)
    ends = rng.integers(300, 1401, 1400)
    indices = np.arange(1400)
    in_range = (starts[:, None] <= indices) & (indices < ends[:, None])
    expected_mask = (pairwise_hamming_distances(values) <= radius) & in_range
    actual_pairs = np.hstack(
        [np.array(pairs) for pairs in find_close_pairs(values, starts, ends, radius)]
    )
    assert np.array_equal(actual_pairs, np.nonzero(expected_mask))


@pytest.mark.parametrize("fingerprints, tables", [(0, 4), (10**9, 10), (10**12, 20)])
def test_close_fingerprints_collide_in_at_least_one_table_at_every_scale(
    fingerprints, tables
):
    masks = build_table_masks(3, fingerprints)
    rng = random.Random(0)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(3000)
    )
    assert len(masks) == tables
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHash(),
        SimHash(tile_rows=5, max_parts=300),
        SimHash(tile_rows=30, max_parts=2),
    ],
)
def test_connected_components_match_brute_force_regardless_of_bucket_splitting(
    frame, method
):
    values = generate_clustered_fingerprints(1500, 1)
    signed_values = values.view(np.int64).tolist()
    edges = method.links(frame("fingerprint long", *zip(signed_values))).collect()
    index_by_value = {value: i for i, value in enumerate(signed_values)}
    adjacency = np.zeros((1500, 1500), bool)
    for a, b in edges:
        adjacency[index_by_value[a], index_by_value[b]] = adjacency[
            index_by_value[b], index_by_value[a]
        ] = True
    assert reference_connected_components(adjacency) == reference_connected_components(
        pairwise_hamming_distances(values) <= 3
    )


def test_band_shared_by_all_fingerprints_does_not_cause_bucket_skew(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "shiftleft(xxhash64(id), 16) AS fingerprint"
    )
    bucket_sizes_df = SimHash().buckets(skewed_df).groupBy("mask", "key").count()
    total_memberships, max_bucket_size = bucket_sizes_df.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert total_memberships == 7 * 100_000 and max_bucket_size < 100


def test_fully_connected_bucket_emits_linear_number_of_edges(frame):
    values = [(1 << bit,) for bit in range(63)]
    assert SimHash().links(frame("fingerprint long", *values)).count() < 4 * len(values)


def test_document_fingerprints_and_groups_match_reference(spark, sample_dir, tmp_path):
    texts = [
        row["text"] for row in read_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        f"{generate_text(0, 400)} {generate_text(seed, seed % 9)}"
        for seed in range(300)
    ]
    texts += ["A  b", "a\vB", "É", "é", "one two three four", generate_text(1, 50_000)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = reference_connected_components(
        pairwise_hamming_distances(fingerprints) <= 3
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group, groups.count(group), doc_id == group)
        for doc_id, (fingerprint, group) in enumerate(zip(fingerprints, groups))
    ]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with settings(spark, NO_BROADCAST | small_batch_conf):
        assert_rows_equal(queries.group_near_duplicates(spark, corpus_dir), expected)
