"""Tests for exact deduplication: fuse filters, snapshots and byte-level comparison."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, raise_error

from stowage.llm import exact_dedup, queries
from stowage.llm.exact_dedup import (
    Snapshot,
    find_batch_duplicates,
    find_exact_duplicate_groups,
)
from stowage.llm.fuse_filter import FuseFilter
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    run_reference_sql,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, settings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 99, 1000, 11_500, 100_000])
def test_fuse_filter_has_no_false_negatives_and_expected_false_positive_rate(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert len(fuse_filter.cells) < 1.3 * size + 400


@pytest.mark.parametrize("batches", [1, 3])
def test_duplicate_groups_match_reference_sql_regardless_of_batching(
    spark, sample_dir, tmp_path, batches
):
    edge_cases = [
        "ab",
        "a b",
        "\va\fb",
        "a\r\nb",
        "a\xa0b",
        "AB",
        generate_text(0, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    texts = (
        edge_cases
        + [row["text"] for row in read_rows(sample_dir, "documents")]
        + edge_cases
    )
    corpus_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts + ["hot"] * 600, -7))
    )
    job = queries.group_exact_duplicates
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(
            job(spark, corpus_dir, batches), run_reference_sql(job, corpus_dir)
        )


def test_reopened_snapshot_prefilters_new_batch(spark, tmp_path):
    old_df = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    new_df = spark.range(5000, 15_000).selectExpr(
        "id doc_id", "string(least(id - 1, 14997)) text"
    )
    with pytest.raises(FileNotFoundError):
        Snapshot.open(old_df, str(tmp_path / "old"))
    Snapshot.seal(old_df, str(tmp_path / "old"), keys_per_filter=1000)
    snapshot = Snapshot.open(old_df, str(tmp_path / "old"))
    batch = Snapshot.seal(new_df, str(tmp_path / "new"))
    assert snapshot.buckets == 5 and 1 <= snapshot.screen(batch).count() < 80
    Snapshot.seal(old_df.filter("doc_id < 10"), str(tmp_path / "unrelated"))
    unreadable_df = old_df.withColumn("text", raise_error("opened").cast("string"))
    unrelated_snapshot = Snapshot.open(unreadable_df, str(tmp_path / "unrelated"))
    groups_df = find_batch_duplicates(batch, [unrelated_snapshot, snapshot]).select(
        "doc_id", "keep_id"
    )
    assert_rows_equal(
        groups_df, [(4999, 4999), (5000, 4999), (14_998, 14_998), (14_999, 14_998)]
    )


def test_hash_collisions_are_resolved_by_byte_comparison(frame, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda col, num_bits: lit("00"))
    batches = [
        frame(DOCUMENT_SCHEMA, (1, "a"), (2, "b")),
        frame(DOCUMENT_SCHEMA, (3, "a "), (4, "c")),
    ]
    groups_df = find_exact_duplicate_groups(batches).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_rows_equal(groups_df, [(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1)])
