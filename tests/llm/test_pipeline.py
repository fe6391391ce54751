"""Test the pipeline stages, and every job on edge-case and empty tables. All texts are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from stowage.llm import queries
from stowage.llm.documents import join_annotations
from stowage.llm.queries import JOBS
from stowage.sources.scratch import materialize
from tests.llm.corpora import (
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, settings

PAGE_QUERIES = (queries.filter_urls, queries.archive_pages)
ITEM = generate_text("item", 30)
LONG = generate_text("long", 100_000)
# Rows each stage should drop. Other rows that share a null or duplicate ID must be retained.
BAD_DOCS_BY_STAGE = {
    "quality": [
        (200 + n, "!! ".join(generate_text(n).upper().split())) for n in range(30)
    ],
    "exact_dedup": [
        (1, generate_text(1)),
        (300, generate_text(2)),
        (None, generate_text(3)),
        (5, generate_text(4)),
    ],
    "near_dedup": [(400, f"{LONG} more"), (None, f"{LONG} again")],
    "decontamination": [
        (6, f"{generate_text(-6, 9)} {ITEM}"),
        (None, f"{ITEM} {generate_text('other')}"),
    ],
}
CLEAN_DOCS = [(n, generate_text(n)) for n in range(60)] + [
    (60, LONG),
    (None, generate_text("no id")),
    (7, generate_text("7")),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, LONG, ITEM, ITEM]),
        (None, ITEM),
        (None, None),
        (1, "z"),
    ] * 2
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (n, text, [None, "aa", "bb"][(n or 0) % 3], "x", "y") for n, text in texts
        ],
        labels=[(n, [None, 0, 1][(n or 0) % 3]) for n, _ in texts],
        benchmark=[(n, text) for n, text in texts if text != LONG],
        pages=[(n, text and f"http://{text}", text) for n, text in texts],
    )


@pytest.fixture(scope="module")
def results(spark, odd_dir, tmp_path_factory):
    """Run each job on edge-case and empty tables. The jobs are small, so they run concurrently."""
    empty_dir = write_corpus(tmp_path_factory.mktemp("none"))

    def run_job(job):
        return job(spark, odd_dir).collect(), job(spark, empty_dir).collect()

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in (corpus_pipeline.run, *JOBS)}


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_input_row_on_edge_case_and_empty_tables(
    results, odd_dir, job
):
    edge_case_rows, empty_rows = results[job].result()
    table, id_column = (
        ("pages", "page_id") if job in PAGE_QUERIES else ("documents", "doc_id")
    )
    ids = [row[id_column] for row in read_rows(odd_dir, table)]
    assert_rows_equal([row[:1] for row in edge_case_rows], zip(ids))
    assert empty_rows == []


def test_pipeline_handles_edge_case_and_empty_tables(results):
    edge_case_rows, empty_rows = results[corpus_pipeline.run].result()
    assert all(row.round_trips for row in edge_case_rows) and empty_rows == []
    assert len({tuple(row.token_ids) for row in edge_case_rows}) == len(edge_case_rows)


def test_each_stage_drops_only_its_expected_rows(spark, tmp_path):
    remaining_rows = CLEAN_DOCS + [
        row for rows in BAD_DOCS_BY_STAGE.values() for row in rows
    ]
    labels = [(n, 1) for n in range(10, 61)] + [(200 + n, 0) for n in range(20)]
    corpus_dir = write_corpus(
        tmp_path, documents=remaining_rows, labels=labels, benchmark=[(1, ITEM)]
    )
    docs_df = source_df = queries.read_corpus_table(spark, corpus_dir, "documents")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    with settings(spark, NO_BROADCAST):
        for name, stage in filter_stages:
            docs_df = materialize(stage(spark, docs_df, corpus_dir))
            for row in BAD_DOCS_BY_STAGE[name]:
                remaining_rows.remove(row)
            assert docs_df.dtypes == source_df.dtypes
            assert_rows_equal(docs_df.select("doc_id", "text"), remaining_rows)
    encoded_df = encode(spark, docs_df, corpus_dir).select("doc_id", "round_trips")
    assert_rows_equal(encoded_df, [(doc_id, True) for doc_id, _ in CLEAN_DOCS])


def test_join_annotations_shuffles_only_candidate_rows(spark):
    source_df = spark.range(50_000).selectExpr("nullif(id, 7) AS k", "id AS v")
    annotations_df = spark.range(100).selectExpr(
        "int(nullif(id, 7)) AS k", "true AS marked"
    )
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_annotations(source_df, annotations_df, ["k"], "left")
        assert_rows_equal(
            joined_df,
            [(None if n == 7 else n, n, n < 100 or None) for n in range(50_000)],
        )
        partition_ids = [
            row.part
            for row in joined_df.selectExpr("*", "spark_partition_id() part").collect()
        ]
    # The first eight partitions are the join output; the rest hold rows that bypass the join.
    assert 100 <= sum(partition_id < 8 for partition_id in partition_ids) < 110
