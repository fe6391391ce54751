"""Corpus pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the dataset directory containing
`labels` and `benchmark`. A stage operates on the documents passed to it, and all but the last return
the retained documents with all their columns. Null text is treated as empty, null ids rank last
when choosing which row to keep, duplicate rows are reduced to one, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.llm.decontamination import drop_contaminated
from stowage.llm.exact_dedup import drop_exact_duplicates
from stowage.llm.pieces import tokenize
from stowage.llm.quality import drop_low_quality
from stowage.llm.queries import (
    load_piece_tokenizer,
    fit_corpus_quality_model,
    read_corpus_table,
)
from stowage.llm.simhash import SimHash, drop_near_duplicates
from stowage.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on these documents' labels and drop low-quality documents."""
    return drop_low_quality(docs, fit_corpus_quality_model(docs, sf_dir))


def dedupe_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def dedupe_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    return tokenize(docs, load_piece_tokenizer())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedupe_exact),
    ("near_dedup", dedupe_near),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
