"""Corpus processing jobs that run on a dataset directory with production settings.

The input tables are `documents` (`doc_id`, `text`, `lang`), their `labels` (`doc_id`, `quality`),
the test items in `benchmark` (`item_id`, `text`), and crawled `pages` (`page_id`, `url`, `html`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, regexp_substr

from stowage.llm.batches import to_utf8_bytes
from stowage.llm.decontamination import build_contamination_report
from stowage.llm.exact_dedup import split_into_batches, find_exact_duplicate_groups
from stowage.llm.language import train_language_model
from stowage.llm.pieces import PieceTokenizer, tokenize
from stowage.llm.quality import QualityModel, train_quality_model
from stowage.llm.sharding import assign_shards
from stowage.llm.simhash import find_near_duplicate_groups
from stowage.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from stowage.llm.warc import read_archives, write_archives
from stowage.sources.scratch import scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 8
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def load_piece_tokenizer(tokenizer_dir: str | None = None) -> PieceTokenizer:
    """Load the corpus tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return PieceTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def fit_corpus_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the dataset's labels, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.filter(~is_held_out()))


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to its text."""
    return tokenize(
        read_corpus_table(spark, data_dir, "documents"),
        load_piece_tokenizer(tokenizer_dir),
    )


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return build_contamination_report(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by `URL_RULES`, falling back to templates learned from the rules and titles.

    A title counts as spam if it has a doubled symbol, the same word three times in a row, or at
    least three pipe characters.
    """
    title = regexp_substr("html", lit("(?<=<title>)[^<]+"))
    is_spam = title.rlike(r"([!#$%*]|&amp;)\1|(?<!\S)(\S+)( \2){2}(?!\S)|(\|[^|]*){3}")
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, is_spam
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = output_dir or scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    prediction = train_language_model(documents.filter(~is_held_out())).identify()
    return documents.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(
        documents, NUM_SHARDS, text_crc32=crc32(to_utf8_bytes("text"))
    ).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        *("component_id", "group_size", "kept"),
    )


def group_exact_duplicates(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Map each document to the canonical copy among those that differ only in whitespace."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicate_groups(split_into_batches(documents, batches)).drop(
        "text_hash"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = fit_corpus_quality_model(documents, data_dir).score()
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


JOBS = (
    tokenize_documents,
    flag_contamination,
    filter_urls,
    archive_pages,
    identify_languages,
    shard_documents,
    group_near_duplicates,
    group_exact_duplicates,
    score_quality,
)
