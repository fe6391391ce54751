"""Document keys, and helpers that filter and annotate documents without shuffling every text.

Operators work on narrow rows of ids and digests. These rows identify a document by `DOCUMENT_KEY`,
its id plus a hash of its text, so a null or reused id never applies a result to a different text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from stowage.operators.joins import fits_broadcast, null_safe_join
from stowage.sources.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")

# Size of the `join_annotations` bitmap in 64-bit words, which caps the bitmap rows it broadcasts.
_BITMAP_WORDS = 1 << 19


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace a null text with an empty string."""
    return coalesce(text, lit(""))


def select_with_key(documents: DataFrame, **columns: Column) -> DataFrame:
    """Select `DOCUMENT_KEY` and the given expressions, each aliased to its keyword."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return documents.select(
        "doc_id", xxhash64(null_to_empty()).alias("text_hash"), *aliased_columns
    )


def document_sort_key(*leading_columns: Column) -> Column:
    """Return a struct that sorts by `leading_columns`, then by `DOCUMENT_KEY` with null ids last."""
    return struct(*leading_columns, isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)


def join_annotations(
    df: DataFrame, annotations: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame to a narrow, materialized annotation table; `how` is 'inner' or 'left'.

    `annotations` is broadcast if it fits the session's threshold. Otherwise a fixed-size bitmap of
    its keys is broadcast as a prefilter, and only the rows that pass it are shuffled for the join.
    """
    if fits_broadcast(annotations):
        return null_safe_join(df, broadcast(annotations), keys, how)

    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = annotations.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    with_bitmap = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    joined = null_safe_join(
        with_bitmap.filter(may_match).drop("_word", "_bits"), annotations, keys, how
    )
    if how == "inner":
        return joined
    unmatched = with_bitmap.filter(~may_match).drop("_word", "_bits")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the documents whose `DOCUMENT_KEY` is in `exclusions`, keeping all columns."""
    return _drop_marked(
        documents, materialize(exclusions.select(*DOCUMENT_KEY).distinct())
    )


def deduplicate_by_group(documents: DataFrame, group_members: DataFrame) -> DataFrame:
    """Keep one document per duplicate group, with all its columns.

    `group_members` has `DOCUMENT_KEY` and `kept` for every row in a group of two or more. If the
    kept document itself has duplicate rows, only one of them is retained.
    """
    duplicate_keys = materialize(
        group_members.groupBy(*DOCUMENT_KEY, "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    unique_docs = _drop_marked(documents, duplicate_keys.select(*DOCUMENT_KEY))
    repeated_kept_keys = duplicate_keys.filter("kept")
    if repeated_kept_keys.isEmpty():
        return unique_docs
    deduplicated = join_annotations(
        select_with_key(documents, row=struct("*")), repeated_kept_keys, DOCUMENT_KEY
    ).dropDuplicates(list(DOCUMENT_KEY))
    return unique_docs.union(deduplicated.select("row.*"))


def _drop_marked(documents: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    keys_to_drop = keys_to_drop.withColumn("is_marked", lit(True))
    joined = join_annotations(
        select_with_key(documents, row=struct("*")), keys_to_drop, DOCUMENT_KEY, "left"
    )
    return joined.filter("is_marked IS NULL").select("row.*")
