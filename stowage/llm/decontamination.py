"""Detect test items in training documents, including edited or partially paraphrased copies.

1. Count word frequencies over the corpus. An item's seeds are its rare n-grams: those unlikely to
   occur by chance given these frequencies. Word occurrences inside an item's n-grams are excluded
   from the counts, so an item that leaked into many documents is still detected.
2. Prefilter the documents with a bounded-size sketch of the seeds, keeping only candidate passages.
3. Join passages to items on their seeds and align each pair word by word with Smith-Waterman.

Words are case-insensitive runs of letters and digits. Each Chinese or Japanese character is a word.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    inline_outer,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stowage.llm.alignment import GAP, MATCH, MAX_ITEM_WORDS, align
from stowage.llm.batches import (
    aggregate_text_counts,
    decode_texts,
    group_into_lists,
    apply_text_udf,
    stretches,
    to_utf8_bytes,
)
from stowage.llm.documents import DOCUMENT_KEY, select_with_key, exclude_documents
from stowage.llm.ngrams import CodePoints, HashedWords, ngram_hashes
from stowage.operators.joins import null_safe_join, lookup_join
from stowage.sources.scratch import materialize

_ITEM_KEY = ("item_id", "item_hash")
_WORD_HASH_BITS = 20
# Unicode blocks from CJK radicals to unified ideographs. These scripts have no spaces between words.
_FIRST_SIGN, _SIGNS = 0x2E80, 0x7180
# Documents are split into tiles of this many words. Seeds in the same tile share a passage.
_TILE_WORDS = 256
# Maximum number of one-byte sketch slots. A seed's slots are its hash shifted by each probe shift.
_MAX_SKETCH_SLOTS = 1 << 24
_SLOTS_PER_SEED = 256
_PROBE_SHIFTS = (40, 20, 0)
_LOG_LENGTH_STEPS = 4
_ITEM_TEXTS_PER_SALT = 16
_ALIGNMENT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for seed selection and contamination detection.

    A seed is an n-gram of `seed_words` words whose probability of occurring by chance is at most
    `max_chance` per corpus word, regardless of how many items contain it. An item's `min_seeds`
    rarest n-grams are always seeds, as is the rarest n-gram in every window long enough to count as
    contamination. A verbatim leak of at least `seed_words` words is therefore always detected, and
    an edited one is detected if at least one seed is intact.

    An alignment scores 2 per matched word and -1 per substitution, insertion or deletion. It counts
    as contamination if it reaches `min_similarity` of a verbatim copy's score, or the score of
    `min_run` consecutive matches. It must also match `min_matches` words, or all of a shorter item.

    Items longer than `section_words` words are split into sections of that length, which overlap by
    half and cover the whole item. This keeps the cost linear rather than quadratic in item length.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_seeds: int = 12
    min_similarity: float = 0.5
    min_run: int = 13
    min_matches: int = 8
    section_words: int = 256

    def __post_init__(self) -> None:
        if not 2 * self.seed_words <= self.section_words <= MAX_ITEM_WORDS:
            raise ValueError(
                f"A section must hold two seeds, and at most {MAX_ITEM_WORDS} words."
            )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the best alignment between each document and each test item that contaminates it.

    `items` must have `item_id` and `text`. The result has `DOCUMENT_KEY`, `item_id`, `score`,
    `similarity`, `matched_words` and the `start` and `end` code point offsets in the document.
    Null texts never match. Duplicate rows count once, and items with identical texts are reported
    separately. For an item split into sections, the metrics are those of its best section.
    """
    sections = apply_text_udf(
        partial(_split_sections, rules.section_words), "ARRAY<STRING>", "text"
    )
    items = items.select(
        "item_id", xxhash64("text").alias("item_hash"), sections.alias("texts")
    )
    items = items.select(*_ITEM_KEY, explode_outer("texts").alias("text"))
    items = materialize(items.withColumn("wording", xxhash64("text")))
    item_texts = items.select("wording", "text").distinct()
    n = rules.seed_words
    log_frequencies = _compute_log_frequencies(
        documents, _build_sketch(materialize(_explode_ngrams(item_texts, n))), n
    )
    seeds = materialize(
        _explode_ngrams(item_texts, n, partial(_is_seed, log_frequencies, rules))
    )

    extract_passages = partial(_extract_passages, _build_sketch(seeds), n)
    return_type = "ARRAY<STRUCT<offset INT, passage STRING, seeds ARRAY<BIGINT>>>"
    passages = materialize(
        select_with_key(
            documents, passages=apply_text_udf(extract_passages, return_type, "text")
        )
        .select(*DOCUMENT_KEY, posexplode_outer("passages").alias("tile", "found"))
        .filter("tile IS NOT NULL")
        .select(*DOCUMENT_KEY, "tile", "found.*")
    )
    candidates = _find_candidates(passages, seeds)
    candidates = lookup_join(
        null_safe_join(passages.drop("seeds"), candidates, [*DOCUMENT_KEY, "tile"]),
        item_texts,
        ["wording"],
    )

    alignments = candidates.select(
        *DOCUMENT_KEY, "wording", "n_words", "offset", _alignment_column().alias("best")
    ).select(
        *DOCUMENT_KEY,
        "wording",
        "n_words",
        "best.score",
        "best.matched_words",
        (col("best.score") / (MATCH * col("n_words"))).alias("similarity"),
        (col("offset") + col("best.start")).alias("start"),
        (col("offset") + col("best.end")).alias("end"),
    )
    is_similar = col("similarity") >= rules.min_similarity
    is_long_match = col("score") >= MATCH * rules.min_run
    has_min_matches = col("matched_words") >= least("n_words", lit(rules.min_matches))
    matches = materialize(
        alignments.groupBy(*DOCUMENT_KEY, "wording")
        .agg(
            F.max(
                when(
                    (is_similar | is_long_match) & has_min_matches,
                    struct("score", "similarity", "matched_words", "start", "end"),
                )
            ).alias("best")
        )
        .filter("best IS NOT NULL")
    )
    item_matches = lookup_join(
        matches, items.select("wording", *_ITEM_KEY).distinct(), ["wording"]
    )
    best_per_item = item_matches.groupBy(*DOCUMENT_KEY, *_ITEM_KEY).agg(
        F.max("best").alias("best")
    )
    return best_per_item.select(*DOCUMENT_KEY, "item_id", "best.*")


def build_contamination_report(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` matched and the most similar match for each row.

    The match columns are those of `find_contamination`. Ties go to the smallest item id.
    """
    match_sort_key = struct(
        (-col("similarity")).alias("distance"),
        *("item_id", "similarity", "score", "matched_words", "start", "end"),
    )
    match_summary = (
        find_contamination(documents, items, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("n_items"),
            F.min(match_sort_key).dropFields("distance").alias("closest"),
        )
    )
    return null_safe_join(
        select_with_key(documents), match_summary, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop contaminated documents, keeping all columns. Duplicate rows are kept or dropped together."""
    return exclude_documents(documents, find_contamination(documents, items, rules))


def split_words(texts: Sequence[str]) -> HashedWords:
    """Tokenize texts into hashed words, with offsets relative to the start of each text."""
    code_points = CodePoints(texts)
    letters = code_points.mapped(_normalize_char)
    is_non_cjk_letter = (letters != 0) & (letters - np.uint32(_FIRST_SIGN) >= _SIGNS)
    is_boundary = ~(is_non_cjk_letter[:-1] & is_non_cjk_letter[1:])
    starts = np.flatnonzero(is_boundary & (letters[1:] != 0)) + 1
    ends = np.flatnonzero(is_boundary & (letters[:-1] != 0)) + 1
    words = code_points.words(letters, starts, ends)
    text_starts = code_points.bounds[words.owners] + 1
    return words._replace(starts=starts - text_starts, ends=ends - text_starts)


def _normalize_char(character: str) -> int:
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def _split_sections(length: int, texts: list[str]) -> pa.Array:
    """Split each text into overlapping sections of `length` words, leaving shorter texts whole.

    The last section ends at the text's last word.
    """
    words, sections = split_words(texts), []
    word_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    for text, (start, end) in zip(texts, pairwise(word_offsets)):
        if end - start <= length:
            sections.append([text])
        else:
            section_starts = [*range(start, end - length, length // 2), end - length]
            sections.append(
                [
                    text[words.starts[i] : words.ends[i + length - 1]]
                    for i in section_starts
                ]
            )
    return pa.array(sections, pa.list_(pa.string()))


def _word_buckets(words: HashedWords) -> np.ndarray:
    return (words.values >> (64 - _WORD_HASH_BITS)).astype(np.intp)


def _compute_log_frequencies(
    documents: DataFrame, sketch: np.ndarray, n: int
) -> np.ndarray:
    """Compute the log relative frequency of each word hash bucket, with add-one smoothing.

    Words inside an n-gram that matches `sketch` count only toward the corpus size.
    """
    num_buckets = 1 << _WORD_HASH_BITS

    def assign_buckets(texts: list[str], _: pa.RecordBatch) -> np.ndarray:
        words = split_words(texts)
        buckets, (positions, *_) = _word_buckets(words), _probe_sketch(sketch, n, words)
        buckets[positions[:, None] + np.arange(n)] = num_buckets
        return buckets

    counts = aggregate_text_counts(
        documents.select("text"), assign_buckets, 2 * num_buckets
    )
    return np.log((1 + counts[:num_buckets]) / (num_buckets + counts.sum())).astype(
        np.float16
    )


def _explode_ngrams(
    item_texts: DataFrame, n: int, seed_filter: Callable | None = None
) -> DataFrame:
    """Explode item texts into distinct rows of `seed` (n-gram hash), `wording` (text hash), `n_words`.

    `seed_filter` takes one text's n-gram hashes and word buckets and returns a mask of those to keep.
    """

    def extract_ngrams(texts: list[str]) -> pa.Array:
        words = split_words(texts)
        *_, (hashes, is_within_text) = ngram_hashes(words, n)
        hashes = hashes.view(np.int64)
        keep_mask = is_within_text.copy()
        buckets = _word_buckets(words)
        for start, end in pairwise(
            np.searchsorted(words.owners, np.arange(len(texts) + 1))
        ):
            if seed_filter and end - start >= n:
                ngram_slice = slice(start, end - n + 1)
                keep_mask[ngram_slice] = seed_filter(
                    hashes[ngram_slice], buckets[start:end]
                )
        positions = np.flatnonzero(is_within_text)
        ngrams = pa.StructArray.from_arrays(
            [hashes[positions], keep_mask[positions]], ["seed", "is_kept"]
        )
        return group_into_lists(words.owners[positions], ngrams, len(texts))

    ngrams_col = apply_text_udf(
        extract_ngrams, "ARRAY<STRUCT<seed BIGINT, is_kept BOOLEAN>>", "text"
    )
    return (
        item_texts.select("wording", ngrams_col.alias("ngrams"))
        .select(
            "wording", (size("ngrams") + n - 1).alias("n_words"), inline_outer("ngrams")
        )
        .filter("is_kept")
        .select("seed", "wording", "n_words")
        .distinct()
    )


def _is_seed(
    log_frequencies: np.ndarray,
    rules: ContaminationRules,
    ngrams: np.ndarray,
    counters: np.ndarray,
) -> np.ndarray:
    """Return a mask of the seeds among one item text's n-grams. `counters` holds its word buckets."""
    n, num_words = rules.seed_words, len(counters)
    log_probs = sliding_window_view(log_frequencies[counters].astype(float), n).sum(
        axis=1
    )
    unique_ngrams, first_indices = np.unique(ngrams, return_index=True)
    rarest = unique_ngrams[
        np.argsort(log_probs[first_indices], kind="stable")[: rules.min_seeds]
    ]
    is_seed = (log_probs <= math.log(rules.max_chance)) | np.isin(ngrams, rarest)

    min_match_length = min(rules.min_run, int(rules.min_similarity * num_words))
    min_match_length = min(num_words, max(min_match_length, rules.min_matches, n))
    windows = sliding_window_view(log_probs, min_match_length - n + 1)
    is_seed[np.arange(len(windows)) + windows.argmin(axis=1)] = True
    return is_seed


def _build_sketch(seeds: DataFrame) -> np.ndarray:
    """Build a sketch whose slots store the log-scaled length of the longest item with a seed there.

    As in a Bloom filter, an n-gram that hashes to an empty slot is not a seed. A saturated sketch
    affects only performance, not correctness.
    """
    num_slots = min(
        1 << (seeds.count() * _SLOTS_PER_SEED).bit_length(), _MAX_SKETCH_SLOTS
    )
    slots = [
        shiftrightunsigned("seed", shift).bitwiseAND(num_slots - 1)
        for shift in _PROBE_SHIFTS
    ]
    occupied_slots = (
        seeds.select(explode(array(*slots).cast("array<int>")).alias("slot"), "n_words")
        .groupBy("slot")
        .agg(
            ceil(_LOG_LENGTH_STEPS * log2(F.max("n_words") + 1))
            .cast("tinyint")
            .alias("step")
        )
        .toArrow()
    )
    sketch = np.zeros(num_slots, np.uint8)
    sketch[occupied_slots["slot"].to_numpy()] = occupied_slots["step"].to_numpy()
    return sketch


def _probe_sketch(
    sketch: np.ndarray, n: int, words: HashedWords
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, hash and minimum slot value of each n-gram that may be in the sketch."""
    *_, (hashes, is_within_text) = ngram_hashes(words, n)
    positions = np.flatnonzero(is_within_text)
    log_lengths = np.uint8(255)
    for shift in _PROBE_SHIFTS:
        slots = (hashes[positions] >> shift).astype(np.intp) & (len(sketch) - 1)
        log_lengths = np.minimum(log_lengths, sketch[slots])
        positions = positions[log_lengths > 0]
        log_lengths = log_lengths[log_lengths > 0]
    return positions, hashes[positions], log_lengths


def _extract_passages(sketch: np.ndarray, n: int, texts: list[str]) -> pa.Array:
    """Group each text's candidate seeds by tile, with enough context to cover any alignment."""
    words = split_words(texts)
    positions, hashes, log_lengths = _probe_sketch(sketch, n, words)

    word_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
    text_starts = word_offsets[words.owners[positions]]
    text_ends = word_offsets[words.owners[positions] + 1]
    context_words = ((1 - MATCH / GAP) * 2 ** (log_lengths / _LOG_LENGTH_STEPS)).astype(
        np.intp
    )
    tile_offsets = np.flatnonzero(
        np.diff(positions - (positions - text_starts) % _TILE_WORDS, prepend=-1)
    )
    starts = words.starts[
        np.minimum.reduceat(
            np.maximum(positions - context_words, text_starts), tile_offsets
        )
    ]
    ends = words.ends[
        np.maximum.reduceat(
            np.minimum(positions + context_words, text_ends), tile_offsets
        )
        - 1
    ]
    text_indices = words.owners[positions[tile_offsets]]
    fields = {
        "offset": pa.array(starts, pa.int32()),
        "passage": pa.array(
            [texts[i][start:end] for i, start, end in zip(text_indices, starts, ends)],
            pa.string(),
        ),
        "seeds": pa.ListArray.from_arrays(
            [*tile_offsets, len(positions)], hashes.view(np.int64)
        ),
    }
    return group_into_lists(
        text_indices, pa.record_batch(fields).to_struct_array(), len(texts)
    )


def _find_candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pair each passage (`DOCUMENT_KEY`, `tile`) with item texts (`wording`, `n_words`) sharing a seed.

    Seeds that occur in the same set of item texts are grouped, so a span common to many items joins
    to each item once rather than once per seed. Large groups are salted to spread them across tasks.
    """
    num_salts = ceil(count("*") / _ITEM_TEXTS_PER_SALT).alias("salts")
    seed_groups = materialize(
        seeds.groupBy("seed").agg(bit_xor("wording").alias("holders"), num_salts)
    )
    group_members = null_safe_join(seeds, seed_groups, ["seed"]).withColumn(
        "salt", pmod("wording", "salts")
    )
    group_members = group_members.select(
        "holders", "salt", "wording", "n_words"
    ).distinct()

    hits = passages.select(*DOCUMENT_KEY, "tile", explode("seeds").alias("seed"))
    hits = (
        lookup_join(hits, seed_groups, ["seed"])
        .select(*DOCUMENT_KEY, "tile", "holders", "salts")
        .distinct()
    )
    hits = hits.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    candidates = lookup_join(hits, group_members, ["holders", "salt"])
    return candidates.select(*DOCUMENT_KEY, "tile", "wording", "n_words").distinct()


def _alignment_column() -> Column:
    """Return the best alignment of `text` to `passage`, with its code point range in the passage."""

    def align_batch(items: list[str], passages: list[str]) -> pa.Array:
        words = split_words(items + passages)
        word_offsets = np.searchsorted(
            words.owners, np.arange(len(items) + len(passages))
        )
        sequences = np.split(words.values, word_offsets[1:])
        alignments = align(sequences[: len(items)], sequences[len(items) :])
        last_word = word_offsets[len(items) :] + alignments.end - 1
        first_word = np.minimum(
            word_offsets[len(items) :] + alignments.start, last_word
        )
        fields = (
            alignments.score,
            alignments.matches,
            words.starts[first_word],
            words.ends[last_word],
        )
        names = ["score", "matched_words", "start", "end"]
        return pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], names
        )

    @arrow_udf("STRUCT<score INT, matched_words INT, start INT, end INT>")
    def smith_waterman(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for items, passages in batches:
            byte_sizes = pc.add(
                pc.binary_length(items), pc.binary_length(passages)
            ).to_numpy()
            for chunk in stretches(byte_sizes, _ALIGNMENT_BATCH_BYTES):
                yield align_batch(
                    decode_texts(items[chunk]), decode_texts(passages[chunk])
                )

    return smith_waterman(to_utf8_bytes("text"), to_utf8_bytes("passage"))
