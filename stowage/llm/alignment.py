"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stowage.llm.batches import stretches

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell bit-packs its score, alignment start position and match count, so all three can be read
# from the best cell without storing a traceback matrix.
_FIELD_BITS = 21
_START = 1 << _FIELD_BITS
_SCORE = 1 << 2 * _FIELD_BITS
MAX_ITEM_WORDS = 1 << (_FIELD_BITS - 4)
_MAX_CELLS_PER_BATCH = 1 << 16


class Alignments(NamedTuple):
    """Best alignment per pair: score, matched word count, and passage word span `start` to `end`."""

    score: np.ndarray
    matches: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> Alignments:
    """Align each item's word hashes with its passage's, breaking score ties by the latest start."""
    results = np.zeros((4, len(items)), np.int64)
    length_buckets = [
        (len(a).bit_length(), len(b).bit_length()) for a, b in zip(items, passages)
    ]
    for bucket in set(length_buckets):
        bucket_indices = np.flatnonzero([other == bucket for other in length_buckets])
        for chunk in stretches(
            np.full(len(bucket_indices), 1 << max(bucket)), _MAX_CELLS_PER_BATCH
        ):
            pair_indices = bucket_indices[chunk]
            results[:, pair_indices] = _align_padded(
                _pad_rows([items[i] for i in pair_indices], 0),
                _pad_rows([passages[i] for i in pair_indices], 1),
            )
    return Alignments(*results)


def _pad_rows(rows: Sequence[np.ndarray], pad_value: int) -> np.ndarray:
    lengths = np.array([len(row) for row in rows])
    padded = np.full((len(rows), lengths.max()), pad_value, np.uint64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = np.concatenate(rows)
    return padded


def _align_padded(items: np.ndarray, passages: np.ndarray) -> Alignments:
    """Fill the DP matrices row by row, scoring horizontal gaps as a linearly offset cumulative max."""
    num_pairs, width = passages.shape
    positions = np.arange(width + 1)
    initial_row = positions * _START
    gap_offsets = positions * -GAP * _SCORE
    row = np.tile(initial_row, (num_pairs, 1))
    best = np.zeros(num_pairs, np.int64)
    best_end = np.zeros(num_pairs, np.int64)
    for words in items.T:
        substitution_scores = np.where(
            passages == words[:, None], MATCH * _SCORE + 1, MISMATCH * _SCORE
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + substitution_scores, row[:, 1:] + GAP * _SCORE
        )
        row = (
            np.maximum.accumulate(np.maximum(row, initial_row) + gap_offsets, axis=1)
            - gap_offsets
        )
        end = row.argmax(axis=1)
        row_max = row[np.arange(num_pairs), end]
        best, best_end = np.maximum(best, row_max), np.where(
            row_max > best, end, best_end
        )
    return Alignments(best // _SCORE, best % _START, best % _SCORE // _START, best_end)
