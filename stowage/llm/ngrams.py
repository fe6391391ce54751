"""Flat array representations of the characters, words and hashed n-grams in a batch of texts.

An `owners` array holds, for each element, the index of its source text in the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class SymbolSequence(NamedTuple):
    """A sequence of integer-encoded characters, words or n-grams."""

    values: np.ndarray
    owners: np.ndarray


class HashedWords(NamedTuple):
    """Word hashes with their start and end offsets in `CodePoints.points`."""

    values: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class FeatureCounts(NamedTuple):
    """Sparse feature counts per text, sorted by text index and feature."""

    owners: np.ndarray
    features: np.ndarray
    counts: np.ndarray


class CodePoints:
    """The concatenated code points of a batch of texts, each padded with a space on both sides."""

    def __init__(self, texts: Sequence[str]):
        padded = f" {'  '.join(texts)} ".encode("utf-32-le")
        self.points = np.frombuffer(padded, np.uint32).astype(np.intp)
        self.bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
        self._present = np.flatnonzero(np.bincount(self.points))

    def mapped(self, func: Callable[[str], int]) -> np.ndarray:
        """Map every character through `func`, calling it once per distinct character."""
        lookup_table = np.zeros(self._present[-1] + 1, np.uint32)
        lookup_table[self._present] = [
            func(chr(code_point)) for code_point in self._present
        ]
        return lookup_table[self.points]

    def words(
        self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> HashedWords:
        """Hash each word `letters[start:end]` using the prefix sums of a polynomial rolling hash."""
        size = len(letters)
        powers = np.cumprod(np.full(size, _HASH_MULTIPLIER, np.uint64))
        prefix_sums = np.cumsum(letters * powers)
        inverse_powers = powers[size - 1 - starts] * np.uint64(
            pow(_HASH_MULTIPLIER, -size, 1 << 64)
        )
        hashes = mix_hash(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers
        )
        words_per_text = np.diff(np.searchsorted(starts, self.bounds))
        text_indices = np.repeat(
            np.arange(len(words_per_text), dtype=np.uint32), words_per_text
        )
        return HashedWords(hashes, text_indices, starts, ends)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers bijectively, so each output bit depends on every input bit."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_MULTIPLIER)
    values = (values ^ (values >> 29)) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 32)


def ngram_hashes(
    symbols: SymbolSequence | HashedWords, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `max_n`, yield all n-gram hashes and a mask of those within a single text."""
    hashes = np.ones(len(symbols.values) + 1, np.uint64)
    for offset in range(max_n):
        hashes = (hashes[:-1] + symbols.values[offset:]) * np.uint64(_HASH_MULTIPLIER)
        yield hashes, symbols.owners[: len(hashes)] == symbols.owners[offset:]


def count_ngrams(
    sequences: Iterable[tuple[SymbolSequence | HashedWords, int]], feature_bits: int
) -> FeatureCounts:
    """Count the n-grams of each (symbols, max_n) pair, hashed to `feature_bits` bits (at most 20)."""
    keys = []
    for symbols, max_n in sequences:
        text_prefixes = symbols.owners << np.uint32(feature_bits)
        for hashes, is_within_text in ngram_hashes(symbols, max_n):
            features = (hashes >> (64 - feature_bits)).astype(np.uint32)
            keys.append((text_prefixes[: len(hashes)] | features)[is_within_text])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    unique_keys = unique_keys.astype(np.intp)
    return FeatureCounts(
        unique_keys >> feature_bits, unique_keys & ((1 << feature_bits) - 1), counts
    )
