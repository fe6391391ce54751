"""A binary fuse filter: a static set of 64-bit keys in about 10 bits each (Graf and Lemire, 2022).

Each key hashes to one cell in each of three consecutive array segments. The cells are assigned so
that these three XOR to the key's 8-bit fingerprint. There are no false negatives, and the false
positive rate is 1/256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from stowage.llm.ngrams import mix_hash

_ARITY = 3
_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """A filter defined by its hash `seed`, `segment_length` and fingerprint array `cells`."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from signed 64-bit keys. Duplicate keys are allowed."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        segment_bits = min(int(log_size / math.log(3.33) + 2.25), _MAX_SEGMENT_BITS)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        for seed in count():
            # If peeling fails, retry with a new seed, shorter segments and eventually more capacity.
            segment_length = 1 << segment_bits - seed % 2
            num_segments = max(math.ceil(capacity / segment_length), _ARITY) + seed // 8
            cells = np.zeros(num_segments * segment_length, np.uint8)
            cell_indices, fingerprints = _hash_keys(
                keys, seed, segment_length, len(cells)
            )
            if (layers := _peel(cell_indices, len(cells))) is not None:
                for peeled_keys, assigned_cells in reversed(layers):
                    other_cells_xor = np.bitwise_xor.reduce(
                        cells[cell_indices[:, peeled_keys]]
                    )
                    cells[assigned_cells] = fingerprints[peeled_keys] ^ other_cells_xor
                return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the set."""
        cell_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(self.cells)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[cell_indices])
            == fingerprints
        )


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three cell indices and the fingerprint of each key."""
    hashes = mix_hash(mix_hash(keys.astype(np.uint64)) + np.uint64(seed))
    first = (hashes >> 32) * (num_cells - (_ARITY - 1) * segment_length) >> 32
    second = (first + segment_length) ^ (
        hashes >> _MAX_SEGMENT_BITS & segment_length - 1
    )
    third = (first + 2 * segment_length) ^ (hashes & segment_length - 1)
    return np.array([first, second, third], np.intp), mix_hash(hashes).astype(np.uint8)


def _peel(
    cell_indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel the hypergraph into layers of (key indices, assigned cells), or return None on failure.

    A key's assigned cell is not used by any other key in the same or a later layer.
    """
    key_indices = np.arange(cell_indices.shape[1])
    degrees = np.bincount(cell_indices.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.intp)
    np.add.at(key_index_sums, cell_indices.ravel(), np.tile(key_indices, _ARITY))

    layers, frontier = [], np.arange(num_cells)
    while len(singleton_cells := frontier[degrees[frontier] == 1]):
        peeled_keys, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((peeled_keys, singleton_cells[first_indices]))
        frontier = cell_indices[:, peeled_keys].ravel()
        np.subtract.at(degrees, frontier, 1)
        np.subtract.at(key_index_sums, frontier, np.tile(peeled_keys, _ARITY))
    return None if degrees.any() else layers
