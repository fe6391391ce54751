"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at once.

Fingerprints are transposed in blocks of 64: plane b of a block is a word holding bit b of each
fingerprint. XOR with a probe's bit yields 64 mismatch flags in one operation, and carry-save adders
accumulate them into 64 counters, which are also bit-sliced. The counters are initialized to overflow
once the distance exceeds the radius, and a block is pruned when all of its counters have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stowage.llm.batches import stretches

LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
# Blocks are pruned after each group of planes. Candidates share runs of adjacent bits, so each
# group takes its planes from across the whole word.
_PLANE_GROUPS = np.arange(64).reshape(8, 8).T.tolist()
_BLOCKS_PER_BATCH = 1 << 13


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs (i, j) within `radius` bits, for starts[i] <= j < ends[i]."""
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // LANES
    block_counts = np.where(ends > starts, (ends - 1) // LANES + 1 - first_blocks, 0)
    for chunk in stretches(block_counts, _BLOCKS_PER_BATCH):
        probes = np.repeat(np.arange(chunk.start, chunk.stop), block_counts[chunk])
        blocks = (
            first_blocks[probes]
            + np.arange(len(probes))
            - np.searchsorted(probes, probes)
        )
        lanes_before = np.maximum(starts[probes] - blocks * LANES, 0).astype(np.uint64)
        lanes_after = np.maximum((blocks + 1) * LANES - ends[probes], 0).astype(
            np.uint64
        )
        range_masks = _ALL_LANES_MASK << lanes_before & _ALL_LANES_MASK >> lanes_after
        matched, lane_masks = find_lanes_within_radius(
            fingerprints[probes], planes, blocks, range_masks, radius
        )
        hits, lanes = np.nonzero(_bits(lane_masks))
        yield probes[matched[hits]], blocks[matched[hits]] * LANES + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to shape (64 planes, blocks): bit l of [b, k] is bit b of fingerprint 64 * k + l."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_lanes_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block that are set in `active_lanes`.

    Return the indices of the probes with a match within `radius`, and bitmasks of the matching lanes.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES_MASK * (initial_count >> i & 1))
        for i in range(counter_width)
    ]
    indices = np.arange(len(probes))
    for plane_group in _PLANE_GROUPS:
        mismatches = [
            planes[bit][blocks] ^ (probes >> bit & 1) * _ALL_LANES_MASK
            for bit in plane_group
        ]
        for first, second in zip(mismatches[::2], mismatches[1::2]):
            partial_sum = first ^ second
            carry = first & second | counter_bits[0] & partial_sum
            counter_bits[0] = counter_bits[0] ^ partial_sum
            for i in range(1, counter_width):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            active_lanes = active_lanes & ~carry
        remaining = np.flatnonzero(active_lanes)
        indices, probes, blocks, active_lanes, *counter_bits = (
            values[remaining]
            for values in (indices, probes, blocks, active_lanes, *counter_bits)
        )
    return indices, active_lanes


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
