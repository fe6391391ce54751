"""Statistical tests of whether tokens are drawn uniformly from their encoding's alphabet."""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# Alphabets used to encode keys and tokens, ordered by size.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
}
_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")
# Ordinary words also fit the single-case base32 and base36 alphabets, so those require digits.
_NEEDS_DIGITS = np.array([16 < len(alphabet) < 62 for alphabet in ENCODINGS.values()])
_MIN_DIGITS = 2

_ALPHABET_SIZES = np.array([len(alphabet) for alphabet in ENCODINGS.values()])
_SYMBOL_VALUES = np.array(
    [
        [alphabet.find(chr(byte)) for byte in range(128)]
        for alphabet in ENCODINGS.values()
    ],
    np.int8,
)
# Character classes: 0 for digits and punctuation, 1 for uppercase, 2 for lowercase.
_CHAR_CLASSES = np.array(
    [chr(byte).isupper() + 2 * chr(byte).islower() for byte in range(128)]
)
_CLASS_SHARES = np.array(
    [np.bincount(_CHAR_CLASSES[row >= 0], minlength=3) for row in _SYMBOL_VALUES]
)
_CLASS_SHARES = _CLASS_SHARES / _ALPHABET_SIZES[:, None]


class RandomnessResults(NamedTuple):
    """Each token's index into `ENCODINGS` and p-values under the null hypothesis of randomness."""

    encodings: np.ndarray
    symbol_uniformity: np.ndarray
    class_uniformity: np.ndarray
    runs: np.ndarray
    serial_correlation: np.ndarray

    @property
    def combined(self) -> np.ndarray:
        """The combined p-value for each token, using the Simes method."""
        sorted_p_values = np.sort(np.column_stack(self[1:]), axis=1)
        num_tests = sorted_p_values.shape[1]
        return (sorted_p_values * num_tests / np.arange(1, num_tests + 1)).min(axis=1)


def run_randomness_tests(tokens: Sequence[str]) -> RandomnessResults:
    """Test tokens of three or more base64 characters, each in its smallest matching encoding."""
    lengths = np.array([len(token) for token in tokens], int)
    token_indices = np.repeat(np.arange(len(tokens)), lengths)
    data = np.frombuffer(
        "".join(tokens).encode().translate(_URL_SAFE_TO_STANDARD), np.uint8
    )

    def sum_per_token(values: np.ndarray) -> np.ndarray:
        return np.bincount(token_indices[: len(values)], values, len(tokens))

    matches_encoding = np.array(
        [sum_per_token(row[data] < 0) == 0 for row in _SYMBOL_VALUES]
    )
    matches_encoding[_NEEDS_DIGITS] &= (
        sum_per_token(_SYMBOL_VALUES[0, data] >= 0) >= _MIN_DIGITS
    )
    encodings = matches_encoding.argmax(axis=0)
    sizes = _ALPHABET_SIZES[encodings]
    values = _SYMBOL_VALUES[encodings[token_indices], data]

    bins, counts = np.unique(token_indices * 64 + values, return_counts=True)
    sum_squares = np.bincount(bins // 64, counts.astype(float) ** 2, len(tokens))
    class_counts = np.bincount(
        token_indices * 3 + _CHAR_CLASSES[data], minlength=3 * len(tokens)
    ).reshape(-1, 3)

    # Runs test: adjacent symbols on opposite sides of the alphabet's midpoint start a new run.
    # In a random token, half of all adjacent pairs are expected to do so.
    z_scores = (values - (sizes[token_indices] - 1) / 2) / np.sqrt(
        (sizes[token_indices] ** 2 - 1) / 12
    )
    lag_products = (
        z_scores[:-1] * z_scores[1:] * (token_indices[:-1] == token_indices[1:])
    )
    num_pairs = lengths - 1
    runs_deviation = np.maximum(
        np.abs(2 * sum_per_token(lag_products < 0) - num_pairs) - 1, 0
    )
    return RandomnessResults(
        encodings,
        _symbol_uniformity_p_value(
            sum_squares * sizes / lengths - lengths, sizes, lengths
        ),
        _class_uniformity_p_value(
            class_counts, lengths[:, None] * _CLASS_SHARES[encodings]
        ),
        2 * _normal_tail(runs_deviation / np.sqrt(num_pairs)),
        2 * _normal_tail(np.abs(sum_per_token(lag_products)) / np.sqrt(num_pairs)),
    )


def _symbol_uniformity_p_value(
    statistic: np.ndarray, k: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return the upper-tail p-value of Pearson's statistic for `n` draws from `k` symbols.

    Tokens are shorter than their alphabets, so the usual chi-squared approximation underestimates
    the tail. This uses a chi-squared distribution matched to the statistic's exact first three
    moments instead.
    """
    variance = 2 * (k - 1) * (1 - 1 / n)
    third_moment = 4 * (k - 1) * (2 + (k - 8) / n - (k - 6) / n**2)
    dof = 8 * variance**3 / third_moment**2
    reduced_chi2 = 1 + (statistic - (k - 1)) * np.sqrt(2 / (dof * variance))
    cbrt_variance = 2 / (9 * dof)
    return _normal_tail(
        (np.cbrt(reduced_chi2) - 1 + cbrt_variance) / np.sqrt(cbrt_variance)
    )


def _class_uniformity_p_value(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the chi-squared p-value with symbols grouped by the alphabet's character classes."""
    statistic = ((observed - expected) ** 2 / np.where(expected > 0, expected, 1)).sum(
        axis=1
    )
    dof = (expected > 0).sum(axis=1) - 1
    return np.where(
        dof == 2, np.exp(-statistic / 2), 2 * _normal_tail(np.sqrt(statistic))
    )


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, z / math.sqrt(2)), float, len(z)) / 2
