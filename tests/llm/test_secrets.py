"""Test secret scanning. All keys, tokens and passwords are fake or randomly generated."""

import hashlib
import random
import re

import numpy as np
import pytest

from stowage.llm import queries
from stowage.llm.randomness import ENCODINGS, run_randomness_tests

SECRET_NAME_PATTERN = "(?ia)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRUCTURED_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalization",
    "usr/local/share/documentation/index",
    "AbstractSingletonProxyFactoryBeanProvider",
    "a_rather_long_variable_name_with_words",
    "-" * 40,
    "ABABABABABABABABABABABAB",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
]


def reference_secret_spans(text):
    patterns = [
        (ASSIGNMENT_PATTERN, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = sorted(
        (match.start(), pattern_index, match.end())
        for pattern_index, (regex, group, min_length) in enumerate(patterns)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    )
    return [
        f"{('assign', 'access', 'hex')[pattern_index]}:{start}:{end}"
        for start, pattern_index, end in spans
    ]


def random_tokens(encoding, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [24, 200])
def test_random_tokens_are_rarely_rejected_as_non_random(encoding, length):
    results = run_randomness_tests(random_tokens(encoding, length, 3000))
    assert np.mean(results.encodings == list(ENCODINGS).index(encoding)) > 0.5
    for p_values in (*results[1:], results.combined):
        assert (
            np.mean(
                p_values[results.encodings == list(ENCODINGS).index(encoding)] < 0.05
            )
            < 0.08
        )


@pytest.mark.parametrize(
    "token, test",
    [
        ("0f0000f0ff0f00ff0ff0f00f0fff00f0", "symbol_uniformity"),
        ("qwertyuiopasdfghjklzxcvbnm", "class_uniformity"),
        ("08192a3b4c5d6e7f" * 2, "runs"),
        ("0123456789abcdeffedcba9876543210", "serial_correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert getattr(run_randomness_tests([token]), test)[0] < 1e-4
