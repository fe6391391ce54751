"""Tests for benchmark contamination detection, compared with brute-force all-pairs alignment."""

import random

import numpy as np
import pytest

from stowage.llm import queries
from stowage.llm.alignment import align
from stowage.llm.decontamination import (
    ContaminationRules,
    find_contamination,
    split_words,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_rows_equal, settings

ITEM_SCHEMA = "item_id long, text string"


def reference_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            match_score = 2 if item_word == passage_word else -1
            row.append(
                max(0, prev_row[j] + match_score, prev_row[j + 1] - 1, row[-1] - 1)
            )
        best_score = max(best_score, *row)
    return best_score


def words(text):
    return text.lower().replace(",", " ").replace(".", " ").split()


def perturb_text(text, edit_rate, rng):
    edits = (lambda word: "", lambda word: "other", lambda word: f"{word} added")
    return " ".join(
        rng.choice(edits)(w) if rng.random() < edit_rate else w for w in text.split()
    )


def test_alignment_score_and_span_match_reference():
    rng = np.random.default_rng(0)
    items, passages = (
        [
            rng.integers(2, 7, rng.integers(1, length_limit)).astype(np.uint64)
            for _ in range(200)
        ]
        for length_limit in (20, 70)
    )
    for item, passage, score, matches, start, end in zip(
        items, passages, *align(items, passages)
    ):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )
        assert score <= 2 * matches <= 2 * (end - start)


def test_split_words_ignores_case_and_punctuation_and_returns_offsets():
    texts = ["", "Él, ÉL-él 東京x2", "\U0001f699 x2"]
    tokens = split_words(texts)
    substrings = [
        texts[text_index][start:end] for _, text_index, start, end in zip(*tokens)
    ]
    assert substrings == ["Él", "ÉL", "él", "東", "京", "x2", "x2"]
    assert [list(tokens.values).index(value) for value in tokens.values] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
    ]


def test_edited_and_partial_copies_match_brute_force(spark, frame):
    rng = random.Random(4)
    items = [generate_text(f"item {i}", rng.randrange(15, 60)) for i in range(8)]
    snippets = [
        perturb_text(rng.choice(items), edit_rate, rng)
        for edit_rate in [0, 0.1, 0.2, 0.3, 0.9] * 8
    ]
    snippets += [
        " ".join(item.split()[2:length]).upper() for item in items for length in (8, 16)
    ]
    texts = [
        f"{generate_text(n, n * 7 % 300)} {text} {generate_text(-n, n)}"
        for n, text in enumerate(snippets)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_score(words(item), words(text)))
        >= min(len(words(item)), 26)
    ]
    with settings(spark, NO_BROADCAST):
        matches_df = find_contamination(
            frame(DOCUMENT_SCHEMA, *enumerate(texts)),
            frame(ITEM_SCHEMA, *enumerate(items)),
        )
        actual = matches_df.collect()
    assert len(expected) > 30
    assert_rows_equal(
        [(row.doc_id, row.item_id, row.score) for row in actual], expected
    )
    for row in actual:
        span = texts[row.doc_id][row.start : row.end]
        assert reference_score(words(items[row.item_id]), words(span)) == row.score


@pytest.mark.parametrize("count", [17, 1_000])
def test_passage_shared_by_many_items_matches_brute_force(spark, frame, count):
    passage = generate_text("passage", 45)
    items = [f"{passage} {generate_text(f'question {i}', 12)}" for i in range(count)]
    texts = [
        f"{generate_text(1, 9)} {passage}",
        perturb_text(passage, 0.2, random.Random(1)),
        items[3],
        generate_text(2),
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_score(words(item), words(text))) >= 26
    ]
    with settings(spark, NO_BROADCAST):
        matches_df = find_contamination(
            frame(DOCUMENT_SCHEMA, *enumerate(texts)),
            frame(ITEM_SCHEMA, *enumerate(items)),
        )
        actual = matches_df.select("doc_id", "item_id", "score").collect()
    assert len(actual) == len(expected) == 3 * count
    assert_rows_equal(actual, expected)


def test_detects_item_present_in_most_documents(frame):
    item = generate_text("item", 30)
    short_item = "one two three"
    texts = [f"{item} {i}" for i in range(20_000)] + [
        generate_text(1, 200_000) + f" {short_item}"
    ]
    items_df = frame(
        ITEM_SCHEMA,
        (1, item),
        (1, item),
        (None, item),
        (2, short_item),
        (3, None),
        (4, "x"),
    )
    matches_df = find_contamination(
        frame(DOCUMENT_SCHEMA, *enumerate(texts + EDGE_CASE_TEXTS)), items_df
    )
    expected = [(1, 1.0, 20_000), (None, 1.0, 20_000), (2, 1.0, 1)]
    assert_rows_equal(matches_df.groupBy("item_id", "similarity").count(), expected)


def test_detects_partial_item_present_in_most_documents(frame):
    items = [generate_text("item", 30), generate_text("another item", 30)]
    verbatim, edited = (item.split()[:16] for item in items)
    edited[8] = "other"
    texts = [
        f"{' '.join(prefix)} {n}"
        for prefix in (verbatim, edited)
        for n in range(20_000)
    ]
    matches_df = find_contamination(
        frame(DOCUMENT_SCHEMA, *enumerate(texts)), frame(ITEM_SCHEMA, *enumerate(items))
    )
    assert_rows_equal(
        matches_df.groupBy("item_id", "score").count(),
        [(0, 32, 20_000), (1, 29, 20_000)],
    )


def test_detects_every_minimum_length_span_when_no_ngram_is_rare(frame):
    min_span_lengths = {5: 5, 15: 8, 21: 11, 120: 13}
    items = {length: generate_text(length, length) for length in min_span_lengths}
    spans = [
        (
            length,
            " ".join(items[length].split()[start : start + span_length]),
            span_length,
        )
        for length, span_length in min_span_lengths.items()
        for start in range(length - span_length + 1)
    ]
    documents_df = frame(DOCUMENT_SCHEMA, *enumerate(text for _, text, _ in spans))
    matches_df = find_contamination(
        documents_df,
        frame(ITEM_SCHEMA, *items.items()),
        ContaminationRules(max_chance=1e-30),
    )
    actual = matches_df.select("doc_id", "item_id", "matched_words").collect()
    assert len(actual) == len(spans)
    assert_rows_equal(
        actual,
        [
            (doc_id, item_id, span_length)
            for doc_id, (item_id, _, span_length) in enumerate(spans)
        ],
    )


def test_any_span_of_very_long_item_is_reported_once(frame):
    item_words = generate_text("book", 140_000).split()
    spans = [(0, 20), (250, 290), (70_000, 73_000), (139_985, 140_000)]
    texts = [" ".join(item_words[start:end]) for start, end in spans] + [
        generate_text("clean", 3_000)
    ]
    matches_df = find_contamination(
        frame(DOCUMENT_SCHEMA, *enumerate(texts)),
        frame(ITEM_SCHEMA, (7, " ".join(item_words))),
    )
    expected = [(0, 7, 20), (1, 7, 40), (2, 7, 256), (3, 7, 15)]
    assert_rows_equal(matches_df.select("doc_id", "item_id", "matched_words"), expected)


def test_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [" ".join(words(row["text"])) for row in read_rows(sample_dir, "benchmark")]
    documents = read_rows(sample_dir, "documents")
    texts = {row["doc_id"]: " ".join(words(row["text"])) for row in documents}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = queries.flag_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(texts)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(verbatim_ids)
    )
