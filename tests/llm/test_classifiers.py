"""Tests for language identification and the quality classifier, evaluated on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col

from stowage.llm import queries
from stowage.llm.language import (
    FtrlOptimizer,
    count_character_ngrams,
    fit_temperature,
    train_language_model,
)
from stowage.llm.quality import fit_linear_svm, ngram_indicators, train_quality_model
from stowage.llm.training import TrainingSampler
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, settings

LANGUAGES = ("aa", "bb", "cc")


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = queries.identify_languages(spark, sample_dir).filter("held_out").collect()
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows])
    assert (
        len(rows) == pytest.approx(len(true_labels) / 3, rel=0.15) and accuracy > 0.98
    )
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)


def test_held_out_quality_recall_is_high_for_both_classes(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    rows = queries.score_quality(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        held_out = (
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        )
        predicted = [row.predicted for row in held_out]
        assert predicted.count(label) > 0.94 * len(predicted)


@pytest.mark.parametrize("job", [queries.identify_languages, queries.score_quality])
def test_held_out_labels_do_not_affect_results(spark, tmp_path, job):
    held_out = spark.range(60).toDF("doc_id").filter(queries.is_held_out()).collect()
    results = []
    for flipped_ids in (set(), {row.doc_id for row in held_out}):
        labels = [(doc_id + (doc_id in flipped_ids)) % 2 for doc_id in range(60)]
        documents = [
            (n, generate_text(n, lang=LANGUAGES[n % 2]), LANGUAGES[labels[n]])
            for n in range(60)
        ]
        corpus_dir = tmp_path / str(len(flipped_ids))
        write_corpus(corpus_dir, documents=documents, labels=list(enumerate(labels)))
        results.append(job(spark, str(corpus_dir)).collect())
    assert_rows_equal(*results)


def test_idf_uses_all_labelled_rows_and_texts_without_letters_are_undetermined(frame):
    documents = [
        (n, generate_text(n, 20, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)
    ]
    labelled_df = frame(
        f"{DOCUMENT_SCHEMA}, lang string",
        *documents,
        (90, "qqq", None),
        (91, "42", "dd"),
    )
    model = train_language_model(labelled_df, TrainingSampler(max_examples=30))
    doc_freq = np.bincount(
        count_character_ngrams([text for _, text, _ in documents]).features
    )
    assert model.idf[: len(doc_freq)] == pytest.approx(1 + np.log(91 / (1 + doc_freq)))
    assert model.languages == list(LANGUAGES)

    mixed_text = (
        generate_text(1, 300, "aa") + " " + generate_text(1, 100_000, "cc").upper()
    )
    predictions = (
        frame("text string", *zip([mixed_text, *EDGE_CASE_TEXTS]))
        .select(model.identify())
        .collect()
    )
    assert [row[0].language == "und" for row in predictions] == [
        0,
        1,
        1,
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    assert predictions[0][0].language == "cc" and all(
        0 <= row[0].score <= 1 for row in predictions
    )


def test_character_ngram_counts_match_reference_regardless_of_batching():
    normalized = " ab ab é "
    ngrams = [
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    ]
    single = count_character_ngrams(["Ab,  aB1É"])
    batched = count_character_ngrams(["x", "ab ab é!", ""])
    assert sorted(single.counts) == sorted(map(ngrams.count, set(ngrams)))
    assert list(batched.features[batched.owners == 1]) == list(single.features)


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    features = [np.array([label, rng.integers(3, 200)]) for label in labels]
    fit_args = features, [np.array([0.8, 0.6])] * 600, labels, (200, 3)
    dense = FtrlOptimizer(l1=0).fit(*fit_args)
    sparse = FtrlOptimizer(l1=1).fit(*fit_args)
    assert list(sparse[:3].argmax(axis=1)) == [0, 1, 2]
    assert np.count_nonzero(sparse[3:]) < 5 and np.count_nonzero(dense[3:]) > 400


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(4000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.1)


def test_linear_svm_minimizes_hinge_objective():
    def objective(weights):
        margins = labels * (points @ weights[:4] + weights[4])
        return weights @ weights / 2 + 2 * np.maximum(1 - margins, 0).sum()

    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 4))
    labels = np.where(points[:, 0] + rng.normal(size=60) > 0.5, 1, -1)
    weights, bias = fit_linear_svm(
        [np.arange(4)] * 60, list(points), labels, 2, 1e-7, 10_000
    )
    fitted = np.append(weights[:4], bias)
    perturbed = fitted + rng.normal(scale=0.01, size=(500, 5))
    assert objective(fitted) <= min(map(objective, perturbed))


def test_log_count_ratios_use_all_labels_and_quality_generalizes_to_unseen_language(
    spark, frame
):
    def repeat_words(text):
        return " ".join(f"{word} " * 6 for word in text.split()[:12])

    texts = [
        generate_text(n) if n % 2 else repeat_words(generate_text(n)) for n in range(80)
    ]
    label_rows = [(n, n % 2) for n in range(80)]
    labels_df = frame("doc_id long, quality int", *label_rows, (None, 1), (1, None))
    with settings(spark, NO_BROADCAST):
        model = train_quality_model(
            frame(DOCUMENT_SCHEMA, *enumerate(texts)), labels_df, TrainingSampler(30)
        )
    doc_indices, features, _ = ngram_indicators(texts)
    seen_features = np.unique(features)
    neg_counts, pos_counts = (
        1 + np.bincount(features, doc_indices % 2 == label)[seen_features]
        for label in (0, 1)
    )
    expected = np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))
    assert np.allclose(model.ratios[seen_features], expected, atol=1e-5)

    unseen_text = generate_text(0, lang="cc")
    df = frame("text string", *zip([unseen_text, repeat_words(unseen_text), None, ""]))
    clean_score, junk_score, null_score, empty_score = (
        row[0] for row in df.select(model.score()).collect()
    )
    assert (
        junk_score < 0.5 < clean_score
        and null_score == empty_score == pytest.approx((1 + np.tanh(model.bias)) / 2)
    )


def test_sampler_respects_limits_and_keeps_rare_class_regardless_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id < 5 AS label"
    )
    features = array_repeat(col("text").cast("int"), 2)
    baseline, repartitioned = (
        TrainingSampler(50).collect(input_df, input_df, features)
        for input_df in (df, df.repartition(5))
    )
    assert np.array_equal(baseline.features, repartitioned.features)
    assert baseline.labels.count(True) == 5 and 30 < len(baseline.labels) <= 50
    capped = TrainingSampler(50, max_entries=21).collect(df, df, features)
    assert np.array_equal(capped.features, baseline.features[:10])
