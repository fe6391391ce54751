"""Text quality classification using an SVM with naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between high- and low-quality texts (Wang and
Manning, "Baselines and bigrams", 2012). A linear model with hinge loss is then fitted by dual
coordinate descent (Hsieh et al., 2008).

Features are n-grams of words and of word shapes. A shape encodes the classes of a word's first and
last characters and whether it repeats the previous word, so the model can detect low-quality text
even when its vocabulary was not seen in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stowage.llm.batches import aggregate_text_counts, group_into_lists, apply_text_udf
from stowage.llm.documents import join_annotations
from stowage.llm.ngrams import (
    CodePoints,
    FeatureCounts,
    SymbolSequence,
    count_ngrams,
    mix_hash,
)
from stowage.llm.training import TrainingSampler

FEATURE_BITS = 20
_NUM_FEATURES = 1 << FEATURE_BITS
_MAX_WORD_NGRAM_LENGTH = 2
_MAX_SHAPE_NGRAM_LENGTH = 4
_SPACE, _LOWER, _UPPER, _DIGIT, _OTHER = range(5)


@dataclass(frozen=True)
class QualityModel:
    """Log-count `ratios` and SVM `weights` per hashed n-gram. The model size is fixed at 8 MB."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a logistic score of the margin, from 0 to 1. At least 0.5 means high quality.

        Null or empty text has no n-grams, so its score depends only on the bias.
        """
        return apply_text_udf(self._scores, "DOUBLE", text)

    def _scores(self, texts: list[str]) -> pa.Array:
        row_indices, features, _ = ngram_indicators(texts)
        values = _l2_normalize(row_indices, self.ratios[features])
        margins = (
            np.bincount(row_indices, values * self.weights[features], len(texts))
            + self.bias
        )
        return pa.array((1 + np.tanh(margins)) / 2)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sampler: TrainingSampler = TrainingSampler(),
    cost: float = 4.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train on `labels` (`doc_id`, `quality`), where 1 is high quality and 0 is low quality.

    Log-count ratios are computed over all labelled documents, and the weights are fitted on the
    sample drawn by `sampler`. Rows with a null ID or any other label are ignored, and duplicate
    rows count once per occurrence. With no labels, every text scores 0.5.
    """
    labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    labelled = join_annotations(documents.select("doc_id", "text"), labels, ["doc_id"])
    counts = aggregate_text_counts(
        labelled.select("text", "label"), _class_feature_indices, 2 * _NUM_FEATURES
    )
    ratios = log_count_ratios(*counts.reshape(2, -1), smoothing)

    examples = sampler.collect(
        documents, labels, apply_text_udf(_extract_feature_lists, "ARRAY<INT>", "text")
    )
    values = [
        _l2_normalize(np.zeros_like(row), ratios[row]) for row in examples.features
    ]
    targets = [2 * label - 1 for label in examples.labels]
    weights, bias = fit_linear_svm(examples.features, values, targets, cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep documents that score at least 0.5, with all columns. Rows are scored independently."""
    return documents.filter(model.score() >= 0.5)


def ngram_indicators(texts: Sequence[str]) -> FeatureCounts:
    """Extract the hashed word and shape n-grams of each text, splitting words on whitespace."""
    chars = CodePoints(texts)
    char_classes = chars.mapped(_char_shape)
    boundaries = np.flatnonzero(np.diff(char_classes != _SPACE)) + 1
    words = chars.words(chars.points.view(np.uint64), boundaries[::2], boundaries[1::2])

    is_repeat = np.zeros(len(words.values), np.uint64)
    is_repeat[1:] = (np.diff(words.values) == 0) & (np.diff(words.owners) == 0)
    first, last = (
        char_classes[indices].astype(np.uint64)
        for indices in (words.starts, words.ends - 1)
    )
    shapes = SymbolSequence(mix_hash(first << 32 | last << 1 | is_repeat), words.owners)
    sequences = [(words, _MAX_WORD_NGRAM_LENGTH), (shapes, _MAX_SHAPE_NGRAM_LENGTH)]
    return count_ngrams(sequences, FEATURE_BITS)


def log_count_ratios(
    neg_counts: np.ndarray, pos_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log frequency ratio, or 0 if unseen."""
    seen = (neg_counts + pos_counts) > 0
    smoothed_neg = neg_counts[seen] + smoothing
    smoothed_pos = pos_counts[seen] + smoothing
    ratios = np.zeros(len(seen), np.float32)
    ratios[seen] = np.log(smoothed_pos / smoothed_pos.sum()) - np.log(
        smoothed_neg / smoothed_neg.sum()
    )
    return ratios


def fit_linear_svm(
    features: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    targets: Sequence[int],
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm + `cost` * hinge loss.

    Each step optimizes one example's dual variable. Training stops early once no projected gradient
    in an epoch exceeds `tolerance`.
    """
    weights = np.zeros(_NUM_FEATURES)
    bias = 0.0
    duals = [0.0] * len(targets)
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(targets)).tolist():
            gradient = (
                targets[i] * float(weights.take(features[i]) @ values[i] + bias) - 1
            )
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * targets[i]
                weights[features[i]] += step * values[i]
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            break
    return weights, bias


def _char_shape(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    return _DIGIT if character.isdigit() else _OTHER + ord(character)


def _l2_normalize(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.bincount(row_indices, values * values)).astype(np.float32)
    return values / np.maximum(norms, 1e-12)[row_indices]


def _class_feature_indices(texts: list[str], rows: pa.RecordBatch) -> np.ndarray:
    row_indices, features, _ = ngram_indicators(texts)
    return rows["label"].to_numpy()[row_indices] * _NUM_FEATURES + features


def _extract_feature_lists(texts: list[str]) -> pa.Array:
    row_indices, features, _ = ngram_indicators(texts)
    return group_into_lists(row_indices, pa.array(features, pa.int32()), len(texts))
