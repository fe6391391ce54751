"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with follow-the-regularised-leader (FTRL) and an elastic-net penalty (McMahan et
al., "Ad click prediction", 2013), which produces a sparse model. Probabilities are then calibrated
by temperature scaling on held-out examples (Guo et al., 2017).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from stowage.llm.batches import aggregate_text_counts, group_into_lists, apply_text_udf
from stowage.llm.documents import null_to_empty
from stowage.llm.ngrams import CodePoints, FeatureCounts, SymbolSequence, count_ngrams
from stowage.llm.training import TrainingSampler

UNDETERMINED_LANGUAGE = "und"
FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 3
# Every nth example of each class is held out for calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.02, 50, 401)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with a per-coordinate learning rate of alpha / (beta + L2 norm of past gradients)."""

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.01
    l2: float = 0.001
    passes: int = 2

    def fit(
        self,
        features: Sequence[np.ndarray],
        values: Sequence[np.ndarray],
        labels: Sequence[int],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit softmax weights of `shape` (features, classes), updating on one example at a time."""
        z = np.zeros(shape, np.float32)
        grad_norms = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.passes):
            for i in rng.permutation(len(labels)).tolist():
                active_z = z.take(features[i], 0)
                active_norms = grad_norms.take(features[i], 0)
                weights = self._weights(active_z, active_norms)
                errors = np.exp(_log_softmax(values[i] @ weights))
                errors[labels[i]] -= 1
                gradient = values[i][:, None] * errors
                updated_norms = np.sqrt(
                    active_norms * active_norms + gradient * gradient
                )
                z[features[i]] = (
                    active_z
                    + gradient
                    - (updated_norms - active_norms) / self.alpha * weights
                )
                grad_norms[features[i]] = updated_norms
        return self._weights(z, grad_norms)

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one row of `weights` per language. `columns` maps n-gram hashes to columns.

    N-grams whose weights are all zero share column 0. The size is at most 1 MB per language.
    """

    languages: Sequence[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted `language` and its probability, `score`.

        The result is ('und', 0) if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """
        undetermined = struct(
            lit(UNDETERMINED_LANGUAGE).alias("language"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = apply_text_udf(
            self._likeliest, "STRUCT<language STRING, score DOUBLE>", text
        )
        return when(_has_letter(text), prediction).otherwise(undetermined)

    def logits(
        self, text_indices: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Compute temperature-scaled logits per text and language from sparse TF-IDF values."""
        columns = self.columns[features].astype(np.intp)
        scores = [
            np.bincount(text_indices, values * row[columns]) for row in self.weights
        ]
        return np.column_stack(scores) / self.temperature

    def _likeliest(self, texts: list[str]) -> pa.Array:
        ngrams = count_character_ngrams(texts)
        log_probs = _log_softmax(
            self.logits(ngrams.owners, ngrams.features, tf_idf(ngrams, self.idf))
        )
        predictions = pa.array(self.languages).take(log_probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, np.exp(log_probs.max(axis=1))], ["language", "score"]
        )


def train_language_model(
    documents: DataFrame,
    sampler: TrainingSampler = TrainingSampler(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a model to predict `lang` from the labelled documents that contain a letter.

    Document frequencies are computed over all of these, including duplicate rows. The weights and
    the temperature are fitted on disjoint splits of the examples drawn by `sampler`.
    """
    labelled = documents.select("doc_id", "text", col("lang").alias("label")).dropna(
        subset="label"
    )
    eligible = labelled.filter(_has_letter("text"))
    doc_frequencies = aggregate_text_counts(
        eligible.select("text"),
        lambda texts, _: count_character_ngrams(texts).features,
        1 << FEATURE_BITS,
    )
    # Every text contains the padding space, so the maximum frequency is the number of documents.
    idf = (1 + np.log((1 + doc_frequencies.max()) / (1 + doc_frequencies))).astype(
        np.float32
    )

    packed_counts = apply_text_udf(_pack_ngram_counts, "ARRAY<BIGINT>", "text")
    examples = sampler.collect(eligible, labelled, packed_counts)
    languages = sorted(set(examples.labels))
    labels = np.array([languages.index(label) for label in examples.labels], int)
    ngrams = [_unpack_ngram_counts(row) for row in examples.features]
    is_holdout = _stratified_sample_mask(labels, _CALIBRATION_STRIDE)

    train_ngrams = [ngrams[i] for i in np.flatnonzero(~is_holdout)]
    weights = optimizer.fit(
        [row.features for row in train_ngrams],
        [tf_idf(row, idf) for row in train_ngrams],
        labels[~is_holdout],
        (len(idf), len(languages)),
    )
    is_nonzero = weights.any(axis=1)
    columns = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    model = LanguageModel(
        languages, idf, columns, np.insert(weights[is_nonzero].T, 0, 0, axis=1)
    )
    if not is_holdout.any():
        return model
    holdout_ngrams = (ngrams[i] for i in np.flatnonzero(is_holdout))
    logits = np.vstack(
        [
            model.logits(row.owners, row.features, tf_idf(row, idf))
            for row in holdout_ngrams
        ]
    )
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def count_character_ngrams(texts: Sequence[str]) -> FeatureCounts:
    """Count hashed character n-grams after lowercasing and collapsing non-letter runs to a space."""
    code_points = CodePoints(texts)
    letters = code_points.mapped(_normalize_char)
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[code_points.bounds[:-1]] = True
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), np.diff(code_points.bounds)
    )
    symbols = SymbolSequence(letters[keep_mask], text_indices[keep_mask])
    return count_ngrams([(symbols, _MAX_NGRAM_LENGTH)], FEATURE_BITS)


def tf_idf(ngrams: FeatureCounts, idf: np.ndarray) -> np.ndarray:
    """Compute (1 + log count) x IDF for each n-gram, L2-normalized per text."""
    values = (1 + np.log(ngrams.counts.astype(np.float32))) * idf[ngrams.features]
    norms = np.sqrt(np.bincount(ngrams.owners, values * values)).astype(np.float32)
    return values / norms[ngrams.owners]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy by grid search.

    Labels are smoothed by one pseudo-error. Otherwise, perfectly classified examples would drive
    the temperature to zero.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    losses = [
        -(targets * _log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _has_letter(text: Column | str) -> Column:
    return null_to_empty(text).rlike(r"\p{L}")


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _stratified_sample_mask(labels: np.ndarray, stride: int) -> np.ndarray:
    mask = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        mask[np.flatnonzero(labels == label)[stride - 1 :: stride]] = True
    return mask


def _pack_ngram_counts(texts: list[str]) -> pa.Array:
    """Pack each text's n-grams as int64s, with the feature in the low 32 bits and the count above."""
    text_indices, features, counts = count_character_ngrams(texts)
    return group_into_lists(text_indices, pa.array(counts << 32 | features), len(texts))


def _unpack_ngram_counts(packed_counts: np.ndarray) -> FeatureCounts:
    interleaved = packed_counts.view("<i4")
    return FeatureCounts(
        np.broadcast_to(0, len(packed_counts)), interleaved[::2], interleaved[1::2]
    )
