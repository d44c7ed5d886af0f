"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

Indicators of hashed n-grams are scaled by their log-count ratio between the classes (Wang and
Manning, 2012). A linear hinge-loss model is fitted to them by dual coordinate descent (Hsieh et
al., 2008), and Platt scaling on cross-validated margins converts margins to probabilities.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from shelterlake.llm.training import (
    fit_sample,
    sample_labelled_documents,
    build_score_column,
    sigmoid,
)
from shelterlake.llm.words import (
    IndicatorMatrix,
    Tokens,
    build_ngram_indicators,
    tokenize_words_and_symbols,
)

# Counts at which an n-gram sets an extra indicator, so frequent noise outweighs an isolated symbol.
REPEAT_THRESHOLDS = (4, 16)
CALIBRATION_FOLDS = 3
MAX_EPOCHS = 30
FULL_EPOCH_INTERVAL = 10
TOLERANCE = 0.05

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)


def _classify_byte_shape(byte_value: int) -> int:
    character = chr(byte_value)
    if byte_value >= 0x80 or character.islower():
        return _LOWER
    if character.isalnum():
        return _UPPER if character.isupper() else _DIGIT
    return _PUNCTUATION if character in ".,;:?'\"()-" else _SYMBOL


_BYTE_SHAPE_LOOKUP = np.array(
    [_classify_byte_shape(byte_value) for byte_value in range(256)], np.int64
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model with ``2**bits`` broadcast weights and a bias, regardless of corpus size."""

    weights: Broadcast
    bias: float
    bits: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text, treating null as empty."""
        weights = self.weights
        bias = self.bias
        bits = self.bits

        def score_batch(texts: pa.Array) -> np.ndarray:
            indicators = features(texts, bits)
            return sigmoid(
                indicators.dot(weights.value)
                * _compute_length_norms(np.diff(indicators.offsets))
                + bias
            )

        return build_score_column(text, lambda: score_batch)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 16_000,
    bits: int = 20,
    cost: float = 10.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, label); 1 means high quality.

    Uses at most ``max_rows`` labelled documents. See ``sample_labelled_documents`` for how they are
    sampled and how null and duplicate ids are handled. Other columns are ignored. If either class
    is missing, every text gets the smoothed prior of label 1, which is 0.5 if there are no labels.
    """
    sample = sample_labelled_documents(documents, labels, max_rows)
    solver = partial(fit_calibrated, size=1 << bits, cost=cost, smoothing=smoothing)
    weights, bias = fit_sample(sample, partial(features, bits=bits), solver)
    return QualityModel(
        documents.sparkSession.sparkContext.broadcast(weights), bias, bits
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, preserving all columns. No shuffle."""
    return documents.filter(model.score("text") >= threshold)


def features(texts: pa.Array, bits: int) -> IndicatorMatrix:
    """Extract token unigrams and bigrams, plus token shape n-grams up to trigrams.

    Shapes let the model detect all caps, symbol noise and repeated tokens in unseen vocabulary.
    """
    tokens = tokenize_words_and_symbols(texts)
    shapes = _compute_token_shapes(tokens)
    ngram_specs = [(tokens.hashes, range(n)) for n in (1, 2)] + [
        (shapes, range(n)) for n in (1, 2, 3)
    ]
    return build_ngram_indicators(tokens, ngram_specs, bits, REPEAT_THRESHOLDS)


def compute_log_count_ratios(
    rows: list, labels: np.ndarray, size: int, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed probability under label 1 versus label 0."""
    counts = np.full((2, size), smoothing)
    for row, label in zip(rows, labels, strict=True):
        counts[int(label), row] += 1
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return np.log(probabilities[1] / probabilities[0])


def fit_linear_svm(
    rows: list, labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    A row's feature vector is its log-count ratios divided by the square root of its feature count,
    so that long texts do not dominate. The ratios are folded into the returned weights, which
    therefore apply to unscaled indicators.
    """
    squared_ratios = ratios**2
    signs = 2 * labels - 1
    scales = _compute_length_norms(np.array([len(row) for row in rows]))
    hessian_diag = np.array([squared_ratios[row].sum() for row in rows]) * scales**2 + 1
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    active_set = range(len(rows))
    for epoch in range(1, MAX_EPOCHS + 1):
        max_violation, updated = 0.0, []
        for i in rng.permutation(active_set).tolist():
            gradient = signs[i] * (weights.take(rows[i]).sum() * scales[i] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                max_violation = max(max_violation, abs(gradient))
                updated.append(i)
                duals[i] += step
                weights[rows[i]] += (
                    step * signs[i] * scales[i] * squared_ratios.take(rows[i])
                )
                bias += step * signs[i]
        if max_violation < TOLERANCE and len(active_set) == len(rows):
            break
        # Shrinking: skip rows whose dual variable stays at a bound until the next full epoch.
        active_set = (
            updated
            if max_violation >= TOLERANCE and epoch % FULL_EPOCH_INTERVAL
            else range(len(rows))
        )
    return weights, bias


def fit_calibrated(
    rows: list, labels: np.ndarray, size: int, cost: float, smoothing: float
) -> tuple:
    """Fit weights and a bias, calibrated so that the margins are log odds."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    if not num_positive or not num_negative:
        return np.zeros(size, np.float32), float(
            np.log((num_positive + 1) / (num_negative + 1))
        )

    def fit_subset(train_indices: np.ndarray) -> tuple:
        train_rows = [rows[i] for i in train_indices]
        ratios = compute_log_count_ratios(
            train_rows, labels[train_indices], size, smoothing
        )
        return fit_linear_svm(train_rows, labels[train_indices], ratios, cost)

    slope, intercept = 1.0, 0.0
    sorted_indices = np.argsort(labels, kind="stable")
    if min(num_positive, num_negative) >= CALIBRATION_FOLDS:
        margins = np.empty(len(rows))
        for fold in range(CALIBRATION_FOLDS):
            holdout = sorted_indices[fold::CALIBRATION_FOLDS]
            weights, bias = fit_subset(np.setdiff1d(sorted_indices, holdout))
            margins[holdout] = [
                weights[rows[i]].sum() * _compute_length_norms(len(rows[i]))
                for i in holdout
            ]
            margins[holdout] += bias
        slope, intercept = _fit_sigmoid(margins, labels)
    weights, bias = fit_subset(sorted_indices)
    return (slope * weights).astype(np.float32), float(slope * bias + intercept)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, using a curvature bound to avoid overshooting."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design_matrix = np.column_stack((margins, np.ones(len(margins))))
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients += step_matrix @ (targets - sigmoid(design_matrix @ coefficients))
    return coefficients


def _compute_length_norms(feature_counts: np.ndarray | int) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(feature_counts, 1))


def _compute_token_shapes(tokens: Tokens) -> np.ndarray:
    """Encode each token's first and last character class and whether it repeats the prior token."""
    is_repeat = np.zeros(len(tokens.hashes), np.int64)
    is_repeat[1:] = (np.diff(tokens.hashes) == 0) & (np.diff(tokens.owners) == 0)
    first_class, last_class = (
        _BYTE_SHAPE_LOOKUP[tokens.data[pos]] for pos in (tokens.starts, tokens.ends - 1)
    )
    return (first_class << 24 | last_class << 16 | is_repeat << 8).view(np.uint64)
