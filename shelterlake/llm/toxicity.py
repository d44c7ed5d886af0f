"""Toxicity classifier using logistic regression with FTRL-Proximal (McMahan et al., 2013).

Features are hashed word n-grams and skip-grams. Per-feature learning rates let rare insults be
learned quickly while common words converge, and L1 regularization keeps most weights at zero.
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
from shelterlake.llm.words import IndicatorMatrix, Tokens, build_ngram_indicators, words

# Relative word positions: unigrams, bigrams, and skip-grams with a gap of one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Prefix lengths used as stems, so that inflected forms of a word share features.
STEM_BYTES = (4, 6)
# Term frequencies that each set an extra indicator, since a single occurrence may be noise.
REPEAT_THRESHOLDS = (2, 3, 4, 8)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``.

    Each step drops a ``dropout`` fraction of a text's features. Otherwise one common insult would
    explain the label, and rare co-occurring ones would never exceed the L1 threshold.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 15.0
    l2: float = 0.0
    epochs: int = 8
    dropout: float = 0.5

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Apply the proximal step. A weight is zero until the accumulator ``|z|`` exceeds ``l1``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def fit(self, rows: list, labels: np.ndarray, size: int) -> tuple:
        """Fit the model and return the indices and values of the non-zero weights, and the bias."""
        z, sqrt_n = np.zeros(size + 1), np.zeros(size + 1)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row, label in zip(rows, labels, strict=True):
                active = np.append(row[rng.random(len(row)) >= self.dropout], size)
                active_z = z[active]
                active_sqrt_n = sqrt_n[active]
                weights = self.weights(active_z, active_sqrt_n)
                gradient = sigmoid(weights.sum()) - label
                new_sqrt_n = np.sqrt(active_sqrt_n**2 + gradient**2)
                z[active] = (
                    active_z
                    + gradient
                    - (new_sqrt_n - active_sqrt_n) / self.alpha * weights
                )
                sqrt_n[active] = new_sqrt_n
        weights = self.weights(z, sqrt_n)
        indices = np.flatnonzero(weights[:size])
        return (
            indices.astype(np.int32),
            weights[indices].astype(np.float32),
            float(weights[size]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast sparse weights ``(indices, values)`` over ``2**bits`` features, plus a bias."""

    weights: Broadcast
    bias: float
    bits: int

    def score(self, text: Column | str, passage_words: int = 256) -> Column:
        """Return the probability that the text is toxic. Null is scored as an empty string.

        A text longer than ``passage_words`` is scored both in full and per passage. The
        maximum score is used, so that harmless content cannot dilute a toxic passage.
        """
        broadcast_weights = self.weights
        bias = self.bias
        bits = self.bits

        def load_scorer():
            indices, values = broadcast_weights.value
            weights = np.zeros(1 << bits, np.float32)
            weights[indices] = values
            return lambda texts: sigmoid(
                compute_max_margins(texts, weights, bits, passage_words) + bias
            )

        return build_score_column(text, load_scorer)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 16_000,
    bits: int = 22,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, label), where 1 means toxic.

    At most ``max_rows`` labelled documents are used; see ``sample_labelled_documents`` for the
    sampling and the handling of null and duplicate ids. Other columns are ignored. Without
    labels, every text scores 0.5.
    """
    sample_df = sample_labelled_documents(documents, labels, max_rows)
    solver = partial(optimizer.fit, size=1 << bits)
    indices, values, bias = fit_sample(sample_df, partial(features, bits=bits), solver)
    return ToxicityModel(
        documents.sparkSession.sparkContext.broadcast((indices, values)), bias, bits
    )


def features(texts: pa.Array, bits: int) -> IndicatorMatrix:
    return _extract_features(words(texts), bits)


def compute_max_margins(
    texts: pa.Array, weights: np.ndarray, bits: int, size: int
) -> np.ndarray:
    """Return the maximum margin over each full text and its passages of up to ``size`` words."""
    tokens = words(texts)
    margins = _extract_features(tokens, bits).dot(weights)
    passages, text_indices = tokens.passages(size)
    np.maximum.at(margins, text_indices, _extract_features(passages, bits).dot(weights))
    return margins


def _extract_features(tokens: Tokens, bits: int) -> IndicatorMatrix:
    ngram_specs = [(tokens.hashes, positions) for positions in NGRAM_OFFSETS]
    ngram_specs += [(tokens.stems(size), (0,)) for size in STEM_BYTES]
    return build_ngram_indicators(tokens, ngram_specs, bits, REPEAT_THRESHOLDS)
