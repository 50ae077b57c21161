"""A quality classifier trained without negative labels, using non-negative positive-unlabelled (PU) learning.

Web text is a mixture of high-quality (positive) and low-quality (negative) documents. Given the class prior, the
loss on negatives is the loss on unlabelled documents minus the prior-weighted loss on trusted ones, which gives an
unbiased risk estimator. That difference is clamped at zero, since going lower only fits noise (Kiryo et al. 2017).
The prior is estimated from the region where unlabelled documents most resemble trusted ones (Garg et al. 2021).

Features describe a text's structure and the vocabulary coverage of its words and character trigrams. They are
materialized once for all unlabelled documents, and each Newton step is a single distributed sum over them.
Features and scores use fixed-point values, so sums are independent of row order for up to millions of rows.

The model can only learn the kinds of low-quality text present in the unlabelled data. A small sample is therefore
also added as synthetic negatives with shifted letters: the structure is unchanged, but the words are out of vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.row_blocks import RowBlocks
from shelfcast.llm.tasks import map_blocks, iter_text_blocks, to_utf8_bytes
from shelfcast.llm.text_statistics import N_STATISTICS, text_statistics
from shelfcast.llm.training import collect_sample, labelled_texts, sigmoid
from shelfcast.llm.vocabulary import (
    BLOCK_BYTES,
    N_BAND_FEATURES,
    Vocabulary,
    hash_values,
)
from shelfcast.llm.words import TokenizedTexts, split_bytes, flatten_bytes
from shelfcast.sources.workspace import materialize

N_FEATURES = N_STATISTICS + N_BAND_FEATURES

# Applies a function to each feature matrix of the unlabelled documents and sums the results, like ``RowBlocks.sum``.
BlockAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]

_FEATURE_UNIT, _SCORE_UNIT = 2.0**-7, 2.0**-16
_PROBE_STEPS = 5
_MAX_STEPS = 12
_LEAST_GAIN = 1e-4
# Line search step sizes for a Newton step, all evaluated in one pass.
_STEP_SIZES = np.array([0.25, 1, 3])
# The prior estimate has confidence level 1 - _DOUBT and is clipped to [_PRIOR_MARGIN, 1 - _PRIOR_MARGIN].
_DOUBT, _PRIOR_MARGIN = 0.1, 0.005
_N_PRIOR_THRESHOLDS = 200


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    Attributes:
        max_trusted: Maximum number of trusted documents to train on. All unlabelled documents are used.
        prior: Fraction of positives among the unlabelled documents, if known.
        ridge: L2 penalty on the weights, in units of one trusted document's loss.
        decoy_share: Fraction of the unlabelled texts also added as synthetic negatives. With 0, out-of-vocabulary
            words lower a text's score only if they indicate low-quality documents in the corpus itself.
    """

    max_trusted: int = 15_000
    prior: float | None = None
    ridge: float = 0.02
    decoy_share: float = 1 / 64


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: ``weights`` for ``text_features`` (intercept last) and the class ``prior`` of the fit."""

    vocabulary: Vocabulary
    weights: np.ndarray
    prior: float

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1, where higher is better. A text that is null or has no words scores 0."""
        return map_blocks(self._score_block, "double", text, BLOCK_BYTES)

    def _score_block(self, texts: pa.LargeBinaryArray) -> pa.Array:
        features = text_features(texts, self.vocabulary)
        return pa.array(
            sigmoid(_design_matrix(features) @ self.weights) * features.any(axis=1)
        )


def text_features(texts: pa.LargeBinaryArray, vocabulary: Vocabulary) -> np.ndarray:
    """Return ``N_FEATURES`` bytes per text, all 0 if it has no words. Square-root scaling amplifies small ratios."""
    tokenized = TokenizedTexts.of(texts)
    ratios = np.hstack([text_statistics(tokenized), vocabulary.shares(tokenized)])
    return np.rint(np.sqrt(ratios) / _FEATURE_UNIT).astype(np.uint8)


def generate_synthetic_negatives(
    texts: pa.LargeBinaryArray, fraction: float
) -> pa.LargeBinaryArray:
    """Sample a ``fraction`` of the texts and turn them into gibberish with a Caesar shift of the letters a to z.

    A text's hash determines both its selection and its shift, so the output is independent of partitioning.
    """
    hashes = hash_values(texts)
    is_sampled = hashes / 2**64 < fraction
    offsets, content = flatten_bytes(texts.filter(is_sampled))
    shifts = np.repeat((1 + hashes[is_sampled] % 25).astype(np.uint8), np.diff(offsets))
    letter_indices = content - ord("a")
    return split_bytes(
        np.where(
            letter_indices < 26, ord("a") + (letter_indices + shifts) % 26, content
        ),
        offsets,
    )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the classifier with all ``docs`` as unlabelled data and those whose ids are in ``trusted`` as positives.

    Null text is treated as empty, duplicate documents are separate examples, duplicate trusted ids count once,
    and other columns are ignored. If there are no trusted documents or the input is empty, the model is
    untrained and scores every text that has words as 0.5.
    """
    positive_labels = trusted.select(id_column, F.lit(1).alias("label"))
    sample = materialize(
        labelled_texts(
            docs, positive_labels, settings.max_trusted, id_column, text_column
        )
    )
    vocabulary = Vocabulary.of(sample)

    def encode_features(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [features.tobytes() for features in text_features(texts, vocabulary)]
        )

    featurized = sample.withColumn(
        "features", map_blocks(encode_features, "binary", F.col("text"), BLOCK_BYTES)
    )
    positives, _ = collect_sample(featurized, settings.max_trusted, np.uint8)
    if not positives:
        return QualityModel(vocabulary, np.zeros(N_FEATURES + 1), 0.5)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, texts in iter_text_blocks(batches, BLOCK_BYTES):
            yield text_features(
                pa.concat_arrays(
                    [texts, generate_synthetic_negatives(texts, settings.decoy_share)]
                ),
                vocabulary,
            )

    contents = docs.select(to_utf8_bytes(F.make_valid_utf8(text_column)).alias("text"))
    unlabelled = RowBlocks.save(contents, extract_features, N_FEATURES, np.uint8)
    adjusted_settings = replace(
        settings, prior=settings.prior and settings.prior / (1 + settings.decoy_share)
    )
    return QualityModel(
        vocabulary,
        *fit_positive_unlabelled(
            np.array(positives), unlabelled.sum, adjusted_settings
        ),
    )


def fit_positive_unlabelled(
    positives: np.ndarray, sum_unlabelled: BlockAggregator, settings: QualitySettings
) -> tuple[np.ndarray, float]:
    """Return the weights that minimize the non-negative PU risk under the sigmoid loss, and the class prior.

    Overestimating the prior leaves some negatives unaccounted for, while underestimating it does not move the
    optimal decision boundary. An estimated prior is therefore reduced by two standard errors in the risk.
    """
    ridge = np.append(
        np.full(positives.shape[1], settings.ridge / len(positives)), 1e-9
    )
    prior_estimate, std_error = (
        (settings.prior, 0.0)
        if settings.prior
        else _estimate_prior(positives, sum_unlabelled, ridge)
    )
    prior = max(prior_estimate - 2 * std_error, 0.75 * prior_estimate)

    weights = np.zeros(len(ridge))
    best_risk = math.inf
    candidates = weights[None]
    for _ in range(_MAX_STEPS):
        pos_stats = _ScoreStatistics.of(candidates, lambda func: func(positives))
        unl_stats = _ScoreStatistics.of(candidates, sum_unlabelled)
        neg_risks = unl_stats.mean - prior * pos_stats.mean
        risks = (
            prior * (1 - pos_stats.mean)
            + np.maximum(neg_risks, 0)
            + candidates**2 @ ridge / 2
        )
        best = risks.argmin()
        if risks[best] > best_risk - _LEAST_GAIN:
            break
        weights, best_risk = candidates[best], risks[best]
        hessian = (
            unl_stats.curvature[best]
            + prior * pos_stats.curvature[best]
            + np.diag(ridge)
        )
        pos_grad = ridge * weights - prior * pos_stats.slope[best]
        neg_grad = unl_stats.slope[best] - prior * pos_stats.slope[best]
        pos_step, neg_step = np.linalg.solve(
            hessian, -np.column_stack([pos_grad, neg_grad])
        ).T
        # Scale the negative-class step so that its risk is not expected to fall below zero.
        neg_scale = np.clip(
            (neg_risks[best] + neg_grad @ pos_step) / max(-neg_grad @ neg_step, 1e-300),
            0,
            1,
        )
        candidates = _round_to_fixed_point(
            weights + _STEP_SIZES[:, None] * (pos_step + neg_scale * neg_step)
        )
    return weights, prior_estimate


@dataclass(frozen=True)
class _ScoreStatistics:
    """The score, its gradient and a bound on its Hessian, averaged over documents for each candidate weight vector."""

    mean: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, candidates: np.ndarray, sum_over: BlockAggregator) -> _ScoreStatistics:
        sums = sum_over(
            lambda features: np.array(
                [_logistic_sums(features, weights) for weights in candidates]
            )
        )
        means = sums / sums[0, 0, -1]
        return cls(means[:, 1, -1], means[:, -1], means[:, 2:])


def _estimate_prior(
    positives: np.ndarray, sum_unlabelled: BlockAggregator, ridge: np.ndarray
) -> tuple[float, float]:
    """Estimate the class prior and its standard error using best-bin estimation.

    An auxiliary classifier separates positive from unlabelled rows, with each of two folds scored by a model fitted
    on the other. Above some threshold only positives remain, so the prior is the fraction of unlabelled rows above
    it divided by the fraction of positive rows above it.
    """
    fold_weights = np.zeros((2, len(ridge)))

    def assign_folds(features: np.ndarray) -> np.ndarray:
        return features.sum(axis=1, dtype=int) % 2

    def sum_by_fold(features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                _logistic_sums(
                    features[assign_folds(features) == fold], fold_weights[fold]
                )
                for fold in (0, 1)
            ]
        )

    def score_out_of_fold(features: np.ndarray) -> np.ndarray:
        return np.sort(
            (_design_matrix(features) * fold_weights[1 - assign_folds(features)]).sum(
                axis=1
            )
        )

    for _ in range(_PROBE_STEPS):
        pos_means, unl_means = (
            sums / np.maximum(sums[:, :1, -1:], 1)
            for sums in (sum_by_fold(positives), sum_unlabelled(sum_by_fold))
        )
        gradients = (
            unl_means[:, 1] + pos_means[:, 1] - pos_means[:, 0] + ridge * fold_weights
        )
        hessians = unl_means[:, 2:] + pos_means[:, 2:] + np.diag(ridge)
        fold_weights = _round_to_fixed_point(
            fold_weights - np.linalg.solve(hessians, gradients[..., None])[..., 0]
        )

    thresholds = np.append(
        -np.inf,
        score_out_of_fold(positives)[
            :: math.ceil(len(positives) / _N_PRIOR_THRESHOLDS)
        ],
    )

    def count_above_thresholds(features: np.ndarray) -> np.ndarray:
        return len(features) - score_out_of_fold(features).searchsorted(thresholds)

    counts = np.array(
        [count_above_thresholds(positives), sum_unlabelled(count_above_thresholds)]
    )
    pos_fractions, unl_fractions = counts / counts[:, :1]
    best = np.argmin(
        (unl_fractions + np.sqrt(math.log(4 / _DOUBT) / (2 * counts[:, 0])).sum())
        / pos_fractions
    )
    prior = float(
        np.clip(
            unl_fractions[best] / pos_fractions[best], _PRIOR_MARGIN, 1 - _PRIOR_MARGIN
        )
    )
    return prior, prior * math.sqrt(
        (1 / np.maximum(counts[:, best], 1) - 1 / counts[:, 0]).sum()
    )


def _logistic_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the stacked sums of ``x``, ``s x`` and ``s (1 - s) x x'`` over inputs ``x`` with scores ``s``."""
    inputs = _design_matrix(features)
    scores = _round_to_fixed_point(sigmoid(inputs @ weights))
    return np.vstack(
        [
            inputs.sum(axis=0),
            scores @ inputs,
            inputs.T * _round_to_fixed_point(scores * (1 - scores)) @ inputs,
        ]
    )


def _design_matrix(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features * _FEATURE_UNIT, np.ones(len(features))])


def _round_to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _SCORE_UNIT) * _SCORE_UNIT
