"""A toxicity classifier with counterfactual logit pairing (Garg et al. 2019).

The model is a logistic regression with non-negative weights over the word stems in a window of text.
A text's odds are the mean odds of the windows that contain at least one weighted stem. As a result, spurious
matches do not accumulate in long texts, and clearly benign text cannot dilute a toxic passage.

Labelled corpora mention some groups mostly in abusive contexts, so a naive classifier learns to treat the
mention itself as toxic. To reduce this bias, each labelled sentence with an identity term is paired with copies
that substitute the other groups, and the loss penalizes the squared difference between their logits.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.stems import LEVELS, WindowFeatures, stems_by_text
from shelfcast.llm.tasks import (
    map_blocks,
    iter_text_blocks,
    iter_text_slices,
    to_utf8_bytes,
)
from shelfcast.llm.training import collect_sample, labelled_texts, sigmoid
from shelfcast.sources.workspace import materialize

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "homosexual",
        "heterosexual",
        "transgender",
        "trans",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "japanese",
        "nigerian",
        "russian",
        "german",
        "french",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_WORDS = re.compile(r"\w+")
_SENTENCES = re.compile(r"[^.!?\n]+")
_COUNTED_AT_ONCE, _PAIRED_AT_ONCE = 2 << 20, 128
_UNBOUNDED_WINDOW_SIZE = 1 << 40
_SWEEPS, _FULL_SWEEP_EVERY = 120, 15


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Attributes:
        max_labelled: Maximum number of labelled documents to train on.
        min_evidence: Minimum log-likelihood ratio for a stem's association with toxic documents.
        min_odds_ratio: Minimum factor by which a stem must raise the odds of toxicity. In a large sample, even weak
            associations of common words are significant. Stems that meet both thresholds are candidate features.
        window_words: Window size in words. Windows overlap by half and cover the whole text.
        sparsity: L1 penalty on the weights, in units of one document's log loss.
        pairing: Penalty on the mean squared logit gap of counterfactual pairs, relative to the mean log loss.
    """

    max_labelled: int = 30_000
    min_evidence: float = 6.0
    min_odds_ratio: float = 2.0
    window_words: int = 256
    sparsity: float = 0.3
    pairing: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected ``stems``, their ``weights`` per occurrence level, and the window ``intercept``."""

    stems: list[str]
    weights: np.ndarray
    intercept: float
    window_words: int

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic. Null and empty texts get the model's minimum score."""
        return map_blocks(self._score_block, "double", text)

    def _score_block(self, texts: pa.LargeBinaryArray) -> pa.Array:
        windows = WindowFeatures.of(
            texts, pa.array(self.stems, pa.large_string()), self.window_words
        )
        window_scores = windows.sums(self.weights.ravel())
        max_scores = window_scores[windows.best(window_scores)]
        window_mask = (window_scores > 0) | (max_scores[windows.owners] == 0)
        exp_sums = np.bincount(
            windows.owners,
            window_mask * np.exp(window_scores - max_scores[windows.owners]),
        )
        return pa.array(
            sigmoid(
                self.intercept
                + max_scores
                + np.log(exp_sums / np.bincount(windows.owners, window_mask))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the classifier on documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``id_column``.

    Each document is represented by its highest-scoring window. Null labels are dropped, ids with conflicting
    labels count as toxic, null texts are treated as empty, duplicate rows are separate examples, and other
    columns are ignored. If there are no toxic examples, or no rows at all, every text scores close to 0.
    """
    labelled_df = labelled_texts(
        docs, labels, settings.max_labelled, id_column, text_column
    )
    sample_df = materialize(
        labelled_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    stems, stem_scores = _select_toxic_stems(sample_df, settings)

    def extract_top_window_features(texts: pa.LargeBinaryArray) -> pa.Array:
        windows = WindowFeatures.of(texts, stems, settings.window_words)
        top_window_features = windows.features_of(
            windows.best(windows.sums(np.repeat(stem_scores, LEVELS)))
        )
        return pa.array(
            [features.astype(np.int32).tobytes() for features in top_window_features]
        )

    features_df = sample_df.withColumn(
        "features", map_blocks(extract_top_window_features, "binary", F.col("text"))
    )
    examples, targets = collect_sample(features_df, settings.max_labelled, np.int32)
    moments = _counterfactual_moments(sample_df, stems, settings.identity_terms)
    penalty_matrix = {
        index: 2 * settings.pairing * len(targets) * moment
        for index, moment in moments.items()
    }
    weights, intercept = fit_weights(
        examples, targets, len(stems) * LEVELS, penalty_matrix, settings.sparsity
    )
    weights = weights.reshape(-1, LEVELS)
    has_weight = weights.any(axis=1)
    return ToxicityModel(
        stems.filter(has_weight).to_pylist(),
        weights[has_weight],
        intercept,
        settings.window_words,
    )


def generate_counterfactuals(
    text: str, substitutes: dict[str, list[str]]
) -> Iterator[tuple[str, str]]:
    """Yield an (original, counterfactual) sentence pair for every substitution of one identity term in ``text``."""
    text = text.lower()
    if substitutes.keys().isdisjoint(_WORDS.findall(text)):
        return
    for words in map(_WORDS.findall, _SENTENCES.findall(text)):
        for term in sorted(substitutes.keys() & words):
            for substitute in substitutes[term]:
                yield " ".join(words), " ".join(
                    substitute if word == term else word for word in words
                )


def fit_weights(
    examples: Sequence[np.ndarray],
    targets: np.ndarray,
    n_features: int,
    penalty_matrix: Mapping[tuple[int, int], float],
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimize log loss + ``l1_penalty * sum(w)`` + ``w' penalty_matrix w / 2`` over ``w >= 0`` by coordinate descent.

    Each example is an array of feature indices, and ``penalty_matrix`` stores only the nonzero entries.
    """
    feature_indices = np.concatenate([np.zeros(0, np.int32), *examples])
    row_indices = np.repeat(np.arange(len(examples)), list(map(len, examples)))[
        np.argsort(feature_indices, kind="stable")
    ]
    rows_by_feature = np.split(
        row_indices, np.cumsum(np.bincount(feature_indices, minlength=n_features))
    )
    penalties_by_feature = defaultdict(list)
    for (feature, other), value in sorted(penalty_matrix.items()):
        penalties_by_feature[feature].append((other, value))
    # Add one empty, non-toxic pseudo-example so the intercept is defined even without training data.
    targets = np.append(targets, 0.01)
    weights, logits = np.zeros(n_features), np.full(
        len(targets), np.log(targets.mean() / (1 - targets.mean()))
    )

    def newton_step(
        rows: np.ndarray | slice, gradient: float = 0.0, hessian: float = 0.0
    ) -> float:
        probabilities = sigmoid(logits[rows])
        gradient += (probabilities - targets[rows]).sum()
        hessian += (probabilities * (1 - probabilities)).sum()
        return min(max(-gradient / (hessian + 1e-9), -1.0), 1.0)

    for sweep in range(_SWEEPS):
        for feature in (
            np.flatnonzero(weights) if sweep % _FULL_SWEEP_EVERY else range(n_features)
        ):
            penalty_gradient = sum(
                value * weights[other]
                for other, value in penalties_by_feature.get(feature, ())
            )
            step = newton_step(
                rows_by_feature[feature],
                l1_penalty + penalty_gradient,
                penalty_matrix.get((feature, feature), 0.0),
            )
            step = max(step, -weights[feature])
            weights[feature] += step
            logits[rows_by_feature[feature]] += step
        logits += newton_step(slice(None))
    return weights, float(logits[-1])


def _encode_as_utf8(sample_df: DataFrame) -> DataFrame:
    return sample_df.select(
        "label", to_utf8_bytes(F.make_valid_utf8("text")).alias("text")
    )


def _select_toxic_stems(
    sample_df: DataFrame, settings: ToxicitySettings
) -> tuple[pa.Array, np.ndarray]:
    """Return the stems overrepresented in toxic documents and their log-likelihood ratios, highest first."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_blocks(batches, _COUNTED_AT_ONCE):
            stems, text_indices, stem_ids = stems_by_text(texts)
            toxic_stem_ids = stem_ids[batch["label"].to_numpy()[text_indices] == 1]
            n, k = (
                np.bincount(ids, minlength=len(stems))
                for ids in (stem_ids, toxic_stem_ids)
            )
            yield pa.record_batch({"stem": stems.cast(pa.string()), "n": n, "k": k})

    base_rate = sample_df.agg(F.avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return pa.array([], pa.large_string()), np.zeros(0)
    partial_counts_df = _encode_as_utf8(sample_df).mapInArrow(
        count_documents, "stem string, n bigint, k bigint"
    )
    n, k = F.col("n"), F.col("k")
    log_likelihood_ratio = k * F.log(k / n / base_rate) + F.coalesce(
        (n - k) * F.log((1 - k / n) / (1 - base_rate)), F.lit(0.0)
    )
    totals_df = partial_counts_df.groupBy("stem").agg(
        F.sum(n).alias("n"), F.sum(k).alias("k")
    )
    exceeds_min_odds_ratio = k * (
        1 - base_rate
    ) > settings.min_odds_ratio * base_rate * (n - k)
    selected_df = totals_df.where(
        (k > 1)
        & exceeds_min_odds_ratio
        & (log_likelihood_ratio >= settings.min_evidence)
    )
    stem_table = selected_df.select(
        "stem", log_likelihood_ratio.alias("evidence")
    ).toArrow()
    stem_table = stem_table.sort_by(
        [("evidence", "descending"), ("stem", "descending")]
    )
    return (
        stem_table["stem"].combine_chunks().cast(pa.large_string()),
        stem_table["evidence"].to_numpy(),
    )


def _counterfactual_moments(
    sample_df: DataFrame, stems: pa.Array, term_groups: Sequence[Sequence[str]]
) -> dict[tuple[int, int], float]:
    """Compute ``M``, the mean of ``d d'`` over the feature differences ``d`` of all counterfactual pairs.

    ``w' M w`` is then the mean squared logit gap. Pairs differ only in the stems of identity terms, so
    ``term_groups`` bounds the number of matrix entries regardless of the total number of stems.
    """
    substitutes = {
        term: [other for other in group if other != term]
        for group in term_groups
        for term in group
    }
    pair_count_key = (-1, -1)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (
            text.decode()
            for _, text_slice in iter_text_slices(batches)
            for text in text_slice
        )
        partial_sums = Counter({pair_count_key: 0})
        for pairs in batched(
            (
                pair
                for text in texts
                for pair in generate_counterfactuals(text, substitutes)
            ),
            _PAIRED_AT_ONCE,
        ):
            sentences = WindowFeatures.of(
                pa.array(chain(*pairs), pa.large_binary()),
                stems,
                _UNBOUNDED_WINDOW_SIZE,
            )
            for original, counterfactual in batched(
                map(set, sentences.features_of(sentences.owners)), 2
            ):
                feature_diff = [
                    (feature, 1 if feature in original else -1)
                    for feature in original ^ counterfactual
                ]
                partial_sums.update(
                    {(i, j): a * b for i, a in feature_diff for j, b in feature_diff}
                    | {pair_count_key: 1}
                )
        yield pa.record_batch(
            [*np.array(list(partial_sums)).T, list(partial_sums.values())],
            names=["i", "j", "value"],
        )

    partial_sums_df = _encode_as_utf8(sample_df).mapInArrow(
        sum_outer_products, "i bigint, j bigint, value bigint"
    )
    sums = {
        (i, j): value
        for i, j, value in partial_sums_df.groupBy("i", "j").sum("value").collect()
    }
    n_pairs = sums.pop(pair_count_key, 0)
    return {index: value / n_pairs for index, value in sums.items()}
