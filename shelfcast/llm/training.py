"""Deterministic, size-limited sampling of training data for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str, text_column: str
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return the ``text`` and ``label`` of their documents.

    ``labels`` must have ``id_column`` and ``label``. Null labels are dropped, and the maximum label per id is used.
    """
    valid_labels_df = labels.select(
        F.col(id_column).alias("id"), F.col("label").cast("int")
    ).dropna()
    sampled_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"))
        .limit(max_rows)
    )
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    return texts_df.join(F.broadcast(sampled_labels_df), "id")


def collect_sample(
    df: DataFrame, max_rows: int, dtype: type
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect up to ``max_rows`` rows in deterministic order and return their unpacked ``features`` and ``label``."""
    sample_df = (
        df.select(F.xxhash64("id", "features").alias("draw"), "label", "features")
        .orderBy("draw")
        .limit(max_rows)
    )
    rows = sample_df.collect()
    return [np.frombuffer(row.features, dtype) for row in rows], np.array(
        [row.label for row in rows], float
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))
