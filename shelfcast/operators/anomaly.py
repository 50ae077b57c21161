"""Anomaly detection with isolation forests (Liu, Ting and Zhou, 2008).

A row is anomalous if it takes few random splits to isolate it. By design, each tree is fitted on a small
subsample. Sampling is based on a hash of the row key, so the forest is independent of row order and
partitioning, and a retried task samples the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.values import zero_if_missing
from shelfcast.operators.decomposition import COMPONENTS, with_stl_components
from shelfcast.operators.outliers import (
    FENCE_TOLERANCE,
    FENCE_COLUMNS,
    outside_fences,
    with_array_fences,
)
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.series import (
    fit_per_series,
    pack_series,
    packed,
    unpack_series,
)
from shelfcast.sources.files import read_json, write_json
from shelfcast.sources.workspace import materialize
from shelfcast.spec import PanelSpec

# Rows scored against all trees at once; small enough for the arrays to fit in the CPU cache.
_ROWS_PER_CHUNK = 128
_MAX_TABULATED_CELLS = 4_000_000
_ISOLATION_COLUMNS = ("score", "outlier_iso_forest")


@dataclass(frozen=True)
class IsolationForestSettings:
    """Forest hyperparameters. ``flagged_share`` is the fraction of training rows above the threshold (contamination)."""

    trees: int = 100
    rows_per_tree: int = 256
    flagged_share: float = 0.02
    seed: int = 42


class _Forest(NamedTuple):
    """Perfect binary trees stored by level: node ``i`` has children ``2i`` and ``2i + 1`` in the next level.

    A node that does not split has an infinite threshold in ``cuts``. ``depths`` holds each leaf's path
    length, normalized by the expected path length.
    """

    inputs: list[np.ndarray]
    cuts: list[np.ndarray]
    depths: np.ndarray

    @classmethod
    def from_parts(cls, parts: Sequence) -> _Forest:
        """Merge ``as_lists`` records into one forest. All trees must have the same depth."""
        return cls(
            [
                np.concatenate(level)
                for level in zip(*[part["inputs"] for part in parts])
            ],
            [np.concatenate(level) for level in zip(*[part["cuts"] for part in parts])],
            np.concatenate([part["depths"] for part in parts]),
        )

    def as_lists(self) -> dict[str, list]:
        return {
            "inputs": [level.tolist() for level in self.inputs],
            "cuts": [level.tolist() for level in self.cuts],
            "depths": self.depths.tolist(),
        }

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return a score between 0 and 1 for each row of ``points``; higher is more anomalous."""
        tree_ids = np.arange(len(self.cuts[0]))
        return _score_in_chunks(points, lambda chunk: self.descend(chunk, tree_ids))

    def descend(self, points: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Traverse the trees and return normalized path lengths, one row per point and one column per tree."""
        values = points.ravel()
        row_offsets = np.arange(0, points.size, points.shape[1])[:, None]
        node = tree_ids
        for features, thresholds in zip(self.inputs, self.cuts):
            node = 2 * node + (
                values.take(row_offsets + features.take(node)) > thresholds.take(node)
            )
        return self.depths.take(node)

    def bulk_scorer(self, n_features: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function equivalent to ``score`` that is optimized for large inputs.

        A tree's thresholds divide the feature space into a grid with a constant path length per cell. With
        few features the grids are small enough to precompute, so a table lookup replaces each traversal.
        """
        n_trees = len(self.cuts[0])
        features, thresholds = (
            np.hstack([level.reshape(n_trees, -1) for level in levels])
            for levels in self[:2]
        )
        grids = [
            [
                np.union1d(thresholds[tree][features[tree] == axis], [np.inf])
                for axis in range(n_features)
            ]
            for tree in range(n_trees)
        ]
        grid_sizes = [math.prod(map(len, grid)) for grid in grids]
        if sum(grid_sizes) > _MAX_TABULATED_CELLS:
            return self.score
        corners = (
            np.stack(np.meshgrid(*grid, indexing="ij"), axis=-1).reshape(-1, n_features)
            for grid in grids
        )
        table = np.concatenate(
            [
                self.descend(points, np.array([tree]))[:, 0]
                for tree, points in enumerate(corners)
            ]
        )
        tree_offsets = np.cumsum([0, *grid_sizes[:-1]])
        bin_edges = []
        axis_offsets = []
        for axis in range(n_features):
            bin_edges.append(np.unique(np.concatenate([grid[axis] for grid in grids])))
            bin_offsets = [
                grid[axis].searchsorted(bin_edges[-1])
                * math.prod(map(len, grid[axis + 1 :]))
                for grid in grids
            ]
            axis_offsets.append(np.column_stack(bin_offsets).astype(np.int32))

        def look_up_depths(chunk: np.ndarray) -> np.ndarray:
            cell_offsets = (
                offsets[edges.searchsorted(values)]
                for offsets, edges, values in zip(axis_offsets, bin_edges, chunk.T)
            )
            return table.take(tree_offsets + sum(cell_offsets))

        return lambda points: _score_in_chunks(points, look_up_depths)


@dataclass(frozen=True)
class AnomalyModel:
    """An isolation forest fitted on the ``inputs`` columns. Rows that score above ``threshold`` are flagged."""

    inputs: tuple[str, ...]
    forest: _Forest
    threshold: float

    def transform(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add ``score`` and a 0/1 ``flag_column``. Missing feature values are treated as 0."""
        return self.flag_scored(
            df.withColumn("score", _score(self.forest, self.inputs)), flag_column
        )

    def flag_scored(self, scored_df: DataFrame, flag_column: str) -> DataFrame:
        """Add a 0/1 ``flag_column`` to a DataFrame that already has a ``score`` column."""
        return scored_df.withColumn(
            flag_column, (F.col("score") > self.threshold).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file, whose size depends only on the settings."""
        write_json(
            spark,
            path,
            {
                "columns": self.inputs,
                "threshold": self.threshold,
                **self.forest.as_lists(),
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        """Load a model written by ``save``."""
        payload = read_json(spark, path)
        if payload is None:
            raise InputError(f"no anomaly model lies at {path}")
        return cls(
            tuple(payload["columns"]),
            _Forest.from_parts([payload]),
            payload["threshold"],
        )


def fit_anomaly_model(
    df: DataFrame,
    features: Sequence[str],
    key_columns: Sequence[str],
    settings: IsolationForestSettings = IsolationForestSettings(),
) -> AnomalyModel:
    """Fit one forest on ``df`` and compute its exact threshold. ``key_columns`` must uniquely identify each row."""
    model, _ = fit_and_score(
        df, df, df.count(), features, key_columns, settings, saved=()
    )
    return model


def fit_and_score(
    df: DataFrame,
    pool_df: DataFrame,
    n_rows: int,
    features: Sequence[str],
    key_columns: Sequence[str],
    settings: IsolationForestSettings = IsolationForestSettings(),
    saved: Sequence[str] = ("*",),
) -> tuple[AnomalyModel, DataFrame]:
    """Return the ``fit_anomaly_model`` model and ``df`` materialized with its ``score``, computing each only once.

    Args:
        pool_df: Key and feature columns for at least the rows that ``in_sample_pool`` selects out of ``n_rows``.
        saved: The columns of ``df`` to materialize with the score.
    """
    training_df = pool_df.where(in_sample_pool(key_columns, n_rows, settings)).select(
        _draw(key_columns, settings), *_cast_to_doubles(features)
    )
    forest = _fit_forest_on_pool(
        training_df, _pool_size(n_rows, settings), features, settings
    )
    scored_df = materialize(df.select(*saved, _score(forest, features).alias("score")))
    # Scores are counted per bucket within each partition, so only those near the threshold are shuffled.
    scores_df = scored_df.select(
        F.col("score").alias("value"), F.lit(1).alias("weight")
    )
    quantile = exact_quantiles(
        scores_df, [], {"threshold": 1 - settings.flagged_share}
    ).first()
    return (
        AnomalyModel(
            tuple(features), forest, quantile["threshold"] if quantile else 1.0
        ),
        scored_df,
    )


def in_sample_pool(
    key_columns: Sequence[Column | str],
    n_rows: int,
    settings: IsolationForestSettings = IsolationForestSettings(),
) -> Column:
    """Return whether a row's key hashes into the pool that the trees sample from, given ``n_rows`` rows in total."""
    return _is_sampled(
        _draw(key_columns, settings), _pool_size(n_rows, settings) / max(n_rows, 1)
    )


def score_daily_anomalies(
    totals: DataFrame,
    features: Sequence[str],
    spec: PanelSpec,
    settings: IsolationForestSettings = IsolationForestSettings(),
) -> DataFrame:
    """Return daily ``features`` (target first) with ``score`` and ``outlier_iso_forest`` from a per-series forest."""
    series = _add_isolation_scores(
        pack_series(totals, spec, features[1:]), features, settings
    )
    return unpack_series(series, _ISOLATION_COLUMNS)


def compare_outliers(
    totals: DataFrame,
    spec: PanelSpec,
    also: Sequence[str] = ("onpromotion",),
    settings: IsolationForestSettings = IsolationForestSettings(),
    tolerance: float = FENCE_TOLERANCE,
) -> DataFrame:
    """Flag daily outliers in each series with two methods, and return both flags with the STL components.

    ``outlier_residual_iqr`` marks rows whose ``stl_residual`` is outside the IQR fences of the series'
    residuals. ``outlier_iso_forest`` comes from a per-series forest fitted on the target and the ``also`` columns.
    """
    series = _add_isolation_scores(
        pack_series(totals, spec, also), (spec.target, *also), settings
    ).drop("score")
    series = with_array_fences(with_stl_components(series, spec), F.col("residual"))
    return (
        unpack_series(series, [*COMPONENTS, "outlier_iso_forest"])
        .withColumn("outlier_residual_iqr", outside_fences("residual", tolerance))
        .withColumnRenamed("residual", "stl_residual")
        .drop(*FENCE_COLUMNS)
    )


def _add_isolation_scores(
    series: DataFrame, features: Sequence[str], settings: IsolationForestSettings
) -> DataFrame:
    def score_batch(*columns: list[np.ndarray]) -> list[dict]:
        return [
            dict(
                zip(
                    _ISOLATION_COLUMNS, _score_series(np.column_stack(arrays), settings)
                )
            )
            for arrays in zip(*columns)
        ]

    result_type = "struct<score: array<double>, outlier_iso_forest: array<boolean>>"
    scored_df = series.withColumn(
        "_isolation", fit_per_series(score_batch, result_type, *map(packed, features))
    )
    return scored_df.select(*series.columns, "_isolation.*")


def _cast_to_doubles(columns: Sequence[str]) -> list[Column]:
    return [zero_if_missing(F.col(name).cast("double")).alias(name) for name in columns]


def _score(forest: _Forest, features: Sequence[str]) -> Column:
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = forest.bulk_scorer(len(features))
        for batch in batches:
            yield pa.array(
                scorer(batch.flatten().to_numpy().reshape(-1, len(features)))
            )

    return F.arrow_udf(score_batches, "double").asNondeterministic()(
        F.array(*_cast_to_doubles(features))
    )


def _score_in_chunks(
    points: np.ndarray, get_depths: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _ROWS_PER_CHUNK + 1)
    return np.exp2(
        -np.concatenate([get_depths(chunk).mean(axis=1) for chunk in chunks])
    )


def _is_sampled(row_hash: Column, fraction: float) -> Column:
    """Return a predicate that is true for approximately ``fraction`` of all 64-bit hashes."""
    return F.lit(True) if fraction >= 1 else row_hash < int((2 * fraction - 1) * 2**63)


def _draw(
    key_columns: Sequence[Column | str], settings: IsolationForestSettings
) -> Column:
    return F.xxhash64(*key_columns, F.lit(settings.seed)).alias("_draw")


def _oversampled_rows_per_tree(settings: IsolationForestSettings) -> int:
    """Return the per-tree sample size, with headroom so that sampling variance does not leave too few rows."""
    return 2 * settings.rows_per_tree + 100


def _pool_size(n_rows: int, settings: IsolationForestSettings) -> int:
    return min(
        n_rows,
        max(
            settings.trees * settings.rows_per_tree,
            _oversampled_rows_per_tree(settings),
        ),
    )


def _fit_forest_on_pool(
    pool_df: DataFrame,
    pool_size: int,
    features: Sequence[str],
    settings: IsolationForestSettings,
) -> _Forest:
    """Subsample the pool for each tree and fit the trees in parallel on the executors."""
    sample_size = settings.rows_per_tree
    seed = settings.seed
    if pool_size == 0:
        return _fit_forest(np.zeros((1, 1, len(features))), np.random.default_rng(seed))
    sampled_df = (
        pool_df.withColumn(
            "_tree", F.explode(F.sequence(F.lit(0), F.lit(settings.trees - 1)))
        )
        .withColumn("_draw", F.xxhash64("_draw", "_tree"))
        .where(
            _is_sampled(
                F.col("_draw"), _oversampled_rows_per_tree(settings) / pool_size
            )
        )
    )

    def fit_tree(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sample = pdf[list(features)].to_numpy()[
            np.argsort(pdf["_draw"].to_numpy())[:sample_size]
        ]
        tree = _fit_forest(sample[None], np.random.default_rng([seed, *key]))
        return pd.DataFrame([{"tree": key[0], **tree.as_lists()}])

    schema = "tree INT, inputs ARRAY<ARRAY<INT>>, cuts ARRAY<ARRAY<DOUBLE>>, depths ARRAY<DOUBLE>"
    n_partitions = min(
        settings.trees, pool_df.sparkSession.sparkContext.defaultParallelism
    )
    trees = (
        sampled_df.repartition(n_partitions, "_tree")
        .groupBy("_tree")
        .applyInPandas(fit_tree, schema)
        .collect()
    )
    return _Forest.from_parts(sorted(trees, key=lambda tree: tree["tree"]))


def _score_series(
    points: np.ndarray, settings: IsolationForestSettings
) -> tuple[np.ndarray, np.ndarray]:
    if not len(points):
        return np.zeros(0), np.zeros(0, bool)
    rng = np.random.default_rng(settings.seed)
    points = np.nan_to_num(points, posinf=0, neginf=0)
    shuffled_indices = rng.permuted(
        np.tile(np.arange(len(points)), (settings.trees, 1)), axis=1
    )
    scores = _fit_forest(
        points[shuffled_indices[:, : settings.rows_per_tree]], rng
    ).score(points)
    return scores, scores > np.quantile(scores, 1 - settings.flagged_share)


def _fit_forest(samples: np.ndarray, rng: np.random.Generator) -> _Forest:
    """Fit one tree per sample (axis 0). Nodes split a random non-constant feature at a random value in its range."""
    n_trees, sample_size, n_features = samples.shape
    points = samples.reshape(-1, n_features).T.copy()
    node, depths = np.repeat(np.arange(n_trees), sample_size), np.zeros(n_trees)
    features_by_level, thresholds_by_level = [], []
    for _ in range(math.ceil(math.log2(max(sample_size, 2)))):
        low, high = np.full((n_features, len(depths)), np.inf), np.full(
            (n_features, len(depths)), -np.inf
        )
        for values, node_min, node_max in zip(points, low, high):
            np.minimum.at(node_min, node, values)
            np.maximum.at(node_max, node, values)
        features = np.argmax(rng.random(low.shape) + (low < high), axis=0)
        low, high = (bound[features, np.arange(len(depths))] for bound in (low, high))
        can_split = low < high
        thresholds = np.full(len(depths), np.inf)
        fraction = rng.random(np.count_nonzero(can_split))
        thresholds[can_split] = (
            low[can_split] * (1 - fraction) + high[can_split] * fraction
        )
        node = 2 * node + (
            points[features[node], np.arange(len(node))] > thresholds[node]
        )
        depths = np.repeat(depths + can_split, 2)
        features_by_level.append(features)
        thresholds_by_level.append(thresholds)
    depths += _expected_depth(np.bincount(node, minlength=len(depths)))
    return _Forest(
        features_by_level,
        thresholds_by_level,
        depths / max(_expected_depth(np.array(sample_size)), 1),
    )


def _expected_depth(n_rows: np.ndarray) -> np.ndarray:
    """Return the average path length needed to isolate one of ``n_rows`` rows."""
    n_clipped = np.maximum(n_rows, 3)
    return np.where(
        n_rows > 2,
        2 * (np.log(n_clipped - 1) + np.euler_gamma) - 2 * (n_clipped - 1) / n_clipped,
        n_rows == 2,
    )
