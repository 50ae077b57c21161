"""Approximate nearest neighbours by inner product, using stable projections and a kd-tree (Sun et al. 2014).

An extra coordinate maps all vectors onto a sphere, where maximum inner product equals minimum distance.
A Gaussian projection to ``m`` dimensions scales each squared distance by a chi-squared variable with ``m``
degrees of freedom. The search therefore visits kd-tree leaves in order of projected distance, scores their
points on the original vectors, and terminates once the chi-squared test shows that a point at that projected
distance is unlikely to be closer than the current k-th best result.

Vectors with norms much smaller than the sphere's radius would cluster together. They are therefore grouped into
norm bands, each with its own sphere. A band is skipped if its norms are too small to beat a query's k-th best score.

The top levels of the tree are fitted on a sample and partition each band into cells. Large cells are split into
shards, and each task builds the subtree for its shard. A query first searches one shard of its home cell in the
most populated band, then uses that result to prune the remaining cells before searching them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.expressions import integer_array_literal, total
from shelfcast.llm.kd_tree import KdTree
from shelfcast.operators.scaling import MAX_TASKS
from shelfcast.sources.workspace import materialize

_LEAF_SIZE = 256
_SAMPLES_PER_CELL = 16
_BANDS_PER_DOUBLING, _MAX_BANDS = 4, 12
_ROUTED_AT_ONCE, _SCORED_AT_ONCE = 512, 4096
# Below this fraction of a leaf's pairs, scoring them individually is cheaper than a full matrix product.
_SPARSE_FRACTION = 0.02
# Floating-point tolerance, relative to the maximum possible score.
_TOLERANCE = 1e-9
_TILE_KEYS = ("cell", "shard", "block")
_RESULT_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for projecting and partitioning vectors.

    Attributes:
        dimensions: Number of projected dimensions.
        shard_rows, query_rows: Approximate number of rows and queries that a task holds at once.
        sample_rows: Maximum sample size for fitting the top levels of the tree. All rows are still indexed.
    """

    dimensions: int = 12
    shard_rows: int = 16_384
    query_rows: int = 4_096
    sample_rows: int = 65_536
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 0.98,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` rows of ``vectors`` by inner product for each row of ``queries``.

    Rows with the same id as the query are excluded. Rows are skipped if their id is null or their vector
    is null, zero or has a null or non-finite component. Shorter vectors are zero-padded, duplicate rows
    count separately, and other columns are ignored. The result is empty if either input is empty.

    Args:
        confidence: Minimum probability, over the random projection, of finding any given true neighbour.

    Returns:
        ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and the exact ``score``.
    """
    valid_rows, valid_queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    index = _VectorIndex.build(valid_rows, settings, confidence)
    probes = materialize(
        index.with_cells(valid_queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    initial_probes = probes.withColumns({"shard": F.lit(0), "floor": F.lit(-math.inf)})
    initial_results = materialize(
        index.search(initial_probes, k, first_shards_only=True)
    )

    thresholds = initial_results.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded_probes = probes.join(thresholds, "query", "left").fillna(
        {"floor": -math.inf}
    )
    results = initial_results.unionByName(
        index.search(index.further_probes(bounded_probes), k)
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        results.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Estimate the chi-squared quantile using the cube-root approximation of Wilson and Hilferty (1931)."""
    variance = 2 / (9 * dof)
    return (
        dof
        * max(1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance), 0)
        ** 3
    )


@dataclass(frozen=True)
class _Projection:
    """Random projection into the tree's low-dimensional space, with its early termination test.

    Attributes:
        max_norm: The radius of the sphere, or a column vector with one radius per row.
    """

    matrix: np.ndarray
    max_norm: float | np.ndarray
    stretch: float

    @property
    def width(self) -> int:
        return len(self.matrix) - 1

    def vectors(self, list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
        list_array = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        return (
            list_array.flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(list_array), self.width)
        )

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]) @ self.matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors
            * (self.max_norm / self.best_scores(vectors))[:, None]
            @ self.matrix[:-1]
        )

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(queries, axis=1)
        return np.where(norms > 0, norms, 1) * self.max_norm

    def reach(self, thresholds: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected search radius, beyond which rows are unlikely to score ``thresholds`` or more."""
        return self.stretch * (2 - 2 * thresholds / max_scores + _TOLERANCE)


@dataclass(frozen=True)
class _CellPartitioner:
    """Partitions vectors into cells, one per combination of norm band and leaf of the top-level ``tree``.

    Attributes:
        projection: The projection for the most populated band.
        radii: The maximum norm of each band, in ascending order.
    """

    projection: _Projection
    radii: np.ndarray
    tree: KdTree

    def __len__(self) -> int:
        return len(self.radii) * self.tree.n_leaves

    def projection_of(self, cell: int) -> _Projection:
        return replace(self.projection, max_norm=self.radii[cell // self.tree.n_leaves])

    def locate(self, rows: DataFrame, as_queries: bool) -> DataFrame:
        """Add a ``cell`` column to ``rows``. Queries are assigned to cells in the most populated band."""

        def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = self.projection.vectors(batch["vector"])
                if as_queries:
                    bands = self.radii.searchsorted(self.projection.max_norm)
                    points = self.projection.of_queries(vectors)
                else:
                    bands, points = _project_by_norm_band(
                        self.projection, self.radii, vectors
                    )
                yield batch.append_column(
                    "cell",
                    pa.array(bands * self.tree.n_leaves + self.tree.leaves_of(points)),
                )

        return rows.mapInArrow(
            add_cells, f"{rows.schema.toNullable().toDDL()}, cell bigint"
        )

    def within_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a query-by-cell mask of the cells that may contain a row meeting the query's score threshold."""
        leaf_distances = self.tree.gaps(self.projection.of_queries(queries))
        bands = map(self.projection_of, range(0, len(self), self.tree.n_leaves))
        return np.hstack(
            [
                leaf_distances
                <= band.reach(thresholds, band.best_scores(queries))[:, None]
                for band in bands
            ]
        )


@dataclass(frozen=True)
class _VectorIndex:
    """Materialized ``rows`` with their ``cell``, the cell partitioner and the shard count per cell."""

    rows: DataFrame
    cells: _CellPartitioner
    n_shards: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls, rows: DataFrame, settings: IndexSettings, confidence: float
    ) -> _VectorIndex:
        vector_stats = rows.select(
            _norm(F.col("vector")).alias("norm"), F.size("vector").alias("width")
        )
        by_band = vector_stats.groupBy(F.round(F.log2("norm") * _BANDS_PER_DOUBLING))
        band_stats = [
            row[1:]
            for row in by_band.agg(
                F.count("*"), F.max("norm"), F.max("width")
            ).collect()
        ]
        sizes, radii, widths = zip(*sorted(band_stats or [(0, 1.0, 1)], reverse=True))
        n_rows = sum(sizes)
        selected_radii = np.unique([*radii[: _MAX_BANDS - 1], max(radii)])
        matrix = np.random.default_rng(settings.seed).standard_normal(
            (max(widths) + 1, settings.dimensions)
        )
        projection = _Projection(
            matrix, radii[0], chi_squared_quantile(confidence, settings.dimensions)
        )
        rows = _resize_vectors(rows, projection.width)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, points = _project_by_norm_band(
                    projection, selected_radii, projection.vectors(batch["vector"])
                )
                yield pa.record_batch({"points": [points.tobytes()]})

        is_sampled = (
            F.pmod(F.xxhash64("id", "vector"), F.lit(max(n_rows, 1)))
            < settings.sample_rows
        )
        sample = (
            rows.where(is_sampled)
            .distinct()
            .mapInArrow(project, "points binary")
            .collect()
        )
        points = np.frombuffer(b"".join(row.points for row in sample)).reshape(
            -1, settings.dimensions
        )
        tree = KdTree.fit(
            points,
            min(n_rows / settings.shard_rows, settings.sample_rows / _SAMPLES_PER_CELL),
        )
        cells = _CellPartitioner(projection, selected_radii, tree)
        indexed_rows = materialize(cells.locate(rows, as_queries=False))
        return cls(
            indexed_rows,
            cells,
            _count_partitions_per_cell(indexed_rows, cells, settings.shard_rows),
            settings,
        )

    def with_cells(self, queries: DataFrame) -> DataFrame:
        """Add each query's home ``cell`` to ``queries``."""
        return self.cells.locate(
            _resize_vectors(queries, self.cells.projection.width), as_queries=True
        )

    def further_probes(self, queries: DataFrame) -> DataFrame:
        """Return one probe per query and unsearched shard, in cells not pruned by its score threshold (``floor``)."""
        cells, is_nonempty = self.cells, self.n_shards > 0

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, _ROUTED_AT_ONCE):
                vectors = cells.projection.vectors(batch["vector"])
                cell_mask = (
                    cells.within_reach(vectors, batch["floor"].to_numpy()) & is_nonempty
                )
                yield batch.append_column(
                    "cells",
                    pa.array(map(np.flatnonzero, cell_mask), pa.list_(pa.int64())),
                )

        routed = materialize(
            queries.mapInArrow(
                route_queries,
                f"{queries.schema.toNullable().toDDL()}, cells array<bigint>",
            )
        )
        probes = (
            routed.withColumnRenamed("cell", "home")
            .withColumn("cell", F.explode("cells"))
            .drop("cells")
        )
        probes = probes.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), _lookup_by_cell(self.n_shards) - 1))
        )
        return probes.where((F.col("cell") != F.col("home")) | (F.col("shard") > 0))

    def search(
        self, probes: DataFrame, k: int, first_shards_only: bool = False
    ) -> DataFrame:
        """Search each probe's ``cell`` and ``shard`` for the top ``k`` rows that score at least its ``floor``."""
        cells = self.cells
        n_blocks = _count_partitions_per_cell(
            probes, cells, self.settings.query_rows, "shard"
        )
        query_blocks = probes.withColumn(
            "block", F.pmod(F.hash("query"), _lookup_by_cell(n_blocks))
        )
        shards = self.rows.where(_lookup_by_cell(n_blocks) > 0).select(
            "*",
            F.pmod(
                F.hash("id", "_metadata.row_index"), _lookup_by_cell(self.n_shards)
            ).alias("shard"),
            F.explode(F.sequence(F.lit(0), _lookup_by_cell(n_blocks) - 1)).alias(
                "block"
            ),
        )
        if first_shards_only:
            shards = shards.where(F.col("shard") == 0)

        def search_tile(tile_key: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
            return _ShardSearch(
                cells.projection_of(tile_key[0].as_py()), rows, queries, k
            ).run()

        n_tasks = min(max(2 * int(n_blocks @ self.n_shards), 1), MAX_TASKS)
        shards, query_blocks = (
            df.repartition(n_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for df in (shards, query_blocks)
        )
        return shards.cogroup(query_blocks).applyInArrow(search_tile, _RESULT_SCHEMA)


class _ShardSearch:
    """Searches one shard's kd-tree for a block of queries, visiting each query's nearest leaves first."""

    def __init__(
        self, projection: _Projection, rows: pa.Table, queries: pa.Table, k: int
    ) -> None:
        self._projection = projection
        self._asked = queries
        self._k = k
        self._ids = rows["id"].to_numpy()
        self._query_ids = queries["id"].to_numpy()
        self._vectors = projection.vectors(rows["vector"])
        self._queries = projection.vectors(queries["vector"])
        self._points, self._query_points = projection.of_rows(
            self._vectors
        ), projection.of_queries(self._queries)
        self._floors, self._best_scores = queries[
            "floor"
        ].to_numpy().copy(), projection.best_scores(self._queries)
        self._top_scores = np.full((len(queries), k), -np.inf)
        self._top_ids = np.zeros((len(queries), k), np.int64)

    def run(self) -> pa.Table:
        tree = KdTree.fit(self._points, len(self._points) / _LEAF_SIZE)
        rows_by_leaf = _group_indices_by_key(tree.leaves_of(self._points))
        leaf_distances = tree.gaps(self._query_points)
        active = np.arange(len(leaf_distances))
        for next_leaves in np.argsort(leaf_distances, axis=1).T:
            active = active[
                leaf_distances[active, next_leaves[active]] <= self._reach(active)
            ]
            for leaf, positions in _group_indices_by_key(next_leaves[active]).items():
                # Identical points cannot be split, so a leaf may be much larger than the others.
                for start in range(0, len(rows_by_leaf.get(leaf, ())), _LEAF_SIZE):
                    self._verify(
                        active[positions],
                        rows_by_leaf[leaf][start : start + _LEAF_SIZE],
                    )
        query_idx, rank_idx = np.nonzero(np.isfinite(self._top_scores))
        results = (
            self._asked.select(["query", "id"])
            .rename_columns(["query", "query_id"])
            .take(query_idx)
        )
        results = results.append_column(
            "vec_id", pa.array(self._top_ids[query_idx, rank_idx])
        )
        return results.append_column(
            "score", pa.array(self._top_scores[query_idx, rank_idx])
        )

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        return self._projection.reach(
            self._floors[query_idx], self._best_scores[query_idx]
        )

    def _verify(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        """Score the query-row pairs within the projected search radius.

        If there are many, prefilter them with a matrix product. Its rounding depends on row position, so the
        remaining pairs are rescored with a fixed summation order to make identical vectors tie exactly.
        """
        q_points = self._query_points[query_idx]
        points = self._points[rows]
        mask = (points**2).sum(axis=1) - 2 * q_points @ points.T <= (
            self._reach(query_idx) - (q_points**2).sum(axis=1)
        )[:, None]
        if mask.mean() > _SPARSE_FRACTION:
            min_scores = (
                self._floors[query_idx] - _TOLERANCE * self._best_scores[query_idx]
            )
            mask &= (
                self._queries[query_idx] @ self._vectors[rows].T >= min_scores[:, None]
            )
        pairs = np.argwhere(mask)
        for start in range(0, len(pairs), _SCORED_AT_ONCE):
            query_pos, row_pos = pairs[start : start + _SCORED_AT_ONCE].T
            self._admit(query_idx[query_pos], rows[row_pos])

    def _admit(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        scores = np.cumsum(self._queries[query_idx] * self._vectors[rows], axis=1)[
            :, -1
        ]
        is_eligible = (self._ids[rows] != self._query_ids[query_idx]) & (
            scores >= self._floors[query_idx]
        )
        updated_idx = np.unique(query_idx[is_eligible])
        query_keys = np.concatenate(
            [np.repeat(updated_idx, self._k), query_idx[is_eligible]]
        )
        scores = np.concatenate(
            [self._top_scores[updated_idx].ravel(), scores[is_eligible]]
        )
        ids = np.concatenate(
            [self._top_ids[updated_idx].ravel(), self._ids[rows[is_eligible]]]
        )
        order = np.lexsort((ids, -scores, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], updated_idx)[:, None]
            + np.arange(self._k)
        ]
        self._top_scores[updated_idx], self._top_ids[updated_idx] = (
            scores[top_k],
            ids[top_k],
        )
        self._floors[updated_idx] = np.maximum(
            self._floors[updated_idx], self._top_scores[updated_idx, -1]
        )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts[1:])))


def _norm(vector: Column) -> Column:
    return F.sqrt(
        total(F.transform(vector.cast("array<double>"), lambda value: value * value))
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    renamed = rows.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    # The logarithm is null for a null or zero norm, and NaN sorts above infinity.
    return renamed.where(F.isnotnull("id") & (F.log(_norm(F.col("vector"))) < math.inf))


def _resize_vectors(rows: DataFrame, width: int) -> DataFrame:
    """Zero-pad or truncate vectors to ``width``. Truncated components would only be multiplied by zero."""
    vector = F.col("vector")
    zeros = F.array_repeat(F.lit(0), width).cast(
        rows.schema["vector"].dataType.simpleString()
    )
    resized = F.slice(F.concat(vector, zeros), 1, width)
    return rows.withColumn(
        "vector", F.when(F.size(vector) == width, vector).otherwise(resized)
    )


def _project_by_norm_band(
    projection: _Projection, radii: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's band (the smallest radius covering its norm) and its projection from that band's sphere."""
    bands = (radii * (1 + _TOLERANCE / 10)).searchsorted(
        np.linalg.norm(vectors, axis=1)
    )
    return bands, replace(projection, max_norm=radii[bands, None]).of_rows(vectors)


def _count_partitions_per_cell(
    rows: DataFrame, cells: _CellPartitioner, partition_size: int, *group_columns: str
) -> np.ndarray:
    """Count the partitions of ``partition_size`` rows needed per cell, or for its largest ``group_columns`` group."""
    n_partitions = np.zeros(len(cells), np.int64)
    for cell, count in (
        rows.groupBy("cell", *group_columns)
        .count()
        .groupBy("cell")
        .max("count")
        .collect()
    ):
        n_partitions[cell] = math.ceil(count / partition_size)
    return n_partitions


def _lookup_by_cell(values: np.ndarray) -> Column:
    return integer_array_literal(values)[F.col("cell").cast("int")].cast("int")
