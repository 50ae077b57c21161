"""Test nearest-neighbour search against a brute-force reference."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import neighbours, queries
from shelfcast.llm.neighbours import (
    IndexSettings,
    chi_squared_quantile,
    nearest_neighbours,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import make_arrow_table, make_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_recall(rows, vectors, k):
    """Return recall@k with every 20th vector as a query, asserting that scores are exact and ranks are in order."""
    hits = total = 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        actual = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in actual] == list(range(1, k + 1))
        assert actual == sorted(actual, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in actual] == pytest.approx(
            [scores[row.vec_id] for row in actual], abs=1e-12
        )
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits = hits + len({row.vec_id for row in actual} & set(exact_top_k))
        total = total + k
    return hits / total


def test_query_recall(spark, larger_folder):
    rows = sorted(table(larger_folder, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, larger_folder).collect(), vectors, 20
        )
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 1, (3000, 1))
    vectors[::3] = 2 * vectors[1]
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    settings = IndexSettings(shard_rows=400, query_rows=100, sample_rows=500)
    actual = nearest_neighbours(
        df, df.where(F.col("vec_id") % 20 == 0), k=5, settings=settings
    ).collect()
    assert compute_recall(actual, vectors, 5) >= 0.95
    assert [row.vec_id for row in sorted(actual) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-1.0, -1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 10),
    ]
    vectors = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    actual = nearest_neighbours(vectors, vectors.where("vec_id = 1 OR vec_id >= 10"))
    assert sorted(actual.collect()) == [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, -3.0)]
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []


def test_search_stops_early_on_well_separated_clusters(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(200, 32)), 40, axis=0) + rng.normal(
        0, 0.05, (8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = neighbours._Projection(
        rng.normal(size=(33, 12)), 1.0, chi_squared_quantile(0.98, 12)
    )
    shard = make_arrow_table(
        enumerate(vectors.tolist()), "id BIGINT, vector ARRAY<DOUBLE>"
    )
    query_rows = [
        (vec_id, vec_id, vectors[vec_id].tolist(), -inf)
        for vec_id in range(0, 8000, 80)
    ]
    probes = make_arrow_table(
        query_rows, "query BIGINT, id BIGINT, vector ARRAY<DOUBLE>, floor DOUBLE"
    )
    search = neighbours._ShardSearch(projection, shard, probes, 5)
    pair_counts = []
    original_verify = search._verify

    def count_and_verify(query_indices, candidate_indices):
        pair_counts.append(len(query_indices) * len(candidate_indices))
        original_verify(query_indices, candidate_indices)

    monkeypatch.setattr(search, "_verify", count_and_verify)
    assert all(
        row["vec_id"] // 40 == row["query_id"] // 40 for row in search.run().to_pylist()
    )
    assert sum(pair_counts) < 0.25 * len(query_rows) * len(vectors)


def test_query_fanout_is_bounded_with_a_large_norm_outlier(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(100, 16)), 40, axis=0) + rng.normal(
        0, 0.02, (4000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 10
    probes_per_shard = []
    original_search = neighbours._VectorIndex.search

    def count_and_search(index, probes, *args, **kwargs):
        probes_per_shard.append(probes.count() / index.n_shards.sum())
        return original_search(index, probes, *args, **kwargs)

    monkeypatch.setattr(neighbours._VectorIndex, "search", count_and_search)
    df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    settings = IndexSettings(shard_rows=200)
    actual = nearest_neighbours(
        df, df.where(F.col("vec_id") % 20 == 0), k=5, settings=settings
    ).collect()
    assert (
        compute_recall(actual, vectors, 5) >= 0.95
        and sum(probes_per_shard) < 0.25 * 200
    )


def test_chi_squared_quantile():
    assert chi_squared_quantile(0.95, 12) == pytest.approx(21.026, rel=0.002)
