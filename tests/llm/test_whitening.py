"""Test whitening against a dense eigendecomposition."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import InputError
from shelfcast.llm import row_blocks
from shelfcast.llm.jacobi_davidson import leading_eigenpairs, minres
from shelfcast.llm.reports import whitening_report
from shelfcast.llm.whitening import fit_whitening
from tests.llm.support import with_conflicting_columns
from tests.support import make_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def assert_report_correct(report_df, vectors):
    """Assert that the report matches a NumPy reference. ``vectors`` must be integer-valued and ordered by ID."""
    report_pdf = report_df.toPandas().sort_values(["vec_id", "component"])
    unique_vectors = np.unique(vectors, axis=0)
    n = len(unique_vectors)
    sums = unique_vectors.sum(axis=0)
    centred = (n * unique_vectors - sums) / n
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    expected = (
        (n * vectors - sums) / n @ eigenvectors[:, :16] / np.sqrt(eigenvalues[:16])
    )
    actual = {
        name: report_pdf[name].to_numpy().reshape(len(vectors), 16)
        for name in report_pdf
    }
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == ((n * vectors - sums) ** 2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, rtol=0, atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"][-1], eigenvalues[:16] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        report_pdf["identity_error"].nunique() == 1
        and report_pdf["identity_error"].max() < 1e-12
    )


def test_whitens_vectors_with_large_mean_and_many_duplicates(spark):
    vectors = np.random.default_rng(1).normal(10**9, 8, (900, 40)).astype(np.int64)
    vectors[::3] = vectors[1]
    vectors_df = make_df(
        spark, enumerate(vectors.tolist()), "vec_id BIGINT, embedding ARRAY<BIGINT>"
    )
    assert_report_correct(
        whitening_report(with_conflicting_columns(vectors_df)), vectors
    )


@pytest.mark.parametrize(
    "spectrum",
    [
        1 / np.arange(1, 501),
        np.linspace(1.05, 1, 400),
        np.repeat([9.0, 5.0, 4.0, 1.0], [3, 10, 30, 257]),
        np.append([3.0, 2.0, 1.0], np.zeros(297)),
        np.append(1e9, np.linspace(70, 60, 299)),
        np.ones(50),
    ],
    ids=["decaying", "flat", "repeated", "low rank", "outlier", "identity"],
)
def test_eigenpairs_reach_double_precision(spectrum):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(len(spectrum),) * 2))[0]
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors = leading_eigenpairs(
        lambda block: matrix @ block, len(matrix), 16
    )
    assert np.abs(eigenvalues - spectrum[:16]).max() < 2e-13 * spectrum[0]
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        < 2e-13 * spectrum[0]
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(16), atol=1e-13)


def test_minres_solves_batched_indefinite_systems():
    diagonals = np.array([[-3.0, -1, 2, 5], [1, 1, 1, 1], [4, 3, 2, 1]]).T
    rhs = np.array([[1.0, 2, 3, 4], [1, 0, 0, 0], [0, 0, 0, 0]]).T
    np.testing.assert_allclose(
        minres(lambda block: diagonals * block, rhs, 9, 1e-14), rhs / diagonals
    )


def test_handles_edge_case_vectors_and_zero_variance_components(spark):
    rows = [
        (1, [2.0, 0.0, 0.0]),
        (1, [2.0]),
        (None, []),
        *enumerate([None, [1.0, None], [nan], [-inf, 1.0]], 5),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    model = fit_whitening(vectors_df)
    assert (model.moments.n_rows, model.explained.tolist()) == (2, [pytest.approx(1)])
    whitened = [
        vector
        for (vector,) in vectors_df.select(model.whiten(F.col("embedding"))).collect()
    ]
    assert whitened == [
        *([pytest.approx(value)] for value in (1, 1, -1)),
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, [7, 7]), (2, [7, 7])]], ids=["no rows", "one vector"]
)
def test_report_is_empty_for_empty_or_constant_input(spark, rows):
    assert (
        whitening_report(
            make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<BIGINT>")
        ).collect()
        == []
    )


def test_variance_overflow_raises_input_error(spark):
    with pytest.raises(InputError, match="too large"):
        fit_whitening(make_df(spark, [(1, [1e200]), (2, [-1e200])], VECTORS_SCHEMA))


def test_tree_aggregation_sums_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "FAN_IN", 2)
    df = spark.range(5000, numPartitions=8)
    blocks = row_blocks.RowBlocks.save(
        df, lambda batches: (batch["id"].to_numpy() for batch in batches), 1, np.int64
    )
    assert blocks.n_partitions > 2 and blocks.sum(lambda rows: rows.sum(axis=0)) == sum(
        range(5000)
    )
