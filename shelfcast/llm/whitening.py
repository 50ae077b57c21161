"""PCA whitening for embeddings: project onto the top principal components and scale to unit variance.

The covariance matrix is never materialized. Each task centres its rows and multiplies them by a
tall-and-skinny matrix, and Jacobi-Davidson computes the components from the summed products. Tasks return
only these partial results, whose size is independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.values import finite
from shelfcast.llm.jacobi_davidson import leading_eigenpairs, residual_tolerance
from shelfcast.llm.row_blocks import RowBlocks


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a set of vectors: row count, per-dimension sums and total variance.

    Attributes:
        remainder: Correction for rounding error in the mean. It matters for vectors far from the origin.
    """

    n_rows: int
    sums: np.ndarray
    remainder: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, blocks: RowBlocks) -> Moments:
        """Compute the moments in two passes: first the mean, then the deviations from it."""
        sums_and_count = blocks.sum(lambda rows: np.append(rows.sum(axis=0), len(rows)))
        sums = sums_and_count[:-1]
        divisor = max(sums_and_count[-1], 1)

        def sum_deviations(rows: np.ndarray) -> np.ndarray:
            deviations = rows - sums / divisor
            return np.stack([deviations.sum(axis=0), (deviations**2).sum(axis=0)])

        remainder, mean_squares = blocks.sum(sum_deviations) / divisor
        return cls(
            int(sums_and_count[-1]),
            sums,
            remainder,
            float((mean_squares - remainder**2).sum()),
        )

    def centre(self, rows: np.ndarray) -> np.ndarray:
        """Subtract the mean from ``rows``."""
        return rows - self.sums / max(self.n_rows, 1) - self.remainder


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening transform.

    Attributes:
        variances: The leading eigenvalues of the population covariance matrix.
        components: The matching unit eigenvectors as columns, signed so the largest-magnitude entry is positive.
        identity_error: The maximum absolute elementwise difference between the covariance of the whitened
            vectors and the identity matrix, measured on all training vectors.
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.total_variance

    def whiten(self, vector: Column) -> Column:
        """Project a vector onto the components, scaled to unit variance; null if it fails ``is_valid_vector``.

        Vectors are zero-padded or truncated to the fitted dimension.
        """
        moments = self.moments
        projection = self.components / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            whitened = moments.centre(_as_matrix(vectors, len(projection))) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
        project_udf = F.arrow_udf(project, "array<double>").asNondeterministic()
        return project_udf(
            F.when(is_valid_vector(vector), vector.cast("array<double>"))
        )


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its elements are finite."""
    return F.isnotnull(vector) & F.forall(
        vector.cast("array<double>"), lambda x: F.isnotnull(finite(x))
    )


def fit_whitening(
    df: DataFrame, n_components: int = 16, vector_column: str = "embedding"
) -> Whitening:
    """Fit a whitening transform on the valid vectors, deduplicated so that repeats do not bias the components.

    Shorter vectors are zero-padded, and other columns are ignored. Zero-variance directions cannot be scaled
    and are dropped, so the result may have fewer than ``n_components``, and has none given fewer than two
    distinct vectors. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.

    Raises:
        InputError: The variance of the vectors overflows a double.
    """
    vector = F.col("vector")
    valid_df = df.select(
        F.col(vector_column).cast("array<double>").alias("vector")
    ).where(is_valid_vector(vector))
    n_dims = valid_df.agg(F.max(F.size(vector))).first()[0] or 1
    distinct_df = valid_df.select(
        F.concat(vector, F.array_repeat(F.lit(0.0), n_dims - F.size(vector)))
    ).distinct()

    def to_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (_as_matrix(batch.column(0), n_dims) for batch in batches)

    blocks = RowBlocks.save(distinct_df.toDF("vector"), to_matrices, n_dims, np.float64)
    moments = Moments.of(blocks)
    if not np.isfinite(moments.total_variance):
        raise InputError(
            "the variance of the vectors is too large to compute; scale them down first"
        )
    if moments.total_variance <= 0 or n_components < 1:
        return Whitening(moments, np.zeros(0), np.zeros((n_dims, 0)), 0.0)

    def multiply_by_covariance(matrix: np.ndarray) -> np.ndarray:
        def multiply_block(rows: np.ndarray) -> np.ndarray:
            centred = moments.centre(rows)
            return centred.T @ (centred @ matrix)

        return blocks.sum(multiply_block) / moments.n_rows

    variances, components = leading_eigenpairs(
        multiply_by_covariance, n_dims, n_components
    )
    has_variance = variances > residual_tolerance(n_dims) * variances[0]
    variances = variances[has_variance]
    components = components[:, has_variance]
    components = components * np.sign(
        components.max(axis=0) + components.min(axis=0) + np.finfo(float).tiny
    )
    return Whitening(
        moments,
        variances,
        components,
        _identity_error(blocks, moments, components / np.sqrt(variances)),
    )


def _identity_error(
    blocks: RowBlocks, moments: Moments, projection: np.ndarray
) -> float:
    def compute_gram_and_sums(rows: np.ndarray) -> np.ndarray:
        whitened = moments.centre(rows) @ projection
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    means = blocks.sum(compute_gram_and_sums) / moments.n_rows
    return float(
        np.abs(
            means[:-1] - np.outer(means[-1], means[-1]) - np.eye(projection.shape[1])
        ).max()
    )


def _as_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to ``n_dims``. A null list becomes all zeros."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]
