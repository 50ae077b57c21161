"""Block Jacobi-Davidson solver for the leading eigenpairs of a symmetric operator (Sleijpen and van der Vorst 1996).

The solver is matrix-free, and each operator product costs a pass over the data. All columns of a block
are therefore processed together and share one product per step.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

# Extra Ritz pairs to refine, so that a small eigengap does not slow convergence of the last requested pair.
_N_GUARD_VECTORS = 4
# The search subspace grows to _MAX_BLOCKS blocks, then restarts from the leading _RESTART_BLOCKS.
_MAX_BLOCKS, _RESTART_BLOCKS = 10, 4
_INNER_STEPS, _INNER_REDUCTION = 5, 0.01
_MAX_OUTER_STEPS = 500
# A unit vector counts as linearly dependent if its component orthogonal to the basis is smaller than this.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


def residual_tolerance(dimensions: int) -> float:
    """Return the residual due to double-precision rounding in a product, relative to the largest eigenvalue."""
    return 16 * math.sqrt(dimensions) * np.finfo(float).eps


def leading_eigenpairs(
    matmat: LinearOperator, dimensions: int, n_pairs: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n_pairs`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each iteration computes the Ritz pairs of the search subspace and locks the leading ones whose residuals
    are within ``residual_tolerance``. The subspace is then expanded with corrections for the next pairs.

    Raises:
        ArithmeticError: The residuals do not converge within the iteration limit.
    """
    rng = np.random.default_rng(seed)
    n_pairs = min(n_pairs, dimensions)
    block_size = n_pairs + _N_GUARD_VECTORS
    eigenvalues = np.zeros(0)
    locked = np.zeros((dimensions, 0))
    basis = locked
    products = locked
    corrections = rng.standard_normal((dimensions, block_size))
    for _ in range(_MAX_OUTER_STEPS):
        new_vectors = _orthonormalise_against(
            corrections, np.hstack([locked, basis]), rng
        )
        if new_vectors.size:
            basis = np.hstack([basis, new_vectors])
            products = np.hstack([products, matmat(new_vectors)])
        else:
            products = matmat(basis)
        projected = basis.T @ products
        ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
        ritz_values = ritz_values[::-1]
        basis = basis @ rotation[:, ::-1]
        products = products @ rotation[:, ::-1]
        residuals = _project_out(products - basis * ritz_values, locked)

        tolerance = (
            residual_tolerance(dimensions)
            * np.abs(np.append(eigenvalues, ritz_values)).max()
        )
        n_converged = int(
            np.cumprod(np.linalg.norm(residuals, axis=0) <= tolerance).sum()
        )
        eigenvalues = np.append(eigenvalues, ritz_values[:n_converged])
        locked = np.hstack([locked, basis[:, :n_converged]])
        if len(eigenvalues) >= n_pairs:
            top_indices = np.argsort(-eigenvalues, kind="stable")[:n_pairs]
            return eigenvalues[top_indices], locked[:, top_indices]

        active = slice(n_converged, n_converged + block_size - len(eigenvalues))
        deflation_basis = np.hstack([locked, basis[:, active]])
        corrections = _solve_correction_equations(
            matmat, deflation_basis, ritz_values[active], residuals[:, active]
        )
        needs_restart = len(ritz_values) - n_converged >= _MAX_BLOCKS * block_size
        retained = slice(
            n_converged,
            n_converged + _RESTART_BLOCKS * block_size if needs_restart else None,
        )
        basis = basis[:, retained]
        products = products[:, retained]
    raise ArithmeticError(
        f"only {len(eigenvalues)} of {n_pairs} eigenpairs reached double precision"
    )


def minres(
    matmat: LinearOperator, rhs: np.ndarray, max_steps: int, rtol: float
) -> np.ndarray:
    """Solve a separate symmetric system for each column of ``rhs`` with MINRES (Paige and Saunders 1975).

    Stops after ``max_steps`` operator products, or once all relative residuals are at most ``rtol``.
    """
    rhs_norm = np.linalg.norm(rhs, axis=0)
    residual = rhs_norm
    v = _safe_divide(rhs, rhs_norm)
    solution = prev_v = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(rhs_norm)
    cosine = prev_cosine = np.ones_like(rhs_norm)
    for _ in range(max_steps):
        # Each Lanczos step adds a column to a tridiagonal matrix, which Givens rotations reduce to triangular form.
        next_v = matmat(v) - beta * prev_v
        alpha = (v * next_v).sum(axis=0)
        next_v = next_v - alpha * v
        next_beta = np.linalg.norm(next_v, axis=0)
        unrotated_pivot = cosine * alpha - prev_cosine * sine * beta
        superdiag = sine * alpha + prev_cosine * cosine * beta
        second_superdiag = prev_sine * beta
        pivot = np.hypot(unrotated_pivot, next_beta)
        prev_cosine = cosine
        cosine = _safe_divide(unrotated_pivot, pivot)
        prev_sine = sine
        sine = _safe_divide(next_beta, pivot)
        next_direction = _safe_divide(
            v - superdiag * direction - second_superdiag * prev_direction, pivot
        )
        prev_direction = direction
        direction = next_direction
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        prev_v = v
        v = _safe_divide(next_v, next_beta)
        beta = next_beta
        if (np.abs(residual) <= rtol * rhs_norm).all():
            break
    return solution


def _solve_correction_equations(
    matmat: LinearOperator, basis: np.ndarray, shifts: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual`` for each column, where ``P`` projects out ``basis``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, basis)
        return _project_out(matmat(vectors) - shifts * vectors, basis)

    return minres(
        apply_projected_operator,
        -_project_out(residuals, basis),
        _INNER_STEPS,
        _INNER_REDUCTION,
    )


def _orthonormalise_against(
    vectors: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalise ``vectors`` against ``basis``, replacing linearly dependent vectors with random ones."""
    extended = basis
    for vector in vectors.T[: len(basis) - basis.shape[1]]:
        while np.linalg.norm(
            residual := _project_out(vector, extended)
        ) <= _LINEAR_DEPENDENCE_TOLERANCE * np.linalg.norm(vector):
            vector = rng.standard_normal(len(vector))
        residual = _project_out(residual, extended)
        extended = np.column_stack([extended, residual / np.linalg.norm(residual)])
    return extended[:, basis.shape[1] :]


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning zero for zero divisors so that already solved systems stay unchanged."""
    return values / np.where(divisors > 0, divisors, np.inf)
