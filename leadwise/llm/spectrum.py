"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, a symmetric matrix has as many eigenvalues above a shift as the LDL^T
factorisation of the shifted matrix has positive pivots. Bisection on that count isolates an
eigenvalue, Rayleigh quotient iteration converges to it cubically, and two more counts certify that
it is the target eigenvalue (Parlett, The Symmetric Eigenvalue Problem, chapters 3 and 4).
"""

import math

import numpy as np

from leadwise.errors import CheckFailed

EPSILON = float(np.finfo(float).eps)
# Components that explain less than this fraction of the variance are treated as rounding error.
MIN_VARIANCE_RATIO = 1e-10
MAX_ITERATIONS = 200


class Tridiagonal:
    """The Householder tridiagonalisation of a symmetric matrix, with its orthogonal `basis`.

    The reduction preserves eigenvalues, and makes LDL^T factorisation stable and linear-time.
    """

    def __init__(self, matrix: np.ndarray):
        reduced = matrix.copy()
        self.basis = np.eye(len(matrix))
        for start in range(1, len(matrix) - 1):
            reflector = reduced[start:, start - 1].copy()
            if (norm := np.linalg.norm(reflector)) > EPSILON**2:
                reflector[0] += math.copysign(norm, reflector[0])
                reflector *= math.sqrt(2) / np.linalg.norm(reflector)
                reduced[start:] -= np.outer(reflector, reflector @ reduced[start:])
                for target in (reduced, self.basis):
                    target[:, start:] -= np.outer(
                        target[:, start:] @ reflector, reflector
                    )
        self.diagonal = np.diag(reduced).copy()
        # Zero-padded off-diagonal: row i has subdiagonal entry i and superdiagonal entry i + 1.
        self.beside = np.pad(np.diag(reduced, -1), 1)

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above `shift`: the positive LDL^T pivots of the shifted matrix."""
        count, pivot = 0, 1.0
        for diag, subdiag in zip(
            self.diagonal.tolist(), self.beside[:-1].tolist(), strict=True
        ):
            pivot = diag - shift - subdiag * subdiag / pivot or -(EPSILON**4)
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        padded = np.pad(vector, 1)
        subdiag = self.beside[:-1]
        superdiag = self.beside[1:]
        return subdiag * padded[:-2] + self.diagonal * vector + superdiag * padded[2:]

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system with partial pivoting. If singular, return a null vector."""
        bands = [self.beside[:-1], self.diagonal - shift, self.beside[1:], rhs]
        (_, diag, superdiag, rhs_value), *rows = np.column_stack(bands).tolist()
        upper_rows = []
        current_row = [diag, superdiag, 0.0, rhs_value]
        for row in rows:
            pivot_row, other_row = (
                (row, current_row)
                if abs(row[0]) > abs(current_row[0])
                else (current_row, row)
            )
            factor = other_row[0] / pivot_row[0] if pivot_row[0] else 0.0
            _, diag, superdiag, rhs_value = (
                x - factor * p for x, p in zip(other_row, pivot_row, strict=True)
            )
            upper_rows.append(pivot_row)
            current_row = [diag, superdiag, 0.0, rhs_value]
        solution = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, rhs_value in reversed(
            [*upper_rows, current_row]
        ):
            pivot = math.copysign(max(abs(pivot), EPSILON), pivot)
            solution.append(
                (rhs_value - superdiag1 * solution[-1] - superdiag2 * solution[-2])
                / pivot
            )
        return np.array(solution[:1:-1])


def _next_eigenpair(
    matrix: Tridiagonal, previous_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the next largest eigenpair after `previous_vectors`. The matrix must have trace 1."""
    k = len(previous_vectors) + 1
    size = len(matrix.diagonal)
    tolerance = 16 * size * EPSILON

    def bisect_interval(low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (
            (midpoint, high) if matrix.count_above(midpoint) >= k else (low, midpoint)
        )

    # Bisection cannot separate repeated eigenvalues. Orthogonalisation keeps their vectors distinct.
    low, high = 0.0, 2.0
    while (
        matrix.count_above(low) - matrix.count_above(high) > 1
        and high - low > 2 * EPSILON
    ):
        low, high = bisect_interval(low, high)

    vector = np.random.default_rng(k).normal(size=size)
    eigenvalue = math.inf
    was_certified = False
    for _ in range(MAX_ITERATIONS):
        # A Rayleigh quotient outside the interval would converge to a neighbour, so use the midpoint.
        vector = matrix.solve(
            eigenvalue if low <= eigenvalue <= high else (low + high) / 2, vector
        )
        for _ in range(2):
            vector -= previous_vectors.T @ (previous_vectors @ vector)
            vector /= np.linalg.norm(vector)
        product = matrix.times(vector)
        eigenvalue = float(vector @ product)
        is_certified = np.linalg.norm(product - eigenvalue * vector) <= tolerance and (
            matrix.count_above(eigenvalue + tolerance)
            < k
            <= matrix.count_above(eigenvalue - tolerance)
        )
        if is_certified and was_certified:
            return eigenvalue, vector
        was_certified, (low, high) = is_certified, bisect_interval(low, high)
    raise CheckFailed(f"eigenvalue {k} of the covariance could not be certified")


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues and their unit eigenvectors, one per row.

    Returns fewer if the rank is below `count`. Each eigenvector's sign is chosen so that its
    largest-magnitude entry is positive.
    """
    trace = np.trace(covariance)
    eigenvalues = []
    eigenvectors = np.empty((0, len(covariance)))
    if not trace > 0:
        return np.array(eigenvalues), eigenvectors
    matrix = Tridiagonal(covariance / trace)
    for _ in range(min(count, matrix.count_above(MIN_VARIANCE_RATIO))):
        eigenvalue, eigenvector = _next_eigenpair(matrix, eigenvectors)
        eigenvalues.append(eigenvalue * trace)
        eigenvectors = np.vstack([eigenvectors, eigenvector])
    eigenvectors = eigenvectors @ matrix.basis.T
    largest_entries = np.take_along_axis(
        eigenvectors, abs(eigenvectors).argmax(axis=1, keepdims=True), axis=1
    )
    return np.array(eigenvalues), eigenvectors * np.sign(largest_entries)
