"""Compute the top eigenpairs of a covariance matrix with FEAST contour integration (Polizzi, 2009).

The spectrum is partitioned into intervals, and each interval is solved in its own Spark task. Integrating the
resolvent along a circular contour around an interval projects any vector onto that interval's eigenspace. Quadrature
reduces the integral to a few complex shifted linear solves, and Rayleigh-Ritz extracts the eigenpairs from the result.

By Sylvester's law of inertia, the number of positive pivots of a shifted matrix equals the number of eigenvalues
above the shift. These counts determine the interval boundaries and the stopping criterion: an interval has converged
only when the expected number of eigenpairs has been found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from tarncast.llm.tasks import map_rows

EIGENPAIRS_PER_INTERVAL = 64

# Eigenvalues below this fraction of the matrix norm are round-off noise, which whitening would only amplify.
_ROUNDOFF_TOLERANCE = 1e-11
_QUADRATURE_NODES = 8
# Minimum relative distance between a boundary and any eigenvalue, so none is counted in the wrong interval.
_BOUNDARY_MARGIN = 1e-4
_N_SPLIT_CANDIDATES = 4096
_MAX_INTERVAL_RATIO = 8
_ITERATIONS_BEFORE_EXPANSION = 6


class Interval(NamedTuple):
    """A search interval containing `n_inside` eigenvalues, or `n_near` when its width is doubled."""

    low: float
    high: float
    n_inside: int
    n_near: int


class Inertia:
    """Count the eigenvalues of a symmetric matrix without computing them.

    The matrix is tridiagonalised once with Householder reflections, after which the LDL' pivots for any shift can be
    computed in linear time.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        submatrix = matrix.copy()
        self._diagonal = [matrix[0, 0]]
        self._couplings = [0.0]
        while len(submatrix) > 1:
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(reflector @ reflector)
            if self._couplings[-1] > np.finfo(float).tiny:
                reflector[0] += math.copysign(
                    math.sqrt(self._couplings[-1]), reflector[0]
                )
                reflector /= np.linalg.norm(reflector)
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )
            self._diagonal.append(submatrix[0, 0])

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues greater than each shift."""
        pivots = np.ones(np.shape(shifts))
        n_positive = np.zeros(np.shape(shifts), int)
        for diagonal_entry, coupling in zip(self._diagonal, self._couplings):
            pivots = diagonal_entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < 1e-150] = -1e-150
            n_positive += pivots > 0
        return n_positive


def compute_top_eigenpairs(
    spark: SparkSession,
    covariance: np.ndarray,
    n_pairs: int,
    interval_pairs: int = EIGENPAIRS_PER_INTERVAL,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `n_pairs` of the largest eigenvalues in descending order, with unit eigenvectors as columns.

    Numerically zero eigenvalues are omitted. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace. Signs are normalised so that the largest-magnitude entry of each eigenvector is positive.
    """
    if not (norm := np.linalg.norm(covariance)) or n_pairs < 1:
        return np.empty(0), np.empty((len(covariance), 0))
    intervals = list(
        partition_spectrum(Inertia(covariance / norm), n_pairs, interval_pairs)
    )
    broadcast_matrix = spark.sparkContext.broadcast(covariance / norm)

    def solve_intervals(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (interval_id,) in rows:
            values, vectors = compute_interval_eigenpairs(
                broadcast_matrix.value, intervals[interval_id]
            )
            yield from zip(values, vectors.T.copy())

    tasks = spark.range(len(intervals), numPartitions=len(intervals))
    pairs = (
        map_rows(tasks, solve_intervals, "value double, vector array<double>")
        .toArrow()
        .sort_by([("value", "descending")])
    )
    vectors = np.column_stack(pairs["vector"][:n_pairs].to_numpy())
    signs = np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
        )
    )
    return norm * pairs["value"][:n_pairs].to_numpy(), vectors * signs


def partition_spectrum(
    inertia: Inertia, n_pairs: int, interval_pairs: int
) -> Iterator[Interval]:
    """Yield intervals covering the largest eigenvalues of a unit-norm matrix, without splitting tight clusters."""
    boundaries = np.geomspace(1.01, _ROUNDOFF_TOLERANCE, _N_SPLIT_CANDIDATES)
    n_above, n_above_relaxed = inertia.above(
        np.outer([1 + _BOUNDARY_MARGIN, 1 - _BOUNDARY_MARGIN], boundaries)
    )
    boundaries = boundaries[n_above == n_above_relaxed]
    n_above = n_above[n_above == n_above_relaxed]
    n_target, n_covered = min(n_pairs, n_above[-1]), 0
    while n_covered < n_target:
        high = boundaries[np.searchsorted(n_above, n_covered, "right") - 1]
        n_within_ratio = n_above[boundaries >= high / _MAX_INTERVAL_RATIO][-1]
        end = np.searchsorted(
            n_above,
            min(
                n_target, n_covered + interval_pairs, max(n_within_ratio, n_covered + 1)
            ),
        )
        margin = (high - boundaries[end]) / 2
        n_near = np.ptp(
            inertia.above(np.array([boundaries[end] - margin, high + margin]))
        )
        yield Interval(boundaries[end], high, n_above[end] - n_covered, n_near)
        n_covered = n_above[end]


def compute_interval_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Compute all eigenpairs of a unit-norm symmetric matrix in `interval`, with residuals near machine precision.

    The subspace size doubles every few iterations until convergence. If even the full space fails to converge, the
    interval's eigenvalue count is wrong and `ArithmeticError` is raised.
    """
    size, rng = len(matrix), np.random.default_rng(0)
    tolerance = 16 * math.sqrt(size) * np.finfo(float).eps
    basis = rng.standard_normal((size, min(size, interval.n_near + 2)))
    for iteration in count(1):
        basis = np.linalg.qr(project(matrix, basis, interval)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        # Mixing eigenvectors from both sides can put a spurious Ritz value in the interval, but its residual is large.
        is_converged = (
            np.linalg.norm(matrix @ basis - basis * values, axis=0) <= tolerance
        )
        accepted = is_converged & (interval.low < values) & (values < interval.high)
        if accepted.sum() == interval.n_inside:
            return values[accepted], basis[:, accepted]
        if iteration % _ITERATIONS_BEFORE_EXPANSION == 0:
            if len(values) == size:
                raise ArithmeticError(
                    f"found {accepted.sum()} eigenvalues in {interval}"
                )
            basis = np.hstack(
                [
                    basis,
                    rng.standard_normal((size, min(len(values), size - len(values)))),
                ]
            )


def project(matrix: np.ndarray, vectors: np.ndarray, interval: Interval) -> np.ndarray:
    """Project `vectors` onto the interval's eigenspace using Gauss-Legendre quadrature of the resolvent.

    The matrix is real, so by conjugate symmetry only the upper half of the contour needs to be evaluated.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    projected = np.zeros_like(vectors)
    for offset, weight in zip(radius * np.exp(0.5j * np.pi * (1 - nodes)), weights):
        shifted = np.diag(np.full(len(matrix), centre + offset)) - matrix
        projected += weight / 2 * (offset * np.linalg.solve(shifted, vectors)).real
    return projected
