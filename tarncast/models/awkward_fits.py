"""Fallback logistic regression solver for groups of any size where plain Newton iteration does not converge.

Such groups are degenerate or badly scaled: a predictor is nearly constant, or a row contains a fill value like 1e37.
Rank and separation are invariant to shifting and scaling predictors and to scaling rows, so both are tested on
normalised rows and never inferred from the iteration count. Once a maximum is known to exist, the solver iterates
until it converges.

Rows are accessed only through a `Scan`, and the number of scans is nearly independent of the magnitude of fill values.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tarncast.models import newton, scans
from tarncast.models.rescaled import (
    OUTLIER_THRESHOLD,
    NEGLIGIBLE_THRESHOLD,
    ROUNDING_NOISE,
    Basis,
    SharedInterceptBatch,
)
from tarncast.models.samples import Samples
from tarncast.models.scans import ScanResult, Scan

# Thresholds on the smallest eigenvalue of a unit-diagonal matrix: for collinearity, and for pivoting on an outlier row.
_COLLINEARITY_TOLERANCE = 1e-13
_ILL_CONDITIONED_THRESHOLD = 1e-6

# Line search settings: trial points per scan, and stopping tolerances around the maximum. The tolerance is absolute
# in the logit of the most extreme row, or relative when that logit is large. Newton steps refine the result.
_POINTS_PER_SCAN = 31
_LOGIT_TOLERANCE = 0.25
_RATIO_TOLERANCE = 5e-4
_MAX_COEFFICIENT = 1e6

# This many consecutive steps without improvement indicate that floating-point precision is exhausted.
_MAX_STALLED_STEPS = 40


class FitResult(NamedTuple):
    """The result of a fit. Numeric fields are NaN unless the status is ok."""

    status: str
    coef: np.ndarray | float = np.nan
    covariance: np.ndarray | float = np.nan
    value: float = np.nan


class _LikelihoodEvaluation(NamedTuple):
    value: float
    step: np.ndarray
    root: np.ndarray
    least_eigenvalue: float
    reach: np.ndarray
    tangled: np.ndarray | None


class RobustSolver:
    """Numerically robust solver for one group, given a scan of its rows and `scans.compute_quartiles` of its terms.

    Attributes:
        basis, coef: the current iterate. An outlier's logit can be exact in this basis even if it is not in the original.
    """

    def __init__(
        self,
        scan: Scan,
        quartiles: np.ndarray,
        layout: type[SharedInterceptBatch] = SharedInterceptBatch,
    ) -> None:
        self._scan, self._layout = scan, layout
        with np.errstate(all="ignore"):
            self.basis: Basis = layout.basis(quartiles)
        self.coef = np.zeros(len(self.basis.matrix))
        self._farthest = 1.0

    def fit(self) -> FitResult:
        """Return the maximum-likelihood fit or a failure status. `not_converged` means floating-point limits were exceeded."""
        n_terms = len(self.coef)
        sums, (max_row_norm,), _ = self._ask(lambda batch: batch.shape())
        if not np.isfinite(sums).all():
            return FitResult(newton.NOT_CONVERGED)
        if (
            _inverse_sqrt(sums[n_terms:].reshape(n_terms, n_terms))[1]
            < _COLLINEARITY_TOLERANCE
        ):
            return FitResult(newton.SINGULAR)
        return (
            FitResult(newton.SEPARATED)
            if self._is_separated(sums[:n_terms])
            else self.maximum(max_row_norm)
        )

    def maximum(self, max_row_norm: float) -> FitResult:
        """Find a maximum that is known to exist. `max_row_norm` is the magnitude of the largest row.

        A Newton step changes an outlier's logit by about 1 regardless of its distance from the optimum, and ignores a
        saturated row until it has overshot. Line searches handle both cases because they are exact at any scale.

        A row used as a pivot may later saturate, leaving a basis that is ill-conditioned for the remaining rows. A
        stalled ascent therefore restarts from the initial basis, until it stalls on a previously seen set of pivots.
        """
        self._farthest, initial_basis, stalled_pivots = (
            max_row_norm,
            self.basis,
            {frozenset()},
        )
        while (
            result := self._ascend()
        ).status != newton.OK and self.basis.pivots not in stalled_pivots:
            stalled_pivots.add(self.basis.pivots)
            axes = np.eye(len(self.coef))[sorted(self.basis.pivots)]
            self.basis, self.coef = initial_basis, np.linalg.solve(
                initial_basis.matrix.T, self.basis.to_original(self.coef)
            )
            self._climb_along(axes)
        return result

    def _ascend(self) -> FitResult:
        current = self._curve(self.coef)
        best_value = -np.inf
        n_stalled = 0
        n_singular = 0
        while max(n_stalled, n_singular) < _MAX_STALLED_STEPS and np.isfinite(
            current.value
        ):
            if (
                current.least_eigenvalue < _ILL_CONDITIONED_THRESHOLD
                and self._untangle(
                    current, OUTLIER_THRESHOLD**2 if n_singular else OUTLIER_THRESHOLD
                )
            ):
                current = self._curve(self.coef)
            # While an outlier makes the terms appear collinear, steps are unreliable and could make tiny gains indefinitely.
            n_singular += (
                current.least_eigenvalue < _COLLINEARITY_TOLERANCE
                and current.tangled is not None
            )
            # Relax the tolerance when stalled: the steps may just be rounding noise in the logit of a nearly saturated row.
            tolerance = NEGLIGIBLE_THRESHOLD * min(2**n_stalled, OUTLIER_THRESHOLD)
            if np.abs(current.step) @ current.reach <= tolerance * max(
                min(np.abs(self.coef) @ current.reach, OUTLIER_THRESHOLD), 1
            ):
                self.coef = self.coef + current.step
                return self._solution(current)
            # Outliers that cancel exactly leave only noise in the step. If none needs pivoting, accept a point that no
            # coordinate-wise line search can improve as the maximum.
            if (
                2**n_stalled > OUTLIER_THRESHOLD
                and current.tangled is None
                and current.least_eigenvalue >= _ILL_CONDITIONED_THRESHOLD
            ):
                return self._solution(current)
            current = self._advance(current, is_stuck=n_stalled > 0)
            best_value, n_stalled = max(best_value, current.value), (
                0
                if current.value > best_value * (1 - ROUNDING_NOISE)
                else n_stalled + 1
            )
        return FitResult(newton.NOT_CONVERGED)

    def _solution(self, evaluation: _LikelihoodEvaluation) -> FitResult:
        root = self.basis.to_original(evaluation.root)
        return FitResult(
            newton.OK,
            self.basis.to_original(self.coef),
            root @ root.T,
            evaluation.value,
        )

    def _advance(
        self, current: _LikelihoodEvaluation, is_stuck: bool
    ) -> _LikelihoodEvaluation:
        candidate = self._curve(self.coef + current.step)
        if candidate.value >= current.value * (1 + ROUNDING_NOISE):
            self.coef = self.coef + current.step
            needs_search = (candidate.reach > OUTLIER_THRESHOLD) & (
                np.abs(current.step) * candidate.reach > 2 * _LOGIT_TOLERANCE
            )
            if not needs_search.any():
                return candidate
            if needs_search.sum() > 1:
                candidate = self._curve(
                    self._climb(
                        self.coef * ~needs_search,
                        self.coef * needs_search,
                        0.0,
                        _MAX_COEFFICIENT,
                    )
                )
        else:
            candidate = self._curve(
                self._climb(self.coef, current.step, 0.0, np.abs(current.step).max())
            )
            # If an outlier repeatedly blocks the step, the other coefficients must be updated first.
            needs_search = (candidate.reach > OUTLIER_THRESHOLD) | is_stuck
        self._untangle(candidate)
        self._climb_along(
            np.eye(len(needs_search))[
                sorted(np.flatnonzero(needs_search), key=candidate.reach.take)
            ]
        )
        return self._curve(self.coef)

    def _climb_along(self, axes: np.ndarray) -> None:
        for axis in axes:
            self._climb(
                self.coef * (1 - axis), axis, -_MAX_COEFFICIENT, _MAX_COEFFICIENT
            )

    def _climb(
        self, start: np.ndarray, direction: np.ndarray, low: float, high: float
    ) -> np.ndarray:
        """Bracket the maximum with a line search, move to the flatter endpoint and return the steeper one.

        Trial points are spaced approximately logarithmically.
        """
        direction, abs_slopes = direction / np.abs(direction).max(), np.array(
            [0.0, 0.0]
        )
        min_step = max(_LOGIT_TOLERANCE / self._farthest, high * np.finfo(float).tiny)
        while high - low > max(min_step, _RATIO_TOLERANCE * min(abs(low), abs(high))):
            step_sizes = min_step * np.sinh(
                np.linspace(
                    *np.arcsinh([low / min_step, high / min_step]), _POINTS_PER_SCAN + 2
                )
            )
            slopes = self._ask(
                lambda batch: batch.slopes(start, direction, step_sizes[1:-1])
            ).sums
            bracket = np.append(slopes > 0, False).argmin() + np.arange(2)
            low, high = step_sizes[bracket]
            abs_slopes = np.concatenate(
                [abs_slopes[:1], np.abs(slopes), abs_slopes[1:]]
            )[bracket]
        flat_end, steep_end = (
            (high, low) if abs_slopes[1] < abs_slopes[0] else (low, high)
        )
        self.coef = start + flat_end * direction
        return start + steep_end * direction

    def _untangle(
        self, evaluation: _LikelihoodEvaluation, max_ratio: float = OUTLIER_THRESHOLD
    ) -> bool:
        if evaluation.tangled is not None:
            self.basis, self.coef = self.basis.untangling(
                evaluation.tangled, self.coef, max_ratio
            )
        return evaluation.tangled is not None

    def _curve(self, coef: np.ndarray) -> _LikelihoodEvaluation:
        n_terms, scale = len(coef), self._farthest**-0.5
        sums, term_magnitudes, peak = self._ask(lambda batch: batch.curve(coef, scale))
        root, min_eigenvalue = _inverse_sqrt(
            sums[1 + n_terms :].reshape(n_terms, n_terms)
        )
        root = root * scale
        step = root @ (root.T @ sums[1 : 1 + n_terms])
        return _LikelihoodEvaluation(
            sums[0],
            step,
            root,
            min_eigenvalue,
            term_magnitudes,
            peak[1:] if peak[0] > 0 else None,
        )

    def _is_separated(self, row_sum: np.ndarray) -> bool:
        """Check for separation: a direction with a non-negative margin on all label-signed rows and a positive one on some.

        If none exists, the rows sum to zero under weights of at least 1 (Stiemke's lemma). Non-negative least squares
        (Lawson and Hanson, 1974) solves for those weights, and a nonzero residual is a separating direction. The active
        set holds at most one row per term, and each scan adds the row with the largest constraint violation.
        """
        active_rows = np.empty((0, len(row_sum)))
        weights = np.empty(0)
        prev_norm = np.inf
        while True:
            residual = row_sum + weights @ active_rows
            if (
                not NEGLIGIBLE_THRESHOLD * (1 + weights.sum())
                < (norm := np.linalg.norm(residual))
                < prev_norm
            ):
                return False
            violation, *row = self._ask(
                lambda batch: batch.objection(residual / norm)
            ).peak
            if violation <= 0:
                return True
            active_rows = np.vstack([active_rows, row])
            weights = np.append(weights, 0.0)
            prev_norm = norm
            while (
                (trial_weights := np.linalg.lstsq(active_rows.T, -row_sum)[0]) < 0
            ).any():
                step_sizes = np.divide(
                    weights,
                    weights - trial_weights,
                    out=np.full(len(weights), np.inf),
                    where=trial_weights < 0,
                )
                weights = np.delete(
                    weights + step_sizes.min() * (trial_weights - weights),
                    step_sizes.argmin(),
                )
                active_rows = np.delete(active_rows, step_sizes.argmin(), axis=0)
            weights = trial_weights

    def _ask(
        self, batch_fn: Callable[[SharedInterceptBatch], ScanResult]
    ) -> ScanResult:
        layout, basis = self._layout, self.basis
        return self._scan(lambda samples: batch_fn(layout(samples, basis)))


class _Prior(NamedTuple):
    """Independent normal priors, represented as a batch with one row per term whose logit is that term's coefficient."""

    mean: np.ndarray
    precision: np.ndarray

    @property
    def terms(self) -> np.ndarray:
        return np.eye(len(self.mean))

    def likelihood(self, coef: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gradient = (self.mean - coef) * self.precision
        return gradient * (coef - self.mean) / 2, gradient, self.precision


def fit(group: Samples) -> FitResult:
    """Fit one in-memory group by maximum likelihood. The first term must be the intercept."""
    return RobustSolver(
        scans.make_local_scan(group), scans.compute_quartiles(group.terms)
    ).fit()


def fit_posterior_mode(
    group: Samples, mean: np.ndarray, precision: np.ndarray
) -> FitResult:
    """Return the MAP fit of one in-memory group under independent normal priors, which guarantee that a maximum exists."""
    solver = RobustSolver(
        scans.make_local_scan(group, _Prior(mean, precision)),
        scans.compute_quartiles(group.terms),
    )
    return solver.maximum(np.abs(solver.basis.apply(group.terms)).max())


def _inverse_sqrt(matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Return a symmetric matrix's inverse square root, and its smallest eigenvalue after scaling to a unit diagonal.

    Unlike an eigendecomposition, a Cholesky factor does not propagate one term's rounding errors into a much smaller term.
    """
    scale = np.sqrt(np.maximum(np.diag(matrix), np.finfo(float).tiny))
    scaled = np.nan_to_num(matrix / scale / scale[:, None])
    min_eigenvalue = np.linalg.eigvalsh(scaled)[0]
    factor = np.linalg.cholesky(
        scaled
        + max(_COLLINEARITY_TOLERANCE - min_eigenvalue, 0.0) * np.eye(len(scale)),
        upper=True,
    )
    return np.linalg.inv(factor) / scale[:, None], min_eigenvalue
