"""Rescale logistic regression samples for numerical stability and compute per-batch statistics.

Each predictor is scaled by its typical deviation, so a typical row has a magnitude of about 1. A row with a fill value
such as 1e37 is then an *outlier*, and a *multi-term outlier* if it is extreme in several terms at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tarncast.models.samples import Samples
from tarncast.models.scans import ScanResult

OUTLIER_THRESHOLD = 1e3
NEGLIGIBLE_THRESHOLD = 1e-9
ROUNDING_NOISE = 1e-12

_INTERCEPT_TOLERANCE = 1e-11
_MODERATE_LOGIT_LIMIT = 30.0


@dataclass(frozen=True)
class Basis:
    """A linear transformation of a model's terms. `pivots` are the new terms in which an outlier has been isolated.

    Values that cancel to within rounding error are set to exactly 0, so a constant predictor becomes 0, as does
    an isolated outlier outside its pivot.
    """

    matrix: np.ndarray
    pivots: frozenset[int] = frozenset()

    def apply(self, terms: np.ndarray) -> np.ndarray:
        """Transform `terms`, of shape (n_terms, n_rows), into this basis."""
        transformed = self.matrix @ terms
        return np.where(
            np.abs(transformed)
            < ROUNDING_NOISE * (np.abs(self.matrix) @ np.abs(terms)),
            0.0,
            transformed,
        )

    def to_original(self, coef: np.ndarray) -> np.ndarray:
        """Convert coefficients from this basis back to the original terms."""
        return self.matrix.T @ coef

    def untangling(
        self, row: np.ndarray, coef: np.ndarray, max_ratio: float
    ) -> tuple[Basis, np.ndarray]:
        """Return a basis that isolates a multi-term outlier in a single term, and `coef` expressed in that basis.

        Without this, the row's logit suffers catastrophic cancellation and its terms appear collinear.
        The pivot is the term that contributes most to that logit. Among small contributions, terms that are not yet
        pivots are preferred, so earlier outliers stay isolated. Terms above `max_ratio` times the pivot are left
        unchanged, because eliminating them would reduce the precision of typical rows by the same factor.
        """
        contributions = np.abs(row * coef)
        is_outlier = np.abs(row) > OUTLIER_THRESHOLD
        pivot = max(
            np.flatnonzero(is_outlier),
            key=lambda i: (
                contributions[i] > OUTLIER_THRESHOLD**2,
                i not in self.pivots,
                contributions[i],
            ),
        )
        # Contributions that cancel have similar magnitudes, and only the row's largest term can eliminate the others.
        candidate_pivot = np.where(
            contributions >= contributions[pivot] / 2, np.abs(row), 0.0
        ).argmax()
        pivot = (
            candidate_pivot
            if abs(row[candidate_pivot]) > OUTLIER_THRESHOLD * abs(row[pivot])
            else pivot
        )
        ratios = np.where(
            is_outlier & (np.abs(row) <= max_ratio * abs(row[pivot])),
            row / row[pivot],
            0.0,
        )
        ratios[pivot] = 0.0
        pivot_axis = np.eye(len(row))[pivot]
        elimination = Basis(np.eye(len(row)) - np.outer(ratios, pivot_axis))
        return Basis(
            elimination.apply(self.matrix), self.pivots | {pivot}
        ), coef + pivot_axis * (ratios @ coef)


class SharedInterceptBatch:
    """A batch of samples transformed into a basis, with one intercept shared by all rows."""

    def __init__(self, samples: Samples, basis: Basis) -> None:
        self.samples = samples
        self.terms = basis.apply(samples.terms)

    @staticmethod
    def basis(quartiles: np.ndarray) -> Basis:
        """Build a basis that centres each predictor on its median and scales it by its typical deviation."""
        centring = np.eye(len(quartiles))
        centring[1:, 0] = -quartiles[1:, 2]
        return Basis(centring / _compute_term_scales(quartiles)[:, None])

    def logit(self, coef: np.ndarray) -> np.ndarray:
        """Compute each row's logit."""
        return coef @ self.terms

    def shape(self) -> ScanResult:
        """Compute the label-signed sum and Gram matrix of the normalised rows."""
        normalised = self.terms / self._sizes()
        return ScanResult(
            np.append(self._signed_total(), normalised @ normalised.T),
            self._sizes().max(keepdims=True),
        )

    def objection(self, direction: np.ndarray) -> ScanResult:
        """Return the largest violation of separation along a unit direction, net of tolerance, and the violating row."""
        normalised = self.terms / self._sizes()
        events = self.samples.events
        signed_rows = np.hstack(
            [normalised[:, events > 0], -normalised[:, events < self.samples.trials]]
        )
        worst_row = signed_rows[:, (direction @ signed_rows).argmin()]
        return ScanResult(
            peak=np.append(-direction @ worst_row - NEGLIGIBLE_THRESHOLD, worst_row)
        )

    def curve(self, coef: np.ndarray, shrink: float) -> ScanResult:
        """Compute the log-likelihood, gradient and information matrix (scaled by `shrink` squared to avoid overflow).

        The maxima hold each term's largest magnitude over rows with a nonzero residual. The peak holds the multi-term
        outlier that contributes most to the gradient.
        """
        value, residual, variance = self.samples.likelihood(self.logit(coef))
        weighted = self._centred(variance) * (np.sqrt(variance) * shrink)
        magnitudes = np.abs(self.terms) * (residual != 0)
        influence = np.where(
            (magnitudes > OUTLIER_THRESHOLD).sum(axis=0) > 1,
            np.abs(residual) * magnitudes.max(axis=0),
            0.0,
        )
        sums = np.concatenate(
            [[value.sum()], self.terms @ residual, (weighted @ weighted.T).ravel()]
        )
        return ScanResult(
            sums,
            magnitudes.max(axis=1),
            np.append(influence.max(), self.terms[:, influence.argmax()]),
        )

    def slopes(
        self, start: np.ndarray, direction: np.ndarray, step_sizes: np.ndarray
    ) -> ScanResult:
        """Compute the directional derivative of the log-likelihood at each step size along a line."""
        projections = direction @ self.terms
        logits = (self.logit(start + step_size * direction) for step_size in step_sizes)
        return ScanResult(
            np.array(
                [self.samples.likelihood(logit)[1] @ projections for logit in logits]
            )
        )

    def _sizes(self) -> np.ndarray:
        return np.maximum(np.abs(self.terms).max(axis=0), 1.0)

    def _signed_total(self) -> np.ndarray:
        events = self.samples.events
        trials = self.samples.trials
        return self.terms @ (((events > 0) * 1.0 - (events < trials)) / self._sizes())

    def _centred(self, variance: np.ndarray) -> np.ndarray:
        return self.terms


class ProfiledInterceptBatch(SharedInterceptBatch):
    """A batch of complete groups, each with both classes, whose intercepts are profiled out to leave only the slopes.

    Each group is centred on a reference row, its `origin`: the larger of the two classes' smallest-magnitude rows.
    A fill value therefore becomes the origin only when one class consists entirely of such rows.
    """

    def __init__(self, samples: Samples, basis: Basis) -> None:
        self.samples = samples
        terms = basis.apply(samples.terms[1:])
        magnitudes = np.abs(terms).max(axis=0)
        event_idx, non_event_idx = self._least_of_each_label(magnitudes, magnitudes)
        self.origin = terms[
            :,
            np.where(
                magnitudes[event_idx] > magnitudes[non_event_idx],
                event_idx,
                non_event_idx,
            ),
        ].T
        self.terms = _subtract_with_tolerance(terms, samples.per_row(self.origin))

    @staticmethod
    def basis(quartiles: np.ndarray) -> Basis:
        """Build a basis that scales each predictor by its typical deviation."""
        return Basis(np.diag(1 / _compute_term_scales(quartiles)[1:]))

    def logit(self, coef: np.ndarray) -> np.ndarray:
        """Compute each row's logit using its group's optimal intercept."""
        offset = coef @ self.terms
        return offset + self.samples.per_row(solve_intercepts(self.samples, offset))

    def objection(self, direction: np.ndarray) -> ScanResult:
        """Apply the `SharedInterceptBatch` check to within-group event/non-event differences, without enumerating pairs."""
        scores = direction @ self.terms
        slack = NEGLIGIBLE_THRESHOLD * self._sizes()
        event_idx, non_event_idx = self._least_of_each_label(
            scores + slack, slack - scores
        )
        differences = (self.terms[:, event_idx] - self.terms[:, non_event_idx]) * (
            NEGLIGIBLE_THRESHOLD / (slack[event_idx] + slack[non_event_idx])
        )
        worst_difference = differences[:, (direction @ differences).argmin()]
        return ScanResult(
            peak=np.append(
                -direction @ worst_difference - NEGLIGIBLE_THRESHOLD, worst_difference
            )
        )

    def _least_of_each_label(
        self, event_scores: np.ndarray, non_event_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        events = self.samples.events
        trials = self.samples.trials
        group_argmin = self.samples.least_row
        return group_argmin(np.where(events > 0, event_scores, np.inf)), group_argmin(
            np.where(events < trials, non_event_scores, np.inf)
        )

    def _signed_total(self) -> np.ndarray:
        events = self.samples.events
        trials = self.samples.trials
        magnitudes = self._sizes()
        mean_differences = self._means((events > 0) / magnitudes) - self._means(
            (events < trials) / magnitudes
        )
        return (
            mean_differences
            / np.maximum(np.abs(mean_differences).max(axis=1, keepdims=True), 1.0)
        ).sum(axis=0)

    def _centred(self, variance: np.ndarray) -> np.ndarray:
        return self.terms - self.samples.per_row(np.nan_to_num(self._means(variance)))

    def _means(self, weights: np.ndarray) -> np.ndarray:
        return (
            self.samples.total(self.terms * weights)
            / self.samples.total(weights)[:, None]
        )


def solve_intercepts(samples: Samples, offset: np.ndarray) -> np.ndarray:
    """Solve for the intercept at which each group's expected and observed event counts match. Requires both classes.

    A Newton step is accepted if it stays within the bracket and is less than half the previous step. Otherwise the
    bracket is bisected, on a roughly logarithmic scale while it is wide. This guarantees termination for any offsets.
    """
    n = samples.total(samples.trials)
    n_events = samples.total(samples.events)
    base_logit = np.log(n_events / (n - n_events))
    low = base_logit - samples.greatest(offset)
    high = base_logit + samples.greatest(-offset)
    mean_offset = (
        samples.total(
            samples.trials * offset.clip(-_MODERATE_LOGIT_LIMIT, _MODERATE_LOGIT_LIMIT)
        )
        / n
    )
    intercept = (base_logit - mean_offset).clip(low, high)
    last_step = np.full(len(n), _MODERATE_LOGIT_LIMIT)
    is_active = np.ones(len(n), bool)
    while is_active.any():
        active_samples = samples.only(is_active)
        current = intercept[is_active]
        residual, variance = active_samples.likelihood(
            offset[samples.per_row(is_active)] + active_samples.per_row(current)
        )[1:]
        step = np.nan_to_num(
            active_samples.total(residual) / active_samples.total(variance)
        )
        active_low = low[is_active] = np.where(step > 0, current, low[is_active])
        active_high = high[is_active] = np.where(step < 0, current, high[is_active])
        is_converged = np.abs(step) <= _INTERCEPT_TOLERANCE
        is_accepted = (
            (active_low < current + step)
            & (current + step < active_high)
            & (np.abs(step) < last_step[is_active] / 2)
        )
        proposal = np.where(
            is_converged | is_accepted,
            current + step,
            np.sinh((np.arcsinh(active_low) + np.arcsinh(active_high)) / 2),
        )
        intercept[is_active], last_step[is_active] = proposal, np.minimum(
            np.abs(step), _MODERATE_LOGIT_LIMIT
        )
        is_active[is_active] = (
            ~is_converged & (active_low < proposal) & (proposal < active_high)
        )
    return intercept


def _compute_term_scales(quartiles: np.ndarray) -> np.ndarray:
    """Return each term's smallest nonzero quartile-to-median distance, floored to a power of two for exact division."""
    distances = np.abs(_subtract_with_tolerance(quartiles, quartiles[:, 2:3]))
    min_distance = np.where(distances > 0, distances, np.inf).min(axis=1)
    return np.exp2(
        np.floor(np.log2(np.where(min_distance < np.inf, min_distance, 1.0)))
    )


def _subtract_with_tolerance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left - right
    return np.where(np.abs(difference) < ROUNDING_NOISE * np.abs(left), 0.0, difference)
