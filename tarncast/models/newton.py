"""Newton's method for logistic likelihoods, vectorised over a batch of problems.

The solver only needs aggregates of the data (`LikelihoodEvaluation`), so it works whether they are computed
by numpy within one task or by a Spark aggregation.

If a Newton step changes every logit by less than 1, the residuals after that step keep their signs and are
orthogonal to the terms, which rules out separation (Stiemke's lemma). Vanishing steps therefore prove a finite
maximum. A converged deviance does not, because it also converges under separation. A search whose steps do not
vanish ends as `not_converged`, and detecting separation then requires checking the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

OK = "ok"
TOO_FEW_ROWS = "too_few_rows"
SINGLE_CLASS = "single_class"
SINGULAR = "singular"
SEPARATED = "separated"
NOT_CONVERGED = "not_converged"
RUNNING = "running"
UNSOLVED_STATUSES = (SINGULAR, NOT_CONVERGED, RUNNING)

# Problems that need more Newton steps than this fall back to `awkward_fits`. The limit does not affect the results.
MAX_NEWTON_STEPS = 30

# Convergence is quadratic, so after a step this small the remaining error is roughly its square.
_LOGIT_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE = 1e-10

# Thresholds on the smallest eigenvalue of the information matrix, scaled to a unit diagonal. Below the first at
# the initial point, the terms are treated as collinear. Below the second later on, further steps are unreliable.
_COLLINEARITY_TOLERANCE = 1e-11
_FLATNESS_TOLERANCE = 1e-14


class ConvergenceError(ArithmeticError):
    """Raised when an estimate cannot be found, instead of returning a placeholder."""


class LikelihoodEvaluation(NamedTuple):
    """The log-likelihood and its derivatives at one point per problem.

    `reach` is each term's maximum absolute value over the rows whose variance has not underflowed to zero.
    """

    value: np.ndarray
    gradient: np.ndarray
    information: np.ndarray
    reach: np.ndarray


class SearchState(NamedTuple):
    """Solver state for each problem: status, best point so far, next step, log-likelihood and covariance."""

    status: np.ndarray
    point: np.ndarray
    step: np.ndarray
    value: np.ndarray
    covariance: np.ndarray

    @property
    def coef(self) -> np.ndarray:
        """The next point to evaluate, or the final estimates once the status is ok."""
        return self.point + self.step

    def unsolved(self) -> np.ndarray:
        """Return the indices of problems that Newton's method did not solve and that need `awkward_fits`."""
        return np.flatnonzero(np.isin(self.status, UNSOLVED_STATUSES))

    def settle(
        self,
        index: int,
        status: str,
        coef: np.ndarray,
        covariance: np.ndarray,
        value: float,
    ) -> None:
        """Record another solver's result for the problem at `index`."""
        self.status[index], self.point[index], self.step[index] = status, coef, 0.0
        self.covariance[index], self.value[index] = covariance, value

    def where_ok(self, values: np.ndarray) -> np.ndarray:
        """Mask `values` (one entry or row per problem) with NaN wherever the status is not ok."""
        return np.where(self.status == OK, values.T, np.nan).T


def init_search(
    initial_coef: np.ndarray, status: np.ndarray | str = RUNNING
) -> SearchState:
    """Create a search state from one starting point per row. Only problems with status `RUNNING` are optimised."""
    n_problems, n_terms = initial_coef.shape
    return SearchState(
        status=np.full(n_problems, status, dtype=object),
        point=initial_coef.astype(float),
        step=np.zeros((n_problems, n_terms)),
        value=np.full(n_problems, -np.inf),
        covariance=np.zeros((n_problems, n_terms, n_terms)),
    )


def advance_search(
    state: SearchState, evaluation: LikelihoodEvaluation, reach: float = np.inf
) -> SearchState:
    """Take a new Newton step if the evaluation at `state.coef` is no worse; otherwise halve the previous step.

    A problem with a term magnitude above `reach` is immediately marked as unsolved.
    """
    is_first_step = np.isneginf(state.value)
    with np.errstate(all="ignore"):
        is_accepted = is_first_step | (
            evaluation.value >= state.value - _ROUNDING_TOLERANCE * np.abs(state.value)
        )
        covariance, min_eigenvalue = _invert(evaluation.information)
        step = (covariance * evaluation.gradient[:, None, :]).sum(axis=2)
        logit_change = (
            np.maximum(np.abs(step), np.abs(state.step)) * evaluation.reach
        ).sum(axis=1)

    status = state.status.copy()
    is_flat = is_accepted & (min_eigenvalue < _FLATNESS_TOLERANCE)
    status[is_accepted & (logit_change < _LOGIT_TOLERANCE)] = OK
    status[is_flat | (evaluation.reach > reach).any(axis=1)] = NOT_CONVERGED
    status[is_first_step & (min_eigenvalue < _COLLINEARITY_TOLERANCE)] = SINGULAR
    return SearchState(
        status=status,
        point=np.where(is_accepted[:, None], state.coef, state.point),
        step=np.where((is_accepted & ~is_flat)[:, None], step, state.step / 2),
        value=np.where(is_accepted, evaluation.value, state.value),
        covariance=covariance,
    )


def maximise(
    evaluate: Callable[[np.ndarray, np.ndarray], LikelihoodEvaluation],
    state: SearchState,
    max_steps: int = MAX_NEWTON_STEPS,
    reach: float = np.inf,
) -> SearchState:
    """Run up to `max_steps` Newton iterations. `evaluate(coef, mask)` evaluates the problems selected by `mask`."""
    for _ in range(max_steps):
        is_running = state.status == RUNNING
        if not is_running.any():
            break
        running = SearchState(*(field[is_running] for field in state))
        for field, update in zip(
            state, advance_search(running, evaluate(running.coef, is_running), reach)
        ):
            field[is_running] = update
    state.status[state.status == RUNNING] = NOT_CONVERGED
    return state


def _invert(information: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each matrix's inverse and its smallest eigenvalue after scaling (0 if the scaled matrix is not finite)."""
    sqrt_diagonal = np.sqrt(np.diagonal(information, axis1=1, axis2=2))
    scale = sqrt_diagonal[:, :, None] * sqrt_diagonal[:, None, :]
    scaled = information / scale
    scaled[~np.isfinite(scaled).all(axis=(1, 2))] = 0.0
    eigenvalues, eigenvectors = np.linalg.eigh(scaled)
    return (eigenvectors / eigenvalues[:, None, :]) @ eigenvectors.swapaxes(
        1, 2
    ) / scale, eigenvalues[:, 0]
