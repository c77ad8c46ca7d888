"""Brute-force reference implementations used to validate the Spark operators."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd

from tarncast.settings import PREDICTORS

_GRID = np.linspace(-8, 8, 8001)
_GRID_WEIGHTS = np.exp(-(_GRID**2) / 2) / np.exp(-(_GRID**2) / 2).sum()


def expit(logit):
    return 0.5 + 0.5 * np.tanh(np.asarray(logit, dtype=float) / 2)


def design(df: pd.DataFrame) -> np.ndarray:
    """Build the bloom model's design matrix, with one row per case."""
    return np.column_stack(
        [np.ones(len(df)), df[list(PREDICTORS)].to_numpy(dtype=float)]
    )


def fit_logistic(
    x: np.ndarray, y, prior_mean=0.0, precision=0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression by Newton's method, with optional ridge penalty; return coefficients and covariance."""
    y = np.asarray(y, dtype=float)
    coef = np.zeros(x.shape[1])
    for _ in range(25):
        p = expit(x @ coef)
        covariance = np.linalg.inv(
            x.T @ (x * (p * (1 - p))[:, None]) + precision * np.eye(len(coef))
        )
        coef = coef + covariance @ (x.T @ (y - p) - precision * (coef - prior_mean))
    return coef, covariance


def fit_status(x: np.ndarray, y: np.ndarray) -> str:
    """Determine exactly whether a logistic fit on small integers has a unique finite maximum.

    If any direction separates the labels, so does an edge of the cone of such directions, and an edge is
    orthogonal to `n_terms - 1` rows.
    """
    n_terms = x.shape[1]
    if len(y) < 5:
        return "too_few_rows"
    if len(set(y)) == 1:
        return "single_class"
    if np.linalg.matrix_rank(x) < n_terms:
        return "singular"
    signed_rows = np.unique(x * (2 * y - 1)[:, None], axis=0)
    subsets = np.array(list(combinations(signed_rows, n_terms - 1)))
    edges = np.array(
        [
            (-1) ** j * np.linalg.det(np.delete(subsets, j, axis=2)).round()
            for j in range(n_terms)
        ]
    )
    margins = signed_rows @ edges[:, edges.any(axis=0)]
    return (
        "separated"
        if ((margins >= 0).all(axis=0) | (margins <= 0).all(axis=0)).any()
        else "ok"
    )


def crps(observed: float, mean: float, sd: float) -> float:
    if sd == 0:
        return abs(observed - mean)
    z = (observed - mean) / sd
    density = math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return sd * (z * math.erf(z / math.sqrt(2)) + 2 * density - 1 / math.sqrt(math.pi))


def normal_moments(function, mean: float, sd: float) -> tuple[float, float]:
    """Compute the mean and sd of a function of a normal variable by integrating over a fine grid."""
    values = function(mean + sd * _GRID)
    average = _GRID_WEIGHTS @ values
    return average, math.sqrt(_GRID_WEIGHTS @ (values - average) ** 2)


def clamp(values):
    return np.clip(values, 0, 1)


def expected_predictions(logit_means, logit_sds, sigma: float) -> np.ndarray:
    """Compute the expectation of `clamp(expit(logit) + noise)` for each normal logit, with Gaussian noise."""
    grid = np.linspace(0, 1, 201)
    clamped_means = [normal_moments(clamp, p, sigma)[0] for p in grid]
    return np.array(
        [
            normal_moments(
                lambda logit: np.interp(expit(logit), grid, clamped_means), mean, sd
            )[0]
            for mean, sd in zip(logit_means, logit_sds)
        ]
    )
