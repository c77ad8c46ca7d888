"""Daily training data simulated from a logistic model with known coefficients."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from tests import brute_force
from tests.tables import make_df

TRAINING_DAYS_SCHEMA = "site_id string, datetime date, cumul_wind double, longwave double, high_rad double, n bigint, n_events bigint"


def make_training_days_df(spark, site_data: dict[str, tuple[np.ndarray, np.ndarray]]):
    """Build a training DataFrame with one label per day from each site's design matrix and labels."""
    rows = [
        (
            site,
            date(2020, 1, 1) + timedelta(days=day),
            *map(float, features[1:]),
            1,
            int(label),
        )
        for site, (x, y) in site_data.items()
        for day, (features, label) in enumerate(zip(x, y))
    ]
    return make_df(spark, rows, TRAINING_DAYS_SCHEMA)


def simulate_site(
    rng, n_days: int, coef=(-6.0, -0.3, 0.02, 1.0)
) -> tuple[np.ndarray, np.ndarray]:
    wind = rng.uniform(0, 5, n_days)
    longwave = rng.normal(300, 40, n_days)
    x = np.column_stack([np.ones(n_days), wind, longwave, rng.integers(2, size=n_days)])
    return x, rng.random(n_days) < brute_force.expit(x @ coef)
