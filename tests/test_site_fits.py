"""Tests for per-site logistic regression fits and their status codes."""

from __future__ import annotations

import math
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarncast.jobs.site_models import store_models
from tarncast.models.large_fits import fit_pooled
from tarncast.models.samples import BATCH_ROWS
from tarncast.models.site_fits import fit_sites, with_centres
from tarncast.operators.training import build_training_days, build_training_rows
from tarncast.plans.models import last_state_gain
from tests import brute_force
from tests.comparing import to_pandas
from tests.simulated import TRAINING_DAYS_SCHEMA, make_training_days_df, simulate_site
from tests.tables import make_df


def test_two_by_two_table_matches_closed_form_solution(spark):
    rows = [
        ("a", date(2025, 1, 1), 0.0, 0.0, 0.0, 4, 1),
        ("a", date(2025, 1, 2), 0.0, 0.0, 1.0, 4, 3),
    ]
    fit = fit_sites(
        make_df(spark, rows, TRAINING_DAYS_SCHEMA), predictors=["high_rad"]
    ).first()
    assert fit.coef == pytest.approx([-math.log(3), 2 * math.log(3)], abs=1e-10)
    assert fit.se == pytest.approx([math.sqrt(4 / 3), math.sqrt(8 / 3)], abs=1e-8)
    assert fit.sigma == pytest.approx(math.sqrt(1.5 / 7), abs=1e-10)


def test_fit_status_matches_brute_force_on_small_sites(spark):
    rng = np.random.default_rng(1)
    sites = {}
    for i in range(4000):
        size = rng.integers(4, 16)
        n_levels = rng.choice([2, 3, 6])
        x = np.column_stack(
            [
                np.ones(size),
                rng.integers([n_levels, n_levels, 2], size=(size, 3)) + [0, 300, 0],
            ]
        )
        sites[str(i)] = x, rng.integers(2, size=size)
    expected = {site: brute_force.fit_status(x, y) for site, (x, y) in sites.items()}
    assert len(set(expected.values())) == 5
    assert (
        dict(
            fit_sites(make_training_days_df(spark, sites))
            .select("site_id", "status")
            .collect()
        )
        == expected
    )


def test_fit_converges_with_minimal_class_overlap(spark):
    longwave = np.array(
        [*range(200, 300), 299.999, 300.001, *range(301, 400)], dtype=float
    )
    y = (longwave > 300) ^ (abs(longwave - 300) < 0.01)
    x = np.column_stack([np.ones_like(longwave), longwave * 0, longwave, longwave * 0])
    fit = fit_sites(
        make_training_days_df(spark, {"close": (x, y)}), predictors=["longwave"]
    ).first()
    assert fit.status == "ok"
    np.testing.assert_allclose(
        x[:, [0, 2]].T @ (y - brute_force.expit(x[:, [0, 2]] @ fit.coef)), 0, atol=1e-6
    )


def test_fit_is_robust_to_finite_fill_values_and_rescaling(spark):
    x, y = simulate_site(np.random.default_rng(2), 400)
    sites = {"narrow": (x * [1, 1, 0.001 / 40, 1] + [0, 0, 300, 0], y), "plain": (x, y)}
    for value, label in product(
        (1e15, 9.999e20, 9.969e36, 1e300, math.inf), (True, False)
    ):
        sites[f"{value} {label}"] = np.vstack([x, [1, 2, value, 0]]), np.append(
            y, label
        )
    fits = {
        fit.site_id: fit
        for fit in fit_sites(make_training_days_df(spark, sites)).collect()
    }
    assert [fits[site].status for site in sites] == ["ok"] * 10 + ["not_converged"] * 2
    for site in (site for site in sites if "inf" not in site):
        features, labels = sites[site]
        signs = np.where(labels, 1, -1)
        gradients = (
            features.T
            * signs
            * np.exp(-np.logaddexp(0, signs * (features @ fits[site].coef)))
        )
        np.testing.assert_allclose(
            gradients.sum(axis=1) / np.abs(gradients).sum(axis=1), 0, atol=1e-8
        )
    # A perfectly predicted row does not affect the fit, and rescaling a predictor leaves the other slopes unchanged.
    fill_value_fit = fits["9.969e+36 True"]
    baseline_fit = fits["plain"]
    assert fill_value_fit.coef + fill_value_fit.se == pytest.approx(
        baseline_fit.coef + baseline_fit.se
    )
    assert fits["narrow"].se[1:] == pytest.approx(
        np.multiply(baseline_fit.se[1:], [1, 40 / 0.001, 1])
    )


def test_fit_is_robust_to_fill_values_in_multiple_predictors(spark):
    x, y = simulate_site(np.random.default_rng(2), 400)
    sites = {
        f"{value} {labels}": (
            np.vstack([x, *[[1, 2 * value, value, 1]] * len(labels)]),
            np.append(y, labels),
        )
        for value, labels in product((1e15, 9.969e36), ([0], [1], [0, 1, 1]))
    }
    assert {
        fit.status for fit in fit_sites(make_training_days_df(spark, sites)).collect()
    } == {"ok"}


def test_pooled_fit_distinguishes_separation_from_fill_values(spark):
    x, y = simulate_site(np.random.default_rng(2), 200)
    fit = fit_pooled(
        make_training_days_df(
            spark, {"a": (np.vstack([x, [1, 2, 1e15, 0]]), np.append(y, True))}
        )
    ).first()
    assert fit.coef == pytest.approx(brute_force.fit_logistic(x, y)[0])
    for labels in (x[:, 2] > 300, y | (x[:, 3] > 0)):
        assert (
            fit_pooled(make_training_days_df(spark, {"a": (x, labels)})).first().status
            == "separated"
        )


def test_fits_are_independent_of_row_order_partitioning_and_other_sites(spark):
    rng = np.random.default_rng(3)
    sizes = [BATCH_ROWS + 7, *rng.integers(50, 1500, size=40)]
    sites = {f"site{i}": simulate_site(rng, size) for i, size in enumerate(sizes)}
    training_df = make_training_days_df(spark, sites)
    baseline = to_pandas(fit_sites(training_df.coalesce(1))).set_index("site_id")
    for site, (x, y) in sites.items():
        np.testing.assert_allclose(
            baseline.coef[site], brute_force.fit_logistic(x, y)[0], rtol=1e-8
        )
    for model in fit_sites(
        training_df.where(F.col("site_id") > "site2").repartition(7)
    ).collect():
        assert (model.coef, model.se) == (
            list(baseline.coef[model.site_id]),
            list(baseline.se[model.site_id]),
        )


def test_centres_round_half_to_even(spark):
    models_df = make_df(spark, [([0.125, 0.375, -0.004, 1.0],)], "coef array<double>")
    assert with_centres(models_df).first().centre == [0.12, 0.38, 0.0, 1.0]
    assert with_centres(models_df, None).first().centre == [0.125, 0.375, -0.004, 1.0]
