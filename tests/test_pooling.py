"""Tests that compare multi-site fits with dense NumPy references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tarncast.models import pooling
from tarncast.models.challenger import Challenger
from tarncast.models.large_fits import fit_pooled
from tarncast.models.newton import ConvergenceError
from tarncast.plans import models
from tests.comparing import assert_same_rows, to_pandas
from tests.simulated import make_training_days_df, simulate_site


def scale_features(x: np.ndarray) -> np.ndarray:
    return (x - [0, 0, 300, 0]) / [1, 1, 100, 1]


def test_coefficients_are_null_when_high_rad_is_constant_within_sites(spark):
    sites = {
        name: simulate_site(np.random.default_rng(seed), 80)
        for seed, name in enumerate(("dim", "bright"))
    }
    sites["dim"][0][:, 3], sites["bright"][0][:, 3] = 0, 1
    assert sorted(
        pooling.shared_slopes(make_training_days_df(spark, sites)).collect()
    ) == [("bright", 80, None), ("dim", 80, None)]

    low_rad_df = make_training_days_df(spark, {"dim": sites["dim"]})
    assert pooling.shrink_to_pooled(
        low_rad_df, low_rad_df.select("site_id").distinct()
    ).collect() == [("dim", 80, None)]


def test_coefficients_are_null_when_high_rad_separates_labels(spark):
    sites = {
        str(seed): simulate_site(np.random.default_rng(seed), 80) for seed in range(3)
    }
    days_df = make_training_days_df(
        spark, {site: (x, y & (x[:, 3] == 1)) for site, (x, y) in sites.items()}
    )
    assert fit_pooled(days_df).select("n", "status", "coef").collect() == [
        (240, "separated", None)
    ]
    assert {fit.coef for fit in pooling.shared_slopes(days_df).collect()} == {None}


def test_hierarchical_model_recovers_population_parameters_with_nominal_coverage(spark):
    rng = np.random.default_rng(5)
    mean = np.array([-0.5, -0.3, 2.0, 1.0])
    sd = np.array([0.8, 0.15, 0.6, 0.4])
    true_coefs = {f"site{i}": rng.normal(mean, sd) for i in range(300)}
    unscaled_coefs = {
        site: (b[0] - 3 * b[2], b[1], b[2] / 100, b[3])
        for site, b in true_coefs.items()
    }
    site_samples = {
        site: simulate_site(rng, rng.choice([8, 300]), coef)
        for site, coef in unscaled_coefs.items()
    }
    days_df = make_training_days_df(spark, site_samples)
    sites_df = spark.createDataFrame(
        [(site,) for site in (*true_coefs, "new")], "site_id string"
    )
    fits = (
        to_pandas(pooling.fit_hierarchical(days_df, sites_df))
        .set_index(["site_id", "term"])
        .sort_index()
    )

    new_site_fit = fits.loc["new"].loc[list(pooling.SCALED_TERMS)]
    np.testing.assert_allclose(new_site_fit.estimate, mean, atol=0.15)
    np.testing.assert_allclose(new_site_fit.std_error, sd, rtol=0.25)
    np.testing.assert_allclose(new_site_fit.pooling, 1)
    site_fits = fits.drop("new")
    true_values = np.array(
        [
            true_coefs[site][pooling.SCALED_TERMS.index(term)]
            for site, term in site_fits.index
        ]
    )
    assert (
        (site_fits.ci_low < true_values) & (true_values < site_fits.ci_high)
    ).mean() == pytest.approx(0.9, abs=0.04)
    assert (
        site_fits[site_fits.n == 8].pooling.mean()
        > site_fits[site_fits.n == 300].pooling.mean() + 0.3
    )


def test_challenger_learns_nonlinear_effect_and_is_reproducible_after_reload(
    spark, tmp_path
):
    def make_nonlinear_df(site: str, seed: int):
        x, _ = simulate_site(np.random.default_rng(seed), 1500)
        days_df = make_training_days_df(spark, {site: (x, abs(x[:, 2] - 300) < 25)})
        return days_df.withColumns(
            {
                "air_temperature": days_df.cumul_wind * 4,
                "shortwave": days_df.high_rad * 200,
            }
        )

    train_df = make_nonlinear_df("known", 0)
    test_df = make_nonlinear_df("unseen", 1)
    Challenger.train(train_df).save(f"{tmp_path}/challenger")
    predictions_df = Challenger.load(spark, f"{tmp_path}/challenger").predict(test_df)
    assert to_pandas(predictions_df).eval("(probability - n_events) ** 2").mean() < 0.05
    assert_same_rows(
        predictions_df,
        Challenger.train(train_df.repartition(3)).predict(test_df),
        tolerance=1e-12,
    )
