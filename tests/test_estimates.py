"""Tests that compare approximate results (sketches and bootstrap intervals) with exact references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from tarncast.models.bootstrap import (
    bootstrap_coefficient_intervals,
    bootstrap_mean_interval,
)
from tarncast.plans import skill, weather
from tarncast.settings import TERMS
from tests import brute_force
from tests.comparing import assert_same_rows, run_reference_query, to_pandas, run_sql
from tests.simulated import make_training_days_df, simulate_site
from tests.tables import make_df


def test_weather_quantiles_are_within_rank_error_bound(spark, sample_dir):
    query = """
        SELECT variable, datetime::DATE - run_date AS lead_days, prediction
        FROM driver_forecast WHERE isfinite(prediction)
    """
    groups = (
        run_sql(sample_dir, query)
        .to_pandas()
        .groupby(["variable", "lead_days"])
        .prediction
    )
    actual = weather.approx_weather_quantiles(spark, sample_dir).collect()
    assert len(actual) == groups.ngroups
    for variable, lead_days, n, min_value, max_value, *quantiles in actual:
        values = groups.get_group((variable, lead_days)).to_numpy()
        assert (n, min_value, max_value) == (len(values), values.min(), values.max())
        for level, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in values
            assert (
                (values < quantile).mean() - 0.01
                <= level
                <= (values <= quantile).mean() + 0.01
            )


def test_archive_inventory_is_within_three_percent(spark, sample_dir):
    query = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT site_id),
               count(DISTINCT (site_id, run_date, parameter, variable)),
               count(DISTINCT (site_id, run_date, parameter, variable, datetime))
        FROM (SELECT *, strftime(run_date, '%Y-%m') AS month FROM driver_forecast) GROUP BY ROLLUP (month) ORDER BY 1
    """
    expected = run_sql(sample_dir, query).to_pandas()
    actual = to_pandas(weather.approx_archive_inventory(spark, sample_dir)).sort_values(
        "run_month"
    )
    assert actual.iloc[:, :2].values.tolist() == expected.iloc[:, :2].values.tolist()
    np.testing.assert_allclose(actual.iloc[:, 2:], expected.iloc[:, 2:], rtol=0.03)


def test_score_quantiles_have_no_rank_error(spark, sample_dir):
    groups = (
        run_reference_query(sample_dir, "published_scores")
        .groupby(["model_id", "horizon"])
        .crps
    )
    actual = skill.approx_score_quantiles(spark, sample_dir).collect()
    assert len(actual) == groups.ngroups
    for model_id, horizon, n, *quantiles in actual:
        scores = groups.get_group((model_id, horizon))
        assert n == len(scores)
        np.testing.assert_allclose(
            quantiles,
            np.quantile(scores, [0.5, 0.9, 0.99], method="inverted_cdf"),
            atol=5.1e-6,
        )


def test_skill_interval_contains_the_mean_across_sites(spark, sample_dir):
    scores = run_reference_query(sample_dir, "published_scores")
    crps_by_model = scores.pivot_table(
        "crps", ["site_id", scores.reference_datetime.dt.date, "horizon"], "model_id"
    )
    site_differences = (
        crps_by_model.drop(columns="climatology")
        .sub(crps_by_model.climatology, axis=0)
        .groupby("site_id")
        .mean()
    )
    actual = to_pandas(skill.skill_bootstrap_interval(spark, sample_dir)).set_index(
        "model_id"
    )
    assert actual.n_sites.to_dict() == site_differences.count().to_dict()
    assert actual.mean_difference.to_dict() == pytest.approx(
        site_differences.mean().to_dict()
    )
    assert actual.mean_difference.between(actual.ci_low, actual.ci_high).all()


def test_chunked_bootstrap_matches_standard_bootstrap_and_is_independent_per_model(
    spark,
):
    rng = np.random.default_rng(0)
    values = rng.exponential(size=40)
    rows = [("skewed", f"site{i}", value) for i, value in enumerate(values)] + [
        ("alone", "site0", 0.25)
    ]
    differences_df = make_df(
        spark, rows, "model_id string, site_id string, difference double"
    )
    actual = bootstrap_mean_interval(differences_df).toArrow()
    large_model_df = spark.range(210_000).selectExpr("'large'", "string(id)", "sin(id)")
    combined = bootstrap_mean_interval(
        differences_df.union(large_model_df).repartition(5)
    ).toArrow()
    assert_same_rows(
        actual, combined.filter(pc.field("model_id") != "large"), tolerance=1e-12
    )

    bounds = actual.to_pandas().set_index("model_id")[["ci_low", "ci_high"]]
    means = rng.choice(values, size=(50_000, len(values))).mean(axis=1)
    assert [(means < bound).mean() for bound in bounds.loc["skewed"]] == pytest.approx(
        [0.05, 0.95], abs=0.025
    )
    assert list(bounds.loc["alone"]) == [0.25, 0.25]


def test_coefficient_intervals_resample_whole_days(spark):
    rng = np.random.default_rng(0)
    x, y = simulate_site(rng, 200)
    single_depth_df = make_training_days_df(
        spark, {"deep": (x, y), "one_class": (x, y | True)}
    )
    # Ten perfectly correlated depths carry no more information than one, so they must not narrow the interval.
    days_df = single_depth_df.withColumns(
        {"n": single_depth_df.n * 10, "n_events": single_depth_df.n_events * 10}
    )
    actual = bootstrap_coefficient_intervals(days_df).toArrow()
    assert_same_rows(
        actual, bootstrap_coefficient_intervals(days_df.repartition(5)), tolerance=0
    )
    assert (
        actual["ci_low"]
        != bootstrap_coefficient_intervals(days_df, seed=2).toArrow()["ci_low"]
    )

    resamples = rng.integers(len(y), size=(1500, len(y)))
    refits = pd.DataFrame(
        [brute_force.fit_logistic(x[indices], y[indices])[0] for indices in resamples],
        columns=TERMS,
    )
    assert actual["site_id"].to_pylist() == ["deep"] * len(TERMS)
    for row in actual.to_pylist():
        assert (row["n_days"], row["n_ok"]) == (200, 200)
        assert 0.005 < (refits[row["term"]] < row["ci_low"]).mean() < 0.13
        assert 0.87 < (refits[row["term"]] < row["ci_high"]).mean() < 0.995
