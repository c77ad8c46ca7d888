"""Tests for distributed and multi-site fits on synthetic weather data containing sentinel fill values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tarncast.models import awkward_fits, large_fits, newton, pooling, scans
from tarncast.models.rescaled import Basis, SharedInterceptBatch, ProfiledInterceptBatch
from tarncast.models.samples import Samples, mark_groups, with_terms
from tarncast.sources.workspace import materialise
from tests import brute_force
from tests.simulated import make_training_days_df, simulate_site

NETCDF_FILL = 9.969e36
SITES = {
    str(seed): simulate_site(np.random.default_rng(seed), 150) for seed in range(3)
}
X, Y = (np.concatenate(parts) for parts in zip(*SITES.values()))
WITH_DUMMIES = np.column_stack([np.repeat(np.eye(3), 150, axis=0), X[:, 1:]])


@pytest.fixture(autouse=True)
def overflow_is_expected():
    with np.errstate(all="ignore"):
        yield


def make_sites_with_extra_day(longwave: float, label: bool, wind: float = 2.0) -> dict:
    x, y = SITES["0"]
    return SITES | {"0": (np.vstack([x, [1, wind, longwave, 0]]), np.append(y, label))}


def expected_limiting_fit(x: np.ndarray, label: bool) -> np.ndarray:
    """Return the expected coefficients as the longwave value of one extra day tends to infinity.

    The longwave slope is positive, so a bloom on that day has no effect and a non-bloom forces the slope to 0.
    """
    if label:
        return brute_force.fit_logistic(x, Y)[0]
    return np.insert(brute_force.fit_logistic(np.delete(x, -2, axis=1), Y)[0], -1, 0.0)


def fit_and_count_scans(
    sites: dict, layout: type[SharedInterceptBatch]
) -> tuple[awkward_fits.FitResult, int]:
    """Fit with one batch per site and return the result and the number of scans."""
    batches = [
        Samples(x.T, np.ones(len(y)), y * 1.0, np.array([len(y)]))
        for x, y in sites.values()
    ]
    scan, calls = scans.make_local_scan(*batches), []
    quartiles = scans.compute_quartiles(np.hstack([batch.terms for batch in batches]))
    return awkward_fits.RobustSolver(
        lambda func: calls.append(func) or scan(func), quartiles, layout
    ).fit(), len(calls)


@pytest.mark.parametrize("value, label", [(NETCDF_FILL, True), (1e100, False)])
def test_pooled_and_shared_slope_fits_handle_one_fill_value(spark, value, label):
    days_df = make_training_days_df(spark, make_sites_with_extra_day(value, label))
    assert large_fits.fit_pooled(days_df).first().coef == pytest.approx(
        expected_limiting_fit(X, label), abs=1e-8
    )
    fits = sorted(pooling.shared_slopes(days_df).collect())
    expected = expected_limiting_fit(WITH_DUMMIES, label)
    np.testing.assert_allclose(
        [fit.coef for fit in fits],
        [[intercept, *expected[3:]] for intercept in expected[:3]],
        atol=1e-8,
    )


@pytest.mark.parametrize("value", [1e15, 9.999e20, NETCDF_FILL, 1e100, 1e300])
@pytest.mark.parametrize("label", [True, False])
@pytest.mark.parametrize(
    "layout, x",
    [(SharedInterceptBatch, X), (ProfiledInterceptBatch, WITH_DUMMIES)],
    ids=["pooled", "shared"],
)
def test_scan_count_is_bounded_for_any_fill_value_magnitude(layout, x, label, value):
    fit, n_scans = fit_and_count_scans(make_sites_with_extra_day(value, label), layout)
    assert fit.coef[-3:] == pytest.approx(
        expected_limiting_fit(x, label)[-3:], abs=1e-8
    )
    assert n_scans <= 25


@pytest.mark.parametrize(
    "layout, x",
    [(SharedInterceptBatch, X), (ProfiledInterceptBatch, WITH_DUMMIES)],
    ids=["pooled", "shared"],
)
def test_bloom_day_with_fill_values_constrains_wind_to_longwave_slope_ratio(layout, x):
    constrained_x = np.column_stack([x[:, :-3], x[:, -3] - 2 * x[:, -2], x[:, -1]])
    *_, wind_slope, high_rad_slope = brute_force.fit_logistic(constrained_x, Y)[0]
    fit, _ = fit_and_count_scans(
        make_sites_with_extra_day(NETCDF_FILL, True, wind=2 * NETCDF_FILL), layout
    )
    assert fit.coef[-3:] == pytest.approx(
        [wind_slope, -2 * wind_slope, high_rad_slope], abs=1e-8
    )


@pytest.mark.parametrize(
    "layout, x",
    [(SharedInterceptBatch, X), (ProfiledInterceptBatch, WITH_DUMMIES)],
    ids=["pooled", "shared"],
)
@pytest.mark.parametrize(
    "days, flattened",
    [
        ([(1e15, 296, 1), (2.5e99, 1e15, 1), (1e100, 1e100, 1), (5e99, 250, 0)], [-3]),
        (
            [
                (1e38, 304, 1),
                (1e38, -5e33, 0),
                (3e33, 2e38, 1),
                (1e34, 350, 0),
                (3, 1e38, 0),
            ],
            [-3, -2],
        ),
    ],
)
def test_mixed_format_fill_values_force_affected_slopes_to_zero(
    layout, x, days, flattened
):
    fill_data = np.array([[1, wind, longwave, 0] for wind, longwave, _ in days]), [
        label for *_, label in days
    ]
    fit, n_scans = fit_and_count_scans(
        SITES | {"0": tuple(map(np.concatenate, zip(SITES["0"], fill_data)))}, layout
    )
    assert fit.status == newton.OK and n_scans < 100
    assert fit.coef[flattened] == pytest.approx(0, abs=1e-25)
    assert fit.coef[-1] == pytest.approx(
        brute_force.fit_logistic(np.delete(x, flattened, axis=1), Y)[0][-1], abs=0.05
    )


@pytest.mark.parametrize(
    "layout, x",
    [(SharedInterceptBatch, X), (ProfiledInterceptBatch, WITH_DUMMIES)],
    ids=["pooled", "shared"],
)
def test_saturated_row_with_two_fill_values_does_not_stall_the_fit(layout, x):
    days = [(2, -9999, 0), (2, -4.995e33, 0), (2, -9.99e33, 1), (2.4975e33, 3.4e38, 0)]
    fill_data = np.array([[1, wind, longwave, 0] for wind, longwave, _ in days]), [
        label for *_, label in days
    ]
    fit, _ = fit_and_count_scans(
        SITES | {"0": tuple(map(np.concatenate, zip(SITES["0"], fill_data)))}, layout
    )

    # The fitted longwave slope is so small that it only affects the two days with opposite labels.
    limiting_x = np.vstack([x, x[[0, 0, 0]]])
    limiting_x[:, -2], limiting_x[-3:, -3:] = 0, [[2, 0, 0], [2, -1, 0], [2, -2, 0]]
    expected = brute_force.fit_logistic(limiting_x, np.append(Y, [0, 0, 1]))[0]
    assert fit.coef[-3:] * [1, 4.995e33, 1] == pytest.approx(expected[-3:], abs=1e-8)


def test_fill_values_constraining_both_slopes_at_different_scales_do_not_slow_convergence():
    fill_x = np.array(
        [
            [1, 1e100, 2.5e36, 1],
            [1, 2.5e19, 300, 1],
            [1, 1e21, 300, 0],
            [1, 2.5e36, -1e34, 0],
        ]
    )
    fit, n_scans = fit_and_count_scans(
        SITES | {"filled": (fill_x, np.array([0, 1, 0, 1]))}, SharedInterceptBatch
    )

    # The two middle days determine the wind slope. The last day then forces the longwave slope to 250 times that.
    limiting_x = np.vstack([X[:, [0, 1, 3]] * [1, 0, 1], [[1, 0.025, 1], [1, 1, 0]]])
    intercept, wind_slope, high_rad_slope = brute_force.fit_logistic(
        limiting_x, np.append(Y, [1, 0])
    )[0]
    assert fit.coef * [1, 1e21, 1e21 / 250, 1] == pytest.approx(
        [intercept, wind_slope, wind_slope, high_rad_slope], abs=1e-6
    )
    assert n_scans < 100


def test_fit_converges_when_fill_value_gradients_cancel_exactly():
    days = [
        (2, 5e19, 1, 1),
        (2, 5e19, 1, 0),
        (5e19, 2.5e99, 0, 0),
        (4.995e33, 5e14, 0, 1),
        (2, -2499.75, 0, 1),
    ]
    fill_data = np.array([[1, *terms] for *terms, _ in days]), [
        label for *_, label in days
    ]
    fit, _ = fit_and_count_scans(
        SITES | {"0": tuple(map(np.concatenate, zip(SITES["0"], fill_data)))},
        SharedInterceptBatch,
    )

    # Both slopes go to 0 and exactly half of the high-radiation days bloom, so the first two days' gradients cancel.
    limiting_x = np.vstack([X[:, [0, 3]], [[1, 1], [1, 1], [1, 0]]])
    intercept, high_rad_slope = brute_force.fit_logistic(
        limiting_x, np.append(Y, [1, 0, 1])
    )[0]
    assert fit.coef == pytest.approx([intercept, 0, 0, high_rad_slope], abs=1e-8)


@pytest.mark.parametrize("seed", range(12))
def test_shared_slopes_match_site_dummy_likelihood_with_random_fill_values(seed):
    rng = np.random.default_rng(seed)
    sites = dict(SITES)
    for site in rng.choice(list(SITES), 4):
        fill_values = rng.choice(
            [NETCDF_FILL, 1e100, 9.999e20, -9999, -9.99e33], 2
        ) * rng.uniform(0.25, 1, 2)
        wind, longwave = np.where(rng.random(2) < 0.7, fill_values, [2, 300])
        (x, y), (high_rad, label) = sites[site], rng.integers(2, size=2)
        sites[site] = np.vstack([x, [1, abs(wind), longwave, high_rad]]), np.append(
            y, label
        )
    with_dummies = {
        site: (np.insert(x, [1, 1], np.eye(3)[int(site), 1:], axis=1), y)
        for site, (x, y) in sites.items()
    }
    actual = fit_and_count_scans(sites, ProfiledInterceptBatch)[0]
    expected = fit_and_count_scans(with_dummies, SharedInterceptBatch)[0]
    assert actual.status == expected.status == newton.OK
    assert actual.value == pytest.approx(expected.value, abs=1e-6)


def test_fit_handles_a_majority_of_fill_values():
    fill_data = np.tile([1, 2, NETCDF_FILL, 0], (1000, 1)), np.ones(1000, bool)
    assert fit_and_count_scans(SITES | {"filled": fill_data}, SharedInterceptBatch)[
        0
    ].coef == pytest.approx(expected_limiting_fit(X, True))


def test_site_whose_only_bloom_has_a_fill_value_does_not_affect_shared_slopes():
    single_bloom_site = np.array(
        [[1, 1, 290, 0], [1, 2, 310, 1], [1, 3, NETCDF_FILL, 0]]
    ), np.array([False, False, True])
    fit, _ = fit_and_count_scans(
        SITES | {"lone": single_bloom_site}, ProfiledInterceptBatch
    )
    assert fit.coef == pytest.approx(expected_limiting_fit(WITH_DUMMIES, True)[3:])


def test_shared_slopes_fit_status_matches_brute_force():
    rng = np.random.default_rng(0)
    seen_statuses = set()
    for _ in range(300):
        x = np.column_stack(
            [np.ones(12), rng.integers([2, 3, 2], size=(12, 3)) + [0, 300, 0]]
        )
        y = np.tile([0, 1, 2, 2, 2, 2], 2)
        dummies = np.repeat(np.eye(2), 6, axis=0)
        y = np.where(y < 2, y, rng.integers(2, size=12))
        x[:, 3] = dummies[:, 0] if rng.random() < 0.1 else x[:, 3]
        fit, _ = fit_and_count_scans(
            {"a": (x[:6], y[:6]), "b": (x[6:], y[6:])}, ProfiledInterceptBatch
        )
        assert fit.status == brute_force.fit_status(
            np.column_stack([dummies, x[:, 1:]]), y
        )
        seen_statuses.add(fit.status)
    assert seen_statuses == {"ok", "singular", "separated"}


@pytest.mark.parametrize("label", [True, False])
def test_posterior_mode_with_a_fill_value_matches_fit_on_remaining_days(label):
    (x, y), (x_with_fill, y_with_fill) = (
        SITES["0"],
        make_sites_with_extra_day(1e100, label)["0"],
    )
    prior_mean = np.array([-5, -0.2, 0.015, 1])
    group = Samples(x_with_fill.T, np.ones(151), y_with_fill * 1.0, np.array([151]))
    free_terms = [0, 1, 2, 3] if label else [0, 1, 3]
    expected = (
        np.eye(4)[:, free_terms]
        @ brute_force.fit_logistic(x[:, free_terms], y, prior_mean[free_terms], 1.0)[0]
    )
    assert awkward_fits.fit_posterior_mode(
        group, prior_mean, np.ones(4)
    ).coef == pytest.approx(expected, abs=1e-8)


def test_site_with_data_does_not_fall_back_to_the_prior(spark):
    days_df = make_training_days_df(spark, make_sites_with_extra_day(1e100, True))
    fits = dict(
        pooling.shrink_to_pooled(days_df, days_df.select("site_id").distinct())
        .drop("n")
        .collect()
    )
    scaled = (X - [0, 0, 300, 0]) / [1, 1, 100, 1]
    expected, _ = brute_force.fit_logistic(
        scaled[:150], Y[:150], brute_force.fit_logistic(scaled, Y)[0], 1.0
    )
    assert fits["0"] == pytest.approx(expected, abs=1e-8)


def test_large_groups_are_fitted_when_newton_does_not_converge(spark):
    groups = {
        "plain": (X, Y),
        "filled": (np.vstack([X, [1, 2, 1e100, 0]]), np.append(Y, True)),
    }
    samples_df = with_terms(make_training_days_df(spark, groups))
    fits = large_fits.fit_groups_of_any_size(
        samples_df, ["site_id"], "datetime", 4, task_rows=100
    ).collect()
    np.testing.assert_allclose(
        [fit.coef for fit in fits], [expected_limiting_fit(X, True)] * 2, atol=1e-8
    )


def test_infinite_weather_value_returns_not_converged_without_raising(spark):
    fit = large_fits.fit_pooled(
        make_training_days_df(spark, make_sites_with_extra_day(math.inf, True))
    ).first()
    assert (fit.n, fit.status, fit.coef) == (451, newton.NOT_CONVERGED, None)


def test_shared_slopes_skip_the_robust_solver_on_clean_data(spark, monkeypatch):
    monkeypatch.setattr(
        pooling,
        "_careful_slopes",
        lambda _: pytest.fail("plain steps should have been enough"),
    )
    fits = sorted(pooling.shared_slopes(make_training_days_df(spark, SITES)).collect())
    expected = expected_limiting_fit(WITH_DUMMIES, True)
    np.testing.assert_allclose(
        [fit.coef for fit in fits],
        [[intercept, *expected[3:]] for intercept in expected[:3]],
        atol=1e-8,
    )


def test_newton_stops_after_one_evaluation_on_a_fill_value():
    (x, y), calls = make_sites_with_extra_day(NETCDF_FILL, True)["0"], []
    group = Samples(x.T, np.ones(len(y)), y * 1.0, np.array([len(y)]))
    initial_state = newton.init_search(np.zeros((1, 4)))
    search = newton.maximise(
        lambda coef, _: calls.append(coef) or group.curve(coef),
        initial_state,
        reach=large_fits.MAX_NEWTON_TERM_MAGNITUDE,
    )
    assert (search.unsolved().tolist(), len(calls)) == ([0], 1)


def test_distributed_scan_runs_in_one_stage_and_matches_local_scan(spark):
    marked_df = materialise(
        mark_groups(with_terms(make_training_days_df(spark, SITES)).repartition(7), ())
    )
    coef = np.array([-5, -0.2, 0.015, 1])
    basis = Basis(np.eye(4))

    def evaluate_batch(batch: Samples) -> scans.ScanResult:
        return SharedInterceptBatch(batch, basis).curve(coef, shrink=1.0)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "scan")
    try:
        actual = scans.make_distributed_scan(marked_df)(evaluate_batch)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("scan")
    ] == [1]
    expected = evaluate_batch(
        Samples(X.T, np.ones(len(Y)), Y * 1.0, np.array([len(Y)]))
    )
    np.testing.assert_allclose(actual.sums, expected.sums, rtol=1e-12)
    assert actual.maxima.tolist() == expected.maxima.tolist()
    assert (
        scans.make_distributed_scan(marked_df)(evaluate_batch).sums.tolist()
        == actual.sums.tolist()
    )
    assert not scans.make_distributed_scan(marked_df.limit(0))(evaluate_batch).sums.size
