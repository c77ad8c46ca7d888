"""Tests for the simulated ensemble and the expected values it converges to."""

from __future__ import annotations

from datetime import date
from itertools import cycle, islice, product

import numpy as np
import pandas as pd
import pytest

from tarncast.forecasting import ensemble, expectation
from tarncast.settings import BACKTEST_CUTOFF, EnsembleDesign
from tarncast.sources.workspace import materialise
from tests import brute_force
from tests.comparing import to_pandas
from tests.tables import make_df

ISSUE_DATE = date(2026, 2, 1)


@pytest.mark.parametrize(
    ("size", "weather_size"), [(300, 31), (7, 31), (62, 31), (5, 1)]
)
def test_weather_members_are_assigned_round_robin_across_days(
    spark, size, weather_size
):
    design = EnsembleDesign(members=size, horizon=4, weather_members=weather_size)
    driver_members = islice(cycle(range(weather_size)), 2, None)
    expected = [
        (horizon, next(driver_members), member)
        for horizon in range(design.days)
        for member in range(1, size + 1)
    ]
    grid_df = make_df(
        spark,
        product(range(design.days), range(weather_size)),
        "horizon int, driver_member int",
    )
    assert sorted(ensemble.assign_members(grid_df, design).collect()) == sorted(
        expected
    )


def test_ensemble_moments_are_null_when_any_member_is_null(spark):
    ensembles = {
        "whole": [0.2, 0.4],
        "gap": [0.2, 0.4, None],
        "single": [0.5],
        "flat": [0.1] * 3,
    }
    rows = [
        (site, ISSUE_DATE, ISSUE_DATE, value)
        for site, values in ensembles.items()
        for value in values
    ]
    members_df = make_df(
        spark,
        rows,
        "site_id string, reference_datetime date, datetime date, prediction double",
    )
    assert {
        row.site_id: row[3:]
        for row in ensemble.compute_ensemble_moments(members_df).collect()
    } == {
        "whole": pytest.approx((2, 0, 0.3, 0.02**0.5)),
        "gap": (3, 1, None, None),
        "single": (1, 0, 0.5, None),
        "flat": pytest.approx((3, 0, 0.1, 0)),
    }


def test_mean_prediction_is_accurate_for_small_and_large_logit_sd(spark):
    cases = list(
        product(
            (-40.0, -9.0, -2.0, 0.3, 4.0, 12.0),
            (0.01, 0.7, 2.0, 3.5, 8.0, 60.0),
            (0.0, 0.1, 0.5),
        )
    )
    schema = "n int, logit_mean double, logit_sd double, sigma double"
    logits_df = make_df(spark, [(n, *case) for n, case in enumerate(cases)], schema)
    actual = (
        to_pandas(expectation.compute_mean_prediction(logits_df, ["n"]))
        .sort_values("n")
        .prediction
    )
    expected = [
        brute_force.expected_predictions([mean], [sd], sigma)[0]
        for mean, sd, sigma in cases
    ]
    np.testing.assert_allclose(actual, expected, atol=5e-4)
