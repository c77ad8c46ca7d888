"""Tests comparing forecasts from the last bloom state with a day-by-day Python reference implementation."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarncast.jobs.state_forecast import forecast_from_state
from tarncast.operators.weather import member_features
from tarncast.settings import PREDICTORS
from tests.brute_force import expit, fit_logistic
from tests.comparing import assert_same_rows, run_reference_query
from tests.stored import fingerprint
from tests.tables import DAY


def naive_state_forecast(
    inputs, states: dict, sites: list[str], cutoff: date
) -> dict[tuple, list[float]]:
    """Return per-member bloom probabilities keyed by (site, issue date, valid date, last observed date, sample size)."""
    history = (
        inputs.daily_features.select("site_id", "datetime", *PREDICTORS)
        .dropna()
        .collect()
    )
    history, member_forecasts = {row[:2]: row[2:] for row in history}, defaultdict(dict)
    members_df = member_features(inputs.weather_runs)
    for row in (
        members_df.select(
            "site_id", "run_date", "driver_member", "datetime", *PREDICTORS
        )
        .dropna()
        .collect()
    ):
        member_forecasts[row[:3]][row.datetime] = row[4:]

    probabilities = defaultdict(list)
    for site in sites:
        days = [
            day
            for site_id, day in states
            if site_id == site and day < cutoff and (site, day - DAY) in states
        ]
        days = [day for day in days if (site, day) in history]
        design_matrix = np.array(
            [[1, *history[site, day], states[site, day - DAY]] for day in days]
        )
        coef = fit_logistic(design_matrix, [states[site, day] for day in days])[0]
        observed_days = [day for site_id, day in states if site_id == site]
        for (site_id, run_date, _), forecast in member_forecasts.items():
            if site_id != site or not (
                start := max(
                    (day for day in observed_days if day <= run_date), default=None
                )
            ):
                continue
            p_bloom = states[site, start]
            for day in (
                start + n * DAY for n in range(1, (run_date - start).days + 32)
            ):
                if features := (
                    history.get((site, day)) if day <= run_date else forecast.get(day)
                ):
                    p_given_clear, p_given_bloom = expit(
                        [coef @ [1, *features, state] for state in (0, 1)]
                    )
                    p_bloom = p_bloom * p_given_bloom + (1 - p_bloom) * p_given_clear
                    if day > run_date + DAY:
                        probabilities[
                            site, run_date + DAY, day, start, len(days)
                        ].append(p_bloom)
    return probabilities


@pytest.mark.parametrize(
    "outage",
    [None, (date(2025, 2, 1), date(2026, 1, 20)), (date(2020, 1, 1), date(2025, 6, 1))],
)
def test_forecasts_match_reference_with_outages_and_late_starts(
    sample, sample_dir, tmp_path, outage
):
    (start, end), cutoff = outage or (date.max, date.max), (
        date(2026, 1, 1) if outage else date(2025, 1, 1)
    )
    inputs = sample.replace(
        observations=sample.observations.filter(
            ~F.to_date("datetime").between(start, end)
        )
    )
    states = run_reference_query(sample_dir, "daily_states").itertuples()
    states = {
        (row.site_id, row.day): row.state
        for row in states
        if not start <= row.day <= end
    }

    result = forecast_from_state(inputs, str(tmp_path), cutoff)
    fitted_sites = [
        row.site_id for row in result.models.filter("status = 'ok'").collect()
    ]
    expected = naive_state_forecast(inputs, states, fitted_sites, cutoff)
    rows = result.forecasts.collect()
    assert rows and {row[:5]: row.n_driver_members for row in rows} == {
        key: len(probs) for key, probs in expected.items()
    }
    assert [row.prediction for row in rows] == pytest.approx(
        [np.mean(expected[row[:5]]) for row in rows], abs=1e-9
    )

    skipped = {row[:2]: row.reason for row in result.skipped.collect()}
    runs = (
        inputs.weather_runs.select("site_id", F.date_add("run_date", 1))
        .distinct()
        .collect()
    )
    assert skipped.keys() == set(runs) - {row[:2] for row in rows}
    assert all(
        (reason == "no_starting_state") == (site in fitted_sites)
        for (site, _), reason in skipped.items()
    )


def test_rerunning_one_issue_date_preserves_other_partitions(sample, tmp_path):
    expected = (
        forecast_from_state(sample, str(tmp_path))
        .forecasts.filter("reference_datetime = '2026-02-01'")
        .toArrow()
    )
    other_partition = min(tmp_path.glob("state_forecasts/reference_datetime=*"))
    original_fingerprint = fingerprint(other_partition)
    assert_same_rows(
        forecast_from_state(
            sample, str(tmp_path), issue_dates=[date(2026, 2, 1)]
        ).forecasts,
        expected,
    )
    assert fingerprint(other_partition) == original_fingerprint
