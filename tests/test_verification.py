"""Tests for summaries, scores and rankings, using cases small enough to check by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from tarncast.verification import comparison, ensembles
from tests.tables import make_df

REFERENCE_DATE = date(2025, 7, 2)
ENSEMBLE_SCHEMA = "model_id string, site_id string, reference_datetime date, datetime date, prediction double"
FORECAST_SCHEMA = "model_id string, site_id string, reference_datetime date, datetime date, mean double, sd double"
TARGET_SCHEMA = "site_id string, datetime timestamp_ntz, depth_m double, y int"


def make_july_date(day: int) -> date:
    return date(2025, 7, day)


def test_leaderboard_treats_scores_within_tolerance_as_ties(spark):
    scores = {
        "best": 0.3,
        "as_good": 0.3000008,
        "behind_the_best_only": 0.3000016,
        "last": 0.4,
    }
    rows = [
        (model, "a", REFERENCE_DATE, make_july_date(3), crps, 1)
        for model, crps in scores.items()
    ]
    rows.append(("last", "a", REFERENCE_DATE, make_july_date(4), 0.0, 1))
    schema = "model_id string, site_id string, reference_datetime date, datetime date, crps double, weight int"
    ranks_df = comparison.build_leaderboard(make_df(spark, rows, schema)).select(
        "model_id", "place"
    )
    assert dict(ranks_df.collect()) == {
        "best": 1,
        "as_good": 1,
        "behind_the_best_only": 2,
        "last": 4,
    }


def test_missing_targets_yield_null_crps_by_date_and_are_excluded_by_horizon(spark):
    forecasts_df = make_df(
        spark,
        [
            ("m", "a", REFERENCE_DATE, make_july_date(day), 0.25, 0.0)
            for day in (3, 4, 5, 6)
        ],
        FORECAST_SCHEMA,
    )
    labels = [(3, 1.0, 1), (3, 2.0, 0), (4, 1.0, 1), (4, 2.0, None), (5, None, 0)]
    targets_df = make_df(
        spark,
        [("a", datetime(2025, 7, day), depth, y) for day, depth, y in labels],
        TARGET_SCHEMA,
    )
    by_date_df = comparison.crps_by_date(forecasts_df, targets_df).select(
        "datetime", "n", "mean_crps"
    )
    assert sorted(by_date_df.collect()) == [
        (make_july_date(3), 2, 0.5),
        (make_july_date(4), 2, None),
        (make_july_date(5), 1, 0.25),
        (make_july_date(6), 1, None),
    ]
    by_horizon_df = comparison.crps_by_horizon(forecasts_df, targets_df).select(
        "horizon", "n", "mean_crps"
    )
    assert sorted(by_horizon_df.collect()) == [(1, 2, 0.5), (2, 1, 0.75)]


def test_ensemble_crps_rewards_spread(spark):
    predictions = {"single": [0.5], "split": [0.0, 1.0], "sure": [1.0, 1.0, None]}
    members_df = make_df(
        spark,
        [
            (model, "a", REFERENCE_DATE, make_july_date(3), v)
            for model in predictions
            for v in predictions[model]
        ],
        ENSEMBLE_SCHEMA,
    )
    scores_df = ensembles.compute_empirical_crps(
        members_df,
        make_df(spark, [("a", datetime(2025, 7, 3), None, 1)], TARGET_SCHEMA),
    )
    assert dict(scores_df.select("model_id", "mean_crps").collect()) == {
        "single": 0.5,
        "split": 0.25,
        "sure": 0.0,
    }
