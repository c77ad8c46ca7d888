"""Tests that compare analog forecasts, the consensus and imputed labels with hand-computed results on small inputs."""

from __future__ import annotations

import statistics
from datetime import date, datetime

import pytest
from tarncast.models.analogs import analog_forecast
from tarncast.operators.labels import (
    find_best_threshold,
    impute_labels,
    extract_labels_and_chlorophyll,
)
from tarncast.settings import BLOOM, CHLOROPHYLL
from tarncast.sources.schemas import FORECAST_SUMMARIES, OBSERVATIONS
from tests.tables import DAY, make_df

FEATURES = "cumul_wind double, longwave double, shortwave double"
DAYS = f"site_id string, datetime date, {FEATURES}, n long, n_events long"
MEMBERS = f"site_id string, reference_datetime date, datetime date, {FEATURES}"


def may_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 5, day, hour)


def test_analog_forecast_breaks_ties_by_earliest_date_and_ignores_constant_features(
    spark,
):
    # For a member wind of 12.5, winds 1 to 24 are nearest, and 0 and 25 tie for the last analog. 25 is the earlier day.
    events_by_wind = {25: 1, 0: 4, 12: 2}
    days = [
        (
            "a",
            date(2024, 2, 1) - wind * DAY,
            wind,
            300,
            100,
            4,
            events_by_wind.get(wind, 0),
        )
        for wind in range(26)
    ]
    days += [("too_short", *day[1:]) for day in days[:24]]
    members = [
        (site, date(2025, 5, 1), date(2025, 5, 2), 12.5, 999, 100)
        for site in ("a", "too_short")
    ]
    forecast_df = analog_forecast(
        make_df(
            spark,
            days,
            f"site_id string, datetime date, {FEATURES}, n long, n_events long",
        ),
        make_df(
            spark,
            members,
            f"site_id string, reference_datetime date, datetime date, {FEATURES}",
        ),
    )
    expected_distance = (2 * 72 + 12.5) / 25 / statistics.stdev(range(26))
    assert [row[3:] for row in forecast_df.collect()] == [
        pytest.approx((1, (1 / 4 + 2 / 4) / 25, expected_distance))
    ]


def test_analog_forecast_uses_one_shuffle(spark, capsys):
    days_df = make_df(spark, [("a", date(2024, 2, 1), 1, 300, 100, 1, 0)], DAYS)
    members_df = make_df(
        spark, [("a", date(2025, 5, 1), date(2025, 5, 2), 1, 300, 100)], MEMBERS
    )
    analog_forecast(days_df, members_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("batch_rows", [1, 4, 10_000])
def test_analog_forecast_handles_edge_cases_at_any_arrow_batch_size(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    # Winds of 0, 1 and 2 have a standard deviation of 1, and the bloom rate is wind / 4.
    history = [
        (date(2024, 2, 1) + wind * DAY, wind, 300, 100, 4, wind) for wind in range(3)
    ]
    days = [(site, *day) for site in ("a", "", "no_runs", None) for day in history] + [
        ("too_short", *history[0])
    ]
    first_issue = date(2025, 5, 1)
    second_issue = date(2025, 5, 2)
    valid_date = date(2025, 5, 3)
    winds = {first_issue: [0, 0, 3, None], second_issue: [3], None: [0]}
    runs = [
        (issue_date, valid_date, wind, 300, 100)
        for issue_date in winds
        for wind in winds[issue_date]
    ]
    members = [
        (site, *member)
        for site in ("a", "", "no_record", "too_short", None)
        for member in runs
    ]
    days = make_df(session, days, DAYS)
    members = make_df(session, members, MEMBERS)

    forecast = analog_forecast(days, members, n_analogs=2).collect()
    expected = {
        first_issue: (3, 5 / 24, 5 / 6),
        second_issue: (1, 3 / 8, 3 / 2),
        None: (1, 1 / 8, 1 / 2),
    }
    assert len(forecast) == 6
    assert {row[:3]: row[3:] for row in forecast} == {
        (site, issue_date, valid_date): pytest.approx(expected[issue_date])
        for site in ("a", "")
        for issue_date in expected
    }
    assert not analog_forecast(days.limit(0), members, n_analogs=2).collect()
    assert not analog_forecast(days, members.limit(0), n_analogs=2).collect()


@pytest.mark.parametrize("task_rows", [2, 1000])
def test_lowest_optimal_threshold_imputes_labels_and_flags_conflicts(spark, task_rows):
    # Thresholds 20 and 40 each misclassify one reading.
    pairs = [
        (10, 0),
        (20, 1),
        (30, 0),
        (40, 1),
        (50, 1),
        (20, None),
        (19, 0.5),
        (-1, 1),
        (-1, None),
    ]
    rows = [
        (may_datetime(day), "a", None, *reading)
        for day, pair in enumerate(pairs, 1)
        for reading in zip((CHLOROPHYLL, BLOOM), pair)
    ]
    readings_df = extract_labels_and_chlorophyll(make_df(spark, rows, OBSERVATIONS))
    assert find_best_threshold(readings_df, task_rows) == 20
    imputed = impute_labels(readings_df, 20).orderBy("datetime").collect()
    assert [row.label for row in imputed] == [0, 1, 0, 1, 1, 1, 0, 1]
    assert [
        row.status[:3] for row in imputed
    ] == "mea mea dis mea mea inf inf mea".split()

    unlabelled_df = readings_df.filter("y IS NULL")
    assert {
        row[-3:]
        for row in impute_labels(
            unlabelled_df, find_best_threshold(unlabelled_df)
        ).collect()
    } == {(None, None, "unknown")}
