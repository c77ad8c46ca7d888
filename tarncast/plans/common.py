"""Shared dates and input helpers for the predefined queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, SparkSession

from tarncast.functions.dates import day_of, horizon_days
from tarncast.session import configure_session
from tarncast.settings import generate_issue_dates
from tarncast.sources.inputs import Inputs

# The default issue date of the daily forecast query, and the midpoint of the backtest year.
ISSUE_DATE = date(2026, 2, 1)
MID_YEAR = date(2025, 7, 1)

# Forecasts with a horizon beyond this many days are delivered later than the rest of their run.
SHORT_RANGE_DAYS = 16


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open the input tables in `data_dir`, applying tuned defaults to any unset session configs."""
    return Inputs(configure_session(spark), data_dir)


def holdout_end_date(cutoff: date) -> date:
    """Return the last day of the holdout year that starts at `cutoff`."""
    return cutoff + timedelta(days=365)


def backtest_dates(cutoff: date) -> tuple[date, ...]:
    """Return the weekly issue dates of the holdout year that starts at `cutoff`."""
    return generate_issue_dates(cutoff, holdout_end_date(cutoff))


def delivery_predicates(start_col: str) -> dict[str, Column]:
    """Return predicates that split forecasts into three delivery batches, based on the start date in `start_col`."""
    is_long_range = horizon_days("datetime", start_col) > SHORT_RANGE_DAYS
    is_early = day_of(start_col) < MID_YEAR
    return {
        "early": ~is_long_range & is_early,
        "late": ~is_long_range & ~is_early,
        "long-range": is_long_range,
    }
