"""Forecast from each site's last observed bloom state.

The output directory contains `state_models` (the fit and status of every site with a bloom series), plus
`state_forecasts` and `skipped_runs`, both partitioned by issue date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.models.newton import OK
from tarncast.models.site_fits import fill_missing_models
from tarncast.models.transitions import (
    propagate_bloom_probability,
    fit_transitions,
    compute_initial_states,
)
from tarncast.operators import coverage
from tarncast.operators.episodes import daily_states
from tarncast.operators.observations import build_binary_targets
from tarncast.operators.sites import get_target_sites
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.settings import BACKTEST_CUTOFF, PREDICTORS
from tarncast.sources import archives, files
from tarncast.sources.inputs import Inputs
from tarncast.sources.workspace import materialise


class StateForecast(NamedTuple):
    """Saved models and forecasts, and the site, issue date and `reason` of each skipped run."""

    models: DataFrame
    forecasts: DataFrame
    skipped: DataFrame


def forecast_from_state(
    inputs: Inputs,
    output_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    issue_dates: Sequence[date] | None = None,
) -> StateForecast:
    """Fit transition models on data before the cutoff and forecast the issue dates (default: all with a weather run).

    A rerun overwrites only the models and the requested issue dates.
    """
    weather = (
        inputs.weather_runs
        if issue_dates is None
        else coverage.filter_runs_for_issue_dates(inputs.weather_runs, issue_dates)
    )
    states = materialise(daily_states(build_binary_targets(inputs.observations)))
    features = materialise(inputs.daily_features.select(*SITE_DAY_KEY, *PREDICTORS))
    models = fill_missing_models(
        get_target_sites(inputs.observations), fit_transitions(states, features, cutoff)
    )
    models = files.write_and_reload_table(models, f"{output_dir}/state_models")
    initial_states = materialise(
        compute_initial_states(
            weather.select(*coverage.SITE_RUN_KEY).distinct(), states, features, models
        )
    )
    if issue_dates is None:
        issue_dates = sorted(
            day
            for (day,) in initial_states.select(coverage.issue_date())
            .distinct()
            .collect()
        )

    def write_and_reload(df: DataFrame, table_name: str) -> DataFrame:
        rebalanced_df = df.hint("rebalance", "reference_datetime")
        archives.overwrite_issue_dates(
            rebalanced_df,
            f"{output_dir}/{table_name}",
            issue_dates,
            files.SUCCESS_MARKER,
        )
        return archives.read_members(
            inputs.spark, f"{output_dir}/{table_name}", df.schema, issue_dates
        )

    status = F.coalesce("status", F.lit("no_target_series"))
    skip_reason = (
        F.when(status != OK, status)
        .when(F.col("observed_on").isNull(), "no_starting_state")
        .alias("reason")
    )
    issue_date = coverage.issue_date().alias("reference_datetime")
    skipped_runs = (
        initial_states.join(models, "site_id", "left")
        .select("site_id", issue_date, skip_reason)
        .dropna(subset="reason")
    )
    forecasts = write_and_reload(
        propagate_bloom_probability(initial_states, weather, models), "state_forecasts"
    )
    return StateForecast(
        models, forecasts, write_and_reload(skipped_runs, "skipped_runs")
    )
