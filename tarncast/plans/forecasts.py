"""Forecast queries: the daily forecast, its intermediate results, the backtest and built-in baselines."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.forecasting import ensemble, expectation
from tarncast.forecasting.standard import with_file_name
from tarncast.jobs.backtest import run_backtest
from tarncast.jobs.daily import DailyForecast
from tarncast.jobs.publish import publish_consensus
from tarncast.jobs.replay import replay
from tarncast.jobs.site_models import fit_every_site
from tarncast.jobs.state_forecast import forecast_from_state
from tarncast.models.analogs import analog_forecast
from tarncast.models.diagnostics import summarize_extrapolation
from tarncast.models.site_fits import fit_sites, predict
from tarncast.operators import baselines, coverage, inventory
from tarncast.operators.observations import build_binary_targets
from tarncast.operators.sites import get_target_sites
from tarncast.operators.training import build_training_days
from tarncast.operators.weather import MEMBER_DAY_KEY, member_features
from tarncast.plans.common import (
    ISSUE_DATE,
    backtest_dates,
    open_inputs,
    holdout_end_date,
)
from tarncast.settings import (
    BACKTEST_CUTOFF,
    DEFAULT_SEED,
    PREDICTORS,
    STANDARD_DESIGN,
    TRAINING_START,
    generate_issue_dates,
)
from tarncast.sources.inputs import Inputs
from tarncast.sources.workspace import new_temp_path


def _get_daily_training_data(inputs: Inputs) -> DataFrame:
    return build_training_days(
        inputs.observations, inputs.daily_features, TRAINING_START
    )


def _fit_daily_models(inputs: Inputs) -> DataFrame:
    return fit_sites(_get_daily_training_data(inputs))


def _get_daily_weather(inputs: Inputs, issue_date: date) -> DataFrame:
    return ensemble.get_issue_weather(inputs.weather_runs, [issue_date])


def daily_forecast(
    spark: SparkSession,
    data_dir: str,
    issue_date: date = ISSUE_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the published forecast for an issue date: a bloom probability per site for each of the next 30 days."""
    return (
        DailyForecast(open_inputs(spark, data_dir), new_temp_path(spark, "daily"), seed)
        .run(issue_date)
        .forecast
    )


def withheld_sites(
    spark: SparkSession, data_dir: str, issue_date: date = ISSUE_DATE
) -> DataFrame:
    """Return the sites excluded from the daily forecast, with the reason for each."""
    inputs = open_inputs(spark, data_dir)
    return ensemble.find_sites_to_withhold(
        fit_every_site(inputs), inputs.weather_runs, issue_date
    )


def forecast_extrapolation(
    spark: SparkSession, data_dir: str, issue_date: date = ISSUE_DATE
) -> DataFrame:
    """Report where the daily forecast extrapolates beyond the weather in the site's training data."""
    inputs = open_inputs(spark, data_dir)
    return summarize_extrapolation(
        _get_daily_training_data(inputs), _get_daily_weather(inputs, issue_date)
    )


def daily_forecast_catch_up(
    spark: SparkSession,
    data_dir: str,
    issue_date: date = ISSUE_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backfill the published forecasts for the three days ending on the issue date, running the last after a restart."""
    job = DailyForecast(
        open_inputs(spark, data_dir), new_temp_path(spark, "catch-up"), seed
    )
    issue_dates = generate_issue_dates(
        issue_date - timedelta(days=2), issue_date, step_days=1
    )
    job.catch_up(issue_dates[:-1])
    job.catch_up(issue_dates)
    published = with_file_name(job.read(issue_dates))
    return published.select(
        "file_name", *ensemble.FORECAST_DAY_KEY, "depth_m", "prediction"
    )


def member_rotation(
    spark: SparkSession, data_dir: str, issue_date: date = ISSUE_DATE
) -> DataFrame:
    """Return the weather member and features assigned to each ensemble member of the daily forecast."""
    inputs = open_inputs(spark, data_dir)
    grid = ensemble.build_member_grid(
        get_target_sites(inputs.observations),
        _get_daily_weather(inputs, issue_date),
        issue_date,
    )
    return grid.select(
        "site_id",
        "datetime",
        "parameter",
        "horizon",
        "driver_member",
        "has_weather",
        *PREDICTORS,
    )


def coefficient_draws(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the coefficients sampled for each ensemble member of the daily forecast."""
    return ensemble.draw_coefficients(
        _fit_daily_models(open_inputs(spark, data_dir)), seed
    )


def daily_forecast_members(
    spark: SparkSession,
    data_dir: str,
    issue_date: date = ISSUE_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return every ensemble member of the daily forecast, with its probability, noise and prediction."""
    inputs = open_inputs(spark, data_dir)
    members = ensemble.simulate(
        _get_daily_weather(inputs, issue_date), _fit_daily_models(inputs), seed
    )
    return members.drop("reference_datetime")


def expected_forecast(
    spark: SparkSession, data_dir: str, issue_date: date = ISSUE_DATE
) -> DataFrame:
    """Compute the expected daily forecast without sampling noise, equivalent to an infinite ensemble."""
    inputs = open_inputs(spark, data_dir)
    future_weather = _get_daily_weather(inputs, issue_date).filter(F.col("horizon") > 0)
    return expectation.compute_expected_probability(
        future_weather, _fit_daily_models(inputs)
    ).drop("reference_datetime")


def uncertainty_partition(
    spark: SparkSession, data_dir: str, issue_date: date = ISSUE_DATE
) -> DataFrame:
    """Break down the daily forecast's spread by source: weather, coefficients and process noise."""
    inputs = open_inputs(spark, data_dir)
    spread = expectation.compute_spread_by_source(
        _get_daily_weather(inputs, issue_date), _fit_daily_models(inputs)
    )
    return spread.drop("reference_datetime")


def weather_member_probabilities(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict a probability for every member of every weather run using the backtest models, without random terms."""
    inputs = open_inputs(spark, data_dir)
    models = fit_sites(
        build_training_days(inputs.observations, inputs.daily_features, before=cutoff)
    )
    return predict(member_features(inputs.weather_runs), models).select(
        *MEMBER_DAY_KEY, "probability"
    )


def weekly_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the weekly backtest and return the mean and standard deviation of each saved ensemble."""
    inputs = open_inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "backtest")
    return ensemble.compute_ensemble_moments(
        run_backtest(inputs, output_dir, cutoff, backtest_dates(cutoff), seed).members
    )


def backtest_resume(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile the member archive per site and issue date after stopping the backtest at mid-year and resuming it."""
    inputs = open_inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "backtest")
    issue_dates = backtest_dates(cutoff)
    run_backtest(inputs, output_dir, cutoff, issue_dates[: len(issue_dates) // 2], seed)
    return inventory.profile_backtest(
        run_backtest(inputs, output_dir, cutoff, issue_dates, seed, resume=True).members
    )


def replay_daily_forecasts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replay the daily forecast for every archived weather run, using only the readings available at the time."""
    return replay(
        open_inputs(spark, data_dir), new_temp_path(spark, "replay"), seed=seed
    ).forecasts


def analog_bloom_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Forecast from every weather run using the bloom rate of the most similar days before the cutoff."""
    inputs = open_inputs(spark, data_dir)
    future_weather = inputs.weather_runs.filter(
        coverage.issue_horizon(STANDARD_DESIGN).between(1, STANDARD_DESIGN.horizon)
    )
    members = member_features(future_weather).withColumn(
        "reference_datetime", coverage.issue_date()
    )
    return analog_forecast(
        build_training_days(inputs.observations, inputs.daily_features, before=cutoff),
        members,
    )


def bloom_state_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Forecast from every weather run by propagating each site's last observed bloom state one day at a time."""
    return forecast_from_state(
        open_inputs(spark, data_dir), new_temp_path(spark, "state"), cutoff
    ).forecasts


def consensus_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all published models, weighting each by its performance at the site before the issue date."""
    return publish_consensus(
        open_inputs(spark, data_dir), new_temp_path(spark, "consensus")
    )


def climatology_baseline(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return a monthly climatology forecast of the backtest year for every site with labels before the cutoff."""
    targets = build_binary_targets(open_inputs(spark, data_dir).observations)
    return baselines.climatology(targets, cutoff, holdout_end_date(cutoff))


def persistence_baseline(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return a persistence forecast for every site on the backtest's issue dates."""
    return baselines.persistence_forecast(
        build_binary_targets(open_inputs(spark, data_dir).observations),
        backtest_dates(cutoff),
    )
