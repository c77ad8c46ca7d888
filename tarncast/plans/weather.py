"""Queries on historical and forecast weather: features, archives, coverage and skill."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.jobs.weather import (
    extract_training_weather,
    refresh_features,
    store_filled_weather,
)
from tarncast.operators import coverage, inventory, quality, weather
from tarncast.operators.keys import filter_time_range
from tarncast.operators.sites import filter_by_sites, get_target_sites
from tarncast.plans.common import (
    ISSUE_DATE,
    backtest_dates,
    delivery_predicates,
    open_inputs,
)
from tarncast.settings import BACKTEST_CUTOFF, STANDARD_DESIGN
from tarncast.sources import archives
from tarncast.sources.workspace import new_temp_path
from tarncast.verification import weather as skill

SECOND_DELIVERY_START = datetime(2025, 12, 15, 6)


def load_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store the training weather, then profile it by site and variable."""
    training_weather = extract_training_weather(
        open_inputs(spark, data_dir), new_temp_path(spark, "history")
    )
    return inventory.profile_history(training_weather)


def read_weather_runs(
    spark: SparkSession,
    data_dir: str,
    issue_date: date = ISSUE_DATE,
    cutoff: date = BACKTEST_CUTOFF,
) -> DataFrame:
    """Archive weather forecasts by run, then profile the runs used by the backtest and the daily forecast."""
    inputs = open_inputs(spark, data_dir)
    archive_path = new_temp_path(spark, "weather-runs")
    archives.add_weather_runs(inputs.weather_runs, archive_path)
    run_dates = STANDARD_DESIGN.run_dates([*backtest_dates(cutoff), issue_date])
    required_runs = archives.read_weather_runs(spark, archive_path, run_dates)
    profile = filter_by_sites(
        inventory.profile_runs(required_runs), get_target_sites(inputs.observations)
    )
    issue_date_col = coverage.issue_date().alias("issue_date")
    return profile.select(
        "run_date",
        "site_id",
        issue_date_col,
        *profile.drop("run_date", "site_id").columns,
    )


def ingest_archive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three partial deliveries, replay one of them, and profile the weather and summary archives."""
    inputs = open_inputs(spark, data_dir)
    root = new_temp_path(spark, "archives")
    profiles = []
    for archive_name, table_name, add_delivery, start_col, value_col in (
        (
            "weather",
            "driver_forecast",
            archives.add_weather_runs,
            "run_date",
            "prediction",
        ),
        (
            "summaries",
            "baseline_summaries",
            archives.add_summaries,
            "reference_datetime",
            "mean",
        ),
    ):
        predicates = delivery_predicates(start_col)
        for delivery in (*predicates, "late"):
            add_delivery(
                inputs.read(table_name).filter(predicates[delivery]),
                f"{root}/{table_name}.parquet",
                delivery,
            )
        profile = inventory.profile_deliveries(
            open_inputs(spark, root).read(table_name), start_col, value_col
        )
        profiles.append(profile.select(F.lit(archive_name).alias("archive"), "*"))
    return DataFrame.unionByName(*profiles)


def history_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average historical weather per site, day and variable."""
    return weather.daily_means(open_inputs(spark, data_dir).weather_history)


def history_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily features from historical weather for sites with a bloom series."""
    inputs = open_inputs(spark, data_dir)
    return filter_by_sites(
        weather.history_features(inputs.weather_history),
        get_target_sites(inputs.observations),
    )


def forecast_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily features per weather run and member for sites with a bloom series."""
    inputs = open_inputs(spark, data_dir)
    return filter_by_sites(
        weather.member_features(inputs.weather_runs),
        get_target_sites(inputs.observations),
    )


def refresh_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh and return daily features from two historical weather deliveries split within a day."""
    inputs = open_inputs(spark, data_dir)
    output_path = new_temp_path(spark, "features")
    history = inputs.weather_history
    refresh_features(
        inputs.replace(
            driver_history=filter_time_range(history, before=SECOND_DELIVERY_START)
        ),
        output_path,
        "first",
    )
    feature_table = refresh_features(
        inputs.replace(
            driver_history=filter_time_range(history, SECOND_DELIVERY_START)
        ),
        output_path,
        "second",
    )
    return feature_table.read().select(
        *weather.SITE_DAY_KEY,
        "n_rows",
        "air_temperature",
        "longwave",
        "cumul_wind",
        "high_rad",
    )


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return historical weather as contiguous daily series, filling and flagging gaps of up to three days."""
    return store_filled_weather(
        open_inputs(spark, data_dir), new_temp_path(spark, "filled")
    )


def weather_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical and forecast weather values outside physical limits, per site and variable."""
    inputs = open_inputs(spark, data_dir)
    return quality.count_implausible_weather(
        inputs.weather_history, inputs.weather_runs
    )


def weather_run_coverage(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute coverage of the required weather data per site and backtest issue date."""
    inputs = open_inputs(spark, data_dir)
    return coverage.compute_run_coverage(
        inputs.weather_runs,
        get_target_sites(inputs.observations),
        backtest_dates(cutoff),
    )


def latest_usable_run(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Find the latest usable weather run for each site and backtest issue date."""
    inputs = open_inputs(spark, data_dir)
    return coverage.find_fallback_runs(
        inputs.weather_runs,
        get_target_sites(inputs.observations),
        backtest_dates(cutoff),
    )


def weather_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather forecast errors and ensemble spread per variable and lead day."""
    inputs = open_inputs(spark, data_dir)
    return skill.compute_errors_by_lead(
        skill.build_weather_cases(inputs.weather_runs, inputs.weather_history)
    )


def weather_rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank histogram of observed weather among ensemble members, per variable and lead week."""
    inputs = open_inputs(spark, data_dir)
    return skill.compute_rank_histogram(inputs.weather_runs, inputs.weather_history)


def weather_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear bias correction from forecast to observed weather per site, variable and lead week."""
    inputs = open_inputs(spark, data_dir)
    return skill.fit_linear_corrections(
        skill.build_weather_cases(inputs.weather_runs, inputs.weather_history)
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each forecast weather variable by lead day."""
    return inventory.weather_quantiles(open_inputs(spark, data_dir).weather_runs)


def approx_archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of forecast weather sites, series and points, per month and overall."""
    return inventory.distinct_counts(open_inputs(spark, data_dir).weather_runs)
