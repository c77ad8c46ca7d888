"""Streaming queries that process all available input and return the resulting sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarncast.plans.common import open_inputs
from tarncast.sources.workspace import new_temp_path
from tarncast.streaming import ensembles, readings, weather


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means per site and variable from the historical weather stream."""
    return weather.daily_means(
        open_inputs(spark, data_dir), new_temp_path(spark, "daily-weather")
    ).catch_up()


def stream_run_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which streamed weather runs are complete enough for forecasting at each site."""
    return weather.run_readiness(
        open_inputs(spark, data_dir), new_temp_path(spark, "readiness")
    ).catch_up()


def stream_bloom_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bloom probability per site, run and day from streamed weather forecasts and stored backtest models."""
    return weather.bloom_outlook(
        open_inputs(spark, data_dir), new_temp_path(spark, "outlook")
    ).catch_up()


def stream_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each observation from the update stream."""
    return readings.latest_readings(
        open_inputs(spark, data_dir), new_temp_path(spark, "latest-readings")
    ).catch_up()


def stream_score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean CRPS of published forecasts per site and day against streamed labels."""
    return readings.forecast_scores(
        open_inputs(spark, data_dir), new_temp_path(spark, "scores")
    ).catch_up()


def stream_bloom_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bloom start and end events from the update stream."""
    return readings.bloom_transitions(
        open_inputs(spark, data_dir), new_temp_path(spark, "transitions")
    ).catch_up()


def stream_ensemble_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble's event probability and moments from streamed member forecasts."""
    return ensembles.ensemble_moments(
        open_inputs(spark, data_dir), new_temp_path(spark, "moments")
    ).catch_up()
