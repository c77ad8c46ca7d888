"""Consensus forecast that weights each published model by the inverse of its historical Brier score at the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import FORECAST_DAY_KEY
from tarncast.functions.dates import day_of, horizon_days
from tarncast.functions.values import clamp, weighted_mean
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.settings import STANDARD_DESIGN

_MODEL_SITE_KEY = ("model_id", "site_id")

# Smooth each score with one pseudo-forecast of 0.5, so the weight is defined for new models and finite for perfect ones.
_PRIOR_SQUARED_ERROR = 0.25


def compute_daily_probabilities(
    published_df: DataFrame, horizon: int = STANDARD_DESIGN.horizon
) -> DataFrame:
    """Average the published means into a clamped `p` per model, site, issue date and valid date within the horizon."""
    valid_df = published_df.filter(
        F.col("mean").isNotNull() & horizon_days().between(1, horizon)
    )
    date_cols = (
        day_of(name).alias(name) for name in ("reference_datetime", "datetime")
    )
    return valid_df.groupBy(*_MODEL_SITE_KEY, *date_cols).agg(
        clamp(F.avg("mean")).alias("p")
    )


def model_weights(forecasts_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Compute `n_scored`, `squared_error` and `weight` per model, site and issue date.

    `forecasts_df` is the output of `compute_daily_probabilities`. Each model is scored on the site's observed days
    before the issue date. Scores and issue dates are unioned into a timeline with one row per day, so a cumulative
    sum can replace a range join between each issue date and its history.
    """
    scores_df = forecasts_df.join(states_df, list(SITE_DAY_KEY)).select(
        *_MODEL_SITE_KEY,
        F.col("datetime").alias("day"),
        F.pow(F.col("p") - F.col("state"), 2).alias("error"),
    )
    issue_dates_df = forecasts_df.select(
        *_MODEL_SITE_KEY, F.col("reference_datetime").alias("day"), "reference_datetime"
    )
    timeline = scores_df.unionByName(issue_dates_df, allowMissingColumns=True).groupBy(
        *_MODEL_SITE_KEY, "day"
    )
    timeline = timeline.agg(
        F.count("error").alias("n"),
        F.sum("error").alias("error"),
        F.max("reference_datetime").alias("issued"),
    )
    history_window = (
        Window.partitionBy(*_MODEL_SITE_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = timeline.select(
        *_MODEL_SITE_KEY,
        F.col("issued").alias("reference_datetime"),
        F.zeroifnull(F.sum("n").over(history_window)).alias("n_scored"),
        F.zeroifnull(F.sum("error").over(history_window)).alias("squared_error"),
    )
    weight = (F.col("n_scored") + 1) / (F.col("squared_error") + _PRIOR_SQUARED_ERROR)
    return cumulative_df.dropna(subset="reference_datetime").withColumn(
        "weight", weight
    )


def combine_forecasts(forecasts_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Compute the weighted mean prediction, model count and total `n_scored` per site, issue date and valid date."""
    grouped = forecasts_df.join(
        weights_df, [*_MODEL_SITE_KEY, "reference_datetime"]
    ).groupBy(*FORECAST_DAY_KEY)
    return grouped.agg(
        F.count("*").alias("n_models"),
        F.sum("n_scored").alias("n_scored"),
        weighted_mean("p").alias("prediction"),
    )
