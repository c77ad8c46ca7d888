"""Attribution of bloom forecast error to the weather forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.functions.losses import brier_score
from tarncast.functions.values import weighted_mean
from tarncast.models.site_fits import predict
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.sources.workspace import materialise


def compute_weather_error_cost(
    members: DataFrame, labelled_days: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute the same models' Brier scores per horizon with forecast weather, actual weather and no weather.

    `members` holds the weather members' features with a `horizon`, and `labelled_days` is the `build_training_days`
    output to score against. The no-weather baseline predicts each site's event rate in the training data.
    """
    models = materialise(models)
    predictions = predict(members, models).dropna(subset="probability")
    forecasts = predictions.groupBy(*SITE_DAY_KEY, "horizon").agg(
        F.avg("probability").alias("forecast")
    )
    base_rates = models.select(
        "site_id", (F.col("n_events") / F.col("n")).alias("base")
    )
    outcomes = (
        predict(labelled_days, models)
        .withColumnRenamed("probability", "actual")
        .join(base_rates, "site_id")
    )
    brier_scores = {
        name: brier_score(F.col(name)) for name in ("forecast", "actual", "base")
    }
    return (
        forecasts.join(outcomes, list(SITE_DAY_KEY))
        .groupBy("horizon")
        .agg(
            F.sum("n").alias("n"),
            *(score.alias(f"brier_{name}") for name, score in brier_scores.items()),
            (brier_scores["forecast"] - brier_scores["actual"]).alias("weather_cost"),
            F.sqrt(
                weighted_mean(F.pow(F.col("forecast") - F.col("actual"), 2), "n")
            ).alias("rms_shift"),
        )
    )
