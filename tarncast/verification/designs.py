"""Effect of the ensemble sampling design on forecast skill.

Each design removes one more simplification from the previous one:

    standard    coefficients sampled independently around rounded estimates, with clamped process noise
    unrounded   sampled around the unrounded estimates
    joint       sampled jointly, using their covariance
    noiseless   without the process noise

All designs are scored on their expected probability, so sampling noise cannot mask differences between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import FORECAST_DAY_KEY
from tarncast.forecasting.expectation import compute_mean_prediction, join_usable_models
from tarncast.functions.dates import day_of, horizon_days, is_midnight
from tarncast.functions.losses import brier_score
from tarncast.functions.values import weighted_mean
from tarncast.models.diagnostics import independent_logit_sd, joint_logit_sd
from tarncast.models.samples import linear_predictor
from tarncast.operators.training import count_labels
from tarncast.operators.weather import SITE_DAY_KEY


def compute_skill_by_design(
    weather: DataFrame, models: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the Brier score per design and horizon of forecasts from `get_issue_weather`, on all midnight labels."""
    rounded = linear_predictor(F.col("centre"))
    unrounded = linear_predictor(F.col("coef"))
    sigma = F.col("sigma")
    independent_sd = F.col("independent_sd")
    joint_sd = F.col("joint_sd")
    designs = {
        "standard": (rounded, independent_sd, sigma),
        "unrounded": (unrounded, independent_sd, sigma),
        "joint": (unrounded, joint_sd, sigma),
        "noiseless": (unrounded, joint_sd, F.lit(0.0)),
    }
    stacked_designs = F.stack(
        F.lit(len(designs)),
        *(expr for name, row in designs.items() for expr in (F.lit(name), *row)),
    )

    labelled = targets.filter(is_midnight("datetime") & F.col("y").isNotNull())
    label_counts = count_labels(
        labelled, ["site_id", day_of("datetime").alias("datetime")]
    )
    case_columns = [*FORECAST_DAY_KEY, "n", "n_events"]
    logits = (
        join_usable_models(
            weather.join(label_counts, list(SITE_DAY_KEY)), models.drop("n", "n_events")
        )
        .withColumns(
            {"independent_sd": independent_logit_sd(), "joint_sd": joint_logit_sd()}
        )
        .select(
            *case_columns,
            stacked_designs.alias("design", "logit_mean", "logit_sd", "sigma"),
        )
    )
    return (
        compute_mean_prediction(logits, ["design", *case_columns])
        .groupBy("design", horizon_days().alias("horizon"))
        .agg(
            F.sum("n").alias("n"),
            weighted_mean("prediction", "n").alias("mean_probability"),
            (F.sum("n_events") / F.sum("n")).alias("event_rate"),
            brier_score(F.col("prediction")).alias("brier"),
        )
    )
