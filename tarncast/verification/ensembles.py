"""Ensemble verification using the members' empirical distribution rather than a fitted normal distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.summaries import (
    SORTING_KEY,
    moments,
    ranked_values,
    sorted_values,
    split_ensembles,
)
from tarncast.functions.dates import horizon_days
from tarncast.functions.values import weighted_mean
from tarncast.operators.skew import TASK_ROWS
from tarncast.verification.pairing import build_labelled_pairs


def compute_empirical_crps(
    members: DataFrame, targets: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Compute the mean empirical CRPS per model, site and horizon, skipping missing members.

    The score is the mean distance to the label minus half the mean pairwise distance between members. The latter
    is computed from ranks: a value is added once for each member below it and subtracted once for each above.
    """
    value = F.col("prediction")
    n_below = F.col("below")
    total = F.col("total")
    n_above = total - n_below - F.col("weight")
    distances = [
        weighted_mean(F.abs(value - 1)).alias("to_event"),
        weighted_mean(F.abs(value)).alias("to_clear"),
        weighted_mean(value * (n_below - n_above) / total).alias("half_spread"),
    ]
    small_ensembles, large_ensembles = split_ensembles(
        members.filter(value.isNotNull()), task_rows
    )
    value_arrays = small_ensembles.groupBy(*SORTING_KEY).agg(
        sorted_values(), F.count("*").alias("total"), F.lit(1).alias("weight")
    )
    ranked = value_arrays.select(
        *SORTING_KEY,
        "total",
        "weight",
        F.posexplode("values").alias("below", "prediction"),
    )
    ensembles = ranked.groupBy(*SORTING_KEY).agg(*distances)
    if large_ensembles is not None:
        ensembles = ensembles.unionByName(
            ranked_values(large_ensembles, task_rows)
            .groupBy(*SORTING_KEY)
            .agg(*distances)
        )
    label_distance = F.when(F.col("y") == 1, F.col("to_event")).otherwise(
        F.col("to_clear")
    )
    crps = F.greatest(label_distance - F.col("half_spread"), F.lit(0.0))
    return (
        build_labelled_pairs(ensembles, targets)
        .groupBy("model_id", "site_id", horizon_days().alias("horizon"))
        .agg(F.sum("weight").alias("n"), weighted_mean(crps).alias("mean_crps"))
    )


def compute_spread_and_error(members: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the ensemble spread, the RMSE of the ensemble mean and their ratio per model and horizon.

    A ratio near 1 indicates good calibration. Only ensembles with at least two members and none missing are included.
    """
    return (
        build_labelled_pairs(
            moments(members).filter(F.col("sd_pred").isNotNull()), targets
        )
        .groupBy("model_id", horizon_days().alias("horizon"))
        .agg(
            F.sum("weight").alias("n"),
            F.sqrt(weighted_mean(F.pow(F.col("mean_pred") - F.col("y"), 2))).alias(
                "rmse"
            ),
            F.sqrt(weighted_mean(F.pow("sd_pred", 2))).alias("spread"),
        )
        .withColumn("spread_ratio", F.try_divide("spread", "rmse"))
    )
