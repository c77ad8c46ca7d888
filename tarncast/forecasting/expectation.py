"""Ensemble statistics in the infinite-member limit, computed by numerical integration instead of sampling.

Normally distributed coefficients give a normally distributed logit, and the clamped process noise has closed-form
moments. This leaves a single integral over the logit.
"""

from __future__ import annotations

from collections.abc import Sequence

from numpy.polynomial.legendre import leggauss
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import FORECAST_DAY_KEY
from tarncast.functions.normal import clamped_mean, clamped_sd, normal_cdf, normal_pdf
from tarncast.functions.values import sum_columns, clamp, inverse_logit, weighted_mean
from tarncast.models.diagnostics import independent_logit_sd
from tarncast.models.samples import linear_predictor, model_terms
from tarncast.models.site_fits import filter_usable_models, with_centres
from tarncast.settings import PREDICTORS, STANDARD_DESIGN, EnsembleDesign

# The inverse logit saturates beyond this logit, and the normal density is negligible beyond this many standard
# deviations. Within both limits the integrand is smooth, and this node count keeps the error below 2e-4 for any
# logit variance.
_SATURATION_LOGIT = 10.0
_TRUNCATION_SDS = 5.0
_QUADRATURE_NODES = 18


def join_usable_models(
    weather_df: DataFrame,
    models_df: DataFrame,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Inner-join the output of `get_issue_weather` to the usable models, dropping rows with missing predictors."""
    return weather_df.dropna(subset=list(PREDICTORS)).join(
        with_centres(filter_usable_models(models_df), design.digits), "site_id"
    )


def _explode_quadrature_nodes(df: DataFrame) -> DataFrame:
    """Explode each row into quadrature points (`probability`, `weight`) that approximate its logit-normal distribution.

    Uses Gauss-Legendre nodes plus the two endpoints (`node` -1 and 1), which carry the tail mass.
    """
    mean = F.col("logit_mean")
    sd = F.col("logit_sd")
    node = F.col("node")
    z = F.col("z")
    nodes, node_weights = (values.tolist() for values in leggauss(_QUADRATURE_NODES))
    points = F.arrays_zip(F.lit([-1.0, *nodes, 1.0]), F.lit([0.0, *node_weights, 0.0]))
    low, high = (
        clamp((logit - mean) / sd, -_TRUNCATION_SDS, _TRUNCATION_SDS)
        for logit in (-_SATURATION_LOGIT, _SATURATION_LOGIT)
    )
    half_width = (F.col("high") - F.col("low")) / 2
    weight = F.when(F.abs(node) == 1, normal_cdf(-node * z)).otherwise(
        half_width * F.col("width") * normal_pdf(z)
    )
    return (
        df.withColumns({"low": low, "high": high})
        .select("*", F.inline(points).alias("node", "width"))
        .withColumn("z", F.col("low") + half_width * (node + 1))
        .withColumns({"probability": inverse_logit(mean + sd * z), "weight": weight})
    )


def compute_mean_prediction(logits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the expected `prediction` per key from `logit_mean`, `logit_sd` and `sigma`.

    `n_driver_members` is the number of input rows for the key.
    """
    return (
        _explode_quadrature_nodes(
            logits_df.select(*keys, "logit_mean", "logit_sd", "sigma")
        )
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("node") == 1).alias("n_driver_members"),
            weighted_mean(clamped_mean(F.col("probability"), F.col("sigma"))).alias(
                "prediction"
            ),
        )
    )


def compute_expected_probability(
    weather_df: DataFrame,
    models_df: DataFrame,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Compute the expected prediction over complete weather members, per site, issue date and valid date."""
    logit_cols = {
        "logit_mean": linear_predictor(F.col("centre")),
        "logit_sd": independent_logit_sd(),
    }
    return compute_mean_prediction(
        join_usable_models(weather_df, models_df, design).withColumns(logit_cols),
        FORECAST_DAY_KEY,
    )


def compute_spread_by_source(
    weather_df: DataFrame,
    models_df: DataFrame,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Compute the forecast standard deviation from each uncertainty source alone, per site, issue date and horizon.

    When weather uncertainty is excluded, the predictors are fixed at their means over the complete weather members.
    """
    keys = ["site_id", "reference_datetime", "horizon"]
    logit = linear_predictor(F.col("centre"))
    term_sds = (F.avg(F.col("se")[i] * term) for i, term in enumerate(model_terms()))
    mean_weather_df = (
        join_usable_models(weather_df, models_df, design)
        .groupBy(*keys)
        .agg(
            F.stddev_pop(inverse_logit(logit)).alias("sd_weather"),
            F.avg(logit).alias("logit_mean"),
            F.sqrt(sum_columns(F.pow(sd, 2) for sd in term_sds)).alias("logit_sd"),
            F.max("sigma").alias("sigma"),
        )
        .withColumn("central", inverse_logit(F.col("logit_mean")))
        .withColumn("sd_process", clamped_sd(F.col("central"), F.col("sigma")))
    )
    deviation = F.col("probability") - F.col("central")
    variance = weighted_mean(deviation * deviation) - F.pow(weighted_mean(deviation), 2)
    return (
        _explode_quadrature_nodes(mean_weather_df)
        .groupBy(*keys)
        .agg(
            F.max("sd_weather").alias("sd_weather"),
            F.sqrt(F.greatest(variance, F.lit(0.0))).alias("sd_parameter"),
            F.max("sd_process").alias("sd_process"),
        )
    )
