"""Site model diagnostics: goodness of fit on the training days, and errors from the ensemble's approximations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.values import sum_columns, inverse_logit, weighted_mean
from tarncast.models.samples import linear_predictor, model_terms
from tarncast.models.site_fits import predict, filter_usable_models, with_centres
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.settings import PREDICTORS, STANDARD_DESIGN

RESIDUAL_LAGS = (1, 2, 7, 14, 28)


def independent_logit_sd(predictors: Sequence[str] = PREDICTORS) -> Column:
    """Return the standard deviation of the logit from the coefficients' standard errors, assuming independence."""
    return F.sqrt(
        sum_columns(
            F.pow(F.col("se")[i] * term, 2)
            for i, term in enumerate(model_terms(predictors))
        )
    )


def joint_logit_sd(predictors: Sequence[str] = PREDICTORS) -> Column:
    """Return the standard deviation of the logit from the full coefficient covariance matrix."""
    terms = list(enumerate(model_terms(predictors)))
    variance = sum_columns(
        x * y * F.col("covariance")[i * len(terms) + j]
        for i, x in terms
        for j, y in terms
    )
    return F.sqrt(F.greatest(variance, F.lit(0.0)))


def compute_residuals(
    labels: DataFrame, days: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the individual training labels with `fitted`, `residual` and their site's `sigma`.

    Days are scored first so that labels join on site and day, which avoids skew from sites with many labels.
    """
    fitted = predict(days, models).select(
        *SITE_DAY_KEY, F.col("probability").alias("fitted"), "sigma"
    )
    residual = (F.col("y") - F.col("fitted")).alias("residual")
    return labels.join(fitted, list(SITE_DAY_KEY)).select(
        *SITE_DAY_KEY, "depth_m", "y", "fitted", residual, "sigma"
    )


def compute_residual_autocorrelation(
    days: DataFrame, models: DataFrame, lags: Sequence[int] = RESIDUAL_LAGS
) -> DataFrame:
    """Compute the autocorrelation of daily mean residuals, per site and lag in days.

    The fit and the ensemble's noise assume independent days. A correlation well above 0 means the standard errors
    are underestimated, and the latest observation would improve a forecast at that horizon.
    """
    date_window = Window.partitionBy("site_id").orderBy(F.unix_date("datetime"))
    lagged_residuals = F.array(
        *(F.max("residual").over(date_window.rangeBetween(-lag, -lag)) for lag in lags)
    )
    correlation = F.try_divide(
        F.covar_pop("residual", "earlier"),
        F.stddev_pop("residual") * F.stddev_pop("earlier"),
    )
    return (
        predict(days, models)
        .withColumn("residual", F.col("n_events") / F.col("n") - F.col("probability"))
        .withColumn("by_lag", F.arrays_zip(F.lit(list(lags)), lagged_residuals))
        .select("site_id", "residual", F.inline("by_lag").alias("lag_days", "earlier"))
        .filter(F.col("earlier").isNotNull())
        .groupBy("site_id", "lag_days")
        .agg(F.count("*").alias("n_pairs"), correlation.alias("correlation"))
    )


def summarize_extrapolation(days: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the training range and the number of `get_issue_weather` values outside it, per site and predictor."""

    def unpivot_predictors(df: DataFrame) -> DataFrame:
        return df.unpivot("site_id", list(PREDICTORS), "predictor", "value")

    keys = ["site_id", "predictor"]
    value = F.col("value")
    ranges = (
        unpivot_predictors(days)
        .groupBy(*keys)
        .agg(F.min(value).alias("least"), F.max(value).alias("greatest"))
    )
    return (
        unpivot_predictors(weather)
        .join(ranges, keys)
        .groupBy(*keys)
        .agg(
            F.min("least").alias("training_min"),
            F.max("greatest").alias("training_max"),
            F.count(value).alias("n_values"),
            F.count_if(value < F.col("least")).alias("n_below"),
            F.count_if(value > F.col("greatest")).alias("n_above"),
        )
    )


def compute_approximation_errors(
    days: DataFrame, models: DataFrame, digits: int | None = STANDARD_DESIGN.digits
) -> DataFrame:
    """Measure the error from the ensemble's two approximations, aggregated over each site's training rows.

    `mean_shift` and `max_abs_shift` are the change in probability from rounding the estimates.
    `logit_sd_independent` is the spread of the independent draws; `logit_sd_joint` is the spread under the full covariance.
    """
    shift = inverse_logit(linear_predictor(F.col("centre"))) - inverse_logit(
        linear_predictor(F.col("coef"))
    )
    fits = with_centres(filter_usable_models(models), digits).select(
        "site_id", "coef", "centre", "se", "covariance"
    )
    return (
        days.join(fits, "site_id")
        .groupBy("site_id")
        .agg(
            F.sum("n").alias("n"),
            weighted_mean(shift, "n").alias("mean_shift"),
            F.max(F.abs(shift)).alias("max_abs_shift"),
            weighted_mean(joint_logit_sd(), "n").alias("logit_sd_joint"),
            weighted_mean(independent_logit_sd(), "n").alias("logit_sd_independent"),
        )
    )
