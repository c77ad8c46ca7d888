"""Per-site model selection and validation across predictors, thresholds, refit dates and held-out years.

Training days are shuffled by site once and then replicated per variant within their partition, so one job fits
all variants for all sites.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.dates import date_array
from tarncast.functions.losses import brier_score, log_loss
from tarncast.functions.values import sum_columns, inverse_logit
from tarncast.models.samples import (
    Samples,
    repartition_by_site,
    linear_predictor,
    map_sample_groups,
    with_terms,
)
from tarncast.models.site_fits import fit_samples, fit_sites, filter_usable_models
from tarncast.operators.weather import flag_high_radiation
from tarncast.settings import PREDICTORS, TERMS
from tarncast.sources.workspace import materialise

THRESHOLDS = (100, 125, 150, 175, 200)
STATE_LAGS = (1, 3, 7, 14)

_PREDICTOR_FLAG_COLUMNS = ("uses_wind", "uses_longwave", "uses_high_rad")
_PREDICTOR_SUBSETS = tuple(product((False, True), repeat=len(PREDICTORS)))
_HIGH_RAD_INDEX = TERMS.index("high_rad")
_TIE_TOLERANCE = 1e-6


def _fit_subsets(samples: Samples, _) -> dict[str, np.ndarray]:
    """Compute each site's deviance for every predictor subset. If the full model can be fitted, so can every subset."""
    subsets = (
        samples.terms[[True, *predictor_mask]] for predictor_mask in _PREDICTOR_SUBSETS
    )
    fits = [
        fit_samples(Samples(terms, samples.trials, samples.events, samples.sizes))
        for terms in subsets
    ]
    return {
        "n": fits[0]["n"],
        "deviances": np.column_stack([fit["deviance"] for fit in fits]),
    }


def compare_predictors(training_days: DataFrame) -> DataFrame:
    """Compute the deviance and AIC of every predictor subset for each site with a usable full model."""
    fits = map_sample_groups(
        with_terms(training_days),
        ["site_id"],
        _fit_subsets,
        "n bigint, deviances array<double>",
    )
    flags = (
        F.lit(list(included)).alias(name)
        for name, included in zip(_PREDICTOR_FLAG_COLUMNS, zip(*_PREDICTOR_SUBSETS))
    )
    n_coefficients = 1 + sum_columns(
        F.col(name).cast("int") for name in _PREDICTOR_FLAG_COLUMNS
    )
    return (
        fits.select("*", *flags)
        .select(
            "site_id",
            "n",
            F.inline(F.arrays_zip(*_PREDICTOR_FLAG_COLUMNS, "deviances")).alias(
                *_PREDICTOR_FLAG_COLUMNS, "deviance"
            ),
        )
        .withColumn("aic", F.col("deviance") + 2 * n_coefficients)
        .select(
            "site_id", *_PREDICTOR_FLAG_COLUMNS, "n", "deviance", "aic", _is_best("aic")
        )
    )


def _fit_and_count_high_rad(samples: Samples, _) -> dict[str, np.ndarray]:
    n_high = samples.total(samples.trials * samples.terms[_HIGH_RAD_INDEX])
    return {"n_high": n_high.astype(np.int64), **fit_samples(samples)}


def compare_thresholds(
    training_days: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute each site's deviance at every `high_rad` shortwave threshold that gives a usable fit."""
    keys = ["site_id", "threshold"]
    replicated = repartition_by_site(training_days).withColumn(
        "threshold", F.explode(F.lit(list(thresholds)))
    )
    variants = flag_high_radiation(replicated, F.col("threshold"))
    schema = (
        "n bigint, n_high bigint, status string, deviance double, coef array<double>"
    )
    fits = filter_usable_models(
        map_sample_groups(with_terms(variants), keys, _fit_and_count_high_rad, schema)
    )
    b_high_rad = F.col("coef")[_HIGH_RAD_INDEX].alias("b_high_rad")
    return fits.select(
        *keys, "n", "n_high", "deviance", b_high_rad, _is_best("deviance")
    )


def fit_expanding_windows(
    training_days: DataFrame, cutoffs: Sequence[date], cutoff_column: str
) -> DataFrame:
    """Fit one model per site and cutoff on the days before that cutoff, which is stored in `cutoff_column`."""
    variants = repartition_by_site(training_days).withColumn(
        cutoff_column, F.explode(date_array(cutoffs))
    )
    return fit_sites(
        variants.filter(F.col("datetime") < F.col(cutoff_column)),
        ["site_id", cutoff_column],
    )


def evaluate_rolling_refits(
    training_days: DataFrame, month_starts: Sequence[date]
) -> DataFrame:
    """Compute Brier scores per site and month for a refit on all earlier days and for the first month's frozen model.

    Each date in `month_starts` must be the first day of a month.
    """
    keys = ["site_id", "cutoff"]
    training_days = materialise(training_days)
    frozen_coef = F.max(
        F.when(F.col("cutoff") == min(month_starts), F.col("coef"))
    ).over(Window.partitionBy("site_id"))
    fits = filter_usable_models(
        fit_expanding_windows(training_days, month_starts, "cutoff")
    )
    return (
        training_days.withColumn("cutoff", F.trunc("datetime", "month"))
        .filter(F.col("cutoff").isin(*month_starts))
        .join(
            fits.select(
                *keys, F.col("n").alias("n_train"), "coef", frozen_coef.alias("frozen")
            ),
            keys,
        )
        .groupBy(*keys, "n_train")
        .agg(
            F.sum("n").alias("n_test"),
            brier_score(inverse_logit(linear_predictor(F.col("coef")))).alias("brier"),
            brier_score(inverse_logit(linear_predictor(F.col("frozen")))).alias(
                "frozen_brier"
            ),
        )
    )


def leave_one_year_out(training_days: DataFrame) -> DataFrame:
    """Cross-validate each site's model by calendar year, with the training years' base rate as a baseline."""
    keys = ["site_id", "test_year"]
    training_days = materialise(training_days)
    year = F.year("datetime")
    logit = linear_predictor(F.col("coef"))
    training_folds = (
        repartition_by_site(training_days)
        .withColumn("years", F.collect_set(year).over(Window.partitionBy("site_id")))
        .withColumn("test_year", F.explode(F.array_remove("years", year)))
    )
    fits = filter_usable_models(fit_sites(training_folds, keys)).select(
        *keys,
        F.col("n").alias("n_train"),
        (F.col("n_events") / F.col("n")).alias("base_rate"),
        "coef",
    )
    return (
        training_days.withColumn("test_year", year)
        .join(fits, keys)
        .groupBy(*keys, "n_train")
        .agg(
            F.sum("n").alias("n_test"),
            brier_score(inverse_logit(logit)).alias("brier"),
            log_loss(logit).alias("log_loss"),
            brier_score(F.col("base_rate")).alias("base_brier"),
        )
    )


def compare_with_last_state(
    training_days: DataFrame, cutoff: date, lags: Sequence[int] = STATE_LAGS
) -> DataFrame:
    """Compute held-out Brier scores per site and lag, with and without `last_state` as an additional predictor.

    `last_state` indicates a bloom at any depth on the latest training day at least `lag_days` earlier.
    """
    keys = ["site_id", "lag_days"]
    predictors = (*PREDICTORS, "last_state")
    training_days = materialise(training_days)
    is_train = F.col("datetime") < cutoff
    site_window = Window.partitionBy("site_id").orderBy(F.unix_date("datetime"))
    has_bloom = F.col("n_events") > 0
    lagged_states = F.array(
        *(
            F.last(has_bloom).over(
                site_window.rangeBetween(Window.unboundedPreceding, -lag)
            )
            for lag in lags
        )
    )
    variants = (
        training_days.withColumn(
            "by_lag", F.arrays_zip(F.lit(list(lags)), lagged_states)
        )
        .select(
            *training_days.columns, F.inline("by_lag").alias("lag_days", "last_state")
        )
        .filter(F.col("last_state").isNotNull())
    )
    fits = filter_usable_models(
        fit_sites(variants.filter(is_train), keys, predictors)
    ).select(*keys, "coef")
    weather_only_fits = fit_sites(training_days.filter(is_train)).select(
        "site_id", F.col("coef").alias("weather_coef")
    )
    return (
        variants.filter(~is_train)
        .join(fits.join(weather_only_fits, "site_id"), keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_test"),
            F.max(F.element_at("coef", -1)).alias("b_last_state"),
            brier_score(
                inverse_logit(linear_predictor(F.col("coef"), predictors))
            ).alias("brier"),
            brier_score(inverse_logit(linear_predictor(F.col("weather_coef")))).alias(
                "weather_only_brier"
            ),
        )
    )


def _is_best(criterion: str) -> Column:
    return (
        F.col(criterion) - F.min(criterion).over(Window.partitionBy("site_id"))
        <= _TIE_TOLERANCE
    ).alias("best")
