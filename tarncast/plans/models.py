"""Queries that fit, evaluate and compare bloom models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.jobs import site_models
from tarncast.models import (
    bootstrap,
    diagnostics,
    large_fits,
    pooling,
    selection,
    site_fits,
)
from tarncast.models.antecedents import screen_antecedents
from tarncast.models.challenger import Challenger
from tarncast.models.newton import OK
from tarncast.models.site_fits import (
    explode_terms,
    fit_sites,
    array_to_term_columns,
    filter_usable_models,
)
from tarncast.operators import training
from tarncast.operators.keys import filter_time_range
from tarncast.operators.observations import build_binary_targets
from tarncast.operators.sites import get_target_sites
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.plans.common import open_inputs
from tarncast.settings import (
    BACKTEST_CUTOFF,
    BLOOM,
    DEFAULT_SEED,
    LOW_OXYGEN,
    TRAINING_START,
)
from tarncast.sources.workspace import new_temp_path, materialise


def _load_training_days(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    before: date | None = None,
) -> DataFrame:
    inputs = open_inputs(spark, data_dir)
    return training.build_training_days(
        inputs.observations, inputs.daily_features, start, before
    )


def _build_model_report(models: DataFrame, *extra_cols: str) -> DataFrame:
    return models.select(
        "site_id",
        *extra_cols,
        "n",
        "status",
        *array_to_term_columns("coef", "b"),
        *array_to_term_columns("se", "se"),
        "sigma",
    )


def fit_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a bloom model per site, returning its status, coefficients, standard errors and residual SD."""
    return _build_model_report(
        site_models.store_models(
            open_inputs(spark, data_dir), new_temp_path(spark, "fit")
        )
    )


def refit_changed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge observation updates, refit the affected sites and return the stored model table."""
    models = site_models.refit_changed_sites(
        open_inputs(spark, data_dir), new_temp_path(spark, "refit"), "updates"
    )
    return _build_model_report(models, "refitted")


def backtest_coefficients(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return backtest coefficients per site and term, with the rounded estimates used as sampling means."""
    models = site_fits.with_centres(
        filter_usable_models(
            fit_sites(_load_training_days(spark, data_dir, before=cutoff))
        )
    )
    terms = explode_terms(models, estimate="coef", std_error="se", rounded="centre")
    return terms.select("site_id", "term", "n", "estimate", "std_error", "rounded")


def fitted_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row with its fitted probability, residual and site-level residual SD."""
    targets = build_binary_targets(
        filter_time_range(open_inputs(spark, data_dir).observations, TRAINING_START)
    )
    training_days = materialise(_load_training_days(spark, data_dir, TRAINING_START))
    return diagnostics.compute_residuals(
        training.filter_complete_targets(targets),
        training_days,
        fit_sites(training_days),
    )


def fit_binary_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-site bloom and low-oxygen models on weather features in a single job."""
    inputs = open_inputs(spark, data_dir)
    variables = (BLOOM, LOW_OXYGEN)
    keys = ["variable", "site_id"]
    training_days = training.build_training_days_by_variable(
        inputs.observations, inputs.daily_features, variables, TRAINING_START
    )
    observed_keys = (
        inputs.observations.filter(F.col("variable").isin(*variables))
        .select(*keys)
        .distinct()
    )
    models = site_fits.fill_missing_models(
        observed_keys, fit_sites(training_days, keys)
    )
    return models.select(
        *keys,
        "n",
        (F.col("status") == OK).alias("ok"),
        *array_to_term_columns("coef", "b"),
        "sigma",
    )


def fit_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled bloom model across all sites and return one row per term."""
    model = large_fits.fit_pooled(_load_training_days(spark, data_dir, TRAINING_START))
    return explode_terms(model, estimate="coef", std_error="se").select(
        "term", "n", "estimate", "std_error", "deviance"
    )


def fit_shared_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with shared weather coefficients and per-site intercepts."""
    return pooling.shared_slopes(
        _load_training_days(spark, data_dir, TRAINING_START)
    ).select("site_id", "n", *array_to_term_columns("coef", "b"))


def shrunken_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients shrunk towards the pooled model for all sites, including new and degenerate ones."""
    sites = get_target_sites(open_inputs(spark, data_dir).observations)
    models = pooling.shrink_to_pooled(
        _load_training_days(spark, data_dir, TRAINING_START), sites
    )
    return models.select(
        "site_id", "n", *array_to_term_columns("coef", "b", pooling.SCALED_TERMS)
    )


def hierarchical_site_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each weather effect's between-site variation and partially pooled site coefficients with intervals."""
    sites = get_target_sites(open_inputs(spark, data_dir).observations)
    return pooling.fit_hierarchical(
        _load_training_days(spark, data_dir, TRAINING_START), sites
    )


def predictor_selection(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compare all predictor subsets by AIC for each site over the backtest training period."""
    return selection.compare_predictors(
        _load_training_days(spark, data_dir, before=cutoff)
    )


def radiation_threshold_search(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compare five high-radiation thresholds by deviance for each site over the backtest training period."""
    return selection.compare_thresholds(
        _load_training_days(spark, data_dir, before=cutoff)
    )


def rolling_refit_skill(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compare monthly refits with the static model for each month of the backtest year."""
    month_starts = [
        date(cutoff.year + n // 12, n % 12 + 1, 1)
        for n in range(cutoff.month - 1, cutoff.month + 11)
    ]
    return selection.evaluate_rolling_refits(
        _load_training_days(spark, data_dir), month_starts
    )


def cross_validate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each site model with leave-one-year-out cross-validation over calendar years."""
    return selection.leave_one_year_out(_load_training_days(spark, data_dir))


def draw_design_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rounding coefficients and sampling them independently affect each site's forecast."""
    training_days = materialise(_load_training_days(spark, data_dir, TRAINING_START))
    return diagnostics.compute_approximation_errors(
        training_days, fit_sites(training_days)
    )


def bootstrap_coefficients(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute 90% bootstrap intervals for the backtest coefficients by resampling days within each site."""
    return bootstrap.bootstrap_coefficient_intervals(
        _load_training_days(spark, data_dir, before=cutoff), seed
    )


def nonlinear_bloom_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a random forest on pre-cutoff data, then reload it to predict probabilities for held-out rows."""
    inputs = open_inputs(spark, data_dir)
    model_path = new_temp_path(spark, "challenger")
    Challenger.train(_load_training_days(spark, data_dir, before=cutoff), seed).save(
        model_path
    )
    held_out = training.build_training_rows(
        inputs.observations, inputs.daily_features, cutoff
    )
    return (
        Challenger.load(spark, model_path)
        .predict(held_out)
        .select(*SITE_DAY_KEY, "depth_m", "y", "probability")
    )


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site residual autocorrelation, which the ensemble's independent daily noise does not capture."""
    training_days = materialise(_load_training_days(spark, data_dir, TRAINING_START))
    return diagnostics.compute_residual_autocorrelation(
        training_days, fit_sites(training_days)
    )


def last_state_gain(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Measure how much a lagged bloom state predictor improves each site model in the held-out year."""
    return selection.compare_with_last_state(
        _load_training_days(spark, data_dir), cutoff
    )


def antecedent_weather_screen(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Measure the per-site association between pre-cutoff blooms and 1- to 30-day trailing weather means."""
    inputs = open_inputs(spark, data_dir)
    targets = build_binary_targets(
        filter_time_range(inputs.observations, before=cutoff)
    )
    return screen_antecedents(
        targets, filter_time_range(inputs.daily_features, before=cutoff)
    )
