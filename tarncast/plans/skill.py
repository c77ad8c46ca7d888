"""Queries that score forecasts, compare models and fit calibrations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import get_issue_weather
from tarncast.forecasting.submissions import get_latest_forecasts
from tarncast.forecasting.summaries import ENSEMBLE_KEY, moments
from tarncast.functions.dates import day_of
from tarncast.jobs.verify import Verification
from tarncast.models import bootstrap, calibration
from tarncast.models.site_fits import fit_sites
from tarncast.operators import coverage
from tarncast.operators.keys import filter_time_range
from tarncast.operators.observations import series
from tarncast.operators.training import build_training_days
from tarncast.operators.weather import member_features
from tarncast.plans.common import (
    MID_YEAR,
    backtest_dates,
    open_inputs,
    holdout_end_date,
)
from tarncast.plans.readings import bloom_targets
from tarncast.settings import (
    BACKTEST_CUTOFF,
    BLOOM_PRODUCT,
    DEFAULT_SEED,
    STANDARD_DESIGN,
)
from tarncast.sources.workspace import new_temp_path, materialise
from tarncast.verification import (
    attribution,
    comparison,
    designs,
    ensembles,
    pairing,
    probabilities,
)


def _load_published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.select_published_forecasts(
        open_inputs(spark, data_dir).forecast_summaries
    )


def _baselines(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    return pairing.select_baseline_forecasts(
        open_inputs(spark, data_dir).forecast_summaries,
        cutoff,
        holdout_end_date(cutoff),
    )


def _load_member_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series(open_inputs(spark, data_dir).member_forecasts)


def _load_heldout_targets(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    return filter_time_range(bloom_targets(spark, data_dir), cutoff)


def _load_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.scored_pairs(
        _load_published_forecasts(spark, data_dir), bloom_targets(spark, data_dir)
    )


def _load_probability_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.build_probability_pairs(
        _load_published_forecasts(spark, data_dir), bloom_targets(spark, data_dir)
    )


def _build_verification(
    spark: SparkSession, data_dir: str, by: str, cutoff: date
) -> Verification:
    output_path = new_temp_path(spark, "verification")
    return Verification(
        open_inputs(spark, data_dir),
        output_path,
        [by],
        cutoff,
        holdout_end_date(cutoff),
    )


def backtest_verification_by_date(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean CRPS of the backtest and baselines per site and valid date."""
    return _build_verification(spark, data_dir, "date", cutoff).of_backtest(seed)[
        "date"
    ]


def backtest_verification_by_horizon(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean CRPS of the backtest and baselines per site and horizon."""
    return _build_verification(spark, data_dir, "horizon", cutoff).of_backtest(seed)[
        "horizon"
    ]


def verify_archive_by_date(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute the mean CRPS of the archived ensembles and baselines per site and valid date."""
    return _build_verification(spark, data_dir, "date", cutoff).of_archive()["date"]


def verify_archive_by_horizon(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute the mean CRPS of the archived ensembles and baselines per site and horizon."""
    return _build_verification(spark, data_dir, "horizon", cutoff).of_archive()[
        "horizon"
    ]


def score_member_forecasts(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute the Gaussian CRPS of each archived ensemble against each matching held-out target."""
    forecasts = pairing.moments_to_forecasts(
        moments(_load_member_forecasts(spark, data_dir))
    )
    scores = pairing.score_each_target(
        forecasts, _load_heldout_targets(spark, data_dir, cutoff)
    )
    scores_with_dates = scores.withColumns(
        {col_name: day_of(col_name) for col_name in ("reference_datetime", "datetime")}
    )
    return scores_with_dates.withColumnsRenamed(
        {"mean": "mean_pred", "sd": "sd_pred"}
    ).select(*ENSEMBLE_KEY, "depth_m", "horizon", "mean_pred", "sd_pred", "y", "crps")


def score_baselines(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute the Gaussian CRPS per baseline forecast and matching target for the verification year."""
    scores = pairing.score_each_target(
        _baselines(spark, data_dir, cutoff),
        _load_heldout_targets(spark, data_dir, cutoff),
    )
    return scores.select(*ENSEMBLE_KEY, "depth_m", "horizon", "y", "crps")


def paired_skill_by_horizon(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compare each archived ensemble model with each baseline on their common forecast cases."""
    targets = _load_heldout_targets(spark, data_dir, cutoff)
    model_scores = pairing.scored_pairs(
        pairing.moments_to_forecasts(moments(_load_member_forecasts(spark, data_dir))),
        targets,
    )
    return comparison.compute_paired_skill(
        model_scores, pairing.scored_pairs(_baselines(spark, data_dir, cutoff), targets)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the published models at each site on their common forecast cases."""
    return comparison.build_leaderboard(_load_scored_pairs(spark, data_dir))


def skilful_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizon in days up to which each published model outperforms climatology at each site."""
    return comparison.compute_skilful_horizons(_load_scored_pairs(spark, data_dir))


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published model's mean CRPS by site, by month, by both and overall."""
    return comparison.rollup_scores(_load_scored_pairs(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate central and upper-tail CRPS quantiles per published model and horizon."""
    return comparison.compute_score_quantiles(_load_scored_pairs(spark, data_dir))


def skill_bootstrap_interval(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each published model's mean CRPS difference from climatology, with a 90% site bootstrap interval."""
    return bootstrap.bootstrap_mean_interval(
        comparison.compute_site_differences(_load_scored_pairs(spark, data_dir)), seed
    )


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score per model and horizon for the submitted forecasts currently in effect."""
    inputs = open_inputs(spark, data_dir)
    latest_forecasts = series(
        get_latest_forecasts(inputs.read("submissions"), inputs.read("submission_rows"))
    )
    forecasts = latest_forecasts.filter(
        F.col("project_id") == BLOOM_PRODUCT.project_id
    ).withColumnRenamed("prediction", "mean")
    pairs = pairing.build_probability_pairs(forecasts, bloom_targets(spark, data_dir))
    return probabilities.compute_brier_scores(pairs, ["model_id", "horizon"]).select(
        "model_id",
        "horizon",
        "n",
        "brier",
        F.col("mean_probability").alias("mean_prediction"),
        "event_rate",
    )


def empirical_ensemble_crps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CRPS of the archived ensemble members per model, site and horizon."""
    return ensembles.compute_empirical_crps(
        _load_member_forecasts(spark, data_dir), bloom_targets(spark, data_dir)
    )


def spread_versus_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the spread and error of the archived ensembles per model and horizon."""
    return ensembles.compute_spread_and_error(
        _load_member_forecasts(spark, data_dir), bloom_targets(spark, data_dir)
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast probability with observed bloom frequency in ten bins per published model."""
    return probabilities.compute_reliability(_load_probability_pairs(spark, data_dir))


def brier_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each published model's Brier score to separate calibration error from underlying skill."""
    return probabilities.decompose_brier_score(reliability_table(spark, data_dir))


def roc_auc_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the bloom probabilities per published model and horizon."""
    return probabilities.compute_roc_auc(
        _load_probability_pairs(spark, data_dir), ["model_id", "horizon"]
    )


def alert_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and false alarms for each published model at nine alert thresholds."""
    return probabilities.count_alert_outcomes(_load_probability_pairs(spark, data_dir))


def alert_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alert threshold that maximizes savings per published model and reservoir treatment cost."""
    return probabilities.select_best_alert_thresholds(
        alert_contingency(spark, data_dir)
    )


def bloom_onset_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate bloom onset prediction per published model and horizon."""
    return probabilities.count_onset_warnings(
        _load_published_forecasts(spark, data_dir), bloom_targets(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of forecast revisions between issue dates per published model and site."""
    return probabilities.compute_revisions(_load_published_forecasts(spark, data_dir))


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic recalibration per published model on data before mid-year and evaluate it on later data."""
    return calibration.fit_logistic_recalibration(
        _load_probability_pairs(spark, data_dir), MID_YEAR
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from forecast probability to observed bloom frequency for each published model."""
    return calibration.fit_isotonic_calibration(
        _load_probability_pairs(spark, data_dir)
    )


def blend_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the optimal blend weights for persistence and climatology per horizon."""
    return calibration.fit_blend_weights(
        _load_published_forecasts(spark, data_dir), bloom_targets(spark, data_dir)
    )


def ensemble_design_skill(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute the backtest Brier score per horizon as the ensemble's approximations are successively removed."""
    inputs = open_inputs(spark, data_dir)
    models = fit_sites(
        build_training_days(inputs.observations, inputs.daily_features, before=cutoff)
    )
    weather = get_issue_weather(inputs.weather_runs, backtest_dates(cutoff))
    return designs.compute_skill_by_design(
        weather, models, _load_heldout_targets(spark, data_dir, cutoff)
    )


def weather_error_cost(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Estimate the bloom forecast error attributable to weather forecast error at each horizon."""
    inputs = open_inputs(spark, data_dir)
    horizon = coverage.issue_horizon(STANDARD_DESIGN)
    site_days = materialise(
        build_training_days(inputs.observations, inputs.daily_features)
    )
    (first_run_date,) = STANDARD_DESIGN.run_dates([cutoff])
    runs = inputs.weather_runs.filter(
        (F.col("run_date") >= first_run_date)
        & horizon.between(0, STANDARD_DESIGN.horizon)
    )
    members = member_features(runs).withColumn("horizon", horizon)
    return attribution.compute_weather_error_cost(
        members,
        filter_time_range(site_days, cutoff),
        fit_sites(filter_time_range(site_days, before=cutoff)),
    )
