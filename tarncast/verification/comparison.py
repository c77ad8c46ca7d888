"""Mean CRPS by date, horizon and site, and comparisons between models. Lower scores are better."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.dates import day_of, horizon_days
from tarncast.functions.values import if_complete, weighted_mean
from tarncast.operators.skew import TASK_ROWS, with_running_totals
from tarncast.settings import CLIMATOLOGY, STANDARD_DESIGN
from tarncast.verification.pairing import build_all_pairs, scored_pairs, with_crps

SCORE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_CASE_KEY = ["site_id", "reference_datetime", "datetime"]
_LEADERBOARD_TIE_TOLERANCE = 1e-6
_QUANTILE_STEPS = 100_000

# Relative tolerance for comparing mean scores; smaller differences come from floating-point summation order.
_SCORE_TOLERANCE = 1e-12


def _totals() -> list[Column]:
    return [F.sum("weight").alias("n"), weighted_mean("crps").alias("mean_crps")]


def crps_by_date(
    forecasts: DataFrame, targets: DataFrame, models: Sequence[str] = ("model_id",)
) -> DataFrame:
    """Compute the mean CRPS per model, site and valid day, over all issue dates.

    Every forecast day has a row. Its mean is null if any pair cannot be scored, so missing data stays visible.
    """
    return (
        with_crps(build_all_pairs(forecasts, targets))
        .groupBy(*models, "site_id", day_of("datetime").alias("datetime"))
        .agg(
            F.sum("weight").alias("n"),
            if_complete("crps", weighted_mean("crps")).alias("mean_crps"),
        )
    )


def crps_by_horizon(
    forecasts: DataFrame, targets: DataFrame, models: Sequence[str] = ("model_id",)
) -> DataFrame:
    """Compute the mean CRPS per model, site and horizon over the pairs that have a score and a target depth."""
    pairs = scored_pairs(forecasts, targets.filter(F.col("depth_m").isNotNull()))
    return pairs.groupBy(*models, "site_id", "horizon").agg(*_totals())


def compute_case_scores(pairs: DataFrame) -> DataFrame:
    """Compute each model's mean `crps` per case (site, issue day and valid day), averaging depths and duplicates."""
    date_columns = (
        day_of(name).alias(name) for name in ("reference_datetime", "datetime")
    )
    return pairs.groupBy("model_id", "site_id", *date_columns).agg(
        weighted_mean("crps").alias("crps")
    )


def compute_paired_skill(
    model_pairs: DataFrame, baseline_pairs: DataFrame
) -> DataFrame:
    """Compute both mean scores and their ratio per model, baseline and horizon, over the cases they have in common."""
    baselines = compute_case_scores(baseline_pairs).withColumnsRenamed(
        {"model_id": "baseline_id", "crps": "baseline_crps"}
    )
    return (
        compute_case_scores(model_pairs)
        .join(baselines, _CASE_KEY)
        .groupBy("model_id", "baseline_id", horizon_days().alias("horizon"))
        .agg(
            F.count("*").alias("n"),
            F.avg("crps").alias("model_crps"),
            F.avg("baseline_crps").alias("baseline_crps"),
        )
        .withColumn("crps_ratio", F.try_divide("model_crps", "baseline_crps"))
    )


def build_leaderboard(pairs: DataFrame) -> DataFrame:
    """Rank each site's models by their mean score over the cases common to all of them.

    Scores within 0.000001 of each other are treated as ties.
    """
    site_window = Window.partitionBy("site_id")
    scores_by_model_count = (
        compute_case_scores(pairs)
        .withColumn("n_scoring", F.count("*").over(Window.partitionBy(*_CASE_KEY)))
        .groupBy("site_id", "model_id", "n_scoring")
        .agg(F.count("*").alias("n"), F.avg("crps").alias("mean_crps"))
        .withColumn("n_models", F.size(F.collect_set("model_id").over(site_window)))
    )
    n_tied_or_worse = F.expr(
        "count(*) OVER (PARTITION BY site_id ORDER BY mean_crps "
        f"RANGE BETWEEN {_LEADERBOARD_TIE_TOLERANCE}D PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    rank = (1 + F.col("n_models") - n_tied_or_worse).cast("int").alias("place")
    common_case_scores = scores_by_model_count.filter(
        F.col("n_scoring") == F.col("n_models")
    )
    return common_case_scores.select("site_id", "model_id", "n", "mean_crps", rank)


def _join_baseline_scores(
    scores: DataFrame, baseline: str, keys: Sequence[str]
) -> DataFrame:
    """Return the non-baseline scores with the `baseline_crps` for the same keys, dropping unmatched rows."""
    is_baseline = F.col("model_id") == baseline
    baseline_score = F.max(F.when(is_baseline, F.col("crps"))).over(
        Window.partitionBy(*keys)
    )
    return scores.withColumn("baseline_crps", baseline_score).filter(
        ~is_baseline & F.col("baseline_crps").isNotNull()
    )


def compute_skilful_horizons(
    pairs: DataFrame,
    baseline: str = CLIMATOLOGY,
    max_horizon: int = STANDARD_DESIGN.horizon,
) -> DataFrame:
    """Count the horizons (from 1) where each model beats the baseline per site, and find the first where it does not."""
    scores = (
        pairs.filter(F.col("horizon").between(1, max_horizon))
        .groupBy("site_id", "model_id", "horizon")
        .agg(weighted_mean("crps").alias("crps"))
    )
    beats_baseline = F.col("crps") < F.col("baseline_crps") * (1 - _SCORE_TOLERANCE)
    return (
        _join_baseline_scores(scores, baseline, ["site_id", "horizon"])
        .groupBy("site_id", "model_id")
        .agg(
            F.count("*").alias("n_horizons"),
            F.count_if(beats_baseline).alias("n_better"),
            F.min(F.when(~beats_baseline, F.col("horizon"))).alias("first_unskilful"),
        )
    )


def compute_site_differences(
    pairs: DataFrame, baseline: str = CLIMATOLOGY
) -> DataFrame:
    """Compute the mean score `difference` (model minus baseline) per non-baseline model and site, on common cases."""
    paired = _join_baseline_scores(compute_case_scores(pairs), baseline, _CASE_KEY)
    return paired.groupBy("model_id", "site_id").agg(
        F.avg(F.col("crps") - F.col("baseline_crps")).alias("difference")
    )


def rollup_scores(pairs: DataFrame) -> DataFrame:
    """Compute each model's mean score at four grains: site_month, site, month and overall.

    The pairs are pre-aggregated to the finest grain, so only those totals are replicated per grouping set.
    """
    site_month_scores = pairs.groupBy(
        "model_id", "site_id", F.trunc(day_of("datetime"), "month").alias("valid_month")
    ).agg(F.sum("weight").alias("weight"), weighted_mean("crps").alias("crps"))
    # The order must match Spark's grouping IDs, whose bits indicate which columns are rolled up.
    grains = {
        "site_month": ["site_id", "valid_month"],
        "site": ["site_id"],
        "month": ["valid_month"],
        "overall": [],
    }
    grain = F.lit(list(grains))[F.grouping_id().cast("int")].alias("grain")
    grouping_sets = [["model_id", *columns] for columns in grains.values()]
    grouped = site_month_scores.groupingSets(
        grouping_sets, "model_id", "site_id", "valid_month"
    )
    return grouped.agg(grain, *_totals()).select(
        "model_id", "grain", "site_id", "valid_month", "n", "mean_crps"
    )


def compute_score_quantiles(
    pairs: DataFrame,
    quantiles: Mapping[str, float] = SCORE_QUANTILES,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute CRPS quantiles per model and horizon, exact in rank and within 0.000005 in value.

    They are derived from a histogram, which supports weighted pairs and is mergeable by summation;
    `percentile_approx` would require expanding the weights into one row per pair.
    """
    keys = ["model_id", "horizon"]
    binned_score = (F.rint(F.col("crps") * _QUANTILE_STEPS) / _QUANTILE_STEPS).alias(
        "score"
    )
    histogram = pairs.groupBy(*keys, binned_score).agg(F.sum("weight").alias("weight"))
    quantile_columns = (
        F.min(
            F.when(
                F.col("below") + F.col("weight") >= level * F.col("total"),
                F.col("score"),
            )
        ).alias(name)
        for name, level in quantiles.items()
    )
    cumulative = with_running_totals(histogram, keys, "score", "weight", task_rows)
    return cumulative.groupBy(*keys).agg(F.sum("weight").alias("n"), *quantile_columns)
