"""Evaluate forecasts as event probabilities: accuracy, reliability, discrimination, alerts and stability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.dates import day_of
from tarncast.functions.values import sum_where, weighted_mean
from tarncast.operators import skew
from tarncast.operators.episodes import transitions
from tarncast.sources.workspace import materialise
from tarncast.verification.pairing import (
    as_probabilities,
    deduplicate_with_counts,
    count_pairs,
)

ALERT_THRESHOLDS_PCT = tuple(range(10, 100, 10))
TREATMENT_COSTS_PCT = (5, 10, 20, 35, 50)

# Revisions are rounded to this many decimals, so that an unchanged forecast counts as exactly 0.
_REVISION_DIGITS = 12


def compute_brier_scores(pairs: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute the count, mean probability, event rate and Brier score of probability pairs per key."""
    return pairs.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        weighted_mean("p").alias("mean_probability"),
        weighted_mean("y").alias("event_rate"),
        weighted_mean(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"),
    )


def compute_reliability(pairs: DataFrame, n_bins: int = 10) -> DataFrame:
    """Apply `compute_brier_scores` per model and equal-width probability bin; p = 1 falls in the top bin."""
    prob_bin = F.least(F.floor(F.col("p") * n_bins), F.lit(n_bins - 1)).cast("int")
    return compute_brier_scores(pairs, ["model_id", prob_bin.alias("prob_bin")])


def decompose_brier_score(reliability: DataFrame) -> DataFrame:
    """Compute the Murphy (1973) Brier score decomposition per model from `compute_reliability` output.

    `miscalibration` is what a recalibration could remove, `resolution` what the model gains over the base rate
    once calibrated, and `uncertainty` the score of the base rate. `within_bins` is the residual due to binning.
    """
    rate = F.col("event_rate")
    base_rate = weighted_mean("event_rate", "n")
    explained = F.col("miscalibration") - F.col("resolution") + F.col("uncertainty")
    return (
        reliability.groupBy("model_id")
        .agg(
            F.sum("n").alias("n"),
            weighted_mean("brier", "n").alias("brier"),
            weighted_mean(F.pow(F.col("mean_probability") - rate, 2), "n").alias(
                "miscalibration"
            ),
            F.greatest(
                weighted_mean(rate * rate, "n") - base_rate * base_rate, F.lit(0.0)
            ).alias("resolution"),
            (base_rate * (1 - base_rate)).alias("uncertainty"),
        )
        .withColumns(
            {
                "within_bins": F.col("brier") - explained,
                "skill": 1 - F.try_divide("brier", "uncertainty"),
            }
        )
    )


def compute_roc_auc(
    pairs: DataFrame, keys: Sequence[str], task_rows: int = skew.TASK_ROWS
) -> DataFrame:
    """Compute ROC AUC per key: the probability that an event ranks above a non-event, with ties counting half.

    Uses cumulative counts over the distinct probabilities to avoid enumerating event/non-event combinations.
    """
    counts = count_pairs(pairs, [*keys, "p"]).withColumn(
        "n_clear", F.col("n") - F.col("n_events")
    )
    u_statistic = F.sum(F.col("n_events") * (F.col("below") + F.col("n_clear") / 2))
    return (
        skew.with_running_totals(counts, keys, "p", "n_clear", task_rows)
        .groupBy(*keys)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_clear").alias("n_clear"),
            F.try_divide(
                u_statistic, F.sum("n_events").cast("double") * F.sum("n_clear")
            ).alias("auc"),
        )
    )


def count_alert_outcomes(
    pairs: DataFrame, thresholds_pct: Sequence[int] = ALERT_THRESHOLDS_PCT
) -> DataFrame:
    """Compute the confusion matrix per model and threshold, alerting at or above that probability.

    Pairs are pre-aggregated by the highest threshold they reach, so only those counts are exploded per threshold.
    """
    highest_threshold = F.greatest(
        F.lit(-1), *(F.when(F.col("p") >= pct / 100, pct) for pct in thresholds_pct)
    )
    is_alert = F.col("reached") >= F.col("threshold_pct")
    events = F.col("n_events")
    non_events = F.col("n") - F.col("n_events")
    hits = F.col("hits")
    false_alarms = F.col("false_alarms")
    return (
        count_pairs(pairs, ["model_id", highest_threshold.alias("reached")])
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .groupBy("model_id", "threshold_pct")
        .agg(
            sum_where(is_alert, events).alias("hits"),
            sum_where(is_alert, non_events).alias("false_alarms"),
            sum_where(~is_alert, events).alias("misses"),
            sum_where(~is_alert, non_events).alias("correct_clears"),
        )
        .withColumn("hit_rate", F.try_divide(hits, hits + F.col("misses")))
        .withColumn(
            "false_alarm_ratio", F.try_divide(false_alarms, hits + false_alarms)
        )
    )


def select_best_alert_thresholds(
    outcomes: DataFrame, costs_pct: Sequence[int] = TREATMENT_COSTS_PCT
) -> DataFrame:
    """Select the cheapest threshold and its economic value per model and treatment cost from `count_alert_outcomes`.

    Each alert triggers a treatment costing `cost_pct` percent of the loss from a missed bloom (Richardson, 2000).
    `value` is 1 for perfect forecasts and 0 for the better of always and never treating. Ties take the lower threshold.
    """
    cost = F.col("cost_pct")
    hits = F.col("hits")
    misses = F.col("misses")
    alerts = hits + F.col("false_alarms")
    events = hits + misses
    expense = cost * alerts + 100 * misses
    baseline_expense = F.least(
        cost * (alerts + misses + F.col("correct_clears")), 100 * events
    )
    value = F.try_divide(baseline_expense - expense, baseline_expense - cost * events)
    return (
        outcomes.withColumn("cost_pct", F.explode(F.lit(list(costs_pct))))
        .groupBy("model_id", "cost_pct")
        .agg(
            F.min_by("threshold_pct", F.struct(expense, "threshold_pct")).alias(
                "threshold_pct"
            ),
            F.max(value),
        )
        .toDF("model_id", "cost_pct", "threshold_pct", "value")
    )


def count_onset_warnings(
    forecasts: DataFrame, targets: DataFrame, warning_threshold: float = 0.5
) -> DataFrame:
    """Count forecasts valid on a bloom's first day, and those reaching the warning threshold, per model and horizon."""
    onsets = transitions(targets).filter(F.col("transition") == "onset")
    return (
        as_probabilities(deduplicate_with_counts(forecasts.drop("sd")))
        .withColumn("datetime", day_of("datetime"))
        .join(onsets, ["site_id", "datetime"], "left_semi")
        .groupBy("model_id", "horizon")
        .agg(
            F.sum("copies").alias("n"),
            weighted_mean("p", "copies").alias("mean_probability"),
            sum_where(F.col("p") >= warning_threshold, "copies").alias("n_warned"),
        )
    )


def compute_revisions(
    forecasts: DataFrame, task_rows: int = skew.TASK_ROWS
) -> DataFrame:
    """Summarise, per model and site, how much the mean for a valid time changes between consecutive issue times."""
    keys = ["site_id", "datetime", "model_id"]
    order_col = "reference_datetime"
    versions = (
        forecasts.filter(F.col("mean").isNotNull())
        .groupBy(*keys, order_col)
        .agg(F.avg("mean").alias("mean"))
    )
    small_groups, large_groups = skew.split_by_group_size(
        materialise(versions), keys, task_rows
    )
    lagged = skew.with_lag_in_small_groups(small_groups, keys, order_col, "mean")
    if large_groups is not None:
        lagged = lagged.unionByName(
            skew.with_lag(large_groups, keys, order_col, "mean", task_rows)
        )
    return (
        lagged.filter(F.col("previous").isNotNull())
        .withColumn(
            "size", F.abs(F.round(F.col("mean") - F.col("previous"), _REVISION_DIGITS))
        )
        .groupBy("model_id", "site_id")
        .agg(
            F.count("*").alias("n_revisions"),
            F.avg("size").alias("mean_abs_revision"),
            F.max("size").alias("max_abs_revision"),
        )
    )
