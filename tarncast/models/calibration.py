"""Calibration of published probabilities: logistic recalibration, isotonic regression and baseline blending."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.dates import day_of, horizon_days, time_literal
from tarncast.functions.losses import brier_score
from tarncast.functions.values import clamp, inverse_logit, sum_where, weighted_mean
from tarncast.models.large_fits import fit_groups_of_any_size
from tarncast.models.samples import linear_predictor, with_terms
from tarncast.operators.skew import TASK_ROWS, SkewAwareLookup, assign_ordered_slices
from tarncast.settings import BASELINES
from tarncast.sources.workspace import materialise
from tarncast.verification.pairing import count_pairs, build_labelled_pairs

_BLOCK_SCHEMA = "model_id string, slice int, first_slice int, last_slice int, p double, n bigint, n_events bigint"
_SLICES_PER_MERGE = 64

# Forecasts closer than this are treated as equal; the difference is rounding error from the averaging order.
_FORECAST_TOLERANCE = 1e-14


def fit_logistic_recalibration(
    pairs: DataFrame, split_date: date, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Fit a logistic regression of outcome on probability per model, and compare Brier scores with and without it.

    Trains on days before `split_date` and evaluates on the rest. `pairs` comes from `build_probability_pairs`.
    The coefficients and `brier_after` are null if there is no unique finite maximum.
    """
    is_train, coef = F.col("is_early"), F.col("coef")
    split_flag = (F.col("datetime") < time_literal(split_date)).alias("is_early")
    pair_counts = materialise(count_pairs(pairs, ["model_id", split_flag, "p"]))
    fits = fit_groups_of_any_size(
        with_terms(pair_counts.where(is_train), ["p"]), ["model_id"], "p", 2, task_rows
    )
    return (
        SkewAwareLookup(fits, "model_id")
        .attach(pair_counts, "left")
        .groupBy("model_id")
        .agg(
            sum_where(is_train, "n").alias("n_train"),
            sum_where(~is_train, "n").alias("n_test"),
            F.max(coef[0]).alias("intercept"),
            F.max(coef[1]).alias("slope"),
            brier_score(F.when(~is_train, F.col("p"))).alias("brier_before"),
            brier_score(
                F.when(~is_train, inverse_logit(linear_predictor(coef, ["p"])))
            ).alias("brier_after"),
        )
    )


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks, each keyed by its minimum `p`, until their event rates are strictly increasing."""
    blocks = blocks.sort_values("p")
    n = blocks["n"].to_numpy()
    n_events = blocks["n_events"].to_numpy()
    starts = np.arange(len(blocks))
    # Pool entire non-increasing runs in vectorised passes while each pass removes more than 10% of the blocks.
    while len(
        run_starts := np.flatnonzero(np.diff(n_events / n, prepend=-1) > 0)
    ) < 0.9 * len(n):
        n = np.add.reduceat(n, run_starts)
        n_events = np.add.reduceat(n_events, run_starts)
        starts = starts[run_starts]
    pooled: list[tuple[int, int, int]] = []
    for start, size, events in zip(starts.tolist(), n.tolist(), n_events.tolist()):
        while pooled and pooled[-1][2] * size >= events * pooled[-1][1]:
            start, prev_size, prev_events = pooled.pop()
            size = size + prev_size
            events = events + prev_events
        pooled.append((start, size, events))
    starts, n, n_events = np.array(pooled).T
    last_slice = np.maximum.reduceat(blocks["last_slice"].to_numpy(), starts)
    return blocks.iloc[starts].assign(n=n, n_events=n_events, last_slice=last_slice)


def fit_isotonic_calibration(pairs: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Compute `calibrated`, the non-decreasing least-squares fit to the outcomes, per model and distinct probability.

    Adjacent violators can be pooled in any order, so each slice of a model's probabilities is pooled
    independently and the few remaining blocks are merged in a tree reduction. The result is exact.
    """
    slice_key = ["model_id", "slice"]
    pair_counts, n_slices = assign_ordered_slices(
        count_pairs(pairs, ["model_id", "p"]), ["model_id"], "p", task_rows
    )

    def pool_by_slice(df: DataFrame) -> DataFrame:
        return df.groupBy(*slice_key).applyInPandas(
            _pool_adjacent_violators, _BLOCK_SCHEMA
        )

    blocks = pool_by_slice(
        pair_counts.withColumns(
            {"first_slice": F.col("slice"), "last_slice": F.col("slice")}
        )
    )
    while n_slices > 1:
        blocks = pool_by_slice(
            blocks.withColumn(
                "slice", F.floor(F.col("slice") / _SLICES_PER_MERGE).cast("int")
            )
        )
        n_slices = math.ceil(n_slices / _SLICES_PER_MERGE)

    # Replicate each block to every slice it spans and sort it just before its rows, then forward-fill its rate.
    block_rates = blocks.select(
        "model_id",
        F.explode(F.sequence("first_slice", "last_slice")).alias("slice"),
        "p",
        (F.col("n_events") / F.col("n")).alias("rate"),
    )
    fill_window = Window.partitionBy(*slice_key).orderBy("p", F.col("rate").isNull())
    return (
        pair_counts.unionByName(block_rates, allowMissingColumns=True)
        .withColumn("calibrated", F.max("rate").over(fill_window))
        .where(F.col("rate").isNull())
        .select("model_id", "p", "n", "n_events", "calibrated")
    )


def fit_blend_weights(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the persistence weight that minimises the Brier score of a blend with climatology, per horizon.

    Also returns the scores of the blend and both baselines. The error is quadratic in the weight, so a single
    aggregation is enough. Ties resolve to a weight of 0.
    """
    climatology, persistence = (
        clamp(F.avg(F.when(F.col("model_id") == model, F.col("mean"))))
        for model in BASELINES
    )
    baseline_forecasts = (
        forecasts.where(F.col("model_id").isin(*BASELINES))
        .groupBy(
            "site_id",
            day_of("reference_datetime").alias("reference_datetime"),
            "datetime",
        )
        .agg(climatology.alias("climatology"), persistence.alias("persistence"))
        .dropna()
    )
    residual = F.col("y") - F.col("climatology")
    raw_difference = F.col("persistence") - F.col("climatology")
    difference = F.when(
        F.abs(raw_difference) > _FORECAST_TOLERANCE, raw_difference
    ).otherwise(0.0)
    weight = F.col("weight")
    brier_blend = F.col("brier_climatology") + weight * (
        weight * F.col("gap_square") - 2 * F.col("gap_miss")
    )
    return (
        build_labelled_pairs(baseline_forecasts, targets)
        .groupBy(horizon_days().alias("horizon"))
        .agg(
            F.sum("weight").alias("n"),
            weighted_mean(difference * difference).alias("gap_square"),
            weighted_mean(difference * residual).alias("gap_miss"),
            weighted_mean(F.pow(F.col("y") - F.col("persistence"), 2)).alias(
                "brier_persistence"
            ),
            weighted_mean(residual * residual).alias("brier_climatology"),
        )
        .withColumn(
            "weight",
            F.coalesce(clamp(F.try_divide("gap_miss", "gap_square")), F.lit(0.0)),
        )
        .withColumn("brier_blend", F.greatest(brier_blend, F.lit(0.0)))
        .select(
            "horizon",
            "n",
            "weight",
            "brier_blend",
            "brier_persistence",
            "brier_climatology",
        )
    )
