"""Join forecasts to the targets they are scored against.

A forecast pairs with every target at its site and exact time; depth is not part of the join key. Both sides are
pre-aggregated before the join: targets are counted per label (0, 1 or null), and forecasts are deduplicated with
counts. Each forecast then matches at most three rows, each with a `weight` giving the number of pairs it represents.
If many distinct forecasts still share one join key, adaptive query execution splits the skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.dates import as_time, horizon_days
from tarncast.functions.normal import normal_crps
from tarncast.functions.values import clamp
from tarncast.operators.keys import filter_time_range
from tarncast.operators.skew import SkewAwareLookup
from tarncast.settings import (
    BACKTEST_CUTOFF,
    BACKTEST_END,
    BASELINES,
    BLOOM_PRODUCT,
    DAILY,
    Product,
)

_FORECAST_KEY = ("model_id", "site_id", "reference_datetime", "datetime")
_JOIN_KEY = ["site_id", "valid_time"]


def select_published_forecasts(
    summaries: DataFrame, product: Product = BLOOM_PRODUCT
) -> DataFrame:
    """Select all models' daily forecasts for a product: model, site, issue time, valid time, `mean` and `sd`."""
    filters = {
        "project_id": product.project_id,
        "duration": DAILY,
        "variable": product.variable,
    }
    for name, value in filters.items():
        summaries = summaries.filter(F.col(name) == value)
    return summaries.select(*_FORECAST_KEY, "mean", "sd")


def select_baseline_forecasts(
    summaries: DataFrame,
    first_day: date = BACKTEST_CUTOFF,
    last_day: date = BACKTEST_END,
    product: Product = BLOOM_PRODUCT,
) -> DataFrame:
    """Select baseline forecasts valid from midnight on `first_day` to midnight on `last_day`, inclusive."""
    baselines = select_published_forecasts(summaries, product).filter(
        F.col("model_id").isin(*BASELINES)
    )
    return filter_time_range(baselines, first_day, through=last_day)


def moments_to_forecasts(moments: DataFrame) -> DataFrame:
    """Convert ensemble moments to the `select_published_forecasts` schema plus `copies`, treating dates as midnight."""
    time_cols = {name: as_time(name) for name in ("reference_datetime", "datetime")}
    moment_cols = {"mean": F.col("mean_pred"), "sd": F.col("sd_pred")}
    return moments.withColumns(time_cols | moment_cols).select(
        *_FORECAST_KEY, "mean", "sd", F.lit(1).alias("copies")
    )


def deduplicate_with_counts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate forecasts and count occurrences in `copies`; a no-op if that column already exists."""
    if "copies" in forecasts.columns:
        return forecasts
    return forecasts.groupBy(*forecasts.columns).agg(F.count("*").alias("copies"))


def _with_valid_time(df: DataFrame) -> DataFrame:
    return df.withColumn("valid_time", as_time("datetime"))


def _build_weighted_pairs(
    forecasts: DataFrame, targets: DataFrame, how: str
) -> DataFrame:
    label_counts = (
        _with_valid_time(targets)
        .groupBy(*_JOIN_KEY, "y")
        .agg(F.count("*").alias("n_labels"))
    )
    return (
        _with_valid_time(deduplicate_with_counts(forecasts))
        .join(label_counts, _JOIN_KEY, how)
        .withColumn("weight", F.col("copies") * F.coalesce("n_labels", F.lit(1)))
        .drop("valid_time", "copies", "n_labels")
    )


def build_labelled_pairs(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Join forecasts to each non-null label `y` observed at their site and time, adding a pair `weight`."""
    return _build_weighted_pairs(
        forecasts, targets.filter(F.col("y").isNotNull()), "inner"
    )


def build_all_pairs(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Like `build_labelled_pairs`, but include unlabelled targets and keep unmatched forecasts once with a null `y`."""
    return _build_weighted_pairs(forecasts, targets, "left")


def with_crps(pairs: DataFrame) -> DataFrame:
    """Add `horizon`, and the `crps` of the normal distribution with the forecast's mean and sd."""
    return pairs.withColumns(
        {"horizon": horizon_days(), "crps": normal_crps("y", "mean", "sd")}
    )


def scored_pairs(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Score the weighted pairs for which the CRPS is defined."""
    return with_crps(
        build_labelled_pairs(
            forecasts.filter(F.col("mean").isNotNull() & (F.col("sd") >= 0)), targets
        )
    )


def score_each_target(
    forecasts: DataFrame, targets: DataFrame, **limits: int
) -> DataFrame:
    """Return one scored row per forecast and target, including depth; unmatched forecasts are kept once.

    Every row is preserved, so neither side can be pre-aggregated. `limits` is passed to `SkewAwareLookup`, which
    spreads out join keys that are skewed on either side. Each input is scanned once.
    """
    lookup = SkewAwareLookup(
        _with_valid_time(targets).select(*_JOIN_KEY, "depth_m", "y"),
        *_JOIN_KEY,
        **limits,
    )
    return with_crps(lookup.attach_all(_with_valid_time(forecasts)).drop("valid_time"))


def as_probabilities(forecasts: DataFrame) -> DataFrame:
    """Drop forecasts with a null mean, then add `horizon` and `p`, the mean clamped to [0, 1]."""
    return forecasts.filter(F.col("mean").isNotNull()).withColumns(
        {"horizon": horizon_days(), "p": clamp("mean")}
    )


def build_probability_pairs(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Build weighted pairs of a forecast probability `p` and a label `y`."""
    return build_labelled_pairs(as_probabilities(forecasts), targets)


def count_pairs(pairs: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return weighted counts per key of all pairs (`n`) and of those with label 1 (`n_events`)."""
    return pairs.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        F.sum(F.col("weight") * F.col("y")).alias("n_events"),
    )
