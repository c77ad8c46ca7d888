"""Bloom time series analysis: state transitions, episodes, seasonal summaries and observation outages.

Labels are first aggregated to one state per site and day, so each site's window partition has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tarncast.functions.dates import day_of


def _site_time_window() -> WindowSpec:
    return Window.partitionBy("site_id").orderBy("datetime")


def daily_states(targets: DataFrame) -> DataFrame:
    """Compute `state` per site and observed day, with `previous_state` and `previous_date` from the prior observed day.

    The state is 1 if any label that day, at any time or depth, is 1.
    """
    return (
        targets.filter(F.col("y").isNotNull())
        .groupBy("site_id", day_of("datetime").alias("datetime"))
        .agg(F.max("y").alias("state"))
        .withColumn("previous_state", F.lag("state").over(_site_time_window()))
        .withColumn("previous_date", F.lag("datetime").over(_site_time_window()))
    )


def transitions(targets: DataFrame) -> DataFrame:
    """Return the days whose state differs from the previous observed day's, labelled `onset` or `clearing`."""
    transition = (
        F.when(F.col("state") == 1, "onset").otherwise("clearing").alias("transition")
    )
    changes = daily_states(targets).filter(F.col("state") != F.col("previous_state"))
    return changes.select("site_id", "datetime", transition, "previous_date")


def find_bloom_episodes(targets: DataFrame) -> DataFrame:
    """Return one row per episode of consecutive observed bloom days. Unobserved days do not end an episode."""
    return (
        daily_states(targets)
        .withColumn(
            "clear_days_so_far", F.sum(1 - F.col("state")).over(_site_time_window())
        )
        .withColumn("next_date", F.lead("datetime").over(_site_time_window()))
        .filter(F.col("state") == 1)
        .groupBy("site_id", "clear_days_so_far")
        .agg(
            F.min("datetime").alias("start_date"),
            F.max("datetime").alias("end_date"),
            (F.datediff(F.max("datetime"), F.min("datetime")) + 1).alias("length_days"),
            F.count("*").alias("n_observed"),
            F.max_by("next_date", "datetime").alias("cleared_on"),
        )
        .drop("clear_days_so_far")
    )


def summarize_seasons(targets: DataFrame) -> DataFrame:
    """Count observed days, bloom days and onsets, and find the first and last bloom day, per site and labelled year."""
    bloom_day = F.when(F.col("state") == 1, F.col("datetime"))
    return (
        daily_states(targets)
        .groupBy("site_id", F.year("datetime").alias("year"))
        .agg(
            F.count("*").alias("n_observed"),
            F.count(bloom_day).alias("n_bloom_days"),
            F.count_if(F.col("state") > F.col("previous_state")).alias("n_onsets"),
            F.min(bloom_day).alias("first_bloom"),
            F.max(bloom_day).alias("last_bloom"),
        )
    )


def find_outages(
    targets: DataFrame, min_days: int = 14, factor: float = 4.0
) -> DataFrame:
    """Find gaps between observed days that exceed both `min_days` and `factor` times the site's median gap.

    `state_changed` indicates that a bloom started or ended during the outage.
    """
    gap_days = F.col("gap_days")
    return (
        daily_states(targets)
        .withColumn("gap_days", F.datediff("datetime", "previous_date"))
        .withColumn(
            "usual_gap_days", F.median(gap_days).over(Window.partitionBy("site_id"))
        )
        .filter((gap_days > min_days) & (gap_days > factor * F.col("usual_gap_days")))
        .select(
            "site_id",
            F.col("previous_date").alias("last_seen"),
            F.col("datetime").alias("seen_again"),
            gap_days,
            "usual_gap_days",
            (F.col("state") != F.col("previous_state")).alias("state_changed"),
        )
    )
