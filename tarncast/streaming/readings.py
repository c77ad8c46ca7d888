"""Live tables built from the stream of new, corrected and withdrawn readings.

For each reading, the update with the highest `update_id` takes precedence, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.dates import day_of
from tarncast.functions.values import binary_label, weighted_mean
from tarncast.operators.episodes import transitions
from tarncast.operators.keys import build_time_range_predicate
from tarncast.operators.observations import READING_KEY, series
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.sources.feeds import Feed
from tarncast.sources.inputs import Inputs
from tarncast.sources.keyed_table import NUM_BUCKETS
from tarncast.streaming.live_table import LiveTable, Summary
from tarncast.verification.pairing import select_published_forecasts, scored_pairs


def latest_readings(inputs: Inputs, folder: str) -> LiveTable:
    """Build a live table of each reading's latest version and version count, excluding withdrawn readings."""

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        readings = versions.groupBy(*READING_KEY).agg(
            F.max("update_id").alias("update_id"),
            _latest_update_value("observation").alias("observation"),
            F.count("*").alias("n_versions"),
            F.min("received_at").alias("first_received"),
            _latest_update_value("withdrawn").alias("withdrawn"),
        )
        return readings.filter(~F.col("withdrawn")).drop("withdrawn")

    # Store every distinct update, so that a redelivered update is deduplicated instead of counted as a new version.
    return LiveTable(
        inputs.follow("observation_updates"),
        folder,
        keys=[*READING_KEY, "update_id"],
        time="datetime",
        aggregates={
            name: F.min(name) for name in ("observation", "received_at", "withdrawn")
        },
        summary=Summary(get_latest_versions, READING_KEY),
    )


def forecast_scores(inputs: Inputs, folder: str) -> LiveTable:
    """Build a live table of the mean CRPS per model, site and valid day, scored against the current labels.

    A site-day is rescored whenever one of its labels arrives or changes, and whenever a forecast for it is
    stored. The latter requires forecasts in Parquet, since only those can be streamed.
    """

    def compute_daily_scores(labels: DataFrame) -> DataFrame:
        targets = labels.filter(F.col("y").isNotNull()).withColumn(
            "datetime", F.col("observed_at")
        )
        forecasts = select_published_forecasts(inputs.forecast_summaries).filter(
            build_time_range_predicate(targets, "datetime")
        )
        by_day = scored_pairs(forecasts, targets).groupBy(
            "model_id", "site_id", day_of("datetime").alias("datetime")
        )
        return by_day.agg(
            F.sum("weight").alias("n"), weighted_mean("crps").alias("mean_crps")
        )

    updates = inputs.follow("observation_updates").map(series)
    if inputs.can_follow("baseline_summaries"):
        # Treat a forecast as an update with a null `update_id`: it affects no label, but marks its day as changed.
        forecast_updates = inputs.follow("baseline_summaries").map(
            lambda df: select_published_forecasts(df).select(*SITE_DAY_KEY)
        )
        updates = updates.union(forecast_updates)
    return _build_live_label_table(
        updates, folder, Summary(compute_daily_scores, SITE_DAY_KEY, ["model_id"])
    )


def bloom_transitions(
    inputs: Inputs, folder: str, buckets: int = NUM_BUCKETS
) -> LiveTable:
    """Build a live table of bloom onsets and clearings per site, retracting any that a later correction invalidates."""
    updates = inputs.follow("observation_updates").map(series)
    return _build_live_label_table(
        updates,
        folder,
        Summary(transitions, ["site_id"], ["datetime"], buckets=buckets),
    )


def _latest_update_value(column: str) -> Column:
    return F.max_by(column, "update_id")


def _build_live_label_table(updates: Feed, folder: str, summary: Summary) -> LiveTable:
    """Build a live table of each target's latest label, which is null if withdrawn or neither 0 nor 1."""
    label = F.when(~F.col("withdrawn"), binary_label("observation"))
    columns = {
        "observed_at": F.col("datetime"),
        "datetime": day_of("datetime"),
        "y": label,
    }
    return LiveTable(
        updates.map(lambda df: df.withColumns(columns)),
        folder,
        keys=[*SITE_DAY_KEY, "observed_at", "depth_m"],
        time="datetime",
        aggregates={"update_id": F.max("update_id"), "y": _latest_update_value("y")},
        summary=summary,
    )
