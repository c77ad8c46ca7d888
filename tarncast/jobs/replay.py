"""Replay the daily job for past issue dates, using only the readings available as of noon on each date.

Unlike the backtest, this refits for every issue date and prevents data leakage from late or corrected readings. The
output directory contains `models` and `members`, both partitioned by issue date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import (
    FORECAST_DAY_KEY,
    SITE_ISSUE_KEY,
    get_issue_weather,
    simulate,
)
from tarncast.functions.dates import day_of
from tarncast.functions.values import binary_label, deterministic_mean
from tarncast.models.newton import OK
from tarncast.models.samples import repartition_by_site
from tarncast.models.site_fits import fit_sites, fill_missing_models
from tarncast.operators import coverage, training, versions
from tarncast.operators.keys import KeyBloomFilter, filter_time_range
from tarncast.operators.observations import TARGET_KEY, series
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.settings import DEFAULT_SEED, PREDICTORS, TRAINING_START
from tarncast.sources import archives, files
from tarncast.sources.inputs import Inputs
from tarncast.sources.workspace import materialise


class Replay(NamedTuple):
    """Saved models and ensemble members for the replayed issue dates."""

    models: DataFrame
    members: DataFrame

    @property
    def unfitted(self) -> DataFrame:
        """Each site and issue date without a usable fit, with its status."""
        return self.models.filter(F.col("status") != OK).select(
            *SITE_ISSUE_KEY, "n", "status"
        )

    @property
    def forecasts(self) -> DataFrame:
        """The ensemble mean for each day after the issue date, joined with its model's training statistics."""
        future_members = self.members.filter(
            F.col("datetime") > F.col("reference_datetime")
        ).dropna(subset="prediction")
        ensemble_means = future_members.groupBy(*FORECAST_DAY_KEY).agg(
            F.count("*").alias("n_members"),
            deterministic_mean("prediction").alias("prediction"),
        )
        training_stats = self.models.select(
            *SITE_ISSUE_KEY, F.col("n").alias("n_train"), "n_events", "sigma"
        )
        columns = [
            *FORECAST_DAY_KEY,
            "n_train",
            "n_events",
            "sigma",
            "n_members",
            "prediction",
        ]
        return ensemble_means.join(training_stats, list(SITE_ISSUE_KEY)).select(
            *columns
        )


def replay(
    inputs: Inputs,
    output_dir: str,
    issue_dates: Sequence[date] | None = None,
    seed: int = DEFAULT_SEED,
) -> Replay:
    """Replay the issue dates (default: all with a weather run). A rerun overwrites only the requested dates."""
    weather_runs = inputs.weather_runs
    selected_runs = (
        weather_runs
        if issue_dates is None
        else coverage.filter_runs_for_issue_dates(weather_runs, issue_dates)
    )
    issue_keys = materialise(
        selected_runs.select(
            "site_id", coverage.issue_date().alias("reference_datetime")
        ).distinct()
    )
    if issue_dates is None:
        issue_dates = sorted(
            day
            for (day,) in issue_keys.select("reference_datetime").distinct().collect()
        )

    def write_and_reload(df: DataFrame, table_name: str) -> DataFrame:
        archives.overwrite_issue_dates(
            df, f"{output_dir}/{table_name}", issue_dates, files.SUCCESS_MARKER
        )
        return archives.read_members(
            inputs.spark, f"{output_dir}/{table_name}", df.schema, issue_dates
        )

    models = fill_missing_models(
        issue_keys,
        fit_sites(
            _build_point_in_time_training_days(inputs, issue_keys), SITE_ISSUE_KEY
        ),
    )
    models = write_and_reload(models.hint("rebalance", "reference_datetime"), "models")
    members = simulate(
        get_issue_weather(weather_runs, issue_dates),
        models,
        seed,
        gather_by="reference_datetime",
    )
    return Replay(
        models,
        write_and_reload(
            members.select(*FORECAST_DAY_KEY, "parameter", "prediction"), "members"
        ),
    )


def _build_point_in_time_training_days(
    inputs: Inputs, issue_keys: DataFrame
) -> DataFrame:
    """Build the point-in-time training data for each site and issue date.

    Labels are pre-aggregated by day and validity interval before the join with issue dates. A site's row count is
    therefore bounded by the date range, regardless of its number of depths and corrections.
    """
    targets = training.filter_complete_targets(
        _build_label_history(inputs).withColumn("y", binary_label("observation"))
    )
    validity_bounds = [
        _first_noon_after("valid_from").alias("first_issue"),
        _first_noon_after("valid_to").alias("end_issue"),
    ]
    weather = training.filter_complete_weather(
        filter_time_range(inputs.daily_features, TRAINING_START)
    )
    label_counts = training.count_labels(
        targets, [*SITE_DAY_KEY, *validity_bounds]
    ).join(weather, list(SITE_DAY_KEY))

    issue_date = F.col("reference_datetime")
    end_issue = F.col("end_issue")
    is_available = (
        issue_date >= F.greatest("first_issue", F.date_add("datetime", 1))
    ) & (end_issue.isNull() | (issue_date < end_issue))
    grouped_days = (
        repartition_by_site(label_counts)
        .join(issue_keys, "site_id")
        .filter(is_available)
        .groupBy(*FORECAST_DAY_KEY, *PREDICTORS)
    )
    return grouped_days.agg(F.sum("n").alias("n"), F.sum("n_events").alias("n_events"))


def _build_label_history(inputs: Inputs) -> DataFrame:
    """Build the version history of the bloom labels. Most are never updated, so they can skip version ordering."""
    labels = series(filter_time_range(inputs.observations, TRAINING_START))
    updates = series(
        filter_time_range(inputs.read("observation_updates"), TRAINING_START)
    )
    update_filter = KeyBloomFilter(updates.select(*TARGET_KEY))
    updated_versions = versions.with_updates(
        versions.build_initial_versions(update_filter.candidates(labels)), updates
    )
    return versions.build_initial_versions(update_filter.others(labels)).unionByName(
        updated_versions
    )


def _first_noon_after(timestamp_column: str) -> Column:
    return day_of(F.col(timestamp_column) + F.expr("INTERVAL 12 HOURS"))
