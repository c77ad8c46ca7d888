"""Queries on water observations, sites and the training data derived from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.jobs import readings
from tarncast.jobs.verify import Verification
from tarncast.operators import episodes, observations, quality, sites, training
from tarncast.plans.common import open_inputs
from tarncast.settings import BACKTEST_CUTOFF
from tarncast.sources.csv_files import read_csv
from tarncast.sources.schemas import OBSERVATIONS
from tarncast.sources.workspace import new_temp_path


def ingest_observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw observation CSV lines and return parsed valid rows plus quarantined rows with their error status."""
    ingested = readings.ingest_lines(
        open_inputs(spark, data_dir), new_temp_path(spark, "ingest")
    )
    valid_rows = ingested.readings.select(
        "line_id", "file_name", F.lit("ok").alias("status"), *OBSERVATIONS.names
    )
    return valid_rows.unionByName(
        ingested.quarantine.drop("line"), allowMissingColumns=True
    )


def observation_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all observations as gzip CSV and read the bloom series back as a downstream consumer would."""
    export_path = readings.export_observations(
        open_inputs(spark, data_dir), new_temp_path(spark, "export")
    )
    return observations.series(read_csv(spark, OBSERVATIONS, export_path))


def merge_observation_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the stored observations month by month and return the result."""
    return readings.merge_updates(
        open_inputs(spark, data_dir), new_temp_path(spark, "merge")
    )


def observation_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each observation with its validity period (SCD Type 2)."""
    return readings.record_versions(
        open_inputs(spark, data_dir), new_temp_path(spark, "history")
    )


def update_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize observation latency per variable: days until first arrival and until the final correction."""
    return quality.summarize_arrival_delays(
        open_inputs(spark, data_dir).read("observation_updates")
    )


def export_heldout_targets(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Export the held-out verification targets to CSV and return the exported rows."""
    return Verification(
        open_inputs(spark, data_dir), new_temp_path(spark, "heldout"), cutoff=cutoff
    ).export_targets()


def bloom_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one binary bloom label per site, timestamp and depth."""
    return observations.build_binary_targets(open_inputs(spark, data_dir).observations)


def observations_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the water observations to one column per variable."""
    return observations.pivot_observations(open_inputs(spark, data_dir).observations)


def infer_bloom_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bloom labels from chlorophyll and flag labels that conflict with it as disputed."""
    return readings.infer_labels(
        open_inputs(spark, data_dir), new_temp_path(spark, "labels")
    )


def observation_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys and flag those with conflicting values."""
    return observations.find_duplicate_keys(open_inputs(spark, data_dir).observations)


def bloom_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and duration of each bloom episode per site."""
    return episodes.find_bloom_episodes(bloom_targets(spark, data_dir))


def bloom_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bloom season's start, end and bloom prevalence per site and year."""
    return episodes.summarize_seasons(bloom_targets(spark, data_dir))


def sampling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in bloom labels that are much longer than the site's usual sampling interval."""
    return episodes.find_outages(bloom_targets(spark, data_dir))


def site_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all known sites with their name, depth and available inputs."""
    inputs = open_inputs(spark, data_dir)
    return sites.build_site_inventory(
        inputs.observations, inputs.weather_history, inputs.weather_runs, inputs.sites
    )


def limit_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bloom observations for the first two sites ordered by ID."""
    blooms = observations.series(open_inputs(spark, data_dir).observations)
    return sites.first_sites(blooms.select(*observations.TARGET_KEY, "observation"), 2)


def training_table(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return rows with a bloom label and complete weather; `held_out` flags those excluded from backtest training."""
    inputs = open_inputs(spark, data_dir)
    training_rows = training.build_training_rows(
        inputs.observations, inputs.daily_features
    )
    return training_rows.withColumn("held_out", F.col("datetime") >= cutoff)


def training_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bloom labels dropped from training, by site and reason."""
    return training.count_filter_outcomes(
        bloom_targets(spark, data_dir), open_inputs(spark, data_dir).daily_features
    )
