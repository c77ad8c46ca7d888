"""Fit models for all sites, and incrementally update a stored model table by refitting only changed sites."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.jobs.readings import apply_updates, get_or_create_reading_table
from tarncast.models.site_fits import fit_sites, fill_missing_models
from tarncast.operators.observations import series
from tarncast.operators.sites import get_target_sites
from tarncast.operators.skew import SkewAwareLookup
from tarncast.operators.training import build_training_days
from tarncast.settings import BLOOM, TRAINING_START
from tarncast.sources.files import write_and_reload_table
from tarncast.sources.inputs import Inputs
from tarncast.sources.keyed_table import KeyedTable


def fit_every_site(
    inputs: Inputs,
    start: date | None = TRAINING_START,
    before: date | None = None,
    variable: str = BLOOM,
) -> DataFrame:
    """Fit models on the given period and return one row for every site with readings of the variable."""
    observations = inputs.observations
    training_days = build_training_days(
        observations, inputs.daily_features, start, before, variable
    )
    return fill_missing_models(
        get_target_sites(observations, variable), fit_sites(training_days)
    )


def store_models(
    inputs: Inputs,
    output_dir: str,
    start: date | None = TRAINING_START,
    before: date | None = None,
    variable: str = BLOOM,
) -> DataFrame:
    """Fit every site, write the `models` table read by `load_models`, and return the reloaded table."""
    return write_and_reload_table(
        fit_every_site(inputs, start, before, variable), f"{output_dir}/models"
    )


def refit_changed_sites(inputs: Inputs, output_dir: str, batch_id: str) -> DataFrame:
    """Merge a batch of updates into the `readings` table, then refit the affected sites in `current_models`.

    The first run initialises both tables from the observations. Models are inserted for new sites and deleted for
    sites with no remaining target readings. Returns the current models, with `refitted` flagging the affected sites.
    """
    initial_models = fit_every_site(inputs)
    model_table = KeyedTable.shaped_like(
        initial_models, f"{output_dir}/current_models", ["site_id"]
    )
    model_table.start_with(initial_models)

    reading_table = get_or_create_reading_table(inputs, output_dir)
    updates = inputs.read("observation_updates")
    apply_updates(reading_table, batch_id, updates)
    affected_sites = SkewAwareLookup(get_target_sites(updates), "site_id")
    affected_inputs = inputs.replace(
        observations=affected_sites.select(series(reading_table.read())),
        daily_features=affected_sites.select(inputs.daily_features),
    )
    model_table.replace_groups(
        batch_id, affected_sites.table, fit_every_site(affected_inputs)
    )

    refit_flags = affected_sites.table.withColumn("refitted", F.lit(True))
    return (
        model_table.read()
        .join(refit_flags, "site_id", "left")
        .fillna(False, ["refitted"])
    )
