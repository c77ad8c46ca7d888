"""Backtest job: fit once on data before a cutoff, run the ensemble for each issue date and save all members.

The output directory contains `models` (the fit and status of each site) and `members` (partitioned by issue
date). After each write, a marker file records the run ID. A resumed run uses these markers to distinguish
its own completed output from partial writes and from the output of earlier runs.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import get_issue_weather, simulate
from tarncast.jobs.site_models import fit_every_site
from tarncast.models.newton import OK
from tarncast.models.site_fits import load_models
from tarncast.operators.weather import flag_high_radiation
from tarncast.settings import (
    BACKTEST_CUTOFF,
    BACKTEST_ISSUE_DATES,
    BLOOM,
    DEFAULT_SEED,
    STANDARD_DESIGN,
    EnsembleDesign,
)
from tarncast.sources import archives, files
from tarncast.sources.inputs import Inputs
from tarncast.sources.schemas import BACKTEST_MEMBERS

logger = logging.getLogger(__name__)

_RUN_MARKER = "_RUN"


class Backtest(NamedTuple):
    """Saved ensemble members for the requested issue dates, and the status of each site without a usable fit."""

    members: DataFrame
    unfitted_sites: DataFrame


def run_backtest(
    inputs: Inputs,
    output_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    issue_dates: Sequence[date] = BACKTEST_ISSUE_DATES,
    seed: int = DEFAULT_SEED,
    *,
    resume: bool = False,
    dates_per_write: int = 64,
    design: EnsembleDesign = STANDARD_DESIGN,
    variable: str = BLOOM,
) -> Backtest:
    """Run the backtest, skipping members without weather data and preserving other issue dates in the archive.

    With `resume`, stored models are reused and completed issue dates are skipped; the settings must match
    those of the interrupted run. Progress is checkpointed after every `dates_per_write` issue dates.
    """
    spark = inputs.spark
    models_path = f"{output_dir}/models"
    members_path = f"{output_dir}/members"
    settings_hash = hashlib.sha256(
        repr((cutoff, seed, design, variable)).encode()
    ).hexdigest()[:16]
    models_folder = files.Folder(spark, models_path)
    run_id = _find_resumable_run(models_folder, settings_hash) if resume else None
    if run_id is None:
        run_id = f"{_RUN_MARKER}-{settings_hash}-{uuid.uuid4().hex}"
        features = flag_high_radiation(inputs.daily_features, design.high_radiation)
        files.write_table(
            fit_every_site(
                inputs.replace(daily_features=features), None, cutoff, variable
            ),
            models_path,
        )
        models_folder.touch(run_id)
    models = load_models(spark, models_path)

    pending_dates = sorted(
        set(issue_dates)
        - archives.get_completed_issue_dates(spark, members_path, run_id)
    )
    for batch_dates in batched(pending_dates, dates_per_write):
        weather = get_issue_weather(inputs.weather_runs, batch_dates, design)
        members = simulate(
            weather, models, seed, design, gather_by="reference_datetime"
        )
        members = members.withColumn("variable", F.lit(variable)).select(
            *BACKTEST_MEMBERS.names
        )
        archives.overwrite_issue_dates(members, members_path, batch_dates, run_id)
        logger.info(
            "saved the members of %d issue dates, up to %s",
            len(batch_dates),
            batch_dates[-1],
        )

    return Backtest(
        archives.read_members(spark, members_path, BACKTEST_MEMBERS, issue_dates),
        models.filter(F.col("status") != OK).select("site_id", "n", "status"),
    )


def _find_resumable_run(models_folder: files.Folder, settings_hash: str) -> str | None:
    """Return the run ID of the stored models, if any. Raise ValueError if that run used different settings."""
    run_id = next(iter(models_folder.find(f"{_RUN_MARKER}-*")), None)
    if run_id is not None and not run_id.startswith(f"{_RUN_MARKER}-{settings_hash}-"):
        raise ValueError(
            "cannot resume: the stored fits belong to a run with another cutoff, seed, design or variable"
        )
    return run_id
