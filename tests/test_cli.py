"""Test the command-line interface."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import tarncast
from tarncast.cli import main
from tarncast.plans.readings import bloom_targets

# Each command mapped to a path or glob pattern it should create under the output folder.
COMMANDS = {
    "catch-up 2026-01-30 --issue-date 2026-01-31 --members 5": "biological-2026-01-30-site_logit.csv",
    "backtest --issue-dates 2025-07-02 --members 5 --digits all --csv": "members.csv",
    "verify-backtest --last-day 2025-01-09 --members 5": "crps_by_horizon",
    "verify-archive": "crps_by_date",
    "export-targets": "conflicting_targets.csv",
    "publish --theme algae": "forecasts/file_name=algae-2025-07-02-flat.csv",
    "fit --variable Low_oxygen_binary": "models",
    "ingest": "quarantined_lines",
    "merge-updates": "readings/*-2026-01-*/*",
    "export-observations": "observations.csv.gz",
    "check-submissions": "offending_rows",
    "load-submissions --batch july": "submitted/*-july/*",
    "replay --issue-dates 2025-07-02": "members/reference_datetime=2025-07-02",
    "state-forecast --issue-dates 2025-07-02": "skipped_runs/reference_datetime=2025-07-02",
    "consensus": "model_weights",
    "infer-labels": "bloom_labels",
    "fill-weather": "filled_weather",
    "archive driver_forecast --batch first": "driver_forecast.parquet/run_date=2025-07-01/delivery=first~*",
    "extract-weather": "training_weather",
    "archive member_forecasts": "member_forecasts.parquet/reference_datetime=2025-07-02",
    "stream daily_weather": "daily_weather/totals/*/*",
    "query bloom_episodes": "bloom_episodes",
}


def test_unknown_table_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["fit", "--table", "weather=somewhere", "--output", "nowhere"])
    assert "TABLE=PATH" in capsys.readouterr().err
