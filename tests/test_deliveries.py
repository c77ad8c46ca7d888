"""Test delivery writes, and the archive ledger under concurrent attempts or missing data files."""

from __future__ import annotations
from datetime import date, datetime

import pytest
from tarncast.sources import archives, deliveries, files, schemas
from tarncast.streaming import LIVE_TABLES
from tests.comparing import assert_same_rows
from tests.tables import DAY, make_df


def simulate_crash() -> None:
    raise ConnectionError("made up for the test")


def inject_before_rename(
    monkeypatch: pytest.MonkeyPatch, call_number: int, callback
) -> None:
    """Patch `Folder.rename` to invoke `callback` once, just before call `call_number` (1-based)."""
    original_rename, calls = files.Folder.rename, []

    def patched_rename(folder, name, new_name):
        calls.append(name)
        if len(calls) == call_number:
            callback()
        original_rename(folder, name, new_name)

    monkeypatch.setattr(files.Folder, "rename", patched_rename)


def make_interleaved_runs(spark, n_runs: int):
    """Build a weather DataFrame with interleaved run dates, duplicates, null values and a null run date."""
    run_dates = [None, *(date(2025, 1, 1) + day * DAY for day in range(n_runs - 1))]
    rows = [
        (datetime(2025, 3, 1), site, "air_temperature", value, 0, run_date)
        for site, value in (("a", 280.0), ("a", 280.0), ("", None), (None, 281.0))
        for run_date in run_dates
    ]
    return make_df(spark, rows, schemas.WEATHER_RUNS)


def test_delivery_write_avoids_sort_and_preserves_session_config(spark, tmp_path):
    runs_df = make_interleaved_runs(spark, 5)
    original_conf = spark.conf.getAll
    archives.add_weather_runs(runs_df, str(tmp_path), "only")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and ") Sort" not in plan
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("n_runs", [5, 100])
def test_edge_case_rows_round_trip_with_one_file_per_run_regardless_of_runs_per_task(
    spark, tmp_path, n_runs
):
    runs_df = make_interleaved_runs(spark, n_runs)
    archives.add_weather_runs(runs_df, str(tmp_path), "only")
    assert len(list(tmp_path.glob("run_date=*/delivery=*/*.parquet"))) == n_runs
    assert_same_rows(
        deliveries.read(spark, str(tmp_path), schemas.WEATHER_RUNS), runs_df.fillna("")
    )
