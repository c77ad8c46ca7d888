"""Tests for the version history of readings and the point-in-time correctness of replays."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import get_issue_weather, simulate
from tarncast.jobs import readings
from tarncast.jobs.replay import _build_point_in_time_training_days
from tarncast.operators import versions
from tarncast.settings import BLOOM
from tarncast.sources.inputs import Inputs
from tarncast.sources.keyed_table import KeyedTable
from tarncast.sources.schemas import OBSERVATION_UPDATES, OBSERVATIONS
from tests.stored import fingerprint, count_shuffled_rows
from tests.tables import make_df

ISSUED, LATER = date(2025, 7, 2), date(2026, 2, 1)


def test_valid_to_is_correct_when_versions_span_update_id_ranges(spark):
    rng, day = random.Random(0), datetime(2025, 1, 1)
    arrival_times = {
        20_000 * n: day + timedelta(n + rng.randrange(9)) for n in range(60)
    }
    rows = [
        (update_id, received_at, day, "a", None, "v", 1.0, False)
        for update_id, received_at in arrival_times.items()
    ]
    updates_df = make_df(spark, rows, OBSERVATION_UPDATES)
    versions_df = versions.with_updates(
        versions.build_initial_versions(make_df(spark, [], OBSERVATIONS)), updates_df
    )
    end_times = {
        update_id: min(
            (ts for other_id, ts in arrival_times.items() if other_id > update_id),
            default=None,
        )
        for update_id in arrival_times
    }
    expected = {
        update_id: end
        for update_id, end in end_times.items()
        if end is None or arrival_times[update_id] < end
    }
    assert dict(versions_df.select("update_id", "valid_to").collect()) == expected


def make_inputs_with_sparse_corrections(spark) -> Inputs:
    """Build inputs for one site with labels of 0 at 100 depths on 200 days of 2024, with 20 labels corrected to 1."""
    datetime_expr = (
        "CAST(date_add('2024-01-01', int(id % 200)) AS timestamp_ntz) AS datetime"
    )
    key_exprs = [
        datetime_expr,
        "'a' AS site_id",
        "double(id DIV 200) AS depth_m",
        f"'{BLOOM}' AS variable",
    ]
    update_exprs = ["id AS update_id", "TIMESTAMP_NTZ '2025-01-01' AS received_at"]
    feature_exprs = [
        f"1 AS {name}"
        for name in (
            "air_temperature",
            "shortwave",
            "longwave",
            "cumul_wind",
            "high_rad",
        )
    ]
    return Inputs(
        spark,
        observations=spark.range(20_000).selectExpr(*key_exprs, "0D AS observation"),
        observation_updates=spark.range(20).selectExpr(
            *update_exprs, *key_exprs, "1D AS observation", "false AS withdrawn"
        ),
        daily_features=spark.range(200).selectExpr(*key_exprs[:2], *feature_exprs),
    )


def test_replay_sorts_versions_only_for_corrected_labels(spark):
    def build_training_days(session):
        issues_df = session.range(1).select(
            F.lit("a").alias("site_id"), F.lit(ISSUED).alias("reference_datetime")
        )
        return _build_point_in_time_training_days(
            make_inputs_with_sparse_corrections(session), issues_df
        )

    assert build_training_days(spark).agg(
        F.count("*"), F.sum("n"), F.sum("n_events")
    ).first() == (200, 20_000, 20)
    assert count_shuffled_rows(spark, build_training_days) < 2 * 20_000


def test_history_read_does_not_shuffle_uncorrected_rows(spark, tmp_path):
    history_df = readings.record_versions(
        make_inputs_with_sparse_corrections(spark), str(tmp_path)
    )
    assert history_df.agg(
        F.count("*"), F.count("valid_from"), F.count("valid_to")
    ).first() == (20_020, 20, 20)
    assert (
        count_shuffled_rows(
            spark,
            lambda session: KeyedTable.open(
                session, f"{tmp_path}/reading_history"
            ).read(),
        )
        < 1000
    )
