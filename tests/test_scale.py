"""Tests for physical query plans and for code paths that only run on large or skewed inputs."""

from __future__ import annotations

import re
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tarncast.jobs import weather as weather_jobs
from tarncast.models.diagnostics import compute_residuals
from tarncast.operators import training
from tarncast.operators.gaps import fill_gaps
from tarncast.operators.observations import build_binary_targets, series
from tarncast.operators.skew import SkewAwareLookup, assign_ordered_slices
from tarncast.operators.weather import daily_means, history_features
from tarncast.plans import get_query_catalogue
from tarncast.session import TUNING_CONFIG
from tarncast.settings import BLOOM, WEATHER_VARIABLES
from tarncast.sources.inputs import Inputs
from tarncast.sources.keyed_table import KeyedTable
from tarncast.sources.workspace import materialise
from tarncast.verification import pairing
from tests.comparing import assert_same_rows

NUM_ROWS = 30_000


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with auto-broadcast disabled and skew thresholds that a few thousand rows exceed."""
    session = spark.newSession()
    settings = TUNING_CONFIG | {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_skewed_df(spark) -> DataFrame:
    """Build a DataFrame with a single timestamp and a third of its rows at one site."""
    site = F.when(F.col("id") % 3 == 0, "dense").otherwise(
        (F.col("id") % 3000).cast("string")
    )
    timestamp = F.lit(datetime(2025, 7, 2).isoformat()).cast("timestamp_ntz")
    return spark.range(0, NUM_ROWS, numPartitions=12).select(
        "id", site.alias("site_id"), timestamp.alias("datetime")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_spreads_duplicate_rows_across_partitions(cramped, capsys, how):
    duplicates_df = make_skewed_df(cramped).drop("id")
    lookup_df = (
        duplicates_df.select("site_id")
        .distinct()
        .filter("site_id > '2'")
        .withColumn("label", F.upper("site_id"))
    )
    salted_df = SkewAwareLookup(
        lookup_df, "site_id", broadcast_bytes=0, task_rows=500
    ).attach(duplicates_df, how)
    assert_same_rows(salted_df, duplicates_df.join(lookup_df, "site_id", how))
    assert max_partition_size(salted_df) < NUM_ROWS / 6
    assert "hashpartitioning" not in get_query_plan(
        SkewAwareLookup(lookup_df, "site_id").attach(duplicates_df, how), capsys
    )


@pytest.mark.parametrize("crowd", ["forecasts", "depths"])
def test_scoring_splits_a_skewed_join_key_on_either_side(cramped, crowd):
    skewed_df = make_skewed_df(cramped)
    deduplicated_df = skewed_df.groupBy("site_id", "datetime").agg(
        F.min("id").alias("id")
    )
    forecasts_df, targets_df = (
        (skewed_df, deduplicated_df)
        if crowd == "forecasts"
        else (deduplicated_df, skewed_df)
    )
    forecasts_df = forecasts_df.selectExpr(
        "*", "sin(id) AS mean", "0.1D AS sd", "datetime AS reference_datetime"
    )
    targets_df = targets_df.withColumns({"depth_m": F.col("id") / 7, "y": F.lit(1)})
    for score in (
        partial(pairing.score_each_target, broadcast_bytes=0, task_rows=500),
        pairing.scored_pairs,
    ):
        partition_sizes = (
            score(forecasts_df, targets_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .value_counts()
        )
        assert max(partition_sizes.field("counts").to_pylist()) < NUM_ROWS / 6


def test_duplicate_forecasts_and_depths_aggregate_to_one_weighted_pair(spark):
    hot_site_df = make_skewed_df(spark).filter("site_id = 'dense'")
    duplicates_df = hot_site_df.drop("id").withColumn("mean", F.lit(0.5))
    assert pairing.build_labelled_pairs(
        duplicates_df, hot_site_df.withColumn("y", F.lit(1))
    ).select("weight").collect() == [(NUM_ROWS**2 / 9,)]


def test_site_with_many_depths_is_aggregated_for_fitting_and_split_across_join_tasks(
    cramped,
):
    columns = {
        "depth_m": F.col("id") / 7,
        "variable": F.lit(BLOOM),
        "observation": F.lit(1.0),
    }
    # Materialise first, or the optimiser would constant-fold the single date out of the join keys.
    readings_df = materialise(make_skewed_df(cramped).withColumns(columns))
    variables = F.explode(F.lit(list(WEATHER_VARIABLES.values()))).alias("variable")
    weather_df = history_features(
        make_skewed_df(cramped).select("*", variables, F.lit(1.0).alias("prediction"))
    )
    assert training.build_training_days(readings_df, weather_df).filter(
        "site_id = 'dense'"
    ).select("n").collect() == [(NUM_ROWS / 3,)]
    days_df = training.build_training_days(readings_df, weather_df)
    targets_df = training.filter_complete_targets(build_binary_targets(readings_df))
    models_df = days_df.selectExpr(
        "site_id", "'ok' AS status", "array(0D, 0D, 0D, 0D) AS coef", "0.5D AS sigma"
    )
    for df in (
        training.build_training_rows(readings_df, weather_df),
        compute_residuals(targets_df, days_df, models_df),
    ):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
        assert (
            max(partition_ids.value_counts().field("counts").to_pylist()) < NUM_ROWS / 6
        )


def test_slices_are_bounded_and_ordered(spark):
    sliced_df, n_slices = assign_ordered_slices(
        make_skewed_df(spark), ["site_id"], "id", task_rows=2000
    )
    slice_stats = (
        sliced_df.filter("site_id = 'dense'")
        .groupBy("slice")
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .collect()
    )
    assert n_slices == 15
    assert max(row[3] for row in slice_stats) < 4000
    bounds = [bound for row in sorted(slice_stats) for bound in row[1:3]]
    assert bounds == sorted(bounds)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        ("bloom_targets", ["EqualTo(variable,Bloom_binary_mean)"]),
        ("backtest_coefficients", ["LessThan(datetime,2025-01-01T00:00)"] * 2),
        (
            "daily_forecast_members",
            [
                "EqualTo(run_date,2026-01-31)",
                "GreaterThanOrEqual(datetime,2022-07-06T00:00)",
            ],
        ),
        (
            "score_baselines",
            [
                "In(model_id, [climatology,persistenceRW])",
                "LessThanOrEqual(datetime,2026-01-01T00",
            ],
        ),
        ("weather_run_coverage", ["In(run_date, [2024-12-31,"]),
    ],
)
def test_filters_are_pushed_down_to_scans(spark, sample_dir, capsys, query, pushed):
    filters = "".join(
        re.findall(
            r"PushedFilters: .*",
            get_query_plan(get_query_catalogue()[query](spark, sample_dir), capsys),
        )
    )
    assert all(
        filters.count(condition) >= pushed.count(condition) for condition in pushed
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        ("history_daily_means", 1),
        ("observations_wide", 1),
        ("forecast_daily_features", 3),
        ("backtest_coefficients", 4),
        ("predictor_selection", 5),
        ("daily_forecast_members", 7),
        ("expected_forecast", 7),
    ],
)
def test_shuffle_count_is_bounded_with_auto_broadcast_disabled(
    cramped, sample_dir, capsys, query, shuffles
):
    plan = get_query_plan(get_query_catalogue()[query](cramped, sample_dir), capsys)
    assert plan.count("hashpartitioning(") <= shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


def test_notes_column_is_pruned(spark, sample_dir, capsys):
    assert "notes" not in get_query_plan(
        get_query_catalogue()["site_roster"](spark, sample_dir), capsys
    )


def test_read_matching_pushes_down_the_batch_time_range(spark, tmp_path, capsys):
    days_df = spark.range(100).select(
        F.date_add(F.lit(date(2025, 1, 1)), F.col("id").cast("int")).alias("day"), "id"
    )
    table = KeyedTable.shaped_like(days_df, str(tmp_path), ["day"], time="day")
    for batch_id in ("first", "second"):
        table.merge(batch_id, days_df)
    scans = re.findall(
        r"PushedFilters: .*",
        get_query_plan(
            table.read_matching(days_df.filter("id >= 90").select("day")), capsys
        ),
    )
    assert sum("GreaterThanOrEqual(day,2025-04-01)" in scan for scan in scans) >= 2


def make_daily_history(spark, n_sites: int) -> DataFrame:
    """Build ten weeks of weather history with one value per site per day."""
    return spark.range(70 * n_sites, numPartitions=5).selectExpr(
        "CAST(date_add(DATE '2024-01-01', CAST(id % 70 AS INT)) AS TIMESTAMP_NTZ) AS datetime",
        "CAST(id DIV 70 AS STRING) AS site_id",
        "IF(id < 70, 'snow', 'rain') AS variable",
        "CAST(id AS DOUBLE) AS prediction",
    )


def test_gap_filling_shuffles_one_record_per_series_per_week(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    filled_df = fill_gaps(daily_means(make_daily_history(session, 5), 3))
    assert len(filled_df.collect()) == 5 * 70
    node = filled_df._jdf.queryExecution().executedPlan()
    shuffle_record_counts = []
    while not node.children().isEmpty():
        if node.nodeName() == "Exchange":
            shuffle_record_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        node = node.children().head()
    assert shuffle_record_counts == [5 * 10, 5 * 10]


def test_gap_filling_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(weather_jobs, "_ROWS_PER_FILLING_TASK", 1000)
    filled_df = weather_jobs.store_filled_weather(
        Inputs(spark, driver_history=make_daily_history(spark, 300)), str(tmp_path)
    )
    assert filled_df.count() == 300 * 70
    assert len(filled_df.inputFiles()) > 300 * 70 / 1000
