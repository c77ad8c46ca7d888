"""Data profiling for stored weather and the ensemble member archive, using exact counts and sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.dates import day_of, horizon_days
from tarncast.functions.values import count_missing, deterministic_mean

# The quantile sketch has a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# HyperLogLog with 2**14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14
_DISTINCT_COUNT_KEYS = {
    "n_sites": ("site_id",),
    "n_series": ("site_id", "run_date", "parameter", "variable"),
    "n_points": ("site_id", "run_date", "parameter", "variable", "datetime"),
}


def _profile_weather(
    weather: DataFrame,
    keys: list[str],
    subgroup_keys: list[Column | str],
    partial_aggs: list[Column],
    final_aggs: list[Column],
) -> DataFrame:
    """Compute row counts and time range per key in two stages, adding `partial_aggs` per subgroup and `final_aggs` per key."""
    subgroup_stats = weather.groupBy(*keys, *subgroup_keys).agg(
        F.count("*").alias("n_rows"),
        count_missing("prediction").alias("n_missing"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        *partial_aggs,
    )
    return subgroup_stats.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        *final_aggs,
        F.min("first_datetime").alias("first_datetime"),
        F.max("last_datetime").alias("last_datetime"),
    )


def profile_history(history: DataFrame) -> DataFrame:
    """Compute row, null and day counts and the time range of historical weather per site and variable.

    Distinct days are counted with a bitmap, 64 days per word, which shuffles one row per word instead of one per day.
    """
    with_epoch_day = history.withColumn("day", F.unix_date(day_of("datetime")))
    day_bitmap = F.bit_or(F.expr("shiftleft(1L, pmod(day, 64))")).alias("days")
    n_days = F.sum(F.bit_count("days")).alias("n_days")
    return _profile_weather(
        with_epoch_day,
        ["site_id", "variable"],
        [F.shiftright("day", 6)],
        [day_bitmap],
        [n_days],
    )


def profile_runs(runs: DataFrame) -> DataFrame:
    """Compute row, null, member and variable counts and the time range of forecast weather per run and site."""
    counts = [
        F.count_distinct("parameter").alias("n_members"),
        F.count_distinct("variable").alias("n_variables"),
    ]
    return _profile_weather(
        runs, ["run_date", "site_id"], ["parameter", "variable"], [], counts
    )


def profile_members(members: DataFrame) -> DataFrame:
    """Compute row, site and null counts and a control total of member predictions per issue date and model."""
    return members.groupBy("reference_datetime", "model_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("site_id").alias("n_sites"),
        count_missing("prediction").alias("n_missing"),
        F.sum("prediction").alias("sum_prediction"),
    )


def profile_backtest(members: DataFrame) -> DataFrame:
    """Compute row, valid day and null counts and the mean prediction of backtest members per site and issue date."""
    return members.groupBy("site_id", "reference_datetime").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("datetime").alias("n_days"),
        count_missing("prediction").alias("n_null"),
        deterministic_mean("prediction").alias("mean_prediction"),
    )


def weather_quantiles(runs: DataFrame) -> DataFrame:
    """Compute the exact count and range and approximate quantiles of forecast weather per variable and lead time."""
    levels = list(_QUANTILES.values())
    summary = (
        runs.filter(F.col("prediction").isNotNull())
        .groupBy("variable", horizon_days("datetime", "run_date").alias("lead_days"))
        .agg(
            F.count("*").alias("n"),
            F.min("prediction").alias("min_value"),
            F.max("prediction").alias("max_value"),
            F.percentile_approx("prediction", levels, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return summary.withColumns(quantile_columns).drop("quantiles")


def distinct_counts(runs: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct site, series and point counts per run month and overall.

    The overall row, labelled `all`, merges the monthly sketches, so the archive is scanned only once.
    """
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    )
    monthly = runs.groupBy(F.trunc("run_date", "month").alias("month")).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    overall = monthly.agg(
        F.sum("n_rows").alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_KEYS),
    )
    combined = monthly.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("run_month"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        *(F.hll_sketch_estimate(name).alias(name) for name in _DISTINCT_COUNT_KEYS),
    )


def profile_deliveries(
    df: DataFrame, start_column: str, value_column: str
) -> DataFrame:
    """Compute row, valid day and null counts and a checksum of `value_column` per site and `start_column` date."""
    daily_stats = df.groupBy(
        day_of(start_column).alias("start_day"), "site_id", day_of("datetime")
    ).agg(
        F.count("*").alias("n_rows"),
        count_missing(value_column).alias("n_missing"),
        F.sum(F.abs(value_column)).alias("sum_abs"),
    )
    totals = {
        name: F.sum(name).alias(name) for name in ("n_rows", "n_missing", "sum_abs")
    }
    n_days = F.count("*").alias("n_days")
    return daily_stats.groupBy("start_day", "site_id").agg(
        totals["n_rows"], n_days, totals["n_missing"], totals["sum_abs"]
    )
