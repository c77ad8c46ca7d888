"""Aggregate long-format weather data into daily means and model features.

Averaging and pivoting run as a single aggregation with map-side partial sums. Regardless of sampling frequency,
each site produces one row per day, or one per run, day and weather member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tarncast.functions.dates import day_of
from tarncast.functions.values import split_for_exact_sum
from tarncast.settings import (
    HIGH_RADIATION_THRESHOLD,
    WEATHER_VARIABLES,
    ZERO_CELSIUS_IN_KELVIN,
)

SERIES_KEY = ("site_id", "variable")
SITE_DAY_KEY = ("site_id", "datetime")
MEMBER_DAY_KEY = ("site_id", "run_date", "datetime", "driver_member")
TOTAL_COLUMNS = tuple(
    f"{kind}_{feature}" for kind in ("sum", "n") for feature in WEATHER_VARIABLES
)
EXACT_TOTAL_COLUMNS = (
    *TOTAL_COLUMNS,
    *(f"rest_{feature}" for feature in WEATHER_VARIABLES),
)


def _feature_value(feature: str) -> Column:
    return F.when(F.col("variable") == WEATHER_VARIABLES[feature], F.col("prediction"))


def _means() -> list[Column]:
    return [
        F.avg(_feature_value(feature)).alias(feature) for feature in WEATHER_VARIABLES
    ]


def _group_by_site_day(history: DataFrame, *extra_keys: str) -> GroupedData:
    return history.groupBy("site_id", day_of("datetime").alias("datetime"), *extra_keys)


def _weekday_totals(weekday: int) -> Column:
    """Aggregate one weekday's values into a struct of `n_values` and `total`; `n_values` is null if it has no rows."""
    matches_day = F.col("weekday") == weekday
    value = F.col("prediction")
    n_values = F.sum(F.when(matches_day, value.isNotNull().cast("int")))
    return F.struct(
        n_values.alias("n_values"), F.sum(F.when(matches_day, value)).alias("total")
    )


def flag_high_radiation(
    daily_weather: DataFrame, threshold: Column | float = HIGH_RADIATION_THRESHOLD
) -> DataFrame:
    """Set `high_rad`: 1 where the daily mean shortwave reaches the threshold, 0 below it, null if it is missing."""
    return daily_weather.withColumn(
        "high_rad", (F.col("shortwave") >= threshold).cast("int")
    )


def to_model_units(mean: Column) -> Column:
    """Convert `mean` to Celsius where `variable` is air temperature; other variables keep their stored units."""
    is_temperature = F.col("variable") == WEATHER_VARIABLES["air_temperature"]
    return mean - F.when(is_temperature, ZERO_CELSIUS_IN_KELVIN).otherwise(0.0)


def daily_means(history: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Compute the count and mean of values per site, day and variable.

    Daily totals are much smaller than their key, so each week is packed into one row until all shuffles are done.
    If `n_partitions` is set, the data is repartitioned by site and variable, keeping each series in one partition.
    """
    # Rows with a null timestamp are assigned to the first day of a null week.
    with_weekday = history.withColumn(
        "weekday", F.coalesce(F.weekday(day_of("datetime")), F.lit(0))
    )
    by_week = with_weekday.groupBy(
        *SERIES_KEY, F.date_sub(day_of("datetime"), "weekday").alias("monday")
    )
    weekly = by_week.agg(F.array(*map(_weekday_totals, range(7))).alias("days"))
    if n_partitions is not None:
        weekly = weekly.repartition(n_partitions, *SERIES_KEY)
    daily = weekly.select(
        *SERIES_KEY, "monday", F.posexplode("days").alias("weekday", "day")
    )
    return daily.filter(F.col("day.n_values").isNotNull()).select(
        "site_id",
        F.date_add("monday", "weekday").alias("datetime"),
        "variable",
        "day.n_values",
        to_model_units(F.try_divide("day.total", "day.n_values")).alias("prediction"),
    )


def history_means(history: DataFrame) -> DataFrame:
    """Compute means per site and day, with one column per weather variable in the stored units."""
    return _group_by_site_day(history).agg(*_means())


def member_means(runs: DataFrame) -> DataFrame:
    """Compute means per site, run, day and member, with one column per weather variable in the stored units."""
    day = day_of("datetime").alias("datetime")
    member = F.col("parameter").alias("driver_member")
    return runs.groupBy("site_id", "run_date", day, member).agg(*_means())


def with_features(means: DataFrame) -> DataFrame:
    """Convert air temperature to Celsius and add `cumul_wind` and `high_rad`.

    `cumul_wind` is the sum of the absolute daily means of the two wind components. It is not a wind speed:
    opposing winds within a day cancel out.
    """
    celsius = F.col("air_temperature") - ZERO_CELSIUS_IN_KELVIN
    wind = F.abs("northward_wind") + F.abs("eastward_wind")
    return flag_high_radiation(
        means.withColumns({"air_temperature": celsius, "cumul_wind": wind})
    )


def history_features(history: DataFrame) -> DataFrame:
    """Compute features per site and day from historical weather."""
    return with_features(history_means(history))


def member_features(runs: DataFrame) -> DataFrame:
    """Compute features per site, run, day and member from forecast weather."""
    return with_features(member_means(runs))


def to_totals(weather: DataFrame) -> DataFrame:
    """Convert each weather row to daily partial aggregates: `n_rows` and `TOTAL_COLUMNS`.

    Unlike means, these are additive across batches.
    """
    sums = {f"sum_{feature}": _feature_value(feature) for feature in WEATHER_VARIABLES}
    counts = {
        f"n_{feature}": F.col(f"sum_{feature}").isNotNull().cast("int")
        for feature in WEATHER_VARIABLES
    }
    return weather.withColumns(
        {"datetime": day_of("datetime"), "n_rows": F.lit(1), **sums}
    ).withColumns(counts)


def with_features_from_totals(totals: DataFrame) -> DataFrame:
    """Add daily features computed from `TOTAL_COLUMNS`."""
    means = {
        feature: F.try_divide(f"sum_{feature}", f"n_{feature}")
        for feature in WEATHER_VARIABLES
    }
    return with_features(totals.withColumns(means))


def to_exact_totals(weather: DataFrame) -> DataFrame:
    """Convert weather rows like `to_totals`, but produce `EXACT_TOTAL_COLUMNS`.

    These sum exactly, so summation order cannot push a day across the radiation threshold.
    """
    sum_parts = {}
    for feature in WEATHER_VARIABLES:
        sum_parts[f"sum_{feature}"], sum_parts[f"rest_{feature}"] = split_for_exact_sum(
            f"sum_{feature}"
        )
    return to_totals(weather).withColumns(sum_parts)


def with_features_from_exact_totals(totals: DataFrame) -> DataFrame:
    """Add daily features computed from `EXACT_TOTAL_COLUMNS`."""
    sums = {
        f"sum_{feature}": F.col(f"sum_{feature}") + F.col(f"rest_{feature}")
        for feature in WEATHER_VARIABLES
    }
    return with_features_from_totals(totals.withColumns(sums))
