"""Input data quality checks for assessing the reliability of model fits and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.dates import horizon_days
from tarncast.functions.values import any_of
from tarncast.operators.observations import READING_KEY
from tarncast.settings import WEATHER_VARIABLES

# Physically plausible ranges for surface weather, in the stored units: kelvin, m/s and W/m2.
PLAUSIBLE_RANGES = {
    "air_temperature": (180.0, 335.0),
    "northward_wind": (-75.0, 75.0),
    "eastward_wind": (-75.0, 75.0),
    "shortwave": (0.0, 1400.0),
    "longwave": (40.0, 700.0),
}


def count_implausible_weather(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the value range and the number of values outside `PLAUSIBLE_RANGES` per `source`, site and model variable.

    Daily means include every finite value, so a sentinel such as -999 or a wrong unit would reach the model undetected.
    """
    value = F.col("prediction")
    variable = F.col("variable")
    is_implausible = any_of(
        (variable == WEATHER_VARIABLES[feature]) & ~value.between(*bounds)
        for feature, bounds in PLAUSIBLE_RANGES.items()
    )
    historical = history.withColumn("source", F.lit("history"))
    forecast = runs.withColumn("source", F.lit("forecast"))
    return (
        historical.unionByName(forecast.select(*historical.columns))
        .filter(variable.isin(*WEATHER_VARIABLES.values()))
        .groupBy("source", "site_id", "variable")
        .agg(
            F.count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.count_if(is_implausible).alias("n_implausible"),
            F.min(F.when(is_implausible, F.col("datetime"))).alias("first_implausible"),
        )
    )


def summarize_arrival_delays(updates: DataFrame) -> DataFrame:
    """Count readings per variable by the delay in days to their first update and their final one (highest `update_id`).

    `share_arrived` and `share_settled` are cumulative fractions that indicate how long to wait before scoring a day.
    """
    delay = horizon_days("received_at", "datetime")
    running_window = Window.partitionBy("variable").orderBy("delay_days")
    total_window = Window.partitionBy("variable")
    stages = {"arrived": F.min(delay), "settled": F.max_by(delay, "update_id")}
    shares = {
        f"share_{name}": F.sum(f"n_{name}").over(running_window)
        / F.sum(f"n_{name}").over(total_window)
        for name in stages
    }
    return (
        updates.groupBy(*READING_KEY)
        .agg(*(stage_delay.alias(name) for name, stage_delay in stages.items()))
        .unpivot("variable", list(stages), "stage", "delay_days")
        .groupBy("variable", "delay_days")
        .agg(
            *(F.count_if(F.col("stage") == name).alias(f"n_{name}") for name in stages)
        )
        .withColumns(shares)
    )
