"""Build training data by joining binary targets to daily weather, keeping complete cases only.

Weather is daily, so only targets timestamped at midnight match. A complete case also requires a depth and an
air temperature, although the model uses neither.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.dates import as_time, day_of, is_midnight
from tarncast.functions.values import any_of, binary_label, sum_where
from tarncast.operators.keys import filter_time_range
from tarncast.operators.observations import build_binary_targets, deduplicate_readings
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.settings import BLOOM, PREDICTORS

FEATURES = ("air_temperature", "shortwave", "longwave", "cumul_wind", "high_rad")
FILTER_OUTCOMES = (
    "no_label",
    "no_depth",
    "not_midnight",
    "no_weather",
    "no_feature",
    "no_temperature",
    "kept",
)


def filter_complete_targets(targets: DataFrame) -> DataFrame:
    """Keep midnight targets that have a label and a depth, and convert `datetime` to a date."""
    complete = targets.filter(
        is_midnight("datetime") & F.col("y").isNotNull() & F.col("depth_m").isNotNull()
    )
    return complete.withColumn("datetime", day_of("datetime"))


def filter_complete_weather(features: DataFrame) -> DataFrame:
    """Keep the daily feature rows that have all `FEATURES`."""
    return features.select(*SITE_DAY_KEY, *FEATURES).dropna()


def count_labels(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count the labels (`n`) and positive labels (`n_events`) per key."""
    return df.groupBy(*keys).agg(F.count("y").alias("n"), F.sum("y").alias("n_events"))


def build_training_rows(
    observations: DataFrame,
    features: DataFrame,
    start: date | None = None,
    before: date | None = None,
    variable: str = BLOOM,
) -> DataFrame:
    """Return one row per complete case in the period, with site, day, depth, `y` and the daily features."""
    targets = filter_complete_targets(
        build_binary_targets(
            filter_time_range(observations, start, before=before), variable
        )
    )
    weather = filter_complete_weather(filter_time_range(features, start, before=before))
    # Joining on a timestamp forces a separate shuffle of the daily weather, which lets Spark split a skewed day.
    targets, weather = (
        df.withColumn("datetime", as_time("datetime")) for df in (targets, weather)
    )
    joined = targets.join(weather, list(SITE_DAY_KEY))
    return joined.select(
        "site_id", day_of("datetime").alias("datetime"), "depth_m", "y", *FEATURES
    )


def build_training_days(
    observations: DataFrame,
    features: DataFrame,
    start: date | None = None,
    before: date | None = None,
    variable: str = BLOOM,
) -> DataFrame:
    """Aggregate the cases of `build_training_rows` into `n` and `n_events` per site and day.

    All depths share the same daily weather, so a binomial fit on these counts equals the row-level fit.
    This bounds each site's training data to 366 rows a year, regardless of sampling density.
    """
    targets = filter_complete_targets(
        build_binary_targets(
            filter_time_range(observations, start, before=before), variable
        )
    )
    weather = filter_complete_weather(filter_time_range(features, start, before=before))
    return count_labels(targets, SITE_DAY_KEY).join(weather, list(SITE_DAY_KEY))


def build_training_days_by_variable(
    observations: DataFrame,
    features: DataFrame,
    variables: Sequence[str],
    start: date | None = None,
) -> DataFrame:
    """Compute `build_training_days` for several binary variables in a single pass over the weather."""
    readings = deduplicate_readings(
        filter_time_range(observations, start).filter(
            F.col("variable").isin(*variables)
        )
    )
    targets = filter_complete_targets(
        readings.withColumn("y", binary_label("observation"))
    )
    weather = filter_complete_weather(filter_time_range(features, start))
    return count_labels(targets, ["variable", *SITE_DAY_KEY]).join(
        weather, list(SITE_DAY_KEY)
    )


def count_filter_outcomes(targets: DataFrame, features: DataFrame) -> DataFrame:
    """Count the targets kept and dropped for training per site, attributing each drop to the first matching reason."""
    target_drop_reason = (
        F.when(F.col("y").isNull(), "no_label")
        .when(F.col("depth_m").isNull(), "no_depth")
        .when(~is_midnight("datetime"), "not_midnight")
    )
    weather_outcome = (
        F.when(any_of(F.col(name).isNull() for name in PREDICTORS), "no_feature")
        .when(F.col("air_temperature").isNull(), "no_temperature")
        .otherwise("kept")
    )
    daily_counts = targets.groupBy(
        "site_id",
        day_of("datetime").alias("datetime"),
        target_drop_reason.alias("own_fault"),
    ).count()
    weather = features.select(*SITE_DAY_KEY, weather_outcome.alias("weather_fate"))
    outcome = F.coalesce("own_fault", "weather_fate", F.lit("no_weather"))
    return (
        daily_counts.join(weather, list(SITE_DAY_KEY), "left")
        .groupBy("site_id")
        .agg(
            F.sum("count").alias("n_targets"),
            *(
                sum_where(outcome == name, "count").alias(name)
                for name in FILTER_OUTCOMES
            ),
        )
    )
