"""Jobs that build historical weather tables: the training extract, gap-filled series and incremental daily features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.operators.gaps import fill_gaps
from tarncast.operators.keys import filter_time_range
from tarncast.operators.sites import get_target_sites
from tarncast.operators.skew import SkewAwareLookup
from tarncast.operators.weather import (
    SITE_DAY_KEY,
    TOTAL_COLUMNS,
    to_totals,
    daily_means,
    with_features_from_totals,
)
from tarncast.settings import TRAINING_START
from tarncast.sources.files import write_and_reload_table
from tarncast.sources.inputs import Inputs
from tarncast.sources.keyed_table import KeyedTable

# Each gap-filling task sorts its daily rows. The input row count is an upper bound on their number.
_ROWS_PER_FILLING_TASK = 1_000_000


def extract_training_weather(
    inputs: Inputs, output: str, start: date = TRAINING_START
) -> DataFrame:
    """Overwrite the `training_weather` table with the weather history from `start` for sites with a target series."""
    site_lookup = SkewAwareLookup(get_target_sites(inputs.observations), "site_id")
    return write_and_reload_table(
        site_lookup.select(filter_time_range(inputs.weather_history, start)),
        f"{output}/training_weather",
    )


def store_filled_weather(inputs: Inputs, output: str) -> DataFrame:
    """Overwrite the `filled_weather` table with the weather history as gap-filled daily series."""
    history = inputs.weather_history
    n_partitions = (
        inputs.spark.sparkContext.defaultParallelism
        + history.count() // _ROWS_PER_FILLING_TASK
    )
    return write_and_reload_table(
        fill_gaps(daily_means(history, n_partitions)), f"{output}/filled_weather"
    )


def refresh_features(inputs: Inputs, output: str, batch: str) -> KeyedTable:
    """Merge the weather history into the `daily_features` table as one batch, and return the table.

    The table stores daily sums and counts alongside the features, so a day that spans several batches is updated
    without rereading older weather data. Only the affected days are written. The merge is idempotent: a batch whose
    name has already been applied is skipped.
    """
    batch_features = _aggregate_daily_features(to_totals(inputs.weather_history))
    table = KeyedTable.shaped_like(
        batch_features, f"{output}/daily_features", SITE_DAY_KEY, time="datetime"
    )
    table.accumulate(batch, batch_features, _aggregate_daily_features)
    return table


def _aggregate_daily_features(totals: DataFrame) -> DataFrame:
    return with_features_from_totals(
        totals.groupBy(*SITE_DAY_KEY).agg(
            *(F.sum(name).alias(name) for name in ("n_rows", *TOTAL_COLUMNS))
        )
    )
