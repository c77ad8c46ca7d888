"""Analog forecasting from the historical days with the most similar weather. Needs no fit, so it also covers degenerate sites."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANALOG_FEATURES = ("cumul_wind", "longwave", "shortwave")
N_ANALOGS = 25

# Features with a range below _MIN_SPAN in a site's history are ignored. Distances are compared to _DISTANCE_DIGITS decimals.
_MIN_SPAN = 1e-6
_DISTANCE_DIGITS = 9
_DISTANCES_PER_BATCH = 2**16
# Sorting by this key puts a site's history before its forecast runs.
_GROUP_KEY = ("site_id", "is_run", "reference_datetime")
_FORECAST_SCHEMA = (
    "site_id string, reference_datetime date, datetime date, "
    "n_driver_members bigint, prediction double, mean_distance double"
)


def analog_forecast(
    days: DataFrame, members: DataFrame, n_analogs: int = N_ANALOGS
) -> DataFrame:
    """Return the mean bloom rate and distance of each member's nearest analogs, per site, issue date and valid day.

    `days` comes from `build_training_days`. Features are scaled by their standard deviation in the site's history,
    and ties go to the earlier day. Sites with fewer than `n_analogs` days are skipped. Days and members are co-located
    in a single shuffle by site. Each search compares one run with one site's history; both are bounded by their date range.
    """
    columns = ["site_id", "datetime", *ANALOG_FEATURES]
    rate = F.col("n_events") / F.col("n")
    history_df = days.select(*columns, rate.alias("rate"), F.lit(False).alias("is_run"))
    runs_df = members.dropna(subset=["site_id", *ANALOG_FEATURES])
    runs_df = runs_df.select(
        *columns, "reference_datetime", F.lit(True).alias("is_run")
    )

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, site_batches in groupby(
            _rebatch_by_group(batches), lambda batch: batch["site_id"][0]
        ):
            history = next(site_batches)
            if history["is_run"][0].as_py() or len(history) < n_analogs:
                continue
            for run in site_batches:
                valid_days, day_indices, n_members = np.unique(
                    run["datetime"], return_inverse=True, return_counts=True
                )
                means = (
                    np.bincount(day_indices, values) / n_members
                    for values in _average_nearest_analogs(run, history, n_analogs)
                )
                keys = (
                    pa.repeat(run[name][0], len(n_members))
                    for name in ("site_id", "reference_datetime")
                )
                names = [column.split()[0] for column in _FORECAST_SCHEMA.split(", ")]
                yield pa.record_batch(
                    [*keys, valid_days, n_members, *means], names=names
                )

    by_site = history_df.unionByName(runs_df, allowMissingColumns=True).repartition(
        "site_id"
    )
    return by_site.sortWithinPartitions(
        *_GROUP_KEY, "datetime", *ANALOG_FEATURES, "rate"
    ).mapInArrow(forecast_partition, _FORECAST_SCHEMA)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that each contains exactly one site history or one forecast run."""

    def split_by_key(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        ends = {
            end
            for name in _GROUP_KEY
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        return [batch[start:end] for start, end in pairwise([0, *sorted(ends)])]

    chunks = (chunk for batch in batches for chunk in split_by_key(batch))
    for _, group in groupby(
        chunks, lambda chunk: [chunk[name][0].as_py() for name in _GROUP_KEY]
    ):
        yield pa.concat_batches(list(group))


def _average_nearest_analogs(
    members: pa.RecordBatch, history: pa.RecordBatch, n_analogs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean event rate and mean distance of each member's nearest analogs."""
    forecast, past = (
        np.array([batch[name] for name in ANALOG_FEATURES])
        for batch in (members, history)
    )
    has_variance = np.ptp(past, axis=1) >= _MIN_SPAN
    sd = past[has_variance].std(axis=1, ddof=1, keepdims=True)
    forecast = forecast[has_variance] / sd
    past = past[has_variance] / sd
    rates = []
    distances = []
    for chunk in np.array_split(
        forecast, 1 + len(members) * len(history) // _DISTANCES_PER_BATCH, axis=1
    ):
        distance = np.sqrt(((chunk[:, :, None] - past[:, None, :]) ** 2).sum(axis=0))
        rounded = distance.round(_DISTANCE_DIGITS)
        kth_distance = np.partition(rounded, n_analogs - 1, axis=1)[:, [n_analogs - 1]]
        is_closer = rounded < kth_distance
        is_tied = rounded == kth_distance
        is_analog = is_closer | is_tied & (
            is_tied.cumsum(axis=1) <= n_analogs - is_closer.sum(axis=1, keepdims=True)
        )
        analog_indices = np.nonzero(is_analog)[1].reshape(-1, n_analogs)
        rates.append(history["rate"].to_numpy()[analog_indices].mean(axis=1))
        distances.append(
            np.take_along_axis(distance, analog_indices, axis=1).mean(axis=1)
        )
    return np.concatenate(rates), np.concatenate(distances)
