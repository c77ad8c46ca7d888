"""Version history of readings, with a validity interval for each version (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.dates import time_literal
from tarncast.operators.keys import join_null_safe
from tarncast.operators.observations import READING_KEY, deduplicate_readings
from tarncast.sources.schemas import OBSERVATIONS

VERSION_COLUMNS = (
    *OBSERVATIONS.names[:-1],
    "update_id",
    "observation",
    "withdrawn",
    "valid_from",
    "valid_to",
)

# Sort a reading's versions in ranges of 2 ** 16 update ids, so a heavily updated reading cannot overload one task.
_RANGE_BITS = 16


def build_initial_versions(observations: DataFrame) -> DataFrame:
    """Create one initial version per reading key, with a null `update_id` and an unbounded validity interval."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    columns = {
        "update_id": F.lit(None).cast("bigint"),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    return (
        deduplicate_readings(observations)
        .withColumns(columns | {"withdrawn": F.lit(False)})
        .select(*VERSION_COLUMNS)
    )


def with_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the version history. Updates may be duplicated or arrive out of order.

    A version is valid from its arrival until the earliest arrival of a higher `update_id`. A version that arrives
    with or after a higher `update_id` is never current and is dropped.
    """
    columns = {
        "observation": F.when(~F.col("withdrawn"), F.col("observation")),
        "valid_from": F.col("received_at"),
    }
    merged = (
        versions.drop("valid_to")
        .unionByName(updates.withColumns(columns).select(*VERSION_COLUMNS[:-1]))
        .distinct()
    )
    merged = merged.withColumn("id_range", F.shiftright("update_id", _RANGE_BITS))

    def get_superseded_at(keys: list[str], order_col: str):
        higher_ids_window = (
            Window.partitionBy(*keys)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min("valid_from").over(higher_ids_window)

    range_key = [*READING_KEY, "id_range"]
    id_ranges = merged.groupBy(*range_key).agg(F.min("valid_from").alias("valid_from"))
    id_ranges = id_ranges.select(
        *range_key,
        get_superseded_at(list(READING_KEY), "id_range").alias("overtaken_at"),
    )
    valid_to = F.least("overtaken_at", get_superseded_at(range_key, "update_id"))
    intervals = join_null_safe(merged, id_ranges, range_key, "inner").withColumn(
        "valid_to", valid_to
    )
    return intervals.filter(
        F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    ).select(*VERSION_COLUMNS)


def get_readings_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the readings at `as_of` (UTC), including updates received at or before that time."""
    has_started = F.col("valid_from").isNull() | (
        F.col("valid_from") <= time_literal(as_of)
    )
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > time_literal(as_of))
    return versions.filter(has_started & not_expired & ~F.col("withdrawn")).select(
        *OBSERVATIONS.names, "update_id"
    )
