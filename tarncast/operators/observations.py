"""Parse, deduplicate and pivot water readings, and build binary targets from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.functions import cells
from tarncast.functions.values import (
    sum_columns,
    any_of,
    binary_label,
    finite_or_null,
    unique_value_or_null,
)
from tarncast.settings import BLOOM, WATER_VARIABLES
from tarncast.sources.schemas import OBSERVATIONS

TARGET_KEY = ("site_id", "datetime", "depth_m")
READING_KEY = (*TARGET_KEY, "variable")


def series(rows: DataFrame, variable: str = BLOOM) -> DataFrame:
    """Filter to one variable by exact name. The match is sensitive to case and whitespace."""
    return rows.filter(F.col("variable") == variable)


def deduplicate_readings(
    observations: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return one row per key with `n_rows` and its value, which is null unless there is exactly one distinct value."""
    return observations.groupBy(*keys).agg(
        unique_value_or_null("observation").alias("observation"),
        F.count("*").alias("n_rows"),
    )


def build_binary_targets(observations: DataFrame, variable: str = BLOOM) -> DataFrame:
    """Return one 0/1 label `y` per site, time and depth; null if the readings are missing, conflicting or non-binary."""
    readings = deduplicate_readings(series(observations, variable), TARGET_KEY)
    return readings.select(
        *TARGET_KEY, binary_label("observation").alias("y"), "n_rows"
    )


def pivot_observations(
    observations: DataFrame, variables: Sequence[str] = WATER_VARIABLES
) -> DataFrame:
    """Pivot to one row per site, time and depth, with a lower-case column per variable.

    Conflicting values become null and are counted in `n_conflicts`. Conditional aggregation needs only
    one shuffle, whereas `pivot` needs two.
    """
    values = {
        name.lower(): F.when(F.col("variable") == name, F.col("observation"))
        for name in variables
    }
    n_conflicts = sum_columns(
        F.when(F.min(value) < F.max(value), 1).otherwise(0) for value in values.values()
    )
    return (
        observations.filter(F.col("variable").isin(*variables))
        .groupBy(*TARGET_KEY)
        .agg(
            *(
                unique_value_or_null(value).alias(name)
                for name, value in values.items()
            ),
            n_conflicts.alias("n_conflicts"),
        )
    )


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return the keys that occur more than once; `conflict` distinguishes differing values from harmless duplicates."""
    per_value = observations.groupBy(*READING_KEY, "observation").count()
    per_key = per_value.groupBy(*READING_KEY).agg(
        F.sum("count").alias("n_rows"),
        F.count("observation").alias("n_values"),
        F.min("observation").alias("min_value"),
        F.max("observation").alias("max_value"),
    )
    return per_key.filter(F.col("n_rows") > 1).withColumn(
        "conflict", F.col("n_values") > 1
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines of readings, skipping empty lines and headers.

    Adds `status` and the five observation columns, which are null unless the status is ok. For invalid lines,
    the status is the first failed check: bad_shape, missing_key, bad_datetime or bad_number.
    """
    column_names = OBSERVATIONS.names
    raw_fields = (
        lines.filter(~F.col("line").isin("", ",".join(column_names)))
        .withColumn("cells", cells.split_cells("line", len(column_names)))
        .withColumns(
            {
                name: cells.unquote(F.col("cells")[index])
                for index, name in enumerate(column_names)
            }
        )
        .withColumns({name: cells.null_if_missing(name) for name in column_names})
    )
    parsed = F.struct(
        cells.parse_time("datetime").alias("datetime"),
        "site_id",
        finite_or_null(cells.parse_number("depth_m")).alias("depth_m"),
        "variable",
        finite_or_null(cells.parse_number("observation")).alias("observation"),
    )
    parse_failed = {
        name: F.col(name).isNotNull() & F.col("parsed")[name].isNull()
        for name in column_names
    }
    status = (
        F.when(F.col("cells").isNull(), "bad_shape")
        .when(
            any_of(
                F.col(name).isNull() for name in ("datetime", "site_id", "variable")
            ),
            "missing_key",
        )
        .when(parse_failed["datetime"], "bad_datetime")
        .when(parse_failed["depth_m"] | parse_failed["observation"], "bad_number")
        .otherwise("ok")
    )
    values = (
        F.when(F.col("status") == "ok", F.col("parsed")[name]).alias(name)
        for name in column_names
    )
    return (
        raw_fields.withColumn("parsed", parsed)
        .withColumn("status", status)
        .select(*lines.columns, "status", *values)
    )
