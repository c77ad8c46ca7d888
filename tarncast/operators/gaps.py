"""Gap filling for daily weather time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_FILLED_GAP_DAYS = 3


def fill_gaps(means: DataFrame, max_gap_days: int = MAX_FILLED_GAP_DAYS) -> DataFrame:
    """Expand each `daily_means` series to one row per day between its first and last measurements.

    `status` is `measured`, `filled` (linearly interpolated, for gaps of at most `max_gap_days`) or `missing`.
    `gap_days` is the length of the enclosing gap. A series is bounded by its date range, so it fits in one task.
    """
    series_window = Window.partitionBy("site_id", "variable").orderBy("datetime")
    value = F.col("prediction")
    measured = means.filter(F.col("n_values") > 0).withColumns(
        {
            "gap": F.coalesce(
                F.datediff(F.lead("datetime").over(series_window), "datetime") - 1,
                F.lit(0),
            ),
            "next_value": F.lead(value).over(series_window),
        }
    )
    is_measured = F.col("later") == 0
    is_fillable = F.col("gap") <= max_gap_days
    interpolated = value + (F.col("next_value") - value) * F.col("later") / (
        F.col("gap") + 1
    )
    return measured.withColumn("later", F.explode(F.sequence(F.lit(0), "gap"))).select(
        "site_id",
        "variable",
        F.date_add("datetime", "later").alias("datetime"),
        F.when(is_measured, value).when(is_fillable, interpolated).alias("prediction"),
        F.when(is_measured, "measured")
        .when(is_fillable, "filled")
        .otherwise("missing")
        .alias("status"),
        F.when(is_measured, 0).otherwise(F.col("gap")).alias("gap_days"),
    )
