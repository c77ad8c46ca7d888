"""Climatology and persistence baseline forecasts built from each site's observation history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.dates import date_array, day_of, explode_range
from tarncast.operators.keys import filter_time_range
from tarncast.operators.training import count_labels
from tarncast.settings import STANDARD_DESIGN, generate_issue_dates

# Standard deviation of one daily step in the persistence forecast's random walk.
DAILY_DRIFT = 0.1


def climatology(targets: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute the count, mean and sd of historical labels from the same calendar month, per site and valid day.

    Only labels from before `start_date` are used.
    """
    labels = filter_time_range(targets, before=start_date).filter(
        F.col("y").isNotNull()
    )
    monthly_counts = count_labels(
        labels.withColumn("month", F.month("datetime")), ["site_id", "month"]
    )
    by_month = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct("n", "n_events")))
    )
    valid_days = date_array(generate_issue_dates(start_date, end_date, step_days=1))
    counts = F.try_element_at("by_month", F.month("datetime"))
    n, mean = F.col("n"), F.col("mean")
    return (
        monthly_counts.groupBy("site_id")
        .agg(by_month.alias("by_month"))
        .withColumn("datetime", F.explode(valid_days))
        .withColumns(
            {
                "n": F.coalesce(counts["n"], F.lit(0)),
                "mean": counts["n_events"] / counts["n"],
            }
        )
        .select(
            "site_id",
            "datetime",
            n,
            mean,
            F.sqrt(F.try_divide(mean * (1 - mean) * n, n - 1)).alias("sd"),
        )
    )


def persistence_forecast(
    targets: DataFrame,
    issue_dates: Sequence[date],
    horizon: int = STANDARD_DESIGN.horizon,
) -> DataFrame:
    """Carry each site's latest label before each issue date forward to every horizon, with an increasing sd.

    Timestamp ties are broken by shallowest depth, nulls last. To avoid an as-of join, each observed day is
    exploded to the issue dates after it, up to and including the next observed day.
    All days before the first issue date are collapsed into one group.
    """
    sort_key = F.struct("datetime", (-F.col("depth_m")).alias("height"))
    day = F.greatest(day_of("datetime"), F.lit(min(issue_dates) - timedelta(days=1)))
    latest_per_day = (
        filter_time_range(targets, before=max(issue_dates))
        .filter(F.col("y").isNotNull())
        .groupBy("site_id", day.alias("day"))
        .agg(
            F.max("datetime").alias("observed_at"),
            F.max_by("y", sort_key).cast("double").alias("mean"),
        )
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("site_id").orderBy("day"))
        )
    )
    matching_issue_dates = F.filter(
        date_array(issue_dates),
        lambda issued_on: (issued_on > F.col("day"))
        & (issued_on <= F.coalesce("next_day", issued_on)),
    )
    return (
        latest_per_day.withColumn("reference_datetime", F.explode(matching_issue_dates))
        .withColumn("horizon", explode_range(0, horizon))
        .withColumns(
            {
                "datetime": F.date_add("reference_datetime", "horizon"),
                "sd": DAILY_DRIFT * F.sqrt("horizon"),
            }
        )
        .select(
            "site_id",
            "reference_datetime",
            "horizon",
            "datetime",
            "observed_at",
            "mean",
            "sd",
        )
    )
