"""Completeness checks for the weather data that a forecast requires.

A cell is one weather member on one valid day of an issue date. It is present if it has any row, and usable
if it has a value for every variable that the model's features require. Cells are tracked in bitmasks, 64 members
per word, so duplicate rows have no effect and a full day of a run is shuffled as one small row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.dates import date_array, day_of, horizon_days
from tarncast.operators.sites import build_site_calendar
from tarncast.settings import STANDARD_DESIGN, WEATHER_VARIABLES, EnsembleDesign

SITE_RUN_KEY = ("site_id", "run_date")
MASK_KEY = (*SITE_RUN_KEY, "horizon", "word")

_REQUIRED_FEATURES = ("northward_wind", "eastward_wind", "shortwave", "longwave")


def issue_date(design: EnsembleDesign = STANDARD_DESIGN) -> Column:
    """Return the issue date of the forecast that uses a weather run."""
    return F.date_add("run_date", design.weather_lag)


def issue_horizon(design: EnsembleDesign) -> Column:
    """Return the number of days from a run's forecast issue date to a weather row's valid day."""
    return horizon_days("datetime", "run_date") - design.weather_lag


def is_required_cell(design: EnsembleDesign) -> Column:
    """Return whether a weather row belongs to a cell that the ensemble uses."""
    return issue_horizon(design).between(0, design.horizon) & F.col(
        "parameter"
    ).between(0, design.weather_members - 1)


def filter_runs_for_issue_dates(
    runs: DataFrame,
    issue_dates: Sequence[date],
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Keep only the runs used by the given issue dates, with no fallback to older runs."""
    return runs.filter(F.col("run_date").isin(design.run_dates(issue_dates)))


def build_cell_bitmasks(
    runs: DataFrame, design: EnsembleDesign = STANDARD_DESIGN
) -> DataFrame:
    """Key each row by `MASK_KEY` and set its member's bit in `present` and, if it has a value, in its feature's mask.

    Rows outside the required cells get a null horizon and set no bits.
    """
    is_required = F.col("needed")
    keyed_rows = runs.withColumn("needed", is_required_cell(design)).select(
        *SITE_RUN_KEY,
        F.when(is_required, issue_horizon(design)).alias("horizon"),
        F.when(is_required, F.shiftright("parameter", 6)).alias("word"),
        F.lit(1).alias("n_rows"),
        F.when(is_required, F.expr("shiftleft(1L, parameter % 64)"))
        .otherwise(0)
        .alias("present"),
        F.when(F.col("prediction").isNotNull(), F.col("variable")).alias("filled"),
    )
    conditions = {
        feature: F.col("filled") == WEATHER_VARIABLES[feature]
        for feature in _REQUIRED_FEATURES
    }
    return keyed_rows.withColumns(
        {
            feature: F.when(has_value, F.col("present")).otherwise(0)
            for feature, has_value in conditions.items()
        }
    )


def mask_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge `build_cell_bitmasks` rows with the same key."""
    return {"n_rows": F.sum("n_rows")} | {
        mask: F.bit_or(mask) for mask in ("present", *_REQUIRED_FEATURES)
    }


def _cell_counts() -> list[Column]:
    usable_mask = F.expr(" & ".join(_REQUIRED_FEATURES))
    return [
        F.sum(F.bit_count("present")).alias("n_present"),
        F.sum(F.bit_count(usable_mask)).alias("n_usable"),
    ]


def count_present_cells(
    runs: DataFrame, design: EnsembleDesign = STANDARD_DESIGN
) -> DataFrame:
    """Count the required cells with at least one row (`n_present`) per site and run."""
    masks = (
        build_cell_bitmasks(runs, design)
        .groupBy(*MASK_KEY)
        .agg(F.bit_or("present").alias("present"))
    )
    return masks.groupBy(*SITE_RUN_KEY).agg(
        F.sum(F.bit_count("present")).alias("n_present")
    )


def compute_run_readiness(
    masks: DataFrame, design: EnsembleDesign = STANDARD_DESIGN
) -> DataFrame:
    """Count cells per site and run from aggregated bitmasks, setting `ready` if every required cell is present."""
    counts = masks.groupBy(*SITE_RUN_KEY).agg(
        F.sum("n_rows").alias("n_rows"), *_cell_counts()
    )
    return counts.withColumn(
        "ready", F.col("n_present") == design.days * design.weather_members
    )


def compute_run_coverage(
    runs: DataFrame,
    sites: DataFrame,
    issue_dates: Sequence[date],
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Compute the run's cell counts and `first_gap`, the earliest horizon missing a cell, per site and issue date."""
    masks = build_cell_bitmasks(
        filter_runs_for_issue_dates(runs, issue_dates, design), design
    )
    complete_horizon = F.when(
        F.col("n_present") == design.weather_members, F.col("horizon")
    )
    run_counts = (
        masks.groupBy(*MASK_KEY)
        .agg(*(aggregate.alias(name) for name, aggregate in mask_aggregates().items()))
        .repartition(*SITE_RUN_KEY)
        .groupBy(*SITE_RUN_KEY, "horizon")
        .agg(*_cell_counts())
        .groupBy(*SITE_RUN_KEY)
        .agg(
            F.collect_list(complete_horizon).alias("full_horizons"),
            F.sum("n_present").alias("n_present"),
            F.sum("n_usable").alias("n_usable"),
        )
    )
    incomplete_horizons = F.array_except(
        F.sequence(F.lit(0), F.lit(design.horizon)),
        F.coalesce("full_horizons", F.array()),
    )
    return (
        build_site_calendar(sites, issue_dates)
        .withColumn("run_date", F.date_sub("reference_datetime", design.weather_lag))
        .join(run_counts, list(SITE_RUN_KEY), "left")
        .fillna(0, ["n_present", "n_usable"])
        .withColumn("first_gap", F.array_min(incomplete_horizons))
        .select(
            "site_id",
            "reference_datetime",
            "run_date",
            "n_present",
            "n_usable",
            "first_gap",
        )
    )


def find_fallback_runs(
    runs: DataFrame,
    sites: DataFrame,
    issue_dates: Sequence[date],
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """For each site and issue date, find the latest earlier run that overlaps its valid days, and count those it covers.

    To avoid a range join, each day of a run is exploded to the few issue dates that could use it.
    """
    run_days = runs.select(*SITE_RUN_KEY, day_of("datetime").alias("day")).distinct()
    matching_issue_dates = F.filter(
        date_array(issue_dates),
        lambda issued_on: (issued_on > F.col("run_date"))
        & F.datediff("day", issued_on).between(0, design.horizon),
    )
    latest_runs = (
        run_days.withColumn("reference_datetime", F.explode(matching_issue_dates))
        .groupBy("site_id", "reference_datetime", "run_date")
        .count()
        .groupBy("site_id", "reference_datetime")
        .agg(
            F.max_by("count", "run_date").alias("n_days"),
            F.max("run_date").alias("run_date"),
        )
    )
    return (
        build_site_calendar(sites, issue_dates)
        .join(latest_runs, ["site_id", "reference_datetime"], "left")
        .withColumn("age_days", F.datediff("reference_datetime", "run_date"))
        .fillna(0, ["n_days"])
        .select("site_id", "reference_datetime", "run_date", "age_days", "n_days")
    )
