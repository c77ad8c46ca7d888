"""Validate forecast files submitted by teams and parse the accepted ones into typed forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.standard import (
    HEADER,
    RULES,
    breaks_no_rule,
    count_violations,
)
from tarncast.functions.cells import parse_date, parse_number
from tarncast.operators.keys import get_latest_per_key
from tarncast.operators.skew import SkewAwareLookup

FORECAST_KEY = (
    "project_id",
    "model_id",
    "site_id",
    "variable",
    "depth_m",
    "reference_datetime",
    "datetime",
)

# Deduplication order: among rows with the same key, keep the one that sorts last by these columns.
PRECEDENCE = ("submitted_at", "submission_id", "row_id")


def build_validation_results(
    submissions_df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    """Join each submission to its counts from `count_violations` and add the `header_ok` and `accepted` flags."""
    return (
        submissions_df.join(violations_df, "submission_id", "left")
        .fillna(0, ["n_rows", *RULES])
        .withColumn("header_ok", F.col("header").eqNullSafe(HEADER))
        .withColumn(
            "accepted", F.col("header_ok") & (F.col("n_rows") > 0) & breaks_no_rule()
        )
    )


def join_validation_results(validation_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the rows of the files in `validation_df`, each with its file's `submitted_at` and `accepted`."""
    return SkewAwareLookup(
        validation_df.select("submission_id", "submitted_at", "accepted"),
        "submission_id",
    ).attach(raw_df)


def parse_accepted_forecasts(validated_df: DataFrame) -> DataFrame:
    """Parse the accepted rows from `join_validation_results` into typed columns. A key may occur in several files."""
    date_cols = {name: parse_date(name) for name in ("reference_datetime", "datetime")}
    numeric_cols = {name: parse_number(name) for name in ("depth_m", "prediction")}
    return (
        validated_df.filter("accepted")
        .withColumns(date_cols | numeric_cols)
        .select(*FORECAST_KEY, "prediction", *PRECEDENCE)
    )


def get_latest_forecasts(submissions_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the row from the latest accepted submission for each forecast key."""
    validation_df = build_validation_results(
        submissions_df, count_violations(raw_df, "submission_id")
    )
    accepted_df = parse_accepted_forecasts(
        join_validation_results(validation_df, raw_df)
    )
    return get_latest_per_key(accepted_df, FORECAST_KEY, PRECEDENCE)
