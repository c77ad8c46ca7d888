"""Site selection, metadata and input coverage."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.functions.dates import date_array
from tarncast.operators.observations import series
from tarncast.operators.skew import SkewAwareLookup
from tarncast.settings import BLOOM


def get_target_sites(observations: DataFrame, variable: str = BLOOM) -> DataFrame:
    """Return the distinct sites with any reading of the variable, regardless of its value."""
    return series(observations, variable).select("site_id").distinct()


def filter_by_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Filter to the given sites. Intended for daily aggregates; use `SkewAwareLookup` for raw rows."""
    return df.join(sites, "site_id", "left_semi")


def first_sites(df: DataFrame, n_sites: int) -> DataFrame:
    """Filter to the first `n_sites` sites by id, for testing a job on a small subset."""
    return SkewAwareLookup(
        df.select("site_id").dropna().distinct().orderBy("site_id").limit(n_sites),
        "site_id",
    ).select(df)


def build_site_calendar(sites: DataFrame, issue_dates: Iterable[date]) -> DataFrame:
    """One row per site and issue date, `reference_datetime`."""
    return sites.select(
        "site_id", F.explode(date_array(issue_dates)).alias("reference_datetime")
    )


def with_site_column(df: DataFrame, sites: DataFrame, column: str) -> DataFrame:
    """Add `site_name` or `depth_m` from the site list; null for an unlisted site."""
    return df.join(sites.select("site_id", column), "site_id", "left")


def build_site_inventory(
    observations: DataFrame, history: DataFrame, runs: DataFrame, sites: DataFrame
) -> DataFrame:
    """List every site that appears in any input, with its name, depth and coverage in each input."""
    run_members = runs.select("site_id", "run_date", "parameter").distinct()
    input_summaries = [
        sites.withColumn("listed", F.lit(True)),
        observations.groupBy("site_id").agg(
            F.bool_or(F.col("variable") == BLOOM).alias("has_target")
        ),
        history.select("site_id").distinct().withColumn("has_history", F.lit(True)),
        run_members.groupBy("site_id").agg(
            F.count_distinct("run_date").alias("n_runs"),
            F.count_distinct("parameter").alias("n_driver_members"),
        ),
    ]
    inventory = reduce(
        lambda left, right: left.join(right, "site_id", "full"), input_summaries
    )
    return inventory.fillna(False, ["listed", "has_target", "has_history"]).fillna(
        0, ["n_runs", "n_driver_members"]
    )
