"""Ensemble forecast simulation, with three sources of uncertainty in every member.

Parameter: each member samples its own coefficients around the rounded estimates, independently per term and
once for all dates. Weather: weather members are assigned to forecast members round-robin. Process:
every prediction gets independent normal noise on the probability scale and is then clamped to [0, 1].

Member rows are never shuffled or joined. Weather rows assigned to the same members are grouped and joined to their
site's model before being exploded into members, whose random draws are derived from their keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.cells import is_missing
from tarncast.functions.dates import explode_range, horizon_days
from tarncast.functions.draws import keyed_normal, random_stream
from tarncast.functions.values import (
    clamp,
    count_missing,
    if_complete,
    inverse_logit,
    deterministic_mean,
    deterministic_sd,
)
from tarncast.models.newton import OK
from tarncast.models.samples import linear_predictor
from tarncast.models.site_fits import explode_terms, filter_usable_models, with_centres
from tarncast.operators import coverage
from tarncast.operators.weather import flag_high_radiation, member_features
from tarncast.settings import (
    DEFAULT_SEED,
    PREDICTORS,
    STANDARD_DESIGN,
    TERMS,
    EnsembleDesign,
)

SITE_ISSUE_KEY = ("site_id", "reference_datetime")
FORECAST_DAY_KEY = (*SITE_ISSUE_KEY, "datetime")


def get_issue_weather(
    runs_df: DataFrame,
    issue_dates: Sequence[date],
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Return the predictors for each site, issue date, valid date and weather member with at least one row in the run."""
    required_df = coverage.filter_runs_for_issue_dates(
        runs_df, issue_dates, design
    ).filter(coverage.is_required_cell(design))
    features_df = flag_high_radiation(
        member_features(required_df), design.high_radiation
    )
    issue_weather_df = features_df.withColumn(
        "reference_datetime", coverage.issue_date(design)
    )
    return issue_weather_df.select(
        *FORECAST_DAY_KEY, horizon_days().alias("horizon"), "driver_member", *PREDICTORS
    )


def assign_members(
    weather_df: DataFrame, design: EnsembleDesign = STANDARD_DESIGN
) -> DataFrame:
    """Explode each weather row into one row per assigned forecast member (`parameter`).

    Member e at horizon h gets weather member (members * h + e + 1) mod weather_members, so the round-robin continues
    across days. Solving for e gives an arithmetic sequence, so missing weather does not shift other assignments.
    """
    offset = F.col("driver_member") - design.members * F.col("horizon") - 2
    first_member = F.pmod(offset, F.lit(design.weather_members)) + 1
    member_ids = F.sequence(
        first_member, F.lit(design.members), F.lit(design.weather_members)
    )
    return weather_df.withColumn(
        "parameter", F.explode(F.when(first_member <= design.members, member_ids))
    )


def _build_weather_trajectories(
    weather_df: DataFrame, design: EnsembleDesign
) -> DataFrame:
    """Collect weather rows assigned to the same members into a `days` array, per site and issue date.

    A trajectory has one entry per day. It is keyed by its `driver_member` at `horizon` 0, so `assign_members`
    assigns it as a unit.
    """
    initial_member = F.pmod(
        F.col("driver_member") - design.members * F.col("horizon"),
        F.lit(design.weather_members),
    )
    days = F.collect_list(F.struct("datetime", "driver_member", *PREDICTORS)).alias(
        "days"
    )
    trajectories_df = weather_df.groupBy(
        *SITE_ISSUE_KEY, initial_member.alias("at_start")
    ).agg(days)
    return trajectories_df.withColumnRenamed("at_start", "driver_member").withColumn(
        "horizon", F.lit(0)
    )


def build_member_grid(
    sites_df: DataFrame,
    weather_df: DataFrame,
    issue_date: date,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Build an issue date's full grid of sites, valid dates and members, with `has_weather` and assigned predictors."""
    join_keys = ["site_id", "horizon", "driver_member"]
    grid_df = (
        sites_df.withColumn("horizon", explode_range(0, design.horizon))
        .withColumn("driver_member", explode_range(0, design.weather_members - 1))
        .withColumn("datetime", F.date_add(F.lit(issue_date), "horizon"))
    )
    issue_weather_df = weather_df.filter(
        F.col("reference_datetime") == issue_date
    ).select(*join_keys, F.lit(True).alias("has_weather"), *PREDICTORS)
    return assign_members(
        grid_df.join(issue_weather_df, join_keys, "left").fillna(
            False, ["has_weather"]
        ),
        design,
    )


def _draw_coefficient(mean: Column, std_error: Column, term_index: Column) -> Column:
    return mean + std_error * keyed_normal(
        "coefficient_stream", "parameter", term_index
    )


def _prepare_models_for_sampling(
    models_df: DataFrame, seed: int, design: EnsembleDesign
) -> DataFrame:
    rng_streams = {
        f"{purpose}_stream": random_stream(seed, F.lit(purpose), "site_id")
        for purpose in ("coefficient", "noise")
    }
    return with_centres(filter_usable_models(models_df), design.digits).withColumns(
        rng_streams
    )


def draw_coefficients(
    models_df: DataFrame,
    seed: int = DEFAULT_SEED,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Return the coefficients that `simulate` samples, with one row per site, member and term."""
    terms_df = explode_terms(
        _prepare_models_for_sampling(models_df, seed, design),
        centre="centre",
        std_error="se",
    )
    draw = _draw_coefficient(F.col("centre"), F.col("std_error"), F.col("place"))
    members_df = terms_df.withColumn("parameter", explode_range(1, design.members))
    return members_df.select(
        "site_id", "parameter", "term", "centre", "std_error", draw.alias("draw")
    )


def simulate(
    weather_df: DataFrame,
    models_df: DataFrame,
    seed: int = DEFAULT_SEED,
    design: EnsembleDesign = STANDARD_DESIGN,
    gather_by: str | None = None,
) -> DataFrame:
    """Simulate a `prediction` for each member and day with weather from `get_issue_weather` and a usable model.

    `probability` is the prediction before `noise` and clamping; both are null where a predictor is missing.
    `models_df` has one row per site, or per site and `reference_datetime` if every issue date has its own fit.
    For a partitioned write, `gather_by` names the column to rebalance by before the explode increases the row count.
    """
    join_keys = [name for name in SITE_ISSUE_KEY if name in models_df.columns]
    coefficients = [
        _draw_coefficient(F.col("centre")[i], F.col("se")[i], F.lit(i))
        for i in range(len(TERMS))
    ]
    noise = F.col("sigma") * keyed_normal(
        "noise_stream", "reference_datetime", "datetime", "parameter"
    )
    trajectories_df = _build_weather_trajectories(
        weather_df.repartition(*join_keys), design
    ).join(_prepare_models_for_sampling(models_df, seed, design), join_keys)
    assigned_df = assign_members(
        trajectories_df.hint("rebalance", gather_by) if gather_by else trajectories_df,
        design,
    )
    # Use a generator to sample the coefficients once per member. Spark would defer a plain column and evaluate it per day.
    assigned_df = assigned_df.withColumn(
        "drawn", F.explode(F.array(F.array(*coefficients)))
    )
    members_df = assigned_df.select(
        *SITE_ISSUE_KEY, "parameter", "sigma", "noise_stream", "drawn", F.inline("days")
    ).select(
        *FORECAST_DAY_KEY,
        "parameter",
        "driver_member",
        "sigma",
        inverse_logit(linear_predictor(F.col("drawn"))).alias("probability"),
        noise.alias("noise"),
    )
    return members_df.withColumn(
        "prediction", clamp(F.col("probability") + F.col("noise"))
    )


def compute_ensemble_moments(members_df: DataFrame) -> DataFrame:
    """Compute the member counts, mean and standard deviation per site, issue date and valid date.

    Both moments are null if any prediction is null. Results are bitwise identical regardless of row order.
    """
    return members_df.groupBy(*FORECAST_DAY_KEY).agg(
        F.count("*").alias("n_members"),
        count_missing("prediction").alias("n_null"),
        if_complete("prediction", deterministic_mean("prediction")).alias("mean_pred"),
        if_complete("prediction", deterministic_sd("prediction")).alias("sd_pred"),
    )


def compute_site_outcomes(
    members_df: DataFrame,
    models_df: DataFrame,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Return the daily forecasts (`days`) and any `reason` to withhold them, per site and issue date in `models_df`.

    `days` has at most one entry per horizon day. Each entry's `prob` is the mean of the non-null member predictions.
    """
    forecasts_df = (
        members_df.groupBy(*FORECAST_DAY_KEY)
        .agg(
            deterministic_mean("prediction").alias("prob"),
            F.count("*").alias("n_members"),
        )
        .groupBy(*SITE_ISSUE_KEY)
        .agg(
            F.collect_list(F.struct("datetime", "prob")).alias("days"),
            F.sum("n_members").alias("n_members"),
        )
    )
    reason = reason_to_withhold(
        F.coalesce("n_members", F.lit(0)), design.members * design.days
    )
    return models_df.join(forecasts_df, list(SITE_ISSUE_KEY), "left").select(
        *SITE_ISSUE_KEY, "days", reason
    )


def find_sites_to_withhold(
    models_df: DataFrame,
    runs_df: DataFrame,
    issue_date: date,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Find the sites that `compute_site_outcomes` would withhold, using weather coverage counts instead of simulating.

    The design must have at least as many forecast members as weather members, so that every weather cell is required.
    """
    coverage_df = coverage.count_present_cells(
        coverage.filter_runs_for_issue_dates(runs_df, [issue_date], design), design
    )
    reason = reason_to_withhold(
        F.coalesce("n_present", F.lit(0)), design.weather_members * design.days
    )
    sites_df = models_df.join(coverage_df, "site_id", "left").withColumn(
        "reference_datetime", F.lit(issue_date)
    )
    return sites_df.select(*SITE_ISSUE_KEY, reason).filter(F.col("reason").isNotNull())


def reason_to_withhold(n_with_weather: Column, n_needed: int) -> Column:
    """Return the `reason` to withhold a run, if any, based on the site ID, model `status` and weather coverage."""
    return (
        F.when(is_missing("site_id"), "unusable_site_id")
        .when(F.col("status") != OK, F.col("status"))
        .when(n_with_weather == 0, "no_weather_run")
        .when(n_with_weather < n_needed, "incomplete_weather_run")
        .alias("reason")
    )
