"""Verify weather forecasts against historical weather.

A case is a site, run, valid day and variable with both forecast and historical values. Its members are the daily
means per ensemble member, and its ground truth is the historical daily mean, all in the stored units. Variables
stay in wide format until the members have been aggregated, so only a fifth as many rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.functions.dates import horizon_days
from tarncast.operators.weather import SITE_DAY_KEY, history_means, member_means
from tarncast.settings import STANDARD_DESIGN, WEATHER_VARIABLES

MIN_CORRECTION_CASES = 5

_RUN_DAY_KEY = ("site_id", "run_date", "datetime")
_MIN_FORECAST_SPAN = 1e-6

# Daily means that agree to 9 decimals are ranked as ties.
_RANK_STEPS = 1e9


def _get_ground_truth(history: DataFrame) -> DataFrame:
    return history_means(history).select(
        *SITE_DAY_KEY, F.struct(*WEATHER_VARIABLES).alias("truth")
    )


def _unpivot_variables(
    wide_df: DataFrame, fields: Callable[[str], Iterable[Column]]
) -> DataFrame:
    """Unpivot to one row per run, valid day and variable, with the lead time and the `fields` of its column."""
    variables = (
        F.struct(F.lit(name).alias("variable"), *fields(column))
        for column, name in WEATHER_VARIABLES.items()
    )
    lead_days = horizon_days("datetime", "run_date")
    lead_week = F.floor(lead_days / 7).cast("int").alias("lead_week")
    return wide_df.select(
        "site_id",
        lead_days.alias("lead_days"),
        lead_week,
        F.inline(F.array(*variables)),
    )


def build_weather_cases(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Build one row per case with the ensemble mean (`forecast`), sample `variance` and `truth`."""
    summaries = (
        F.struct(
            F.avg(column).alias("forecast"), F.var_samp(column).alias("variance")
        ).alias(column)
        for column in WEATHER_VARIABLES
    )
    wide_df = (
        member_means(runs)
        .groupBy(*_RUN_DAY_KEY)
        .agg(*summaries)
        .join(_get_ground_truth(history), list(SITE_DAY_KEY))
    )
    cases = _unpivot_variables(
        wide_df,
        lambda column: [F.col(f"{column}.*"), F.col("truth")[column].alias("truth")],
    )
    return cases.dropna(subset=["forecast", "truth"])


def compute_errors_by_lead(cases: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error, root mean squared error and spread per variable and lead day."""
    error = F.col("forecast") - F.col("truth")
    return cases.groupBy("variable", "lead_days").agg(
        F.count("*").alias("n"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg("variance")).alias("spread"),
    )


def fit_linear_corrections(cases: DataFrame) -> DataFrame:
    """Regress truth on forecast by least squares per site, variable and lead week, with the RMSE before and after.

    The fit is null for groups with fewer than `MIN_CORRECTION_CASES` cases or near-constant forecasts.
    """
    can_fit = (F.count("*") >= MIN_CORRECTION_CASES) & (
        F.max("forecast") - F.min("forecast") >= _MIN_FORECAST_SPAN
    )
    slope = F.when(
        can_fit, F.try_divide(F.covar_pop("forecast", "truth"), F.var_pop("forecast"))
    )
    residual_variance = F.greatest(
        F.var_pop("truth") - slope * F.covar_pop("forecast", "truth"), F.lit(0.0)
    )
    return cases.groupBy("site_id", "variable", "lead_week").agg(
        F.count("*").alias("n"),
        (F.avg("truth") - slope * F.avg("forecast")).alias("intercept"),
        slope.alias("slope"),
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("truth"), 2))).alias(
            "rmse_before"
        ),
        F.when(can_fit, F.sqrt(residual_variance)).alias("rmse_after"),
    )


def compute_rank_histogram(
    runs: DataFrame,
    history: DataFrame,
    n_members: int = STANDARD_DESIGN.weather_members,
) -> DataFrame:
    """Count how often the truth takes each rank within a complete ensemble, per variable and lead week.

    The rank counts the members below the truth and half of those equal to it. A flat histogram is ideal.
    """

    def rank(column: str) -> Column:
        sign = F.signum(
            F.rint(F.col("truth")[column] * _RANK_STEPS)
            - F.rint(F.col(column) * _RANK_STEPS)
        )
        return F.when(
            F.count(sign) == n_members, F.floor(F.sum(sign + 1) / 2).cast("int")
        ).alias(column)

    ranks = (
        member_means(runs.filter(F.col("parameter").between(0, n_members - 1)))
        .join(_get_ground_truth(history), list(SITE_DAY_KEY))
        .groupBy(*_RUN_DAY_KEY)
        .agg(*(rank(column) for column in WEATHER_VARIABLES))
    )
    return (
        _unpivot_variables(ranks, lambda column: [F.col(column).alias("truth_rank")])
        .filter(F.col("truth_rank").isNotNull())
        .groupBy("variable", "lead_week", "truth_rank")
        .agg(F.count("*").alias("n"))
    )
