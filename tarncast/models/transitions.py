"""A two-state Markov chain bloom model with weather-dependent daily transitions.

The site models use only same-day weather, but blooms persist for days, so this model adds the previous day's state as
a predictor. Each day with features defines a *step*: the bloom probabilities `after_clear` and `after_bloom`. A forecast
starts from the last observed state and applies the steps for historical weather, then those for each weather member.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarncast.functions.dates import horizon_days
from tarncast.functions.values import inverse_logit
from tarncast.models.samples import linear_predictor
from tarncast.models.site_fits import fit_sites, filter_usable_models
from tarncast.operators import coverage
from tarncast.operators.coverage import SITE_RUN_KEY
from tarncast.operators.keys import filter_time_range
from tarncast.operators.weather import SITE_DAY_KEY, member_features
from tarncast.settings import PREDICTORS, STANDARD_DESIGN, EnsembleDesign


def fit_transitions(states: DataFrame, features: DataFrame, before: date) -> DataFrame:
    """Fit site models on the rows of `daily_states` that have features and directly follow an observed day.

    The last coefficient corresponds to the previous state.
    """
    consecutive_states = filter_time_range(states, before=before).filter(
        F.datediff("datetime", "previous_date") == 1
    )
    training_days = consecutive_states.join(
        filter_time_range(features, before=before).dropna(subset=PREDICTORS),
        list(SITE_DAY_KEY),
    )
    counts = {"n": F.lit(1).cast("long"), "n_events": F.col("state").cast("long")}
    return fit_sites(
        training_days.withColumns(counts), predictors=[*PREDICTORS, "previous_state"]
    )


def compute_initial_states(
    runs: DataFrame, states: DataFrame, features: DataFrame, models: DataFrame
) -> DataFrame:
    """Return each site's last observation date (`observed_on`) and bloom probability (`chance`) as of each `run_date`.

    Both are null before the site's first observation. Each site's timeline is split into segments at its observations.
    A run needs only the steps in its own segment, which avoids joining it to the full history.
    """
    timeline = states.select(*SITE_DAY_KEY, "state")
    for df in (
        _steps(features, models).select(*SITE_DAY_KEY, "step"),
        runs.withColumn("datetime", F.col("run_date")),
    ):
        timeline = timeline.unionByName(df, allowMissingColumns=True)
    observation_date = F.when(F.col("state").isNotNull(), F.col("datetime"))
    segments = (
        timeline.withColumn(
            "observed_on",
            F.max(observation_date).over(
                Window.partitionBy("site_id").orderBy("datetime")
            ),
        )
        .groupBy("site_id", "observed_on")
        .agg(
            F.max("state").alias("state"),
            _collect_sorted_steps(),
            F.collect_list("run_date").alias("run_dates"),
        )
    )
    elapsed_steps = F.filter(
        "steps",
        lambda step: step["datetime"].between(
            F.date_add("observed_on", 1), F.col("run_date")
        ),
    )
    probability = F.aggregate(
        elapsed_steps, F.col("state").cast("double"), _apply_transition
    ).alias("chance")
    return segments.withColumn("run_date", F.explode("run_dates")).select(
        *SITE_RUN_KEY, "observed_on", probability
    )


def propagate_bloom_probability(
    initial_states: DataFrame,
    weather_runs: DataFrame,
    models: DataFrame,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> DataFrame:
    """Forecast bloom probability per site, issue date and later day, averaged over members with features that day.

    Each member is propagated independently from the run's row in `compute_initial_states`. Days without features
    leave its probability unchanged.
    """
    forecast_weather = weather_runs.filter(
        horizon_days("datetime", "run_date").between(
            1, design.weather_lag + design.horizon
        )
    )
    member_steps = (
        _steps(member_features(forecast_weather), models)
        .groupBy(*SITE_RUN_KEY, "driver_member", "n_train")
        .agg(_collect_sorted_steps())
    )
    probabilities = F.aggregate(
        "steps",
        F.array("chance"),
        lambda acc, step: F.array_append(
            acc, _apply_transition(F.element_at(acc, -1), step)
        ),
    )
    step_probabilities = F.slice(probabilities, 2, F.size("steps")).alias("chance")
    trajectory = F.arrays_zip(
        F.col("steps.datetime").alias("datetime"), step_probabilities
    )
    issue_columns = ["site_id", coverage.issue_date(design).alias("reference_datetime")]
    return (
        member_steps.join(
            initial_states.dropna(subset="observed_on"), list(SITE_RUN_KEY)
        )
        .select(*issue_columns, "observed_on", "n_train", F.inline(trajectory))
        .filter(horizon_days() > 0)
        .groupBy("site_id", "reference_datetime", "datetime", "observed_on", "n_train")
        .agg(
            F.count("*").alias("n_driver_members"), F.avg("chance").alias("prediction")
        )
    )


def _steps(features: DataFrame, models: DataFrame) -> DataFrame:
    fits = filter_usable_models(models).select(
        "site_id", "coef", F.col("n").alias("n_train")
    )
    logit = linear_predictor(F.col("coef"))
    after_clear = inverse_logit(logit)
    after_bloom = inverse_logit(logit + F.element_at("coef", -1))
    step = F.struct(
        "datetime", after_clear.alias("after_clear"), after_bloom.alias("after_bloom")
    )
    return (
        features.dropna(subset=PREDICTORS)
        .join(fits, "site_id")
        .withColumn("step", step)
    )


def _collect_sorted_steps() -> Column:
    return F.sort_array(F.collect_list("step")).alias("steps")


def _apply_transition(chance: Column, step: Column) -> Column:
    return chance * step["after_bloom"] + (1 - chance) * step["after_clear"]
