"""Per-site unpenalised logistic regression, with all sites fitted in one job.

A model table has the grouping keys plus `n`, `n_events`, `status`, `coef`, `se`, `covariance` (row-major), `sigma`
and `deviance`. Arrays start with the intercept. Columns after `status` are null unless the status is ok, so a
degenerate site never fails a job. `not_converged` is reserved for floating-point failures, such as infinite inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.functions.values import inverse_logit
from tarncast.models import awkward_fits, newton
from tarncast.models.samples import (
    Samples,
    linear_predictor,
    map_sample_groups,
    with_terms,
)
from tarncast.settings import PREDICTORS, STANDARD_DESIGN, TERMS

MIN_ROWS = 5
MODEL_SCHEMA = (
    "n bigint, n_events bigint, status string, coef array<double>, se array<double>, "
    "covariance array<double>, sigma double, deviance double"
)


def init_fits(
    n: np.ndarray, n_events: np.ndarray, n_terms: int, min_rows: int = MIN_ROWS
) -> newton.SearchState:
    """Initialise the solver from each group's event rate, flagging groups with too few rows or a single class."""
    status = np.select(
        [n < min_rows, (n_events == 0) | (n_events == n)],
        [newton.TOO_FEW_ROWS, newton.SINGLE_CLASS],
        newton.RUNNING,
    )
    intercept = np.log((n_events + 0.5) / (n - n_events + 0.5))
    return newton.init_search(np.outer(intercept, np.eye(1, n_terms)), status)


def extract_estimates(state: newton.SearchState) -> dict[str, np.ndarray]:
    """Extract model table columns from the final solver state."""
    covariance = state.where_ok(state.covariance)
    return {
        "status": state.status,
        "coef": state.where_ok(state.coef),
        "se": np.sqrt(np.diagonal(covariance, axis1=1, axis2=2)),
        "covariance": covariance.reshape(len(covariance), -1),
        "deviance": state.where_ok(-2 * state.value),
    }


def solve_with_fallback(
    samples: Samples, initial_state: newton.SearchState
) -> newton.SearchState:
    """Run Newton's method on all groups at once, then retry each unsolved group with the fallback solver."""
    state = newton.maximise(
        lambda coef, active_groups: samples.only(active_groups).curve(coef),
        initial_state,
    )
    for group_index in state.unsolved():
        state.settle(group_index, *awkward_fits.fit(samples.group(group_index)))
    return state


def fit_samples(samples: Samples, min_rows: int = MIN_ROWS) -> dict[str, np.ndarray]:
    """Fit each group by maximum likelihood and return the model table columns."""
    n = samples.total(samples.trials)
    n_events = samples.total(samples.events)
    initial_state = init_fits(n, n_events, len(samples.terms), min_rows)
    fits = extract_estimates(solve_with_fallback(samples, initial_state))
    # A group's residuals have zero mean at the maximum-likelihood estimate, so they need no centring.
    fitted = 0.5 + 0.5 * np.tanh(samples.logit(fits["coef"]) / 2)
    rss = samples.total(
        samples.events * (1 - fitted) ** 2
        + (samples.trials - samples.events) * fitted**2
    )
    return {
        "n": n.astype(np.int64),
        "n_events": n_events.astype(np.int64),
        "sigma": np.sqrt(rss / (n - 1)),
        **fits,
    }


def fit_sites(
    training_days: DataFrame,
    keys: Sequence[str] = ("site_id",),
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Fit one model per site, or per site and additional keys, on the output of `build_training_days`."""
    return map_sample_groups(
        with_terms(training_days, predictors),
        keys,
        lambda samples, _: fit_samples(samples),
        MODEL_SCHEMA,
    )


def fill_missing_models(groups: DataFrame, models: DataFrame) -> DataFrame:
    """Return one model row per group, with status `TOO_FEW_ROWS` for groups that have no training data."""
    return groups.join(models, groups.columns, "left").fillna(
        {"n": 0, "n_events": 0, "status": newton.TOO_FEW_ROWS}
    )


def filter_usable_models(models: DataFrame) -> DataFrame:
    """Keep the successfully fitted models, which can be used for prediction."""
    return models.filter(F.col("status") == newton.OK)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read site models from Parquet for scoring without refitting."""
    return spark.read.schema(f"site_id string, {MODEL_SCHEMA}").parquet(path)


def array_to_term_columns(
    array_column: str, prefix: str, terms: Sequence[str] = TERMS
) -> list[Column]:
    """Split an array with one element per term into columns named `<prefix>_<term>`."""
    return [
        F.col(array_column)[index].alias(f"{prefix}_{term}")
        for index, term in enumerate(terms)
    ]


def with_centres(
    models: DataFrame, digits: int | None = STANDARD_DESIGN.digits
) -> DataFrame:
    """Add `centre`: the estimates that draws are centred on, rounded half to even unless `digits` is None."""
    centre = (
        F.col("coef")
        if digits is None
        else F.transform("coef", lambda estimate: F.bround(estimate, digits))
    )
    return models.withColumn("centre", centre)


def explode_terms(
    models: DataFrame, terms: Sequence[str] = TERMS, **array_columns: str
) -> DataFrame:
    """Explode to one row per model and term, with `term`, its index `place`, and each array's element named by keyword."""
    exploded = models.select(
        "*", F.posexplode(F.lit(list(terms))).alias("place", "term")
    )
    return exploded.withColumns(
        {name: F.col(column)[F.col("place")] for name, column in array_columns.items()}
    )


def predict(
    daily_features: DataFrame, models: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Add `probability` and `sigma` for sites with a usable model. `probability` is null if any feature is missing."""
    joined = daily_features.join(
        filter_usable_models(models).select("site_id", "coef", "sigma"), "site_id"
    )
    return joined.withColumn(
        "probability", inverse_logit(linear_predictor(F.col("coef"), predictors))
    ).drop("coef")
