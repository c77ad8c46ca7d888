"""Logistic regression for groups too large to fit in a single task.

Each Newton step is one distributed Spark aggregation, so only the aggregates (a few values per term) are
shuffled or collected. Groups that do not converge within a few steps fall back to `awkward_fits`, whose scans
are also distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tarncast.functions.values import (
    sum_columns,
    all_of,
    inverse_logit,
    log_one_plus_exp,
)
from tarncast.models import awkward_fits, newton, scans
from tarncast.models.samples import mark_groups, map_sample_groups, with_terms
from tarncast.models.site_fits import init_fits, extract_estimates, fit_samples
from tarncast.operators.skew import TASK_ROWS, SkewAwareLookup, split_by_group_size
from tarncast.settings import PREDICTORS
from tarncast.sources.files import write_and_reload_table
from tarncast.sources.workspace import new_temp_path, materialise

_POOLED_SCHEMA = (
    "n bigint, status string, coef array<double>, se array<double>, deviance double"
)
_SEARCH_STATE_SCHEMA = (
    "status string, point array<double>, step array<double>, best double"
)

# Typical data converges within this many passes and stays below this term magnitude. A fill value would waste every
# pass, so its group falls back to the robust solver as soon as one is detected. Neither limit affects the results.
MAX_NEWTON_PASSES = 9
MAX_NEWTON_TERM_MAGNITUDE = 1e9


def _make_likelihood_aggregator(
    keys: Sequence[str], n_terms: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that aggregates sample rows and their `coef` into a `newton.LikelihoodEvaluation` per group."""
    indices = range(n_terms)
    terms = [F.col("terms")[i] for i in indices]
    logit = F.col("logit")
    events = F.col("n_events")
    non_events = F.col("n") - F.col("n_events")
    p_event = inverse_logit(logit)
    p_non_event = inverse_logit(-logit)
    logit_columns = {"logit": sum_columns(F.col("coef")[i] * terms[i] for i in indices)}
    derivatives = {
        "residual": events * p_non_event - non_events * p_event,
        "variance": F.col("n") * p_event * p_non_event,
    }
    products = {
        (i, j): F.sum(F.col("variance") * terms[i] * terms[j])
        for i, j in combinations_with_replacement(indices, 2)
    }
    aggregates = [
        (
            -F.sum(
                events * log_one_plus_exp(-logit) + non_events * log_one_plus_exp(logit)
            )
        ).alias("value"),
        F.array(*(F.sum(F.col("residual") * term) for term in terms)).alias("gradient"),
        F.array(
            *(products[min(i, j), max(i, j)] for i in indices for j in indices)
        ).alias("information"),
        F.array(*(F.max(F.abs(term) * F.sign("variance")) for term in terms)).alias(
            "reach"
        ),
    ]
    return (
        lambda df: df.withColumns(logit_columns)
        .withColumns(derivatives)
        .groupBy(*keys)
        .agg(*aggregates)
    )


def _to_likelihood_evaluation(
    aggregates: Mapping[str, Sequence],
) -> newton.LikelihoodEvaluation:
    """Convert aggregate columns to a `LikelihoodEvaluation`, reshaping the flattened information matrices."""
    value, gradient, information, reach = (
        np.array(list(aggregates[field]), dtype=float)
        for field in newton.LikelihoodEvaluation._fields
    )
    return newton.LikelihoodEvaluation(
        value, gradient, information.reshape(*gradient.shape, -1), reach
    )


def fit_pooled_samples(samples: DataFrame, n_terms: int) -> dict:
    """Fit one model to all rows and return `n`, `status` and, if ok, the estimates. Materialise `samples` first."""
    n, n_events = (
        total or 0 for total in samples.agg(F.sum("n"), F.sum("n_events")).first()
    )
    aggregate_likelihood = _make_likelihood_aggregator([], n_terms)

    def evaluate_likelihood(
        coef: np.ndarray, _: np.ndarray
    ) -> newton.LikelihoodEvaluation:
        # Exploding the coefficients passes them as data, so every step reuses the same compiled code.
        aggregates = aggregate_likelihood(
            samples.withColumn("coef", F.explode(F.lit(coef.tolist())))
        ).first()
        return _to_likelihood_evaluation(
            {field: [value] for field, value in aggregates.asDict().items()}
        )

    initial_state = init_fits(np.array([n]), np.array([n_events]), n_terms)
    state = newton.maximise(
        evaluate_likelihood, initial_state, MAX_NEWTON_PASSES, MAX_NEWTON_TERM_MAGNITUDE
    )
    if state.unsolved().size:
        state.settle(0, *_fit_with_robust_solver(samples))
    if state.status[0] != newton.OK:
        return {"n": n, "status": state.status[0]}
    return {"n": n} | {
        name: values.tolist()[0] for name, values in extract_estimates(state).items()
    }


def fit_pooled(
    days: DataFrame, predictors: Sequence[Column | str] = PREDICTORS
) -> DataFrame:
    """Fit one model to all sites' training days and return one row with `n`, `status`, `coef`, `se` and `deviance`."""
    samples = materialise(with_terms(days, predictors).select("terms", "n", "n_events"))
    model = fit_pooled_samples(samples, len(predictors) + 1)
    columns = (
        F.lit(model.get(f.name)).cast(f.dataType).alias(f.name)
        for f in DataType.fromDDL(_POOLED_SCHEMA)
    )
    return days.sparkSession.range(1, numPartitions=1).select(*columns)


def fit_groups_of_any_size(
    samples: DataFrame,
    keys: Sequence[str],
    order_by: str,
    n_terms: int,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return the keys and `coef` of every group that has a unique finite maximum. Materialise `samples` first.

    Groups whose measured size is small enough are each fitted within one task. Larger groups are iterated together,
    with their search state stored in a table that is joined to their rows at each step. Any that remain unsolved
    are then fitted one at a time by the distributed robust solver.
    """
    small_groups, large_groups = split_by_group_size(samples, keys, task_rows)
    fits = map_sample_groups(
        small_groups,
        keys,
        lambda batch, _: fit_samples(batch, min_rows=0),
        "coef array<double>",
        order_by,
    )
    if large_groups is not None:
        fits = fits.unionByName(
            _fit_groups_distributed(large_groups, list(keys), n_terms)
        )
    return fits.where(F.col("coef").isNotNull())


def _fit_groups_distributed(
    samples: DataFrame, keys: list[str], n_terms: int
) -> DataFrame:
    n = F.sum("n")
    n_events = F.sum("n_events")
    zero = F.lit(0.0)
    states = samples.groupBy(*keys).agg(
        F.when(n_events.between(1, n - 1), newton.RUNNING)
        .otherwise(newton.SINGLE_CLASS)
        .alias("status"),
        F.array(
            F.log((n_events + 0.5) / (n - n_events + 0.5)), *[zero] * (n_terms - 1)
        ).alias("point"),
        F.array_repeat(zero, n_terms).alias("step"),
        F.lit(-np.inf).alias("best"),
    )
    schema = StructType(
        [
            *(samples.schema[key] for key in keys),
            *DataType.fromDDL(_SEARCH_STATE_SCHEMA),
        ]
    )
    coef = F.zip_with("point", "step", lambda point, step: point + step).alias("coef")
    is_running = F.col("status") == newton.RUNNING
    aggregate_likelihood = _make_likelihood_aggregator(keys, n_terms)
    state_dir = new_temp_path(samples.sparkSession, "searches")
    states = write_and_reload_table(states, f"{state_dir}/start")
    for iteration in range(MAX_NEWTON_PASSES):
        running = states.where(is_running)
        coef_lookup = SkewAwareLookup(running.select(*keys, coef), *keys)
        if coef_lookup.is_empty:
            break
        updated = running.join(
            aggregate_likelihood(coef_lookup.attach(samples)), keys
        ).mapInPandas(_advance_searches, schema)
        states = write_and_reload_table(
            states.where(~is_running).unionByName(updated), f"{state_dir}/{iteration}"
        )
    fits = states.where(F.col("status") == newton.OK).select(*keys, coef)
    for group in (
        states.where(F.col("status").isin(*newton.UNSOLVED_STATUSES))
        .select(*keys)
        .toLocalIterator()
    ):
        in_group = all_of(F.col(key).eqNullSafe(group[key]) for key in keys)
        if (
            fit := _fit_with_robust_solver(materialise(samples.where(in_group)))
        ).status == newton.OK:
            fits = materialise(
                fits.union(
                    states.where(in_group).select(*keys, F.lit(fit.coef.tolist()))
                )
            )
    return fits


def _fit_with_robust_solver(samples: DataFrame) -> awkward_fits.FitResult:
    return awkward_fits.RobustSolver(
        scans.make_distributed_scan(mark_groups(samples, ())),
        scans.compute_approx_quartiles(samples),
    ).fit()


def _advance_searches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        state = newton.init_search(np.stack(batch["point"]))._replace(
            step=np.stack(batch["step"]), value=batch["best"].to_numpy()
        )
        next_state = newton.advance_search(
            state, _to_likelihood_evaluation(batch), MAX_NEWTON_TERM_MAGNITUDE
        )
        yield batch.drop(columns=list(newton.LikelihoodEvaluation._fields)).assign(
            status=next_state.status,
            point=list(next_state.point),
            step=list(next_state.step),
            best=next_state.value,
        )
