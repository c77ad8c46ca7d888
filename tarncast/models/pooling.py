"""Models that pool information across sites: shared slopes, fixed shrinkage and a hierarchical model.

Each pass solves every site's subproblem within a task and aggregates a few values per term across
sites. The amount of data collected does not grow with the number of sites.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarncast.models import awkward_fits, newton, scans
from tarncast.models.large_fits import (
    MAX_NEWTON_PASSES,
    MAX_NEWTON_TERM_MAGNITUDE,
    fit_pooled_samples,
)
from tarncast.models.rescaled import Basis, ProfiledInterceptBatch, solve_intercepts
from tarncast.models.samples import Samples, mark_groups, map_marked_groups, with_terms
from tarncast.models.site_fits import explode_terms
from tarncast.operators.skew import estimate_partition_count
from tarncast.settings import PREDICTORS
from tarncast.sources.workspace import materialise

logger = logging.getLogger(__name__)

# Shrinkage penalises all terms equally, so longwave is rescaled to match the others.
SCALED_TERMS = ("intercept", "cumul_wind", "longwave_scaled", "high_rad")
_TYPICAL_LONGWAVE = 300.0
_LONGWAVE_UNIT = 100.0

# Weak priors that keep the hierarchical model finite and its variances positive with very few sites: the
# population mean has a zero-mean normal prior, and the variances include one pseudo-site with this deviation.
_POPULATION_MEAN_SD = 10.0
_PSEUDO_DEVIATION = 0.5
_POPULATION_TOLERANCE = 2e-3
_MAX_POPULATION_PASSES = 200
_NORMAL_QUANTILE_95 = 1.6448536269514722

_DAY_COLUMNS = ("site_id", "datetime", "n", "n_events", *PREDICTORS)


class _Slopes(NamedTuple):
    """Shared slopes and the basis they were fitted in."""

    basis: Basis
    coef: np.ndarray


def _scaled_predictors() -> list[Column | str]:
    return [
        "cumul_wind",
        (F.col("longwave") - _TYPICAL_LONGWAVE) / _LONGWAVE_UNIT,
        "high_rad",
    ]


@contextmanager
def _cache_samples_by_site(
    days: DataFrame, predictors: Sequence[Column | str], wanted: Column
) -> Iterator[DataFrame]:
    """Cache the days matching `wanted` as samples grouped by site, so repeated passes avoid a shuffle and sort.

    Partitions lost to an executor failure are recomputed from a checkpoint of `days`.
    """
    days = materialise(days.select(*_DAY_COLUMNS))
    sorted_days = days.repartition(
        estimate_partition_count(days), "site_id"
    ).sortWithinPartitions("site_id", "datetime")
    samples = with_terms(
        sorted_days.withColumn("is_wanted", wanted).filter("is_wanted"), predictors
    )
    cached_samples = mark_groups(samples, ["site_id"]).persist()
    try:
        yield cached_samples
    finally:
        cached_samples.unpersist()


def shared_slopes(days: DataFrame) -> DataFrame:
    """Fit a logistic model with per-site intercepts and shared slopes, returning `site_id`, `n` and `coef`.

    Single-class sites are excluded. Every `coef` is null if the likelihood has no unique finite maximum.
    The intercepts are profiled out per site, which leaves three unknowns regardless of the number of sites.
    """
    n, n_events = (
        F.sum(column).over(Window.partitionBy("site_id"))
        for column in ("n", "n_events")
    )
    with _cache_samples_by_site(
        days, PREDICTORS, n_events.between(1, n - 1)
    ) as cached_samples:
        slopes = (
            (_fit_slopes_newton(cached_samples) or _careful_slopes(cached_samples))
            if cached_samples.count()
            else None
        )
        fits = map_marked_groups(
            cached_samples,
            lambda batch, _: _fit_site_intercepts(batch, slopes),
            "n bigint, coef array<double>",
        )
        return materialise(fits)


def _fit_slopes_newton(cached_samples: DataFrame) -> _Slopes | None:
    """Return the slopes if a few Newton steps converge, else None. Convergence proves the maximum without more scans."""
    scan = scans.make_distributed_scan(cached_samples)
    width = len(PREDICTORS)
    basis = Basis(np.eye(width))

    def evaluate_likelihood(
        coef: np.ndarray, _: np.ndarray
    ) -> newton.LikelihoodEvaluation:
        sums, reach, _ = scan(
            lambda batch: ProfiledInterceptBatch(batch, basis).curve(
                coef[0], shrink=1.0
            )
        )
        value, gradient, information = np.split(sums, [1, 1 + width])
        return newton.LikelihoodEvaluation(
            value, gradient[None], information.reshape(1, width, width), reach[None]
        )

    state = newton.maximise(
        evaluate_likelihood,
        newton.init_search(np.zeros((1, width))),
        MAX_NEWTON_PASSES,
        MAX_NEWTON_TERM_MAGNITUDE,
    )
    return None if state.unsolved().size else _Slopes(basis, state.coef[0])


def _careful_slopes(cached_samples: DataFrame) -> _Slopes | None:
    solver = awkward_fits.RobustSolver(
        scans.make_distributed_scan(cached_samples),
        scans.compute_approx_quartiles(cached_samples),
        ProfiledInterceptBatch,
    )
    if (status := solver.fit().status) == newton.OK:
        return _Slopes(solver.basis, solver.coef)
    logger.warning("there are no shared slopes, since the rows are %s", status)
    return None


def _fit_site_intercepts(
    batch: Samples, slopes: _Slopes | None
) -> dict[str, np.ndarray]:
    coef = np.full((len(batch.sizes), len(batch.terms)), np.nan)
    if slopes:
        profiled_batch = ProfiledInterceptBatch(batch, slopes.basis)
        coef[:, 0] = (
            solve_intercepts(batch, slopes.coef @ profiled_batch.terms)
            - profiled_batch.origin @ slopes.coef
        )
        coef[:, 1:] = slopes.basis.to_original(slopes.coef)
    return {"n": batch.total(batch.trials).astype(np.int64), "coef": coef}


def _fit_posterior_modes(
    samples: Samples, mean: np.ndarray, sd: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the posterior mode and covariance of each site's coefficients under independent normal priors.

    A mode always exists for finite inputs. Infinite weather values raise `ConvergenceError`.
    """
    precision = sd**-2.0

    def evaluate_posterior(
        coef: np.ndarray, mask: np.ndarray
    ) -> newton.LikelihoodEvaluation:
        value, gradient, information, reach = samples.only(mask).curve(coef)
        penalty_gradient = (coef - mean) * precision
        penalty = (penalty_gradient * (coef - mean)).sum(axis=1) / 2
        return newton.LikelihoodEvaluation(
            value - penalty,
            gradient - penalty_gradient,
            information + np.diag(precision),
            reach,
        )

    state = newton.maximise(
        evaluate_posterior, newton.init_search(np.tile(mean, (len(samples.sizes), 1)))
    )
    for index in state.unsolved():
        state.settle(
            index,
            *awkward_fits.fit_posterior_mode(samples.group(index), mean, precision),
        )
    if state.unsolved().size:
        raise newton.ConvergenceError("a site's weather is beyond floating point")
    return {
        "n": samples.total(samples.trials).astype(np.int64),
        "coef": state.coef,
        "covariance": state.covariance,
    }


def _fit_site_posteriors(
    marked_samples: DataFrame, mean: np.ndarray, sd: np.ndarray
) -> DataFrame:
    result_schema = "n bigint, coef array<double>, covariance array<double>"
    return map_marked_groups(
        marked_samples,
        lambda batch, _: _fit_posterior_modes(batch, mean, sd),
        result_schema,
    )


def _sum_posterior_stats(
    scan: scans.Scan, mean: np.ndarray, sd: np.ndarray
) -> list[np.ndarray]:
    """Return the site count and the sums of the modes' deviations from `mean`, squared deviations and covariances."""

    def aggregate_batch(batch: Samples) -> scans.ScanResult:
        modes = _fit_posterior_modes(batch, mean, sd)
        deviations = modes["coef"] - mean
        covariance = modes["covariance"].sum(axis=0).ravel()
        return scans.ScanResult(
            np.concatenate(
                [
                    [len(deviations)],
                    deviations.sum(axis=0),
                    (deviations**2).sum(axis=0),
                    covariance,
                ]
            )
        )

    *split_indices, size = np.cumsum([1, len(mean), len(mean), len(mean) ** 2])
    sums = scan(aggregate_batch).sums
    return np.split(sums if sums.size else np.zeros(size), split_indices)


def _fill_missing_with_prior(
    sites: DataFrame, posteriors: DataFrame, mean: np.ndarray, sd: np.ndarray
) -> DataFrame:
    """Return one row per site, using the prior for sites with no training rows."""
    return sites.join(posteriors, "site_id", "left").select(
        "site_id",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("coef", F.lit(mean.tolist())).alias("coef"),
        F.coalesce("covariance", F.lit(np.diag(sd**2).ravel().tolist())).alias(
            "covariance"
        ),
    )


def shrink_to_pooled(
    days: DataFrame, sites: DataFrame, strength: float = 1.0
) -> DataFrame:
    """Fit each site with a ridge penalty towards the pooled fit, returning `n` and the `coef` on `SCALED_TERMS`.

    The penalty is `strength` times half the squared distance, so degenerate sites also get finite estimates.
    Every `coef` is null if the pooled fit has no unique finite maximum.
    """
    samples = with_terms(materialise(days.select(*_DAY_COLUMNS)), _scaled_predictors())
    pooled_coef = fit_pooled_samples(samples, len(SCALED_TERMS)).get("coef")
    if pooled_coef is None:
        counts = sites.join(
            samples.groupBy("site_id").agg(F.sum("n").alias("n")), "site_id", "left"
        )
        return counts.fillna(0, ["n"]).withColumn(
            "coef", F.lit(None).cast("array<double>")
        )
    mean = np.array(pooled_coef)
    sd = np.full(len(pooled_coef), strength**-0.5)
    return _fill_missing_with_prior(
        sites,
        _fit_site_posteriors(mark_groups(samples, ["site_id"]), mean, sd),
        mean,
        sd,
    ).drop("covariance")


def _estimate_population_prior(
    scan: scans.Scan, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and standard deviation of the coefficients across sites by empirical Bayes.

    Each pass applies a Newton step to the mean and MacKay's (1992) update to the variances.
    """
    mean, sd = np.zeros(width), np.ones(width)
    for _ in range(_MAX_POPULATION_PASSES):
        n_sites, deviation_sum, sum_of_squares, covariance_sum = _sum_posterior_stats(
            scan, mean, sd
        )
        precision = np.diag(sd**-2.0)
        mean_precision = np.eye(width) / _POPULATION_MEAN_SD**2
        information = (
            n_sites * precision
            - precision @ covariance_sum.reshape(width, width) @ precision
        )
        step = np.linalg.solve(
            information + mean_precision,
            precision @ deviation_sum - mean_precision @ mean,
        )
        effective_n_sites = np.diag(information) * sd**2
        new_sd = np.sqrt(
            (sum_of_squares + _PSEUDO_DEVIATION**2) / (effective_n_sites + 1)
        )
        max_change = max(np.abs(step).max(), np.abs(new_sd - sd).max())
        mean = mean + step / max(1.0, np.abs(step).max() / 2)
        sd = new_sd
        if max_change < _POPULATION_TOLERANCE:
            return mean, sd
    raise newton.ConvergenceError(
        f"the population estimates were still moving after {_MAX_POPULATION_PASSES} passes"
    )


def fit_hierarchical(days: DataFrame, sites: DataFrame) -> DataFrame:
    """Fit a logistic model whose coefficients on `SCALED_TERMS` are normally distributed across sites.

    Returns one row per site and term. `population_mean` and `between_site_sd` are estimated from all sites.
    Conditional on those, `estimate`, `std_error` and the 90% interval describe the Laplace approximation to the
    site's posterior. `pooling` ranges from 0 (determined by the site's own data) to 1 (the site has no data).
    Raises `ConvergenceError` if the population estimates do not converge.
    """
    width = len(SCALED_TERMS)
    with _cache_samples_by_site(
        days, _scaled_predictors(), F.lit(True)
    ) as cached_samples:
        mean, sd = _estimate_population_prior(
            scans.make_distributed_scan(cached_samples), width
        )
        posteriors = materialise(_fit_site_posteriors(cached_samples, mean, sd))

    array_columns = {
        "se": F.array(
            *(F.sqrt(F.col("covariance")[i * (width + 1)]) for i in range(width))
        ),
        "mean": F.lit(mean.tolist()),
        "sd": F.lit(sd.tolist()),
    }
    fits = _fill_missing_with_prior(sites, posteriors, mean, sd).withColumns(
        array_columns
    )
    terms = explode_terms(
        fits,
        SCALED_TERMS,
        estimate="coef",
        std_error="se",
        population_mean="mean",
        between_site_sd="sd",
    )
    estimate = F.col("estimate")
    std_error = F.col("std_error")
    return terms.select(
        "site_id",
        "term",
        "n",
        estimate,
        std_error,
        (estimate - _NORMAL_QUANTILE_95 * std_error).alias("ci_low"),
        (estimate + _NORMAL_QUANTILE_95 * std_error).alias("ci_high"),
        F.least(F.pow(std_error / F.col("between_site_sd"), 2), F.lit(1.0)).alias(
            "pooling"
        ),
        "population_mean",
        "between_site_sd",
    )
