"""Bootstrap confidence intervals. Resampling runs inside tasks, so resampled rows are never shuffled.

Each random generator is seeded from the caller's seed and the group key, and processes rows in a fixed order,
so the same seed gives the same intervals regardless of input order or partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.functions.draws import random_stream
from tarncast.models import newton
from tarncast.models.samples import BATCH_ROWS, Samples, map_sample_groups, with_terms
from tarncast.models.site_fits import explode_terms, fit_samples, solve_with_fallback
from tarncast.settings import DEFAULT_SEED
from tarncast.sources.workspace import materialise

INTERVAL_QUANTILES = (0.05, 0.95)

# Affects the random draws, so it must not depend on the data. At 100 million sites, blocks hold under a million each.
_SITE_BLOCKS = 128


def _make_rng(stream: int) -> np.random.Generator:
    return np.random.default_rng(int(stream) % 2**64)


def _fit_resamples(
    site: Samples, day_counts: np.ndarray, initial_coef: np.ndarray
) -> np.ndarray:
    """Return coefficients for the resamples that fit successfully. `day_counts[i, j]` counts day j in resample i."""
    day_indices = np.nonzero(day_counts)[1]
    counts = day_counts[day_counts > 0]
    resamples = Samples(
        site.terms.take(day_indices, axis=1),
        site.trials[day_indices] * counts,
        site.events[day_indices] * counts,
        (day_counts > 0).sum(axis=1),
    )
    result = solve_with_fallback(
        resamples, newton.init_search(np.tile(initial_coef, (len(day_counts), 1)))
    )
    return result.coef[result.status == newton.OK]


def _bootstrap_days(
    samples: Samples, keys: pa.StructArray, n_resamples: int
) -> dict[str, np.ndarray]:
    fits = fit_samples(samples)
    coef = fits["coef"]
    site_indices = np.arange(len(keys))
    n_ok = np.zeros(len(keys), dtype=np.int64)
    bounds = np.full((len(INTERVAL_QUANTILES), *coef.shape), np.nan)
    for site_index in site_indices[fits["status"] == newton.OK]:
        site, n_days = samples.group(site_index), samples.sizes[site_index]
        sampled_days = _make_rng(keys[site_index]["stream"].as_py()).integers(
            n_days, size=(n_resamples, n_days)
        )
        day_counts = np.stack(
            [np.bincount(day_indices, minlength=n_days) for day_indices in sampled_days]
        )
        batches = np.array_split(
            day_counts, min(n_resamples, 1 + np.count_nonzero(day_counts) // BATCH_ROWS)
        )
        refits = np.concatenate(
            [_fit_resamples(site, batch, coef[site_index]) for batch in batches]
        )
        n_ok[site_index] = len(refits)
        if len(refits):
            bounds[:, site_index] = np.quantile(refits, INTERVAL_QUANTILES, axis=0)
    return {
        "n_days": samples.sizes,
        "n_ok": n_ok,
        "coef": coef,
        "low": bounds[0],
        "high": bounds[1],
    }


def bootstrap_coefficient_intervals(
    days: DataFrame, seed: int = DEFAULT_SEED, n_resamples: int = 200
) -> DataFrame:
    """Compute a 90% interval per term for each site with a usable fit, by refitting on resampled days.

    Each sampled day includes all its depths. `n_ok` counts the refits that have a unique finite maximum.
    """
    intervals = map_sample_groups(
        with_terms(days).withColumn("stream", random_stream(seed, "site_id")),
        ["site_id", "stream"],
        lambda samples, keys: _bootstrap_days(samples, keys, n_resamples),
        "n_days bigint, n_ok bigint, coef array<double>, low array<double>, high array<double>",
    )
    terms = explode_terms(
        intervals.where(F.col("coef").isNotNull()),
        estimate="coef",
        ci_low="low",
        ci_high="high",
    )
    return terms.select(
        "site_id", "term", "n_days", "estimate", "n_ok", "ci_low", "ci_high"
    )


def _allocate_draws(blocks: pd.DataFrame, n_resamples: int) -> pd.DataFrame:
    """Randomly allocate each resample's draws across a model's blocks, weighted by block size."""
    blocks = blocks.sort_values("block")
    sizes = blocks["count"].to_numpy()
    draw_counts = _make_rng(blocks["stream"].iloc[0]).multinomial(
        sizes.sum(), sizes / sizes.sum(), size=n_resamples
    )
    return blocks[["model_id", "block"]].assign(draws=list(draw_counts.T))


def _draw_from_block(sites: pd.DataFrame, share: pd.DataFrame) -> pd.DataFrame:
    """Return the count and sum of differences sampled from one block, per resample. Resample 0 is the original block."""
    values = sites.sort_values("site_id")["difference"].to_numpy()
    model_id, draw_counts, stream = (
        share[name].iloc[0] for name in ("model_id", "draws", "stream")
    )
    rng, totals = _make_rng(stream), [values.sum()]
    for batch_counts in np.array_split(
        draw_counts, min(len(draw_counts), 1 + draw_counts.sum() // BATCH_ROWS)
    ):
        sampled = values[rng.integers(len(values), size=batch_counts.sum())]
        totals.extend(
            np.bincount(
                np.repeat(np.arange(len(batch_counts)), batch_counts),
                sampled,
                len(batch_counts),
            )
        )
    counts = [len(values), *draw_counts]
    return pd.DataFrame(
        {
            "model_id": model_id,
            "resample": range(len(totals)),
            "n": counts,
            "total": totals,
        }
    )


def bootstrap_mean_interval(
    differences: DataFrame, seed: int = DEFAULT_SEED, n_resamples: int = 1000
) -> DataFrame:
    """Compute each model's mean `difference` across sites, with a 90% interval from resampling the sites.

    A model's sites are hashed into a fixed set of blocks. Each resample first allocates its draws across the
    blocks, weighted by size, then each block samples that many of its own sites. This is exactly equivalent to
    sampling all sites with replacement.
    """
    differences = materialise(differences)
    block = F.pmod(F.xxhash64("site_id"), F.lit(_SITE_BLOCKS))
    block_key = ["model_id", "block"]
    sites = differences.withColumn("block", block)
    allocations = (
        sites.groupBy(*block_key)
        .count()
        .withColumn("stream", random_stream(seed, "model_id"))
        .groupBy("model_id")
        .applyInPandas(
            lambda blocks: _allocate_draws(blocks, n_resamples),
            "model_id string, block long, draws array<long>",
        )
        .withColumn("stream", random_stream(seed, *block_key))
    )
    block_totals = (
        sites.groupBy(*block_key)
        .cogroup(allocations.groupBy(*block_key))
        .applyInPandas(
            _draw_from_block, "model_id string, resample int, n long, total double"
        )
    )
    is_original = F.col("resample") == 0
    mean = F.col("total") / F.col("n")
    low, high = (
        F.percentile(F.when(~is_original, mean), level) for level in INTERVAL_QUANTILES
    )
    return (
        block_totals.groupBy("model_id", "resample")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .groupBy("model_id")
        .agg(
            F.max("n").alias("n_sites"),
            F.max(F.when(is_original, mean)).alias("mean_difference"),
            low.alias("ci_low"),
            high.alias("ci_high"),
        )
    )
