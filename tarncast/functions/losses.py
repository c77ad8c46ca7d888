"""Mean loss aggregates for probability forecasts. Each row represents `n` labels, of which `n_events` are 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarncast.functions.values import log_one_plus_exp


def brier_score(probability: Column) -> Column:
    """Compute the mean squared error between probability and label, ignoring rows with a null probability."""
    return _mean_loss(F.pow(1 - probability, 2), F.pow(probability, 2))


def log_loss(logit: Column) -> Column:
    """Compute the mean negative log-likelihood. Using the logit keeps it finite even for extreme errors."""
    return _mean_loss(log_one_plus_exp(-logit), log_one_plus_exp(logit))


def _mean_loss(positive_loss: Column, negative_loss: Column) -> Column:
    n, n_events = F.col("n"), F.col("n_events")
    return F.sum(n_events * positive_loss + (n - n_events) * negative_loss) / F.sum(
        F.when(positive_loss.isNotNull(), n)
    )
