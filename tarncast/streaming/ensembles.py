"""A live table built from the stream of ensemble members."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarncast.forecasting.summaries import ENSEMBLE_KEY, product_members
from tarncast.functions.values import weighted_mean
from tarncast.sources.inputs import Inputs
from tarncast.streaming.live_table import LiveTable


def ensemble_moments(inputs: Inputs, folder: str) -> LiveTable:
    """Build a live table of each bloom ensemble's probability and moments over the members received so far."""
    value = F.col("prediction")
    initial_stats = {
        "n_members": F.lit(1),
        "n_missing": value.isNull().cast("int"),
        "prob": value,
        "squares": F.lit(0.0),
    }
    members = inputs.follow("member_forecasts").map(
        lambda df: product_members(df).withColumns(initial_stats)
    )
    n_valid = F.col("n_members") - F.col("n_missing")
    is_complete = F.sum("n_missing") == 0
    # Merge partial aggregates by adding the within-group and between-group sums of squares. This is exact for
    # single-member groups, and for two groups of any size (Chan, Golub and LeVeque, 1979).
    ss_between = (
        F.var_pop("prob")
        * F.pow(F.count("prob"), 2)
        / F.sum(F.try_divide(F.lit(1), n_valid))
    )
    ss_total = F.sum("squares") + ss_between
    aggregates = {
        "n_members": F.sum("n_members"),
        "n_missing": F.sum("n_missing"),
        "prob": weighted_mean("prob", n_valid),
        "mean_pred": F.when(is_complete, weighted_mean("prob", n_valid)),
        "sd_pred": F.when(
            is_complete, F.sqrt(F.try_divide(ss_total, F.sum(n_valid) - 1))
        ),
        "squares": ss_total,
    }
    return LiveTable(
        members,
        folder,
        keys=ENSEMBLE_KEY,
        time="reference_datetime",
        aggregates=aggregates,
        hidden=["squares"],
    )
