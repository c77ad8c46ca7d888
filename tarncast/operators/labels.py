"""Impute missing bloom labels from chlorophyll, using the single threshold that best fits the measured labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.functions.values import binary_label
from tarncast.operators.observations import TARGET_KEY, pivot_observations
from tarncast.operators.skew import TASK_ROWS, with_running_totals
from tarncast.settings import BLOOM, CHLOROPHYLL


def extract_labels_and_chlorophyll(observations: DataFrame) -> DataFrame:
    """Return one row per site, time and depth that has a binary label `y` or a non-negative `chlorophyll`."""
    chlorophyll = F.when(F.col(CHLOROPHYLL) >= 0, F.col(CHLOROPHYLL)).alias(
        "chlorophyll"
    )
    y = binary_label(BLOOM.lower()).alias("y")
    pivoted = pivot_observations(observations, [BLOOM, CHLOROPHYLL]).select(
        *TARGET_KEY, y, chlorophyll
    )
    return pivoted.dropna(how="all", subset=["y", "chlorophyll"])


def find_best_threshold(
    readings: DataFrame, task_rows: int = TASK_ROWS
) -> float | None:
    """Return the labelled chlorophyll value that minimises misclassifications when used as the bloom threshold.

    Ties go to the lowest value. Returns None if no reading has both a label and a chlorophyll value.

    Raising the threshold past a value turns its positives into false negatives and its negatives into true negatives.
    The running total of positives minus negatives over the distinct values is therefore the error count minus a constant.
    """
    by_chlorophyll = readings.dropna(subset=["y", "chlorophyll"]).groupBy("chlorophyll")
    error_deltas = by_chlorophyll.agg(
        F.sum(2 * F.col("y") - 1).alias("balance")
    ).withColumn("variable", F.lit(CHLOROPHYLL))
    errors = with_running_totals(
        error_deltas, ["variable"], "chlorophyll", "balance", task_rows
    )
    return errors.agg(F.min(F.struct("below", "chlorophyll"))["chlorophyll"]).first()[0]


def impute_labels(readings: DataFrame, threshold: float | None) -> DataFrame:
    """Return the readings with a `label` and its `status`, preferring measured labels over imputed ones.

    `status` is `disputed` if the threshold contradicts a measured label, otherwise `measured`, `inferred` or `unknown`.
    """
    threshold_col = F.lit(threshold).cast("double")
    y = F.col("y")
    inferred = (F.col("chlorophyll") >= threshold_col).cast("int")
    status = (
        F.when(y != inferred, "disputed")
        .when(y.isNotNull(), "measured")
        .when(inferred.isNotNull(), "inferred")
    )
    return readings.select(
        *TARGET_KEY,
        "chlorophyll",
        threshold_col.alias("threshold"),
        F.coalesce(y, inferred).alias("label"),
        status.otherwise("unknown").alias("status"),
    )
