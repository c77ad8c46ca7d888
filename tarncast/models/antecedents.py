"""Check whether blooms correlate more strongly with antecedent weather than with same-day weather."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarncast.models.samples import repartition_by_site
from tarncast.operators.training import FEATURES, filter_complete_targets, count_labels
from tarncast.operators.weather import SITE_DAY_KEY

SCREENED_FEATURES = ("air_temperature", "shortwave", "longwave", "cumul_wind")
WINDOW_DAYS = (1, 3, 7, 14, 30)

# Values and correlations that differ by less than this are treated as equal.
_RESOLUTION = 1e-6


def screen_antecedents(
    targets: DataFrame, features: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute the `correlation` between training labels and trailing feature means, per site, feature and window.

    Windows are measured in calendar days and end on the label's day, inclusive; missing values are skipped. The
    correlation is null if the labels or means are constant. `best` flags the strongest windows per site and feature.
    """

    def build_trailing_mean(feature: str, window_days: int):
        window = (
            Window.partitionBy("site_id")
            .orderBy(F.unix_date("datetime"))
            .rangeBetween(1 - window_days, 0)
        )
        mean = F.avg(feature).over(window)
        return F.struct(
            F.lit(feature).alias("feature"),
            F.lit(window_days).alias("window_days"),
            mean.alias("value"),
        )

    days = repartition_by_site(
        features.join(
            count_labels(filter_complete_targets(targets), SITE_DAY_KEY),
            list(SITE_DAY_KEY),
            "left",
        )
    )
    days = days.withColumn(
        "means",
        F.array(
            *(
                build_trailing_mean(*pair)
                for pair in product(SCREENED_FEATURES, windows)
            )
        ),
    )
    site_window = Window.partitionBy("site_id")
    n = F.col("n")
    value = F.col("value")
    rate = F.sum("n_events").over(site_window) / F.sum(n).over(site_window)
    days = days.dropna(subset=["n", *FEATURES]).withColumns(
        {"rate": rate, "origins": F.min("means").over(site_window)}
    )
    # Shift by one of the site's own values to avoid catastrophic cancellation in the sums of squares.
    exploded = days.select("*", F.posexplode("means").alias("place", "mean")).select(
        "*", "mean.*"
    )
    exploded = exploded.withColumn(
        "value", value - F.col("origins")[F.col("place")]["value"]
    )

    covariance = F.sum((F.col("n_events") - n * F.col("rate")) * value)
    value_sum_squares = F.sum(n * value * value) - F.pow(F.sum(n * value), 2) / F.sum(n)
    label_sum_squares = F.sum("n_events") * (1 - F.max("rate"))
    has_variance = F.max(value) - F.min(value) >= _RESOLUTION
    correlations = exploded.groupBy("site_id", "feature", "window_days").agg(
        F.sum(n).alias("n"),
        F.when(
            has_variance,
            F.try_divide(covariance, F.sqrt(value_sum_squares * label_sum_squares)),
        ).alias("correlation"),
    )
    max_abs_corr = F.max(F.abs("correlation")).over(
        Window.partitionBy("site_id", "feature")
    )
    return correlations.withColumn(
        "best",
        F.coalesce(max_abs_corr - F.abs("correlation") <= _RESOLUTION, F.lit(False)),
    )
