"""A nonlinear challenger to the site models: a single random forest trained on all sites.

Features are the daily weather, the season and the site's base rate. The regression target is the event rate
per site and day, weighted by label count, which minimises the Brier score of the individual labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarncast.functions.values import clamp
from tarncast.operators.skew import SkewAwareLookup, estimate_partition_count
from tarncast.operators.training import FEATURES
from tarncast.operators.weather import SITE_DAY_KEY
from tarncast.settings import DEFAULT_SEED
from tarncast.sources import files
from tarncast.sources.workspace import materialise

_INPUT_COLUMNS = (*FEATURES, "spring", "summer", "site_rate")
_DAYS_PER_YEAR = 365.25

# Pseudo-count of labels used to shrink each site's base rate towards the global rate.
_PRIOR_LABELS = 20


@dataclass(frozen=True)
class Challenger:
    """A trained challenger model. `forest` is None if the training data was empty."""

    forest: RandomForestRegressionModel | None
    site_labels: SkewAwareLookup
    base_rate: float

    @classmethod
    def train(
        cls,
        days: DataFrame,
        seed: int = DEFAULT_SEED,
        n_trees: int = 16,
        max_depth: int = 7,
    ) -> Challenger:
        """Train on the output of `build_training_days`."""
        days = materialise(days)
        untrained = cls._with_labels(
            days.groupBy("site_id").agg(
                *(F.sum(name).alias(name) for name in ("n", "n_events"))
            )
        )
        if untrained.site_labels.is_empty:
            return untrained
        # Spark samples split points per partition, so for reproducibility partitioning and order must depend only on the data.
        training_df = (
            untrained._with_inputs(days)
            .repartition(estimate_partition_count(days), *SITE_DAY_KEY)
            .sortWithinPartitions(*SITE_DAY_KEY)
            .select("features", (F.col("n_events") / F.col("n")).alias("share"), "n")
        )
        regressor = RandomForestRegressor(
            labelCol="share",
            weightCol="n",
            predictionCol="probability",
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=20,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        return replace(untrained, forest=regressor.fit(materialise(training_df)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Challenger:
        """Load a challenger written by `save`."""
        labels = spark.read.schema("site_id string, n bigint, n_events bigint").parquet(
            f"{path}/site_labels"
        )
        has_forest = files.Folder(spark, path).exists("forest")
        forest = (
            RandomForestRegressionModel.load(f"{path}/forest") if has_forest else None
        )
        return replace(cls._with_labels(labels), forest=forest)

    def save(self, path: str) -> None:
        """Write the challenger to `path`, which must not already contain one."""
        if self.forest is not None:
            self.forest.save(f"{path}/forest")
        self.site_labels.table.write.parquet(f"{path}/site_labels")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `probability` to rows with a site, a day and complete features. Unseen sites use the global base rate."""
        if self.forest is None:
            return df.withColumn("probability", F.lit(self.base_rate))
        scored = self.forest.transform(self._with_inputs(df))
        return scored.select(*df.columns, clamp("probability").alias("probability"))

    @classmethod
    def _with_labels(cls, site_labels: DataFrame) -> Challenger:
        lookup = SkewAwareLookup(site_labels, "site_id")
        base_rate = lookup.table.agg(
            F.coalesce(F.sum("n_events") / F.sum("n"), F.lit(0.5))
        ).first()[0]
        return cls(None, lookup, base_rate)

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        smoothed_rate = (F.col("n_events") + _PRIOR_LABELS * self.base_rate) / (
            F.col("n") + _PRIOR_LABELS
        )
        angle = F.dayofyear("own.datetime") * (2 * math.pi / _DAYS_PER_YEAR)
        inputs = self.site_labels.attach(
            df.select("site_id", F.struct("*").alias("own")), "left"
        ).select(
            "own.*",
            F.coalesce(smoothed_rate, F.lit(self.base_rate)).alias("site_rate"),
            F.sin(angle).alias("spring"),
            (-F.cos(angle)).alias("summer"),
        )
        return VectorAssembler(
            inputCols=list(_INPUT_COLUMNS), outputCol="features"
        ).transform(inputs)
