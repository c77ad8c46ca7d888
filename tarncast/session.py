"""Spark session setup and performance tuning. These settings do not affect query results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TUNING_CONFIG = {
    # Split skewed join partitions once they reach a few million rows, even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Long-format tables compress to ~2 bytes per row, so a file under the broadcast threshold can hold millions of rows.
    "spark.sql.sources.fileCompressionFactor": "25",
    # Sketches by variable and lead time have a few hundred groups; the default of 128 forces sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# With Spark's default partition sizes, single-machine inputs produce too few tasks to use all cores.
LOCAL_MODE_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing local directories on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# These can only be set before the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session; `settings` override the defaults. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("tarncast").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the tuning defaults and `extra_settings`, skipping keys that are already set, and return the session."""
    settings = (
        TUNING_CONFIG
        | (LOCAL_MODE_CONFIG if is_local_mode(spark) else {})
        | dict(extra_settings or {})
    )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_session_config(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a cloned session with `settings` applied. Queries in other threads are unaffected."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            cloned_session._jsparkSession, plan
        ),
        cloned_session,
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM and share its filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"
