"""Hive-partitioned Parquet archives: weather by run date, summaries by model, ensemble members by issue date.

Readers load only the partitions they need, so reads stay fast as an archive grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarncast.settings import BASELINES, BLOOM_PRODUCT, DAILY, Product
from tarncast.sources import deliveries, files, schemas
from tarncast.sources.feeds import Feed

WEATHER_PARTITION_COLS = ("run_date",)

_SUMMARY_PARTITION_COLS = ("project_id", "duration", "variable", "model_id")
_ISSUE_DATE_COL = "reference_datetime"


def add_weather_runs(runs: DataFrame, root: str, delivery: str | None = None) -> bool:
    """Append an ensemble weather delivery, partitioned by run date. Late-arriving rows are appended to their run."""
    return deliveries.add(runs, root, WEATHER_PARTITION_COLS, delivery)


def read_weather_runs(
    spark: SparkSession, root: str, run_dates: Iterable[date]
) -> DataFrame:
    """Read the archived weather runs that started on the given dates."""
    return _read_partitions(
        spark,
        root,
        schemas.WEATHER_RUNS,
        WEATHER_PARTITION_COLS,
        ([run_date] for run_date in run_dates),
    )


def stream_weather_runs(
    spark: SparkSession,
    root: str,
    deliveries_per_batch: int = deliveries.DELIVERIES_PER_BATCH,
) -> Feed:
    """Stream the weather archive with up to `deliveries_per_batch` completed deliveries per micro-batch."""
    return deliveries.follow(spark, root, schemas.WEATHER_RUNS, deliveries_per_batch)


def add_summaries(summaries: DataFrame, root: str, delivery: str | None = None) -> bool:
    """Append a delivery of forecast summaries, partitioned by project, duration, variable and model."""
    return deliveries.add(summaries, root, _SUMMARY_PARTITION_COLS, delivery)


def read_summaries(
    spark: SparkSession,
    root: str,
    model_ids: Iterable[str] = BASELINES,
    product: Product = BLOOM_PRODUCT,
) -> DataFrame:
    """Read the archived daily summaries of the given models for the product's project and variable."""
    partition_values = (
        [product.project_id, DAILY, product.variable, model_id]
        for model_id in model_ids
    )
    return _read_partitions(
        spark,
        root,
        schemas.FORECAST_SUMMARIES,
        _SUMMARY_PARTITION_COLS,
        partition_values,
    )


def write_members(runs: Iterable[DataFrame], root: str) -> None:
    """Write ensemble runs partitioned by issue date, overwriting only the partitions present in the input.

    The runs are unioned by column name and are not deduplicated.
    """
    members = reduce(DataFrame.unionByName, runs).hint("rebalance", _ISSUE_DATE_COL)
    files.create_partition_overwrite_writer(members, root, _ISSUE_DATE_COL).save(
        format="parquet"
    )


def overwrite_issue_dates(
    members: DataFrame, root: str, issue_dates: Iterable[date], marker: str
) -> None:
    """Overwrite the given issue date partitions with `members`, then write a completion marker to each.

    Dates with no members get an empty partition and a marker, so they are not retried on restart. Rows are written
    with their existing partitioning, so repartition by issue date first.
    """
    archive = files.Folder(members.sparkSession, root)
    partition_dirs = [f"{_ISSUE_DATE_COL}={issue_date}" for issue_date in issue_dates]
    existing_files = [
        part_file
        for partition_dir in partition_dirs
        for part_file in archive.find(f"{partition_dir}/part-*")[:1]
    ]
    files.create_partition_overwrite_writer(members, root, _ISSUE_DATE_COL).save(
        format="parquet"
    )
    # Dynamic partition overwrite leaves old files only in partitions with no new rows, so clear those explicitly.
    for stale_file in filter(archive.exists, existing_files):
        files.write_table(
            members.drop(_ISSUE_DATE_COL).limit(0),
            f"{root}/{stale_file.partition('/')[0]}",
        )
    for partition_dir in partition_dirs:
        archive.touch(f"{partition_dir}/{marker}")


def get_completed_issue_dates(spark: SparkSession, root: str, marker: str) -> set[date]:
    """Return the issue dates that `overwrite_issue_dates` marked complete with `marker`."""
    return {
        date.fromisoformat(partition_dir.partition("=")[2])
        for partition_dir in files.Folder(spark, root).finished(marker)
    }


def read_members(
    spark: SparkSession,
    root: str,
    schema: StructType = schemas.MEMBER_FORECASTS,
    issue_dates: Iterable[date] | None = None,
) -> DataFrame:
    """Read the archived ensemble members for `issue_dates`, or for all dates if it is None."""
    if issue_dates is None:
        return schemas.conform_to_schema(
            spark.read.schema(schema).parquet(root), schema
        )
    return _read_partitions(
        spark,
        root,
        schema,
        [_ISSUE_DATE_COL],
        ([issue_date] for issue_date in issue_dates),
    )


def _read_partitions(
    spark: SparkSession,
    root: str,
    schema: StructType,
    partition_cols: Sequence[str],
    partition_values: Iterable[Sequence[object]],
) -> DataFrame:
    """Read the requested partitions, each given as one value per partition column. Missing partitions are skipped."""
    requested_dirs = {
        "/".join(
            f"{col_name}={value}" for col_name, value in zip(partition_cols, values)
        )
        for values in partition_values
    }
    existing_dirs = files.Folder(spark, root).find(
        "/".join(f"{col_name}=*" for col_name in partition_cols)
    )
    partition_dirs = [
        partition_dir
        for partition_dir in existing_dirs
        if unquote(partition_dir) in requested_dirs
    ]
    if not partition_dirs:
        return schemas.create_empty_df(spark, schema)
    return schemas.conform_to_schema(
        deliveries.read(spark, root, schema, partition_dirs), schema
    )
