"""Ingest water readings from raw CSV lines and the corrections feed into tables, and export them as CSV."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.operators import labels, versions
from tarncast.operators.keys import collect_month_ranges
from tarncast.operators.observations import (
    READING_KEY,
    parse_lines,
    deduplicate_readings,
)
from tarncast.sources import files
from tarncast.sources.csv_files import write_csv
from tarncast.sources.inputs import Inputs
from tarncast.sources.keyed_table import KeyedTable
from tarncast.sources.schemas import OBSERVATIONS
from tarncast.sources.workspace import materialise


class IngestResult(NamedTuple):
    """Stored typed readings, and the quarantined lines that failed parsing, with their status."""

    readings: DataFrame
    quarantine: DataFrame


def ingest_lines(inputs: Inputs, output_dir: str) -> IngestResult:
    """Parse raw CSV lines and append them to the `parsed_lines` and `quarantined_lines` tables.

    Lines already in a table are skipped, so reruns are idempotent, even after a crash.
    """
    parsed_df = materialise(parse_lines(inputs.read("observation_lines")))
    is_valid = F.col("status") == "ok"
    lineage_columns = ("line_id", "file_name")
    return IngestResult(
        _append_new(
            parsed_df.filter(is_valid).select(*lineage_columns, *OBSERVATIONS.names),
            f"{output_dir}/parsed_lines",
        ),
        _append_new(
            parsed_df.filter(~is_valid).select(*lineage_columns, "status", "line"),
            f"{output_dir}/quarantined_lines",
        ),
    )


def _append_new(df: DataFrame, path: str) -> DataFrame:
    reader = df.sparkSession.read.schema(df.schema)
    if files.Folder(df.sparkSession, path).exists():
        df = df.join(reader.parquet(path), "line_id", "left_anti")
    df.write.mode("append").parquet(path)
    return reader.parquet(path)


def export_observations(inputs: Inputs, output_dir: str) -> str:
    """Write all observations as `observations.csv.gz`, a folder of gzip CSV parts, and return its path."""
    path = f"{output_dir}/observations.csv.gz"
    write_csv(inputs.observations, path, compression="gzip")
    return path


def infer_labels(inputs: Inputs, output_dir: str) -> DataFrame:
    """Fit the chlorophyll threshold for a bloom, impute missing labels, and write and return `bloom_labels`."""
    readings = materialise(labels.extract_labels_and_chlorophyll(inputs.observations))
    return files.write_and_reload_table(
        labels.impute_labels(readings, labels.find_best_threshold(readings)),
        f"{output_dir}/bloom_labels",
    )


def get_or_create_reading_table(inputs: Inputs, output_dir: str) -> KeyedTable:
    """Return the `readings` table, where each row has its latest `update_id`, or null if it was never updated.

    If the table does not exist, it is initialised from the observations, deduplicated by key.
    """
    null_update_id = F.lit(None).cast("bigint").alias("update_id")
    readings = deduplicate_readings(inputs.observations).select(
        *OBSERVATIONS.names, null_update_id
    )
    table = KeyedTable.shaped_like(
        readings,
        f"{output_dir}/readings",
        READING_KEY,
        time="datetime",
        version=["update_id"],
    )
    table.start_with(readings)
    return table


def apply_updates(table: KeyedTable, batch_id: str, updates: DataFrame) -> None:
    """Upsert readings and delete withdrawn ones, using the highest `update_id` per key regardless of arrival order."""
    table.merge(batch_id, updates, deleted="withdrawn")


def merge_updates(inputs: Inputs, output_dir: str) -> DataFrame:
    """Merge the update feed into the `readings` table, one batch per calendar month of arrival, and return its rows.

    Completed batches are skipped. A batch ID consists of the month, row count and highest `update_id`, so a month
    that has changed since the last run is merged again.
    """
    table = get_or_create_reading_table(inputs, output_dir)
    for batch_id, updates in _iter_monthly_batches(inputs):
        apply_updates(table, batch_id, updates)
    return table.read()


def record_versions(inputs: Inputs, output_dir: str) -> DataFrame:
    """Apply the update feed to the `reading_history` table, batched as in `merge_updates`, and return its rows.

    Each batch closes and inserts versions only for the readings it affects.
    """
    initial_versions = versions.build_initial_versions(inputs.observations)
    keys = [*READING_KEY, "update_id"]
    table = KeyedTable.shaped_like(
        initial_versions, f"{output_dir}/reading_history", keys, time="datetime"
    )
    table.start_with(initial_versions)
    for batch_id, updates in _iter_monthly_batches(inputs):
        affected_keys = updates.select(*READING_KEY).distinct()
        table.rewrite_groups(
            batch_id, affected_keys, partial(versions.with_updates, updates=updates)
        )
    return table.read()


def _iter_monthly_batches(inputs: Inputs) -> Iterator[tuple[str, DataFrame]]:
    updates = inputs.read("observation_updates")
    for month, condition, row_count, max_update_id in collect_month_ranges(
        updates, "received_at", F.count("*"), F.max("update_id")
    ):
        yield f"{month}-{row_count}-{max_update_id}", updates.filter(condition)
