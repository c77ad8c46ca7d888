"""Validate forecast files submitted by teams and load the accepted ones into a forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.standard import (
    RULES,
    count_flags,
    count_violations,
    judge_rows,
    offending_rows,
)
from tarncast.forecasting.submissions import (
    FORECAST_KEY,
    PRECEDENCE,
    parse_accepted_forecasts,
    build_validation_results,
)
from tarncast.operators.skew import SkewAwareLookup
from tarncast.sources import files
from tarncast.sources.inputs import Inputs
from tarncast.sources.keyed_table import KeyedTable
from tarncast.sources.schemas import SUBMISSION_ROWS
from tarncast.sources.workspace import materialise


def check_submissions(inputs: Inputs, output_dir: str) -> DataFrame:
    """Write invalid rows and their violations to `offending_rows`, then write and return the per-file `verdicts`."""
    flagged_df = judge_rows(inputs.read("submission_rows"), "submission_id", "row_id")
    files.write_table(offending_rows(flagged_df), f"{output_dir}/offending_rows")
    validation_results = build_validation_results(
        inputs.read("submissions"), count_flags(flagged_df, "submission_id")
    )
    report = validation_results.select(
        "submission_id", "n_rows", *RULES, "header_ok", "accepted"
    )
    return files.write_and_reload_table(report, f"{output_dir}/verdicts")


def load_submissions(inputs: Inputs, output_dir: str, batch_id: str) -> KeyedTable:
    """Validate a batch of files, upsert the accepted ones into the `submitted` table and return that table.

    The latest submission per key is kept, so loads are idempotent and independent of batch order. Rejected files are
    not merged: their validation results and all their rows go to `rejected/<batch_id>`. Rows from files outside the
    batch are ignored.
    """
    submissions = inputs.read("submissions")
    raw_df = materialise(
        inputs.read("submission_rows").join(submissions, "submission_id", "left_semi")
    )
    validation_lookup = SkewAwareLookup(
        build_validation_results(
            submissions, count_violations(raw_df, "submission_id")
        ),
        "submission_id",
    )
    validated_df = validation_lookup.attach(raw_df)
    accepted_df = parse_accepted_forecasts(validated_df)
    table = KeyedTable.shaped_like(
        accepted_df, f"{output_dir}/submitted", FORECAST_KEY, version=PRECEDENCE
    )
    if not table.has(batch_id):
        is_rejected = ~F.col("accepted")
        files.write_table(
            validation_lookup.table.filter(is_rejected),
            f"{output_dir}/rejected/{batch_id}/files",
        )
        files.write_table(
            validated_df.filter(is_rejected).select(*SUBMISSION_ROWS.names),
            f"{output_dir}/rejected/{batch_id}/rows",
        )
        table.merge(batch_id, accepted_df)
    return table
