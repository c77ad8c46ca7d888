"""Helpers for inspecting job output files and shuffle metrics."""

from __future__ import annotations

import csv
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def fingerprint(folder: Path) -> dict[str, int]:
    """Map the relative path of every file under `folder` to its modification time."""
    mtimes = {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }
    assert mtimes, f"nothing in {folder}"
    return mtimes


def read_csv_parts(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files in order, independently of Spark, and return the header and data rows."""
    parts = []
    for path in sorted(folder.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file, strict=True)))
    assert all(part[0] == parts[0][0] for part in parts)
    return parts[0][0], [row for part in parts for row in part[1:]]


def count_shuffled_rows(
    spark: SparkSession, query: Callable[[SparkSession], DataFrame]
) -> int:
    """Count the shuffle records a query writes with AQE and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = query(session)
    df.collect()

    def sum_shuffle_records(node) -> int:
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
