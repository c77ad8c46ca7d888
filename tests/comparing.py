"""Helpers for comparing Spark results with each other and with their reference SQL."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarncast.plans import definitions
from tarncast.sources.inputs import TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the reference SQL for the named query or shared step."""
    return run_sql(data_dir, definitions.build_query_sql(name)).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, with the same dtypes as `run_reference_query`."""
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats use a relative and absolute `tolerance`."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
        else:
            is_equal = pc.fill_null(
                pc.equal(actual_col, expected_col), False
            ).to_numpy()
        diff_idx = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not diff_idx.size, (
            f"{field.name} differs in {diff_idx.size} rows, such as\n"
            f"{actual.take(diff_idx[:2]).to_pylist()} where there should be\n{expected.take(diff_idx[:2]).to_pylist()}"
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    exact = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded = {
        f.name: pa.array(table[f.name].to_numpy().round(6))
        for f in table.schema
        if pa.types.is_floating(f.type)
    }
    sort_keys = pa.table(exact | rounded)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
