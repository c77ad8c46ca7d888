"""CSV I/O in the format shared with other teams: header row, NA for null, doubled quotes, no index column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType

from tarncast.functions.cells import MISSING, is_malformed, null_if_missing
from tarncast.functions.dates import utc_time
from tarncast.functions.values import any_of
from tarncast.sources import files
from tarncast.sources.schemas import conform_to_schema

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "nullValue": MISSING,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
_READ_OPTIONS = {**_DIALECT_OPTIONS, "multiLine": True, "enforceSchema": False}
_CORRUPT_RECORD_COL = "_misshapen_line"


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a folder of CSV part files, overwriting any previous output. Sort order is preserved across files."""
    files.create_overwrite_writer(df, path).save(
        format="csv", compression=compression, **_WRITE_OPTIONS
    )


def write_partitioned_csv(df: DataFrame, path: str, partition_col: str) -> None:
    """Write CSV partitioned by a column in a single job, overwriting only the partitions present in `df`."""
    files.create_partition_overwrite_writer(df, path, partition_col).save(
        format="csv", **_WRITE_OPTIONS
    )


def read_csv(
    spark: SparkSession, schema: StructType, *paths: str, multi_line: bool = False
) -> DataFrame:
    """Read plain or compressed CSV into a declared schema, matching columns by header name.

    Each path may order its columns differently and have extra ones, but the files under one path must share a
    header. Empty and NA values are read as null, and timestamps without an offset as UTC. A row with the wrong
    number of fields, or a value that does not match its type, fails the read and is included in the error message.

    Uncompressed files are split across tasks, so fields cannot contain line breaks unless `multi_line` is set.
    Gzip is not splittable, so multiline fields are always allowed in gzip files.
    """
    typed_cols = [
        _cast_column(null_if_missing(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    dfs = (
        _read_validated_strings(spark, schema, path, multi_line).select(*typed_cols)
        for path in paths
    )
    return conform_to_schema(reduce(DataFrame.unionByName, dfs), schema)


def read_csv_exact_schema(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    """Read CSV outputs written with exactly this schema, validating their headers against it."""
    options = {
        **_WRITE_OPTIONS,
        **_READ_OPTIONS,
        "recursiveFileLookup": True,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv([files.escape_glob(path) for path in paths])
    )


def _read_validated_strings(
    spark: SparkSession, schema: StructType, path: str, multi_line: bool
) -> DataFrame:
    multi_line = multi_line or all(
        name.endswith(".gz") for name in spark.read.text(path).inputFiles()
    )
    reader = spark.read.options(
        **_READ_OPTIONS
        | {"multiLine": multi_line, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL}
    )
    raw_df = reader.csv(
        path, reader.csv(path).schema.add(_CORRUPT_RECORD_COL, "string")
    )
    non_string_fields = (field for field in schema if field.dataType != StringType())
    is_corrupt = any_of(
        [
            F.col(_CORRUPT_RECORD_COL).isNotNull(),
            *(
                is_malformed(f.name, f.dataType.simpleString())
                for f in non_string_fields
            ),
        ]
    )
    row_preview = F.left(
        F.coalesce(_CORRUPT_RECORD_COL, F.to_json(F.struct(*schema.names))), F.lit(500)
    )
    error_message = F.format_string(
        "damaged row in %s: %s", "_metadata.file_path", row_preview
    )
    return raw_df.filter(
        F.when(is_corrupt, F.raise_error(error_message).cast("boolean")).otherwise(True)
    )


def _cast_column(column: Column, data_type: DataType) -> Column:
    if data_type != TimestampNTZType():
        return column.try_cast(data_type)
    has_offset = F.substring(column, -6, 6).rlike("[+-]..:..")
    return F.when(has_offset, utc_time(column.try_cast("timestamp_ltz"))).otherwise(
        column.try_cast(data_type)
    )
