"""Run Python functions over Arrow batches, bounding memory by byte size rather than row count."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**19

_OUTPUT_BYTES = 2**22
_ROW_OVERHEAD_BYTES = 64


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its class with cloudpickle. Default pickling requires executors to import the class."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def iter_blocks(
    rows: Iterable[tuple], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[tuple, ...]]:
    """Group rows into blocks of about `block_bytes`, each a tuple of columns. An oversized row ends its block."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += _ROW_OVERHEAD_BYTES + sum(
            len(value)
            for value in row
            if isinstance(value, (bytes, str, list, np.ndarray))
        )
        if size >= block_bytes:
            yield tuple(zip(*block))
            block, size = [], 0
    if block:
        yield tuple(zip(*block))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which consumes and yields row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in iter_blocks(func(iter_rows(batches)), _OUTPUT_BYTES):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Call `func(*key, *value_columns)` for each group. The caller must ensure that every group fits in memory.

    Many groups share an Arrow batch, so this is much cheaper than `applyInArrow` for millions of small groups.
    """

    def process_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_rows, lambda row: row[: len(keys)]):
            yield from func(*key, *tuple(zip(*group))[len(keys) :])

    value_cols = [name for name in df.columns if name not in keys]
    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_rows(partitioned.select(*keys, *value_cols), process_groups, schema)
