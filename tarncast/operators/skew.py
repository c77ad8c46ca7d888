"""Skew-aware joins and window operations.

Each operation measures its input and uses the cheaper plan when it is safe, otherwise splitting the work across
tasks. Both plans return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tarncast.sources.workspace import materialise

BROADCAST_BYTES = 32 * 2**20
TASK_ROWS = 200_000

# Above the maximum, scheduling overhead outweighs the extra parallelism, so task size grows instead of task count.
_MIN_TASKS = 8
_MAX_TASKS = 100_000

# Cap the list of salted keys because it is broadcast. Any key past the cap holds under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


class SkewAwareLookup:
    """A lookup table for joining to raw data that may be skewed on the join key.

    The table is broadcast if its estimated size is small enough, which avoids a shuffle. Otherwise it uses a
    salted shuffle join, with the number of salts for each hot key scaled to its row count.
    """

    def __init__(
        self,
        table: DataFrame,
        *key: str,
        broadcast_bytes: int = BROADCAST_BYTES,
        task_rows: int = TASK_ROWS,
    ) -> None:
        self.table = materialise(table)
        self._key = list(key)
        self._task_rows = task_rows
        size_bytes = (
            self.table.agg(F.sum(_estimate_row_bytes(table.schema))).first()[0] or 0
        )
        self.is_empty = size_bytes == 0
        self._is_small = size_bytes <= broadcast_bytes

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to `df`. Supports inner, left, left_semi and left_anti joins."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self._key, how)
        hot_keys = F.broadcast(materialise(self._crowded_keys(df)))
        n_salts = F.coalesce("n_salts", F.lit(1))
        # Hashing the partition id spreads duplicate rows across salts. Unlike a random salt, it is stable on task retry.
        hashable_cols = (
            name for name, data_type in df.dtypes if "map<" not in data_type
        )
        salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), n_salts)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        salted = (
            df.join(hot_keys, self._key, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )
        replicated = (
            self.table.join(hot_keys, self._key, "left")
            .withColumn("salt", all_salts)
            .drop("n_salts")
        )
        return salted.join(replicated.hint("merge"), [*self._key, "salt"], how).drop(
            "salt"
        )

    def attach_all(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table to `df` when the table itself may also be skewed.

        Spark cannot split a skewed partition on the right side of a left join, so the table's rows for each hot key
        are sharded, and each row of `df` is replicated once per shard of its key.
        """
        if self._is_small:
            return self.attach(df, "left")
        df = materialise(df)
        hot_keys = materialise(self._crowded_keys(self.table))
        if hot_keys.isEmpty():
            return self.attach(df, "left")
        shard = F.coalesce(
            F.pmod(F.hash(*self.table.columns), F.col("n_salts")), F.lit(-1)
        )
        sharded = (
            self.table.join(F.broadcast(hot_keys), self._key, "left")
            .withColumn("shard", shard)
            .drop("n_salts")
        )
        sharded = SkewAwareLookup(
            sharded, *self._key, "shard", broadcast_bytes=0, task_rows=self._task_rows
        )
        shard_lookup = SkewAwareLookup(
            sharded.table.filter("shard >= 0").select(*self._key, "shard").distinct(),
            *self._key,
        )
        return sharded.attach(
            shard_lookup.attach(df, "left").fillna(-1, ["shard"]), "left"
        ).drop("shard")

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self.attach(df, "left_semi").select(*df.columns)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self.attach(df, "left_anti").select(*df.columns)

    def _crowded_keys(self, df: DataFrame) -> DataFrame:
        n_salts = F.least(F.ceil(F.count("*") / self._task_rows), F.lit(_MAX_TASKS))
        salt_counts = df.groupBy(self._key).agg(n_salts.alias("n_salts"))
        return (
            salt_counts.filter(F.col("n_salts") > 1)
            .orderBy(F.desc("n_salts"))
            .limit(_MAX_HOT_KEYS)
        )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size as a fixed slot per column plus the contents of variable-length columns."""
    size_bytes = F.lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size_bytes


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for a materialised DataFrame, for steps that adaptive query execution cannot size."""
    return min(_MIN_TASKS + df.count() // TASK_ROWS, _MAX_TASKS)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], task_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `task_rows` rows and larger groups; the latter is None if there are none."""
    large_groups = SkewAwareLookup(
        df.groupBy(*keys).count().filter(F.col("count") > task_rows).select(*keys),
        *keys,
    )
    return (
        (df, None)
        if large_groups.is_empty
        else (large_groups.exclude(df), large_groups.select(df))
    )


def get_group_size_stats(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    max_group_rows, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_group_rows or 0, total_rows or 0


def assign_ordered_slices(
    df: DataFrame, keys: Sequence[str], order_col: str, task_rows: int = TASK_ROWS
) -> tuple[DataFrame, int]:
    """Range-partition groups into task-sized slices; return the rows with a `slice` column, and the slice count.

    `order_col` must be unique within a group, and slice ids increase with it. Range partitioning samples its
    boundaries, so the result is checkpointed to ensure that all downstream steps see the same slice assignment.
    """
    df = materialise(df)
    max_group_rows, total_rows = get_group_size_stats(df, keys)
    if max_group_rows <= task_rows:
        return df.withColumn("slice", F.lit(0)), 1
    n_slices = min(math.ceil(total_rows / task_rows), _MAX_TASKS)
    partitioned = df.repartitionByRange(n_slices, *keys, order_col)
    return (
        materialise(partitioned.withColumn("slice", F.spark_partition_id())),
        n_slices,
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add `below`, the sum of `value_col` over a group's preceding rows, and `total`, its sum over the whole group.

    Aggregate first, so that `order_col` is unique within a group. Large groups are summed per slice,
    and only the slice totals are combined in a single task.
    """
    sliced, n_slices = assign_ordered_slices(df, keys, order_col, task_rows)
    if n_slices == 1:
        return with_running_totals_in_small_groups(
            sliced.drop("slice"), keys, order_col, value_col
        )
    slice_key = [*keys, "slice"]
    slice_totals = sliced.groupBy(*slice_key).agg(F.sum(value_col).alias(value_col))
    offsets = with_running_totals_in_small_groups(
        slice_totals, keys, "slice", value_col
    )
    within_slice = with_running_totals_in_small_groups(
        sliced, slice_key, order_col, value_col
    ).drop("total")
    joined = within_slice.join(
        offsets.select(*slice_key, "total", F.col("below").alias("offset")), slice_key
    )
    return joined.select(
        *df.columns, (F.col("offset") + F.col("below")).alias("below"), "total"
    )


def with_running_totals_in_small_groups(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Compute `with_running_totals` with a plain window, for groups known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_total = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns({"below": running_total - F.col(value_col), "total": total})


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add `previous`, the `value_col` of the preceding row in the group; `value_col` must not contain nulls.

    The first row of each slice gets the last value of the preceding slice.
    """
    sliced, _ = assign_ordered_slices(df, keys, order_col, task_rows)
    slice_key = [*keys, "slice"]
    last_values = sliced.groupBy(*slice_key).agg(
        F.max_by(value_col, order_col).alias(value_col)
    )
    boundary_lags = with_lag_in_small_groups(last_values, keys, "slice", value_col)
    within_slice = with_lag_in_small_groups(sliced, slice_key, order_col, value_col)
    joined = within_slice.join(
        boundary_lags.select(*slice_key, F.col("previous").alias("handed_on")),
        slice_key,
    )
    return joined.select(
        *df.columns, F.coalesce("previous", "handed_on").alias("previous")
    )


def with_lag_in_small_groups(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Compute `with_lag` with a plain window, for groups known to fit in one task."""
    return df.withColumn(
        "previous", F.lag(value_col).over(Window.partitionBy(*keys).orderBy(order_col))
    )
