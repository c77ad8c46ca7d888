"""Helpers for filtering, joining and deduplicating rows by key and time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tarncast.functions.dates import day_of, time_literal
from tarncast.functions.values import all_of

# Maximum number of 64-bit words in a `KeyBloomFilter`. The false positive rate is about 1% at five million keys.
_BLOOM_FILTER_WORDS = 2**20


def filter_time_range(
    df: DataFrame,
    start: date | None = None,
    *,
    before: date | None = None,
    through: date | None = None,
    column: str = "datetime",
) -> DataFrame:
    """Keep rows from `start` (inclusive) to `before` (exclusive) or `through` (inclusive). Dates are treated as midnight."""
    time = F.col(column)
    if start is not None:
        df = df.filter(time >= time_literal(start))
    if before is not None:
        df = df.filter(time < time_literal(before))
    if through is not None:
        df = df.filter(time <= time_literal(through))
    return df


def format_month(column: str) -> Column:
    """Format a date or timestamp column as a year-month string, such as 2025-03."""
    return F.substring_index(day_of(column).cast("string"), "-", 2)


def collect_month_ranges(df: DataFrame, column: str, *extra_aggs: Column) -> list[Row]:
    """Collect one row per calendar month in a date or timestamp column, sorted by month.

    Each row has a `month` such as 2025-03, a SQL `condition` spanning its min and max values, and any `extra_aggs`.
    """
    data_type = df.schema[column].dataType.simpleString()
    bounds = (agg_func(column).cast("string") for agg_func in (F.min, F.max))
    condition = F.format_string(
        f"{column} BETWEEN {data_type} '%s' AND {data_type} '%s'", *bounds
    )
    month_ranges = (
        df.groupBy(F.trunc(day_of(column), "month").alias("month"))
        .agg(condition.alias("condition"), *extra_aggs)
        .withColumn("month", format_month("month"))
    )
    return sorted(month_ranges.dropna().collect())


def build_time_range_predicate(df: DataFrame, column: str) -> Column:
    """Build a predicate covering a column's time ranges that Spark can push down to another table's scan.

    It uses one range per month with data, so a few late-arriving rows do not force a scan of all later data.
    """
    return in_month_ranges(collect_month_ranges(df, column))


def in_month_ranges(month_ranges: Sequence[Row]) -> Column:
    """Return whether a row falls within any range from `collect_month_ranges`."""
    return F.expr(" OR ".join(month.condition for month in month_ranges) or "false")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


class KeyBloomFilter:
    """A Bloom filter that splits rows into possible key matches and definite non-matches without shuffling them.

    Rows with equal keys get the same result, and matching is null-safe. Key column types must match those of `keys`.
    The filter's size is bounded, so it can be broadcast for any number of keys; more keys only add false positives.
    """

    def __init__(self, keys: DataFrame, words: int = _BLOOM_FILTER_WORDS) -> None:
        key_hash = F.xxhash64(*keys.columns)
        one = F.lit(1).cast("long")
        bit_offsets = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        bitmask = reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.call_function("shiftleft", one, offset) for offset in bit_offsets),
        )
        word_index = F.pmod(key_hash, F.lit(words))
        self._words = F.broadcast(
            keys.groupBy(word_index.alias("filter_word")).agg(
                F.bit_or(bitmask).alias("filter_bits")
            )
        )
        self._is_set = (word_index == F.col("filter_word")) & (
            bitmask.bitwiseAND(F.bitwise_not("filter_bits")) == 0
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return df.join(self._words, self._is_set, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match: the complement of `candidates`."""
        return df.join(self._words, self._is_set, "left_anti")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `version_columns`. Rows with the same key and version must be identical.

    Uses an aggregation instead of a window so that keys with many versions are partially aggregated before the shuffle.
    """
    sort_key = (
        F.struct(*version_columns)
        if len(version_columns) > 1
        else F.col(version_columns[0])
    )
    latest_values = (
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
