"""Incremental table reads with Structured Streaming."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame (`news`) and a function (`rows`) that resolves each micro-batch to its data rows.

    The stream carries either the rows themselves or, if `by_reference` is set, entries pointing to committed data.
    Spark's checkpoint records each micro-batch's input, so a batch replayed after a restart gets the same rows.
    """

    news: DataFrame
    rows: Transform = lambda batch_df: batch_df
    by_reference: bool = False

    def map(self, transform: Transform) -> Feed:
        """Return a feed with a row-wise transform applied, such as a filter. Spark pushes it down to the scan."""
        if self.by_reference:
            return replace(self, rows=lambda batch_df: transform(self.rows(batch_df)))
        return replace(self, news=transform(self.news))

    def union(self, other: Feed) -> Feed:
        """Union two feeds by column name, filling missing columns with null."""
        if not (self.by_reference or other.by_reference):
            return Feed(
                _union_by_name(self.news, other.news),
                lambda batch_df: self.rows(other.rows(batch_df)),
            )
        feeds = {"left": self, "right": other}

        def load_batch(batch_df: DataFrame) -> DataFrame:
            batch_by_side = {
                side: batch_df.filter(F.col(side).isNotNull()).select(f"{side}.*")
                for side in feeds
            }
            return _union_by_name(
                *(feed.rows(batch_by_side[side]) for side, feed in feeds.items())
            )

        stream_df = _union_by_name(
            *(
                feed.news.select(F.struct("*").alias(side))
                for side, feed in feeds.items()
            )
        )
        return Feed(stream_df, load_batch, by_reference=True)


def _union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)
