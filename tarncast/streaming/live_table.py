"""Incremental aggregation of a stream's micro-batches into persisted totals.

Rows can arrive months late and must still be counted, so no watermark could ever evict a key, and Spark's state store
would end up holding the full history on the executors. The totals are persisted in a table instead. Each micro-batch
is aggregated separately, then either merged with only the affected stored rows or appended as partial totals.
Writes are keyed by the batch ID from the stream's checkpoint, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarncast.operators.keys import join_null_safe
from tarncast.sources import files
from tarncast.sources.feeds import Feed
from tarncast.sources.keyed_table import NUM_BUCKETS, KeyedTable
from tarncast.sources.schemas import create_empty_df
from tarncast.sources.workspace import materialise


@dataclass(frozen=True)
class Summary:
    """Definition of a second table that is derived from the totals, group by group.

    Attributes:
        make: computes the summary rows from the totals of one or more complete groups.
        group: the key columns shared by the totals and the summary.
        more_keys: additional key columns needed to uniquely identify a summary row.
        on_change: callback that receives the summary keys changed by a micro-batch, once they are persisted. After a
            crash it is called again with the same keys.
        buckets: the number of buckets in both tables, used when `group` does not include the time column.
        of_shares: whether `make` accepts several partial totals per key and combines them itself. If so, each
            micro-batch stores only its own. The aggregates must be valid for any number of partial totals.
    """

    make: Callable[[DataFrame], DataFrame]
    group: Sequence[str]
    more_keys: Sequence[str] = ()
    on_change: Callable[[DataFrame], None] | None = None
    buckets: int = NUM_BUCKETS
    of_shares: bool = False


class LiveTable:
    """Incrementally maintains a feed's per-key totals, and an optional summary of them, in a folder.

    The `aggregates` must be mergeable, like sums and maxima, because they are applied twice: to a micro-batch's rows,
    and then to each key's new and stored totals together. Each micro-batch recomputes only the summary groups whose
    totals changed, and deletes the summary rows that are no longer produced.
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        *,
        keys: Sequence[str],
        time: str,
        aggregates: Mapping[str, Column],
        summary: Summary | None = None,
        hidden: Sequence[str] = (),
    ) -> None:
        self._feed = feed
        self._folder = folder
        self._keys = keys
        self._summary = summary
        self._hidden = hidden
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        empty_totals = self._combine(
            feed.rows(create_empty_df(feed.news.sparkSession, feed.news.schema))
        )
        # A summary that spans all time reads each group in full, so bucket by group instead of partitioning by month.
        bucket_by_group = summary and time not in summary.group
        self._parts = (
            {"bucket": summary.group[0], "buckets": summary.buckets}
            if bucket_by_group
            else {"time": time}
        )
        store_partials = summary is not None and summary.of_shares
        self._totals = KeyedTable.shaped_like(
            empty_totals,
            f"{folder}/totals",
            keys,
            in_shares=store_partials,
            **self._parts,
        )
        self._result = None if summary else self._totals

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "5 minutes"); if unset, process available data and stop."""
        if self._totals.exists() and not files.Folder(
            self._totals.spark, self._folder
        ).exists("checkpoint"):
            raise FileNotFoundError(
                f"the table in {self._folder} has lost its checkpoint; start in a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._feed.news.writeStream.foreachBatch(self._absorb).trigger(
            **trigger
        )
        return writer.start(checkpointLocation=f"{self._folder}/checkpoint")

    def read(self) -> DataFrame:
        """Return the stored summary, or the totals if no summary is defined, without the `hidden` columns."""
        table = self._stored_result()
        totals = self._totals
        df = (
            table.read()
            if table
            else self._summary.make(create_empty_df(totals.spark, totals.schema))
        )
        return df.drop(*self._hidden)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then `read` the table."""
        self.start().awaitTermination()
        return self.read()

    def _stored_result(self) -> KeyedTable | None:
        """Return the result table, or None before a summary's first batch, which determines its schema."""
        self._result = self._result or KeyedTable.find(
            self._totals.spark, f"{self._folder}/summary"
        )
        return self._result

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._aggregates)

    def _absorb(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = str(batch_number)
        self._totals.accumulate(
            batch_id, self._combine(self._feed.rows(batch_df)), self._combine
        )
        if self._summary is None:
            return
        if table := self._stored_result():
            if not table.has(batch_id):
                changed_groups = materialise(
                    self._totals.keys_changed_by(batch_id)
                    .select(*self._summary.group)
                    .distinct()
                )
                # Filter out unchanged groups after summarising, as the summary has far fewer rows than the totals.
                summary_df = self._summary.make(
                    self._totals.read_around(changed_groups)
                )
                table.replace_groups(
                    batch_id,
                    changed_groups,
                    join_null_safe(
                        summary_df, changed_groups, changed_groups.columns, "left_semi"
                    ),
                )
        else:
            summary_df = self._summary.make(self._totals.read())
            keys = [*self._summary.group, *self._summary.more_keys]
            table = KeyedTable.shaped_like(
                summary_df, f"{self._folder}/summary", keys, **self._parts
            )
            table.merge(batch_id, summary_df)
        if self._summary.on_change:
            self._summary.on_change(table.keys_changed_by(batch_id))
