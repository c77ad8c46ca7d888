"""Merge-on-read upserts and deletes on plain Parquet, for jobs that maintain a table incrementally.

Each batch writes only its changed rows to a numbered delta folder and is committed once Spark writes the
success marker. A crash therefore leaves the table unchanged, and a replayed batch is detected by its
name. Only one writer per table is supported at a time.

A snapshot has one subfolder per partition. To avoid small files, a delta stores its partitions together,
sorted by a partition number column that lets Parquet skip irrelevant pages.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarncast.functions.dates import day_of
from tarncast.functions.values import any_of
from tarncast.operators.keys import (
    KeyBloomFilter,
    join_null_safe,
    format_month,
    collect_month_ranges,
    get_latest_per_key,
    in_month_ranges,
)
from tarncast.sources import files
from tarncast.sources.schemas import create_empty_df
from tarncast.sources.workspace import materialise

NUM_BUCKETS = 32

_SNAPSHOT = "snapshot"
_DELETED_COL = "is_deleted"
_FOLDER_NUMBER_COL = "folder_number"
_BUCKET_COL = "bucket_number"
_FOLDER, _PART = "folder", "part"
_ALL_PARTITIONS = "all"
_LAYOUT_FILE = "_layout.json"

# Maximum number of bucket column values to push down to Parquet for page skipping.
_MAX_FILTER_VALUES = 1000
_PAGE_ROWS = 1000
# For a longer IN list, Parquet would compare only the list's min and max with each page's range.
_VALUES_PER_LIST = 10


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per key. Keys are compared with null-safe equality.

    Attributes:
        time: a non-null key column used to partition the table by month, so a batch of recent rows reads only
            recent partitions.
        bucket: a key column to hash-partition by instead, for tables that are queried by key across all time.
        buckets: the number of buckets for a new table. An existing table uses the number in its layout file.
        version: ordering columns. The row with the highest version per key wins regardless of batch order, and null
            ranks lowest. If empty, the latest batch wins.
        snapshot_every: compact the table into a new snapshot after this many batches, provided the deltas have
            reached `snapshot_share` of the snapshot's size. This bounds write amplification.
        in_shares: whether a new aggregate table appends each batch's partial aggregates without reading existing rows.
            A key then has one row per contributing batch since the last snapshot, which the reader must combine.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    time: str | None = None
    bucket: str | None = None
    buckets: int = NUM_BUCKETS
    version: Sequence[str] = ()
    snapshot_every: int = 20
    snapshot_share: float = 0.1
    in_shares: bool = False
    _seen_finished: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def shaped_like(
        cls, rows: DataFrame, path: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Return a new or existing table at `path`, using the schema of `rows`."""
        return cls(rows.sparkSession, path, rows.schema, keys, **options)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table, loading its schema, keys, partitioning and version columns from the layout file."""
        root = files.Folder(spark, path)
        if not root.exists(_LAYOUT_FILE):
            raise FileNotFoundError(f"there is no stored table in {path}")
        layout = json.loads(root.read_text(_LAYOUT_FILE))
        return cls(spark, path, StructType.fromJson(layout.pop("schema")), **layout)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> KeyedTable | None:
        """Return the table at `path`, or None if no batch has been committed."""
        table = (
            cls.open(spark, path)
            if files.Folder(spark, path).find(f"{_FOLDER}=*")
            else None
        )
        return table if table and table.exists() else None

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._folders())

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return self._folder_of(batch_name) is not None

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._current(F.lit(True))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows matching the full or partial keys in `keys_df`, with partition pruning."""
        return join_null_safe(
            self.read_around(keys_df), keys_df, keys_df.columns, "left_semi"
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Like `read_matching`, but skip the final semi join, so a few extra groups may be returned, each in full.

        All other rows are filtered out during the scan, so a batch shuffles little more than the rows it affects.
        """
        predicate = F.lit(True)
        if self.bucket in keys_df.columns:
            predicate = self._in_buckets_of(keys_df)
        elif self.time in keys_df.columns and not self.bucket:
            months = collect_month_ranges(
                keys_df, self.time, F.max(self._month_number()).alias("number")
            )
            predicate = _build_partition_filter(
                {month.month: month.number for month in months}
            ) & in_month_ranges(months)
        cast_key_cols = (
            F.col(name).try_cast(self.schema[name].dataType).alias(name)
            for name in keys_df.columns
        )
        return self._current(predicate, KeyBloomFilter(keys_df.select(*cast_key_cols)))

    def keys_changed_by(self, batch_name: str) -> DataFrame:
        """Return the keys that a committed batch inserted, updated or deleted."""
        return self._scan(self._folder_of(batch_name)).select(*self.keys)

    def merge(
        self, batch_name: str, rows: DataFrame, deleted: str | None = None
    ) -> None:
        """Upsert rows unless the batch is already committed. Without `version` columns, keys must be unique.

        Rows where the column named by `deleted` is true delete their key instead.
        """
        if self.has(batch_name):
            return
        self._append(
            get_latest_per_key(rows, self.keys, self.version) if self.version else rows,
            _format_batch_label(batch_name),
            deleted,
        )
        if self._is_due_for_snapshot() and not self._as_stored().in_shares:
            # Versioned tables retain tombstones so that a late, older row cannot restore a deleted key.
            latest_df = self._latest(F.lit(True))
            self._append(
                latest_df if self.version else latest_df.filter(~F.col(_DELETED_COL)),
                _SNAPSHOT,
                _DELETED_COL,
            )

    def start_with(self, rows: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist yet. Keys must be unique."""
        if not self.exists():
            self._append(rows, _SNAPSHOT)

    def accumulate(
        self,
        batch_name: str,
        totals_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch's totals, one row per key, into the stored totals. `combine` aggregates to one row per key."""
        stores_partials = self._as_stored().in_shares
        if self.exists() and not self.has(batch_name) and not stores_partials:
            totals_df = materialise(totals_df)
            totals_df = combine(
                totals_df.unionByName(self.read_matching(totals_df.select(*self.keys)))
            )
        self.merge(batch_name, totals_df)
        if stores_partials and self._is_due_for_snapshot():
            self._append(combine(self.read()), _SNAPSHOT)

    def replace_groups(
        self, batch_name: str, keys_df: DataFrame, rows: DataFrame
    ) -> None:
        """Replace all rows matching the full or partial keys in `keys_df` with `rows`."""
        if not self.has(batch_name):
            self._replace(batch_name, self.read_matching(keys_df), rows)

    def rewrite_groups(
        self,
        batch_name: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like `replace_groups`, but compute the replacement by applying `transform` to the matching rows."""
        if not self.has(batch_name):
            existing_df = materialise(self.read_matching(keys_df))
            self._replace(batch_name, existing_df, transform(existing_df))

    def superseded_folders(self) -> list[str]:
        """List the folders older than the second-latest snapshot, which are no longer needed for reads or restarts.

        The library never deletes them. Deleting one frees space but also removes the record that its batch was
        committed.
        """
        folders = self._folders()
        for _ in range(2):
            folders = folders[: -len(_get_folders_since_snapshot(folders))]
        return [f"{self.path}/{folder}" for folder in folders]

    @cached_property
    def _root(self) -> files.Folder:
        return files.Folder(self.spark, self.path)

    def _replace(
        self, batch_name: str, existing_df: DataFrame, new_df: DataFrame
    ) -> None:
        new_df = materialise(new_df)
        deleted_df = join_null_safe(
            existing_df, new_df.select(*self.keys), self.keys, "left_anti"
        )
        changes_df = new_df.withColumn(_DELETED_COL, F.lit(False)).unionByName(
            deleted_df.withColumn(_DELETED_COL, F.lit(True))
        )
        self.merge(batch_name, changes_df, _DELETED_COL)

    def _current(
        self, predicate: Column, key_filter: KeyBloomFilter | None = None
    ) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self._latest(predicate, key_filter)
            .filter(~F.col(_DELETED_COL))
            .select(*self.schema.names)
        )

    def _latest(
        self, predicate: Column, key_filter: KeyBloomFilter | None = None
    ) -> DataFrame:
        """Return the latest row or tombstone per key. Only keys changed since the snapshot are deduplicated."""

        def scan_filtered(*folders: str) -> DataFrame:
            df = self._scan(*folders).filter(predicate).drop(_PART, _BUCKET_COL)
            return key_filter.candidates(df) if key_filter else df

        snapshot_folder, *delta_folders = _get_folders_since_snapshot(self._folders())
        if not delta_folders or self._as_stored().in_shares:
            return scan_filtered(snapshot_folder, *delta_folders)
        snapshot_df = scan_filtered(snapshot_folder)
        changes_df = scan_filtered(*delta_folders)
        changed_keys_df = changes_df.select(*self.keys)
        passthrough_df = snapshot_df.limit(0)
        if not key_filter:
            # Join only the rows that may have changed, so a full read avoids shuffling most of the table.
            changed_key_filter = KeyBloomFilter(changed_keys_df)
            snapshot_df, passthrough_df = changed_key_filter.candidates(
                snapshot_df
            ), changed_key_filter.others(snapshot_df)
        if self.version:
            versioned_df = snapshot_df.filter(F.col(self.version[0]).isNotNull())
            changes_df = changes_df.unionByName(
                join_null_safe(versioned_df, changed_keys_df, self.keys, "left_semi")
            )
        unchanged_df = join_null_safe(
            snapshot_df, changed_keys_df, self.keys, "left_anti"
        ).unionByName(passthrough_df)
        return unchanged_df.unionByName(
            get_latest_per_key(
                changes_df, self.keys, self.version or [_FOLDER_NUMBER_COL]
            )
        )

    def _as_stored(self) -> KeyedTable:
        """Return the table with its persisted layout, which overrides this instance's options, or self if it is new."""
        return KeyedTable.open(self.spark, self.path) if self.exists() else self

    def _folders(self) -> list[str]:
        """List the committed folders in order, caching them to avoid rechecking their success markers."""
        root = self._root
        known_committed = self._seen_finished
        names = root.find(f"{_FOLDER}=*")
        folders = [
            name
            for name in names
            if name in known_committed or root.exists(f"{name}/{files.SUCCESS_MARKER}")
        ]
        known_committed.update(folders)
        return folders

    def _folder_of(self, batch_name: str) -> str | None:
        label = _format_batch_label(batch_name)
        return next(
            (folder for folder in self._folders() if folder.partition("-")[2] == label),
            None,
        )

    def _is_due_for_snapshot(self) -> bool:
        snapshot_folder, *delta_folders = _get_folders_since_snapshot(self._folders())
        if not delta_folders or len(delta_folders) % self.snapshot_every:
            return False
        return self._root.size(delta_folders) >= self.snapshot_share * self._root.size(
            [snapshot_folder]
        )

    def _in_buckets_of(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate that keeps all rows matching `keys_df` and lets the scan skip most others."""
        bucket_values_df = keys_df.select(
            self._bucket_number().alias(_BUCKET_COL), self.bucket
        ).distinct()
        bucket_values = bucket_values_df.limit(_MAX_FILTER_VALUES + 1).collect()
        if not 0 < len(bucket_values) <= _MAX_FILTER_VALUES or any(
            value is None for _, value in bucket_values
        ):
            return _build_partition_filter(
                {
                    str(number): number
                    for (number,) in bucket_values_df.select(_BUCKET_COL)
                    .distinct()
                    .collect()
                }
            )
        # Also filter on the bucket number so that values from other buckets cannot match a page's min/max range.
        page_filters = (
            (F.col(_BUCKET_COL).isNull() | (F.col(_BUCKET_COL) == number))
            & F.col(self.bucket).isin(*values)
            for number, bucket_rows in groupby(
                sorted(bucket_values), lambda row: row[0]
            )
            for values in batched((value for _, value in bucket_rows), _VALUES_PER_LIST)
        )
        return _build_partition_filter(
            {str(number): number for number, _ in bucket_values}
        ) & any_of(page_filters)

    def _bucket_number(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket), F.lit(self._as_stored().buckets))

    def _month_number(self) -> Column:
        return F.unix_date(F.trunc(day_of(self.time), "month")).cast("long")

    def _place(self, in_subfolders: bool) -> dict[str, Column]:
        """Return column expressions for each row's partition number and subfolder."""
        partition_number = F.lit(0).cast("long")
        partition_name = F.lit(_ALL_PARTITIONS)
        if self.bucket:
            partition_number = self._bucket_number()
            partition_name = partition_number.cast("string")
        elif self.time:
            partition_number = self._month_number()
            partition_name = format_month(self.time)
        return {
            _BUCKET_COL: partition_number,
            _PART: partition_name if in_subfolders else F.lit(_ALL_PARTITIONS),
        }

    def _scan(self, *folders: str) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(_DELETED_COL, "boolean")
            .add(_FOLDER_NUMBER_COL, "integer")
            .add(_BUCKET_COL, "long")
        )
        reader = self.spark.read.schema(
            schema.add(_FOLDER, "string").add(_PART, "string")
        )
        paths = (files.escape_glob(f"{self.path}/{name}") for name in folders)
        return reader.option("basePath", self.path).parquet(*paths).drop(_FOLDER)

    def _write_layout(self) -> None:
        if not self._root.exists(_LAYOUT_FILE) and self._root.find("*"):
            raise FileExistsError(
                f"{self.path} holds something other than a stored table, so it is left as it is"
            )
        layout = {
            name: getattr(self, name)
            for name in ("keys", "time", "bucket", "buckets", "version", "in_shares")
        }
        self._root.write_text(
            _LAYOUT_FILE, json.dumps(layout | {"schema": self.schema.jsonValue()})
        )

    def _append(self, rows: DataFrame, label: str, deleted: str | None = None) -> None:
        folder_numbers = [
            int(folder.removeprefix(f"{_FOLDER}=").partition("-")[0])
            for folder in self._folders()
        ]
        if not folder_numbers:
            self._write_layout()
        next_number = max(folder_numbers, default=0) + 1
        metadata_cols = {
            _DELETED_COL: F.col(deleted) if deleted else F.lit(False),
            _FOLDER_NUMBER_COL: F.lit(next_number),
        }
        metadata_cols |= self._place(
            in_subfolders=label == _SNAPSHOT or not folder_numbers
        )
        rows = rows.withColumns(metadata_cols).select(
            *self.schema.names, *metadata_cols
        )
        # Rebalance to coalesce small partitions and split large ones across tasks. Partial aggregates skip this
        # because the preceding aggregation has already distributed them evenly.
        if not self._as_stored().in_shares:
            rows = rows.hint("rebalance", _BUCKET_COL)
        if self.time or self.bucket:
            rows = rows.sortWithinPartitions(
                _PART, _BUCKET_COL, self.bucket or self.time
            )
        folder = f"{self.path}/{_FOLDER}={next_number:010d}-{label}"
        writer = files.create_overwrite_writer(rows, folder).option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )
        writer.save(
            format="parquet", partitionBy=_PART, partitionOverwriteMode="static"
        )


def _build_partition_filter(partition_numbers: Mapping[str, int]) -> Column:
    """Build a filter from a mapping of partition names to numbers. Older files have no partition numbers."""
    matches_number = F.col(_BUCKET_COL).isNull() | F.col(_BUCKET_COL).isin(
        list(partition_numbers.values())
    )
    return F.col(_PART).isin(_ALL_PARTITIONS, *partition_numbers) & matches_number


def _format_batch_label(batch_name: str) -> str:
    return f"batch-{files.validate_batch_name(batch_name)}"


def _get_folders_since_snapshot(folders: list[str]) -> list[str]:
    """Return the latest snapshot and subsequent deltas. If there is no snapshot, the first batch serves as one."""
    snapshot_indices = [
        index
        for index, folder in enumerate(folders)
        if folder.partition("-")[2] == _SNAPSHOT
    ]
    return folders[max(snapshot_indices, default=0) :]
