"""Append-only Parquet archives, committed one delivery at a time.

Each attempt to write a delivery gets its own folders below the archive's key=value partitions, so nothing is ever
overwritten. An attempt is committed once an entry listing those folders appears in the archive's commit log.
Batch and streaming readers both use the commit log, so neither sees an interrupted attempt.

A retry may run concurrently with an attempt that was presumed failed. A fully written attempt therefore first
*claims* the delivery by renaming a folder containing its commit entry to the delivery name. Only one attempt can
acquire that name, and only its entry is copied to the commit log.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarncast.session import with_session_config
from tarncast.sources import files
from tarncast.sources.feeds import Feed
from tarncast.sources.schemas import conform_to_schema, create_empty_df

DELIVERIES_PER_BATCH = 50

COMPLETE = "complete"
DAMAGED = "damaged"
UNFINISHED = "unfinished"

_COMMIT_LOG_DIR = "_deliveries"
_CLAIMS_DIR = "_claims"
_COMMIT_ENTRY_SCHEMA = "folders array<string>, n_files bigint"
_DELIVERY_COL = "delivery"
# An attempt ID is the delivery name, this separator and a random suffix. Delivery names cannot contain it.
_ATTEMPT_SEPARATOR = "~"
# Keep one open file per output partition to avoid a sort. A task falls back to sorting only above this limit.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class CorruptDeliveryError(OSError):
    """Raised when an archive's files do not match its commit log."""


def add(
    df: DataFrame, root: str, partition_cols: Sequence[str], name: str | None = None
) -> bool:
    """Idempotently append a delivery to an archive and return whether this call committed it.

    The name defaults to an order-independent hash of the rows. A delivery interrupted before its claim is rewritten
    in full; after the claim, only the commit is retried. Concurrent calls are safe, even for the same delivery.
    """
    name = files.validate_batch_name(name or _compute_content_hash(df))
    commit_log = _get_commit_log(df.sparkSession, root)
    claims = files.Folder(df.sparkSession, f"{root}/{_CLAIMS_DIR}")
    attempt_glob = f"{name}{_ATTEMPT_SEPARATOR}*"
    if commit_log.exists(name) or commit_log.find(attempt_glob):
        return False
    if not claims.find(f"{name}/{attempt_glob}"):
        attempt_id = write_attempt(df, root, partition_cols, name)
        part_files = files.Folder(df.sparkSession, root).find(
            f"{_build_partition_glob(partition_cols, attempt_id)}/*.parquet"
        )
        entry = {
            "folders": sorted({path.rpartition("/")[0] for path in part_files}),
            "n_files": len(part_files),
        }
        claims.write_text(f"_{attempt_id}/{attempt_id}", json.dumps(entry))
        # A folder that loses the rename race can end up inside the winner's, where its underscore prefix hides it.
        claims.rename_if_free(f"_{attempt_id}", name)
    winning_attempt_id = claims.find(f"{name}/{attempt_glob}")[0].partition("/")[2]
    # Readers skip underscore-prefixed files, so writing to one and renaming it makes the commit atomic.
    temp_name = f"_{_new_attempt_id(name)}"
    commit_log.write_text(temp_name, claims.read_text(f"{name}/{winning_attempt_id}"))
    return commit_log.rename_if_free(temp_name, winning_attempt_id)


def write_attempt(
    df: DataFrame, root: str, partition_cols: Sequence[str], name: str
) -> str:
    """Write rows under a new attempt ID and return it. This is the write phase of `add`; nothing is committed."""
    commit_log = _get_commit_log(df.sparkSession, root)
    if files.Folder(df.sparkSession, root).find("*") and not commit_log.exists():
        raise FileExistsError(
            f"{root} holds something other than an archive of deliveries, so it is left as it is"
        )
    commit_log.create()
    attempt_id = _new_attempt_id(name)
    # Rebalance to write one file per small partition and split large partitions across tasks.
    attempt_df = df.hint("rebalance", *partition_cols).withColumn(
        _DELIVERY_COL, F.lit(attempt_id)
    )
    files.create_partition_overwrite_writer(
        with_session_config(attempt_df, _CONCURRENT_WRITER_CONFIG),
        root,
        *partition_cols,
        _DELIVERY_COL,
    ).save(format="parquet")
    return attempt_id


def is_archive(spark: SparkSession, root: str) -> bool:
    """Return whether the path is a delivery archive, i.e. a folder with a commit log."""
    return (
        not files.Folder(spark, root).is_file()
        and _get_commit_log(spark, root).exists()
    )


def read(
    spark: SparkSession, root: str, schema: StructType, folders: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table or selected partition folders. For an archive, return only committed deliveries."""
    reader = spark.read.option("basePath", root) if folders else spark.read
    paths = [files.escape_glob(f"{root}/{folder}") for folder in folders] or [root]
    if not is_archive(spark, root):
        return reader.schema(schema).parquet(*paths)
    # List the commit log before the data files so that a delivery committed in between is excluded entirely.
    committed_ids = _get_commit_log(spark, root).find("*")
    df = reader.schema(StructType(list(schema)).add(_DELIVERY_COL, "string")).parquet(
        *paths
    )
    # Spark writes empty partition values as null. Archived strings are never null, so restore the empty strings.
    return (
        df.filter(F.col(_DELIVERY_COL).isin(committed_ids))
        .drop(_DELIVERY_COL)
        .fillna("")
    )


def follow(
    spark: SparkSession,
    root: str,
    schema: StructType,
    deliveries_per_batch: int = DELIVERIES_PER_BATCH,
) -> Feed:
    """Stream an archive in micro-batches of whole, committed deliveries. The archive need not exist yet.

    The stream watches only the commit log, and each micro-batch reads only the folders listed in its entries. If
    files are missing, as in a partially copied mirror, it raises `CorruptDeliveryError` before processing any rows.
    A restart retries the same deliveries.
    """
    if legacy_entries := [
        entry
        for entry in _get_commit_log(spark, root).find("*")
        if _ATTEMPT_SEPARATOR not in entry
    ]:
        raise ValueError(
            f"the ledger of {root} lists no folders for {legacy_entries}; deliver its rows to a new archive"
        )
    # Raise maxFileAge because, by default, Spark skips files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=deliveries_per_batch, maxFileAge="36500d", mode="FAILFAST"
    )
    # Use a glob because, unlike a plain path, it does not have to exist when the stream starts.
    commit_stream = reader.schema(_COMMIT_ENTRY_SCHEMA).json(
        f"{files.escape_glob(root)}/{{{_COMMIT_LOG_DIR}}}"
    )

    def load_batch(entries_df: DataFrame) -> DataFrame:
        entries = entries_df.collect()
        folders = [folder for entry in entries for folder in entry.folders]
        file_counts = [entry.n_files for entry in entries]
        if missing_folders := list(
            filterfalse(files.Folder(spark, root).exists, folders)
        ):
            raise CorruptDeliveryError(
                f"{root} lacks {len(missing_folders)} of the folders in its ledger, such as {missing_folders[0]}"
            )
        if not folders:
            return create_empty_df(spark, schema)
        batch_df = read(spark, root, schema, folders)
        # Commit entries in older archives have no file count.
        if None not in file_counts and (n_found := len(batch_df.inputFiles())) != sum(
            file_counts
        ):
            raise CorruptDeliveryError(
                f"{root} has {n_found} files for deliveries that were entered with {sum(file_counts)}"
            )
        return conform_to_schema(batch_df, schema)

    return Feed(commit_stream, load_batch, by_reference=True)


def audit_archive(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile an archive's files with its commit log, returning one row per attempt.

    The columns are `delivery`, `attempt`, `status`, `n_entered` (files committed), `n_files` (files found) and
    `n_rows`. The status is `unfinished` if there is no commit entry, `damaged` if the readable and committed file
    counts differ, and `complete` otherwise. Only Parquet footers are read.
    """
    if not is_archive(spark, root):
        raise FileNotFoundError(f"{root} is no archive of deliveries")
    # As in `read`, list the commit log first so that a delivery committed in between is not reported as damaged.
    entries_df = spark.read.schema(_COMMIT_ENTRY_SCHEMA).json(
        f"{files.escape_glob(root)}/{_COMMIT_LOG_DIR}", mode="FAILFAST"
    )
    committed_df = entries_df.selectExpr(
        "_metadata.file_name AS attempt", "folders", "n_files AS n_entered"
    )
    archive_df = (
        spark.read.schema(f"{_DELIVERY_COL} string")
        .option("ignoreCorruptFiles", True)
        .parquet(files.escape_glob(root))
    )
    file_stats_df = archive_df.groupBy(
        F.col(_DELIVERY_COL).alias("attempt"), "_metadata.file_path"
    ).count()
    attempt_stats_df = file_stats_df.groupBy("attempt").agg(
        F.count("*").alias("n_files"), F.sum("count").alias("n_rows")
    )
    is_complete = F.coalesce(
        F.col("n_files") == F.col("n_entered"),
        F.col("n_files") >= F.array_size("folders"),
    )
    status = (
        F.when(F.isnull("folders"), UNFINISHED)
        .when(is_complete, COMPLETE)
        .otherwise(DAMAGED)
    )
    delivery = F.substring_index("attempt", _ATTEMPT_SEPARATOR, 1).alias("delivery")
    attempts_df = committed_df.join(attempt_stats_df, "attempt", "full").fillna(
        0, ["n_files", "n_rows"]
    )
    return attempts_df.select(
        delivery, "attempt", status.alias("status"), "n_entered", "n_files", "n_rows"
    )


def list_uncommitted_folders(
    spark: SparkSession, root: str, partition_cols: Sequence[str]
) -> list[str]:
    """List the folders of interrupted or in-progress attempts. The library never deletes them."""
    folders = files.Folder(spark, root).find(_build_partition_glob(partition_cols, "*"))
    committed_ids = set(_get_commit_log(spark, root).find("*"))
    return [
        f"{root}/{folder}"
        for folder in folders
        if folder.rpartition("=")[2] not in committed_ids
    ]


def _get_commit_log(spark: SparkSession, root: str) -> files.Folder:
    return files.Folder(spark, f"{root}/{_COMMIT_LOG_DIR}")


def _new_attempt_id(name: str) -> str:
    return f"{name}{_ATTEMPT_SEPARATOR}{uuid.uuid4().hex[:12]}"


def _build_partition_glob(partition_cols: Sequence[str], attempt_id: str) -> str:
    return "/".join(
        [*(f"{column}=*" for column in partition_cols), f"{_DELIVERY_COL}={attempt_id}"]
    )


def _compute_content_hash(df: DataFrame) -> str:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(38)")
    n_rows, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
