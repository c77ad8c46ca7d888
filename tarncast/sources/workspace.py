"""Storage for intermediate results in the cluster's shared folder, so that they survive executor loss."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tarncast.session import is_local_mode
from tarncast.sources.files import escape_glob

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_FOLDER_ENV_VAR = "TARNCAST_WORK_DIR"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, made ready for checkpoints.

    Only a local session may leave it unset. It then works where TARNCAST_WORK_DIR says, or else in its warehouse.
    """
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
    if not folder and not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    folder = (
        folder
        or os.environ.get(LOCAL_FOLDER_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
    )
    folder = folder.rstrip("/")
    if f"{urlsplit(folder).path}/" not in (spark.sparkContext.getCheckpointDir() or ""):
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint, so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Materialise a DataFrame as Parquet, which, unlike a checkpoint, is compressed and supports column pruning."""
    path = new_temp_path(df.sparkSession, prefix)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
