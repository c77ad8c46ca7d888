"""Staged publishing: a rerun replaces an output only after the new version is fully written."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tarncast.sources import files


class ReleaseStore:
    """A folder of named outputs, each written under `_staging` and then published by renaming.

    During the swap, the previous release is moved to `_switching`, where readers can still find it. It is then
    archived in `_replaced` as a record of what was published before.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._folder = files.Folder(spark, path)

    def current(self, name: str) -> str | None:
        """Return the path of the published release with this name, or None if there is none."""
        candidates = (name, f"_switching/{name}")
        return next(
            (
                f"{self._path}/{p}"
                for p in candidates
                if self._folder.exists(f"{p}/{files.SUCCESS_MARKER}")
            ),
            None,
        )

    @contextmanager
    def new(self, name: str) -> Iterator[str]:
        """Yield a staging path for a release, and publish it if the block exits without an error."""
        staging_dir = f"_staging/{name}-{uuid.uuid4().hex}"
        yield f"{self._path}/{staging_dir}"
        self._switch(name, staging_dir)

    @contextmanager
    def new_per_value(self, partition_col: str) -> Iterator[str]:
        """Like `new`, but publish each `<partition_col>=<name>` folder as a separate release, one at a time."""
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        yield f"{self._path}/{staging_dir}"
        for folder in self._folder.find(f"{staging_dir}/{partition_col}=*"):
            self._folder.touch(f"{folder}/{files.SUCCESS_MARKER}")
            self._switch(unquote(folder.partition("=")[2]), folder)

    def _switch(self, name: str, staging_dir: str) -> None:
        version = f"{name}-{uuid.uuid4().hex}"
        swap_dir = f"_switching/{name}"
        if self._folder.exists(name):
            self._retire(swap_dir, f"_replaced/{version}-interrupted")
            self._folder.rename(name, swap_dir)
        self._folder.rename(staging_dir, name)
        self._retire(swap_dir, f"_replaced/{version}")

    def _retire(self, name: str, archive_dir: str) -> None:
        if self._folder.exists(name):
            self._folder.rename(name, archive_dir)
