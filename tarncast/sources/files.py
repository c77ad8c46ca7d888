"""File system helpers for any storage Spark writes to: local disk, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_OUTPUT_ENTRY_PATTERN = re.compile(r"part[-=].*|_.*|\..*\.crc")
# Characters that Spark escapes as %XX in partition folder names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


class Folder:
    """A Hadoop FileSystem wrapper for one folder, which need not exist yet. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path, self._jvm = path, spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists. Checks the base path if no name is given."""
        return self._file_system.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the base path is a file rather than a folder."""
        return self._file_system.isFile(self._at(""))

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._file_system.makeQualified(self._at("")).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._at(""))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._file_system.globStatus(
            self._hadoop_path(f"{escape_glob(self._path)}/{pattern}")
        )
        if not matches:
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        paths = self._jvm.scala.Predef.genericWrapArray(
            self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in paths.mkString("\0").split("\0")
        )

    def finished(self, marker: str = SUCCESS_MARKER) -> list[str]:
        """Return the sorted subfolders that contain the marker file, which excludes partial writes."""
        return [name.partition("/")[0] for name in self.find(f"*/{marker}")]

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parents. Spark's readers skip names that start with `_`."""
        self._file_system.create(self._at(name), True).close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._file_system.create(self._at(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists. The rename is atomic on HDFS and local disks."""
        self._file_system.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._file_system.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self._path}")

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Like `rename`, but return False instead of raising if the destination exists."""
        try:
            self.rename(name, new_name)
        except OSError:
            if not self.exists(new_name):
                raise
            return False
        return True

    def size(self, names: Iterable[str]) -> int:
        """Return the total size of the given subfolders in bytes."""
        return sum(
            self._file_system.getContentSummary(self._at(name)).getLength()
            for name in names
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self._path}/{name}")


def validate_batch_name(name: str) -> str:
    """Return a batch or delivery name, raising ValueError if it is not safe to use in a path."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"a batch name is a letter or digit, then any of those, dots, - and _; not {name!r}"
        )
    return name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_valid_partition_value(column: str) -> Column:
    """Check that a string value has no NUL and that its escaped key=value folder name fits in 255 bytes."""
    n_escaped = F.regexp_count(column, F.lit(_ESCAPED_CHARS_PATTERN))
    return ~F.col(column).contains("\0") & (
        len(column) + 1 + F.octet_length(column) + 2 * n_escaped <= 255
    )


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites any previous output and writes a success marker.

    Raises FileExistsError if the path contains anything other than Spark output and marker files.
    """
    target = Folder(df.sparkSession, path)
    if target.is_file() or not all(
        map(_OUTPUT_ENTRY_PATTERN.fullmatch, target.find("*"))
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output, so it is left as it is"
        )
    return df.write.mode("overwrite").options(path=path, **_SUCCESS_MARKER_OPTIONS)


def create_partition_overwrite_writer(
    df: DataFrame, path: str, *partition_cols: str
) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in `df`."""
    return (
        df.write.mode("overwrite")
        .options(path=path, partitionOverwriteMode="dynamic")
        .partitionBy(*partition_cols)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, overwriting any previous output."""
    create_overwrite_writer(df, path).save(format="parquet")


def write_and_reload_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table with `write_table` and read it back from storage."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
