"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from heapq import nlargest
from operator import itemgetter
from statistics import median_low
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore or a dot.
VISIBLE_FILES_GLOB = "[!_.]*"

# Without this option, a stream ignores files over a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Width of the gzip trailer's ISIZE field, which stores the uncompressed size.
_GZIP_SIZE_FIELD_BYTES = 4
_GZIP_SAMPLE_SIZE = 9


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def validate_folder_name(name: str) -> str:
    """Validate a folder name to prevent path traversal outside its parent."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must be a letter or digit followed by those, '_', '.' or '-'"
        )
    return name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_visible_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists and contains any entries visible to Spark's readers."""
    fs, hadoop_path = _get_fs_and_path(
        spark, f"{escape_glob(folder)}/{VISIBLE_FILES_GLOB}"
    )
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)


def find_last_sequence_number(spark: SparkSession, folder: str) -> int:
    """Return the highest file number in a folder, or 0 if there are no numbered files.

    Files must be numbered from 1 without gaps. Uses exponential search to avoid listing the folder.
    """

    def is_unused(number: int) -> bool:
        return not exists(spark, f"{folder}/{number}")

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused)
        - 1
    )


def count(spark: SparkSession, path: str) -> int:
    """Count the files under a folder recursively, without collecting their names."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_gzip_savings(spark: SparkSession, folder: str, pattern: str) -> int:
    """Estimate the bytes saved by compression across the gzip files that match a pattern.

    Only the largest few files are sampled. Their median compression ratio is applied to all files,
    so a single corrupt file does not skew the estimate.
    """
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}.gz")
    matched_files = (
        (status.getLen(), status) for status in fs.globStatus(hadoop_path) or ()
    )
    if not (
        gzip_files := [
            (length, status)
            for length, status in matched_files
            if length > _GZIP_SIZE_FIELD_BYTES
        ]
    ):
        return 0

    def read_compression_ratio(length: int, status: Any) -> float:
        stream = fs.open(status.getPath())
        try:
            stream.seek(length - _GZIP_SIZE_FIELD_BYTES)
            return max(int.from_bytes(stream.readAllBytes(), "little") / length, 1)
        finally:
            stream.close()

    largest_files = nlargest(_GZIP_SAMPLE_SIZE, gzip_files, key=itemgetter(0))
    median_ratio = median_low(read_compression_ratio(*entry) for entry in largest_files)
    return round((median_ratio - 1) * sum(length for length, _ in gzip_files))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str, default: str | None = None) -> str:
    """Read a small text file. If the file is missing and `default` is given, return `default`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if default is not None and not fs.exists(hadoop_path):
        return default
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_file(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged file to its target path, which must not already exist."""
    fs, source = _get_fs_and_path(spark, staged)
    _, destination = _get_fs_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not move {staged} to {target}")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write_text(spark, staging_path, text)
    publish_file(spark, staging_path, path)


class ManagedFolder:
    """A new folder created and owned by this run. The library never deletes data outside one."""

    def __init__(
        self, spark: SparkSession, parent: str, name: str | None = None
    ) -> None:
        self._spark = spark
        self.name = name or uuid.uuid4().hex
        self.path = f"{parent.rstrip('/')}/{self.name}"
        if exists(spark, self.path):
            raise FileExistsError(self.path)
        make_folder(spark, self.path)

    @contextmanager
    def kept_on_success(self) -> Iterator[ManagedFolder]:
        """Yield the folder for writing, and delete it if the block raises an exception."""
        try:
            yield self
        except Exception:
            self.remove()
            raise

    def remove_parts(self, paths: Iterable[str]) -> None:
        """Delete the given paths inside this folder. Raise `ValueError` for any path outside it."""
        for path in paths:
            if not path.startswith(f"{self.path}/") or ".." in path.removeprefix(
                self.path
            ):
                raise ValueError(f"{path} does not lie in {self.path}")
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)

    def remove(self, marker: str | None = None) -> None:
        """Delete the folder recursively.

        The optional `marker` file, which flags the contents as complete, is deleted first so that
        an interrupted delete never leaves it next to partial data.
        """
        if marker:
            fs, hadoop_path = _get_fs_and_path(self._spark, f"{self.path}/{marker}")
            fs.delete(hadoop_path, False)
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
