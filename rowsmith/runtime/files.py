"""File operations for any file system available through the session's Hadoop configuration."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMPLETE_MARKER = "_COMPLETE"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the base names of paths matching a glob pattern, in descending path order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


class TempFolderRegistry:
    """Tracks the folders it creates so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def claim(self, folder: str) -> str:
        """Create and register ``folder`` unless it already exists, and return its path."""
        fs, hadoop_path = _get_fs_and_path(self._spark, folder)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._made.add(folder)
        return folder

    def remove(self, folders: Iterable[str]) -> None:
        """Delete the given folders, skipping any that this registry did not create."""
        for folder in self._made.intersection(folders):
            fs, hadoop_path = _get_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subfolder of ``parent``; only the subfolder is deleted when Spark exits."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def folder_for_now(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a unique subfolder of ``parent``; only the subfolder is deleted on context exit."""
    folder = make_temporary_folder(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to indicate that ``folder`` is fully written."""
    write_text(spark, f"{folder}/{_COMPLETE_MARKER}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a completion marker; missing or partial output has none."""
    return is_file(spark, f"{folder}/{_COMPLETE_MARKER}")
