"""Scratch space on the cluster's shared storage, where data survives executor loss."""

import itertools
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowsmith.runtime.files import folder_for_now, make_temporary_folder
from rowsmith.runtime.session import session_defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once a table is written; Spark would otherwise keep them until GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Takes a DataFrame and a purpose label, writes the DataFrame to storage and reads it back.
Materializer = Callable[[DataFrame, str], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all cluster nodes can read and write.

    Falls back to the system temp directory only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared folder.

    Returned DataFrames read lazily from scratch paths, so these are kept until the application exits.
    """
    return f"{make_temporary_folder(spark, get_shared_folder(spark), 'rowsmith')}/{purpose}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and allows column pruning in
    downstream reads.
    """
    return _write_down(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted on context exit."""
    counter = itertools.count()
    with (
        folder_for_now(spark, get_shared_folder(spark), "rowsmith") as folder,
        session_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS),
    ):
        yield lambda df, purpose: _write_down(df, f"{folder}/{next(counter)}-{purpose}")


def _write_down(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
