"""Read and write Parquet tables, and load job inputs from either Parquet or CSV."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.missing import nan_to_null
from rowsmith.runtime.actions import run_concurrently
from rowsmith.runtime.files import glob_names
from rowsmith.runtime.scratch import materialize, temporary_tables
from rowsmith.sources.csv_cells import NULL_VALUES
from rowsmith.sources.csv_types import scan_csv


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, converting NaN to null."""
    return nan_to_null(spark.read.parquet(path))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting ``path``, and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_each(
    save: Callable[[DataFrame, str], DataFrame],
    tables: Mapping[str, DataFrame],
    output: str,
) -> dict[str, DataFrame]:
    """Save tables concurrently, each under its name in ``output``, and return the saved tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(save, df, f"{output}/{name}") for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether an input is CSV rather than Parquet, based on its file names."""
    basename = path.rstrip("/").rpartition("/")[2]
    return ".csv" in basename.lower() or any(glob_names(spark, f"{path}/*.csv*"))


def read_input(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    default_type: str | None = None,
    missing: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Read a job's input from Parquet or from CSV with a header row.

    CSV is parsed once into a scratch table, as jobs scan a few columns at a time in several passes.
    Types and null markers apply to CSV only; see :func:`rowsmith.sources.csv_types.scan_csv`.
    """
    if not is_csv(spark, path):
        return read_table(spark, path)
    with temporary_tables(spark) as store:
        return materialize(
            scan_csv(spark, path, types, default_type, missing, store), "parsed-csv"
        )
