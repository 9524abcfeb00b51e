"""Helpers for locating and reading tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans.evaluation import labelled_scores
from rowsmith.runtime.actions import run_concurrently
from rowsmith.sources.tables import read_table

# Feature tables delivered for the archived voyage.
ARCHIVED_FEATURES = ("archive_train_features", "archive_test_features")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, converting NaN to null."""
    return read_table(spark, table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, running file listing and schema inference concurrently."""
    return run_concurrently(
        spark, *(partial(table, spark, data_dir, name) for name in names)
    )


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, labelled training passengers."""
    return table(spark, data_dir, "train_passengers")


def read_train_and_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw train and test passenger tables."""
    return read_tables(spark, data_dir, "train_passengers", "test_passengers")


def read_archived_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each model's latest logged score for each archived passenger with a known label."""
    return labelled_scores(
        *read_tables(spark, data_dir, "score_log", "archive_passengers")
    )
