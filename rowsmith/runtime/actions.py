"""Helpers for concurrent Spark actions, scoped caching and size-limited collects."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsmith.errors import TooManyValuesError


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list:
    """Run independent actions as concurrent Spark jobs and return their results in order.

    The jobs inherit the caller's job group and tags, so cancelling by group or tag cancels them too.
    After a failure, actions that have not started are cancelled.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda action: action(), thread_targets))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block; lost partitions are recomputed."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``TooManyValuesError`` if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyValuesError(f"found more than {max_rows} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Eagerly collect ``df`` for a broadcast join, or return it as is if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
