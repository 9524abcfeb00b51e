"""Single entry point for running Python code on executors."""

import pickle
from collections.abc import Callable, Iterator
from importlib import import_module
from itertools import islice
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Value = TypeVar("Value")
_ROWS_PER_BATCH = 1000


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow``, pickling by value any library code that ``function`` uses.

    Executors therefore need NumPy and PyArrow installed, but not this package.
    """
    _register_pickle_by_value()
    return df.mapInArrow(function, schema)


def map_to_rows(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a function that maps each Arrow batch to zero or more row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in function(batch))
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk, strict=True)], arrow_schema
            )

    return map_batches(df, process_batches, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply a function to each group. The caller must bound group sizes."""
    _register_pickle_by_value()
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(function, schema)


def make_arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, pickling by value any library code that ``function`` uses."""
    _register_pickle_by_value()
    return F.arrow_udf(function, return_type)


class WorkerCachedValue(Generic[Value]):
    """A value that is lazily created once per Python worker and cached across tasks.

    ``factory`` is broadcast with everything it references, so the caller must bound its size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], Value]):
        _register_pickle_by_value()
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Value:
        """Return this worker's cached value, creating it on first access."""
        cache = self._shared.value
        if "made" not in cache:
            cache["made"] = pickle.loads(cache["recipe"])()
        return cache["made"]

    def release(self) -> None:
        """Destroy the broadcast variable. Tasks must not access the value afterwards."""
        self._shared.destroy()


def _register_pickle_by_value() -> None:
    # Import the package by name: as a global of this module, it would itself be pickled.
    cloudpickle.register_pickle_by_value(import_module("rowsmith"))
