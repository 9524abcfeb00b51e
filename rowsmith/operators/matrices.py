"""Process numeric DataFrames as bounded-size NumPy matrices inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import quoted
from rowsmith.runtime.workers import map_batches

# Small enough for a batch's intermediate products to fit in the CPU cache.
_ROWS_PER_MATRIX = 2048


def map_matrices(
    df: DataFrame,
    func: Callable[[Iterator[np.ndarray]], Iterator[dict[str, np.ndarray]]],
    schema: str,
) -> DataFrame:
    """Map each partition's matrices to output columns with ``func``. Nulls are passed as NaN."""

    def iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_MATRIX):
                chunk = batch.slice(start, _ROWS_PER_MATRIX)
                yield np.stack(
                    [array.to_numpy(zero_copy_only=False) for array in chunk.columns]
                ).T

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pa.RecordBatch.from_pydict, func(iter_matrices(batches)))

    cast_exprs = (
        f"double({quoted(name)}) AS _{i}" for i, name in enumerate(df.columns)
    )
    return map_batches(df.selectExpr(*cast_exprs), process_partition, schema)


def sum_over_rows(
    df: DataFrame, func: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` computes for each batch of rows.

    Each task sums its own batches and a shuffle merges the partial sums, so only one array is
    collected regardless of the number of partitions.
    """

    def sum_partition(
        matrices: Iterator[np.ndarray],
    ) -> Iterator[dict[str, np.ndarray]]:
        total = sum(map(func, matrices), np.zeros(shape)).ravel()
        yield {"cell": np.arange(total.size), "total": total}

    cell_totals = (
        map_matrices(df, sum_partition, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return result
