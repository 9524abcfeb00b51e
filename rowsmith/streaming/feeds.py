"""Sources, sinks and deduplication for streaming queries."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowsmith.operators.missing import nan_to_null
from rowsmith.runtime.files import is_file
from rowsmith.runtime.session import session_defaults
from rowsmith.runtime.workers import map_batches
from rowsmith.sources.tables import save_table

_BATCH_BYTES_PER_CORE = 256 * 2**20

# Without a watermark, state grows with the number of keys, so store it on disk rather than on the
# heap. Settings explicitly configured on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, converting NaN to null.

    Micro-batches are limited to ``files_per_batch`` files if set, or else sized to the cluster.
    """
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        cores = spark.sparkContext.defaultParallelism
        rate_limit = {"maxBytesPerTrigger": cores * _BATCH_BYTES_PER_CORE}
    if is_file(spark, path):
        # The file source only accepts folders and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return nan_to_null(
        spark.readStream.schema(schema).options(**rate_limit).parquet(path)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each value of an integer ``key``, however late duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate. Deduplicating within each Arrow batch
    first prevents a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(indices)

    return map_batches(stream, deduplicate_batches, stream.schema).dropDuplicates([key])


def append_to_table(
    stream: DataFrame, output: str, table: str, every: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet folder ``table`` in ``output`` with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", f"{output}/{table}")
    return _start_query(stream.sparkSession, writer, output, every)


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch id.

    A restart may replay the last batch with the same id, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the state store, so materialize it exactly once, even if
        # the rows are used several times or a replay has nothing left to write.
        write_batch(save_table(batch, f"{output}/current_batch"), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, output, every)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_defaults(spark, _STATE_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )
