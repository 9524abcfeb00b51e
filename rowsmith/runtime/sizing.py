"""Broadcast and repartitioning decisions based on plan statistics, without running a job."""

from pyspark.sql import DataFrame

# Spark creates roughly one scan task per this many bytes, until every core has a task.
_BYTES_PER_SCAN_TASK = 4 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which tends to be high when statistics are missing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is small, to parallelise expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _BYTES_PER_SCAN_TASK
        else df
    )
