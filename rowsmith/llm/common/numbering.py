"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.names import make_unique_name
from rowsmith.runtime.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def numbered(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Add a zero-based row number to a materialised table; ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition. Spark resamples the boundaries
    on every evaluation, so the rows are materialised; the offsets, one row per shuffle partition,
    are then broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS)
    partition_col, offset_col = (
        make_unique_name(name, with_ids.columns) for name in ("range", "range_offset")
    )
    offsets = (
        with_ids.groupBy(partition_id.alias(partition_col))
        .count()
        .select(
            partition_col,
            (F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")).alias(
                offset_col
            ),
        )
    )
    return (
        with_ids.join(F.broadcast(offsets), partition_id == F.col(partition_col))
        .withColumn(
            output_col,
            F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1) + F.col(offset_col),
        )
        .drop(partition_col, offset_col)
    )
