"""Distributed running totals for groups that are too large for a single task."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name
from rowsmith.runtime.actions import broadcast_if_small
from rowsmith.runtime.scratch import Materializer, materialize
from rowsmith.runtime.workers import map_batches

_MAX_BROADCAST_OFFSETS = 100_000


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Compute cumulative sums of integer amounts by ``order``, per group or over all rows.

    For each name in ``amounts``, that column holds the sum up to and including the current row, and
    ``<name>_total`` holds the group total. ``order`` must have no ties within a group. Rows are
    shuffled once, into sorted range partitions of similar size.
    """
    sort_cols = [*columns_by_name(by), *order]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    blocks = sorted_df.withColumn("_block", F.spark_partition_id())
    return running_totals_across_blocks(
        blocks, by, "_block", amounts, materializer
    ).drop("_block")


def running_totals_across_blocks(
    df: DataFrame,
    by: Sequence[str],
    block_col: str,
    amounts: Mapping[str, Column],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Compute :func:`running_totals` over pre-sorted rows without shuffling them.

    A group may span multiple blocks, each a contiguous run of rows within one partition. Each task
    computes and materializes its local cumulative sums. Only the block totals (one row per block)
    are then accumulated across the group and joined back.
    """
    group_cols = columns_by_name(by)
    deltas = {name: f"_step_{name}" for name in amounts}
    deltas_df = df.withColumns(
        {
            deltas[name]: F.coalesce(expr.cast("long"), F.lit(0))
            for name, expr in amounts.items()
        }
    )
    local_sums_df = materializer(_sum_within_partitions(deltas_df, deltas), "blocks")

    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(column(block_col))
    # Use a struct as the join key so that null group keys also match.
    join_key = F.struct(*group_cols, column(block_col)).alias("_piece")
    offsets_df = (
        local_sums_df.groupBy(*group_cols, column(block_col))
        .agg(
            *(F.sum(delta).alias(delta) for delta in deltas.values()),
            *(F.max_by(name, "_place").alias(name) for name in deltas),
        )
        .select(
            join_key,
            *(
                (F.sum(d).over(running_window) - F.col(name)).alias(d)
                for name, d in deltas.items()
            ),
            *(
                F.sum(d).over(group_window).alias(f"{name}_total")
                for name, d in deltas.items()
            ),
        )
    )
    return (
        local_sums_df.drop(*deltas.values())
        .select("*", join_key)
        .join(broadcast_if_small(offsets_df, _MAX_BROADCAST_OFFSETS), "_piece")
        .withColumns(
            {name: F.col(name) + F.col(offset) for name, offset in deltas.items()}
        )
        .drop("_piece", "_place", *deltas.values())
    )


def _sum_within_partitions(df: DataFrame, deltas: Mapping[str, str]) -> DataFrame:
    def accumulate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(deltas, 0)
        for batch in filter(len, batches):
            for name, delta in deltas.items():
                sums = totals[name] + np.cumsum(batch[delta].to_numpy())
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(sums)
                )
                totals[name] = sums[-1]
            yield batch

    prepared_df = df.withColumns({name: F.col(delta) for name, delta in deltas.items()})
    summed_df = map_batches(prepared_df, accumulate_batches, prepared_df.schema)
    return summed_df.withColumn("_place", F.monotonically_increasing_id())
