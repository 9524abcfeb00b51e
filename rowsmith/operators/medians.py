"""Exact medians without sorting or collecting a column's values.

Spark's built-in ``median`` holds every distinct value in a single task. Instead, each pass here
builds a bounded-size histogram and finds the bucket containing the middle rank; the next pass
searches only that bucket. All columns share the same passes. Small integers need one pass, most
other columns need two, and doubles need at most five.
"""

from collections.abc import Mapping, Sequence
from statistics import mean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rowsmith.functions.names import column

_BUCKETS_PER_OCTAVE = 1024
_OCTAVES_BELOW_ONE = 1075
_BUCKETS_PER_BRACKET = 16_384


class MedianResult(NamedTuple):
    """A column's median (None if it has no values) and its count of non-missing values."""

    value: float | None
    known_rows: int


class _Bracket(NamedTuple):
    """A range containing both middle values of a column, and the count of values below it."""

    low: float
    high: float
    below: int
    known_rows: int


def exact_medians(
    df: DataFrame, names: Sequence[str], weight_col: str | None = None
) -> dict[str, MedianResult]:
    """Compute each column's median, averaging the two middle values. Nulls and NaN are ignored.

    For pre-aggregated input, ``weight_col`` names the column holding the row counts.
    """
    df = df.withColumn("_copies", column(weight_col) if weight_col else F.lit(1))
    medians = dict.fromkeys(names, MedianResult(None, 0))
    pending: dict[str, _Bracket | None] = dict.fromkeys(names)
    while pending:
        buckets_by_col = _middle_buckets(df, pending)
        pending = {}
        for name, buckets in buckets_by_col.items():
            first, last = buckets[0], buckets[-1]
            lower = _value_at_rank(first, (first.known_rows + 1) // 2)
            upper = _value_at_rank(last, last.known_rows // 2 + 1)
            if lower is None or upper is None:
                pending[name] = _Bracket(
                    first.low, first.high, first.below, first.known_rows
                )
            else:
                medians[name] = MedianResult(mean([lower, upper]), first.known_rows)
    return medians


def _value_at_rank(bucket: Row, rank: int) -> float | None:
    """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
    if bucket.low == bucket.high or rank == bucket.below + 1:
        return bucket.low
    return bucket.high if rank == bucket.below + bucket.size else None


def _middle_buckets(
    df: DataFrame, brackets: Mapping[str, _Bracket | None]
) -> dict[str, list[Row]]:
    """Run one pass and return the one or two buckets containing each column's middle ranks."""
    names = list(brackets)
    value_cols = [
        column(name).cast("double").alias(f"_{i}") for i, name in enumerate(names)
    ]
    stack_args = ", ".join(f"{i}, _{i}" for i in range(len(names)))
    stack_expr = f"stack({len(names)}, {stack_args}) AS (slot, value)"
    long_df = df.select(*value_cols, "_copies").selectExpr(stack_expr, "_copies")
    value, size = F.col("value"), F.col("size")
    histogram_window = Window.partitionBy("slot")

    if None in brackets.values():
        in_range = value.isNotNull() & ~F.isnan(value)
        bucket = _logarithmic_bucket(value)
        rank_offset = F.lit(0)
        value_count = F.sum(size).over(histogram_window)
    else:
        low, high, rank_offset, value_count = (
            F.lit(list(field))[F.col("slot")]
            for field in zip(*brackets.values(), strict=True)
        )
        in_range = value.between(low, high)
        bucket = F.floor((value - low) / (high - low) * _BUCKETS_PER_BRACKET)

    count_below = (
        rank_offset + F.sum(size).over(histogram_window.orderBy("bucket")) - size
    )
    middle_buckets_df = (
        long_df.where(in_range)
        .groupBy("slot", bucket.alias("bucket"))
        .agg(
            F.sum("_copies").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumns({"below": count_below, "known_rows": value_count})
        .where("known_rows BETWEEN 2 * below AND 2 * (below + size)")
    )
    buckets_by_col: dict[str, list[Row]] = {}
    for row in sorted(middle_buckets_df.collect(), key=lambda row: row.below):
        buckets_by_col.setdefault(names[row.slot], []).append(row)
    return buckets_by_col


def _logarithmic_bucket(value: Column) -> Column:
    """Assign doubles to ordered buckets of fixed relative width, without needing their range."""
    octave = F.coalesce(F.log2(F.abs(value)) + _OCTAVES_BELOW_ONE, F.lit(0.0))
    return F.floor(F.signum(value) * octave * _BUCKETS_PER_OCTAVE)
