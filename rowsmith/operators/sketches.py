"""Single-pass approximate aggregates with documented error, using bounded-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import columns_by_name
from rowsmith.operators.reshape import aggregate_per_item, union_with_source

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch tracking k values has a count error below this factor * row count / k.
_FREQUENT_ITEMS_ERROR = 4
# A single task merges all partial sketches, so cap them instead of building one per input split.
_MAX_SKETCHES = 8192


def estimate_medians(
    df: DataFrame, names: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each column's median with a relative rank error of at most ``rank_error``."""
    cols = [col.cast("double") for col in columns_by_name(names)]
    accuracy = math.ceil(1 / rank_error)
    aggs = {
        "known_rows": [F.count(col) for col in cols],
        "median_estimate": [F.percentile_approx(col, 0.5, accuracy) for col in cols],
    }
    return _aggregate_per_column(df, names, aggs)


def estimate_distinct(
    dfs: Mapping[str, DataFrame], names: Sequence[str], source_col: str, overall: str
) -> DataFrame:
    """Estimate each column's distinct count per DataFrame and across all DataFrames.

    The combined estimate, labelled ``overall``, merges the sketches instead of rescanning the data.
    """
    cols = columns_by_name(names)
    # Hash first to support all column types, and empty strings, which the sketch would ignore.
    hashes = [F.when(col.isNotNull(), F.xxhash64(col)) for col in cols]
    aggs = {
        "known_rows": [F.count(col) for col in cols],
        "sketch": [F.hll_sketch_agg(col, _REGISTER_BITS) for col in hashes],
    }
    sketches = {
        name: _aggregate_per_column(df, names, aggs) for name, df in dfs.items()
    }
    return (
        union_with_source(sketches, source_col)
        .withColumn(source_col, F.explode(F.array(F.col(source_col), F.lit(overall))))
        .groupBy(source_col, "column_name")
        .agg(
            F.sum("known_rows").alias("known_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_frequent(
    df: DataFrame, names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return all non-null values that occur in at least ``min_share`` of the rows, as strings.

    The error in ``rows_estimate`` is at most ``min_share / 5`` of the row count, so values with a
    frequency as low as ``0.6 * min_share`` may also be returned.
    """
    max_error = min_share / 5
    max_items = math.ceil(1 / (min_share - 2 * max_error))
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    aggs = {
        "all_rows": [F.count("*")] * len(names),
        "top": [
            F.call_function(
                "approx_top_k", c.cast("string"), F.lit(max_items), F.lit(max_tracked)
            )
            for c in columns_by_name(names)
        ],
    }
    value, estimate = F.col("item"), F.col("count")
    return (
        _aggregate_per_column(df, names, aggs)
        .select("column_name", "all_rows", F.inline("top"))
        .where(
            value.isNotNull()
            & (estimate >= F.col("all_rows") * (min_share - max_error))
        )
        .select(
            "column_name",
            value.alias("frequent_value"),
            estimate.alias("rows_estimate"),
        )
    )


def _aggregate_per_column(
    df: DataFrame, names: Sequence[str], aggs: Mapping[str, Sequence[Column]]
) -> DataFrame:
    return aggregate_per_item(df.coalesce(_MAX_SKETCHES), {"column_name": names}, aggs)
