"""Reshape DataFrames: union, split and convert to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def split_labelled_unlabelled(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split into labelled and unlabelled rows, dropping the label column from the latter."""
    has_label = column(label).isNotNull()
    return df.where(has_label), df.where(~has_label).drop(label)


def expand_rows(*rows: Mapping[str, Column]) -> Column:
    """Explode each input row into multiple rows, each given as a column-name-to-value mapping."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def aggregate_per_item(
    df: DataFrame,
    items: Mapping[str, Sequence],
    aggs: Mapping[str, Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute multiple aggregates in a single pass, returning one row per item and group.

    ``items`` defines the literal output columns that describe each item, and ``aggs`` defines the
    aggregate output columns. Every sequence in both mappings must have one entry per item.
    """
    keys = columns_by_name(by)
    wide_df = df.groupBy(*keys).agg(
        *(F.array(*exprs).alias(name) for name, exprs in aggs.items())
    )
    item_cols = (F.lit(list(values)).alias(name) for name, values in items.items())
    return wide_df.select(*keys, F.inline(F.arrays_zip(*item_cols, *aggs)))
