"""Operators on keyed DataFrames: joins, key reconciliation, deduplication and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name
from rowsmith.operators.reshape import union_with_source
from rowsmith.operators.skew import lookup_join


def join_on_key(
    source: DataFrame,
    derived: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_raw", "_proc"),
) -> DataFrame:
    """Inner join each derived row to its source row on ``key``.

    The join key must be unique in ``source`` but may have duplicates in ``derived``. ``suffixes``
    are appended to non-key columns present in both DataFrames.
    """
    common_cols = (set(source.columns) & set(derived.columns)) - {key}
    source, derived = (
        df.withColumnsRenamed({name: name + suffix for name in common_cols})
        for df, suffix in zip((source, derived), suffixes, strict=True)
    )
    return lookup_join(derived, source, [key])


def count_key_occurrences(source: DataFrame, derived: DataFrame, key: str) -> DataFrame:
    """Count each key's ``source_rows`` and ``derived_rows`` in one pre-aggregated shuffle."""
    sides = {
        "source": source.select(column(key)),
        "derived": derived.select(column(key)),
    }
    counts = (
        F.count_if(F.col("_side") == side).alias(f"{side}_rows") for side in sides
    )
    return union_with_source(sides, "_side").groupBy(column(key)).agg(*counts)


def find_unmatched_keys(source: DataFrame, derived: DataFrame, key: str) -> DataFrame:
    """Return the keys that are ``missing`` from or ``extra`` in the derived DataFrame."""
    is_missing = F.col("derived_rows") == 0
    is_extra = F.col("source_rows") == 0
    return (
        count_key_occurrences(source, derived, key)
        .where(is_missing | is_extra)
        .select(
            column(key),
            F.when(is_missing, "missing").otherwise("extra").alias("difference"),
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row according to ``order``.

    Uses an aggregate instead of a window, so keys with many versions are reduced before the
    shuffle and streaming DataFrames are supported.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    latest = F.max(F.struct(*columns_by_name(sort_cols))).alias("_latest")
    key_cols = columns_by_name(keys)
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*columns_by_name(df.columns))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a 1-based row number in ``place``.

    Each task emits only its local top ``k`` rows, which avoids a global sort.
    """
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )
