"""Compute group sizes and modes, and use them to enrich each group's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name
from rowsmith.operators.skew import (
    DEFAULT_HOT_KEY_RULE,
    HotKeyRule,
    HotKeys,
    join_null_safe,
)

GROUP_SIZE = "group_size"


def group_profiles(
    df: DataFrame,
    keys: Sequence[str],
    mode_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``group_size`` and the mode of each column in ``mode_cols`` per group.

    The mode is the most frequent non-null value, with ties broken by the smallest value.
    ``<column>_known`` is the non-null count. With no keys, the whole DataFrame is one group.
    Value counts are pre-aggregated, so no task holds all rows or all distinct values of a group.

    For pre-aggregated input, ``weight_col`` names the column holding the row counts.
    """
    count = F.sum(column(weight_col)) if weight_col else F.count("*")
    key_cols = columns_by_name(keys)
    value_cols = columns_by_name(mode_cols)
    if not value_cols:
        return df.groupBy(*key_cols).agg(count.alias(GROUP_SIZE))
    grouping_sets = [[*key_cols, value] for value in value_cols]
    counts_df = df.groupingSets(grouping_sets, *key_cols, *value_cols).agg(
        count.alias("_rows")
    )
    freq = F.col("_rows")
    aggs = [F.expr(f"coalesce(sum(_rows), 0) div {len(value_cols)}").alias(GROUP_SIZE)]
    for name, value in zip(mode_cols, value_cols, strict=True):
        is_not_null = value.isNotNull()
        mode_struct = F.min(F.when(is_not_null, F.struct(-freq, value.alias("value"))))
        aggs.append(mode_struct["value"].alias(name))
        aggs.append(
            F.coalesce(F.sum(F.when(is_not_null, freq)), F.lit(0)).alias(
                f"{name}_known"
            )
        )
    return counts_df.groupBy(*key_cols).agg(*aggs)


def with_group_context(
    df: DataFrame,
    keys: Sequence[str],
    fill_cols: Sequence[str] = (),
    rule: HotKeyRule = DEFAULT_HOT_KEY_RULE,
) -> DataFrame:
    """Add ``group_size`` to each row, and fill nulls in ``fill_cols`` with the group's mode.

    Non-skewed groups use a window, which takes a single shuffle. Hot keys bypass the window: their
    rows are aggregated, and the resulting profiles (at most ``rule.max_keys``) are broadcast.
    """
    aliases = {name: f"_mode_{i}" for i, name in enumerate(fill_cols)}
    hot_keys = HotKeys(df, keys, rule)
    has_hot_keys = hot_keys.settle()

    window = Window.partitionBy(*columns_by_name(keys))
    enriched_df = (hot_keys.outside(df) if has_hot_keys else df).select(
        "*",
        F.count("*").over(window).alias(GROUP_SIZE),
        *(
            F.mode(column(name), True).over(window).alias(alias)
            for name, alias in aliases.items()
        ),
    )
    if has_hot_keys:
        hot_df = hot_keys.within(df)
        profiles_df = (
            group_profiles(hot_df, keys, fill_cols)
            .select(*columns_by_name([*keys, GROUP_SIZE, *fill_cols]))
            .withColumnsRenamed(aliases)
        )
        enriched_hot_df = join_null_safe(hot_df, F.broadcast(profiles_df), keys, "left")
        enriched_df = enriched_df.unionByName(enriched_hot_df)

    fills = {
        name: F.coalesce(column(name), F.col(alias)) for name, alias in aliases.items()
    }
    return enriched_df.withColumns(fills).drop(*aliases.values())
