"""Single-pass data profiling: row counts, null counts, value ranges and frequencies."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rowsmith.functions.names import column, columns_by_name, quoted
from rowsmith.functions.numeric import percentage
from rowsmith.operators.missing import count_row_nulls
from rowsmith.operators.reshape import aggregate_per_item, expand_rows


def table_size(df: DataFrame, key: str | None = None) -> DataFrame:
    """Compute ``n_rows``, ``n_columns``, ``null_cells`` and, given a key, ``distinct_ids``."""
    key_aggs = (
        [] if key is None else [F.count_distinct(column(key)).alias("distinct_ids")]
    )
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        *key_aggs,
        F.coalesce(F.sum(count_row_nulls(df.columns)), F.lit(0)).alias("null_cells"),
    )


def profile_columns(
    df: DataFrame, names: Sequence[str], **metadata: Sequence
) -> DataFrame:
    """Compute ``null_count`` for each given column, plus the min and max of numeric columns.

    ``metadata`` adds literal output columns, each with one value per profiled column.
    """
    cast_exprs = [
        (
            f"double({quoted(name)})"
            if isinstance(df.schema[name].dataType, NumericType)
            else None
        )
        for name in names
    ]
    aggs = {
        "null_count": [F.expr(f"count_if({quoted(name)} IS NULL)") for name in names]
    }
    for agg_name in ("min", "max"):
        aggs[f"{agg_name}_value"] = [
            F.expr(f"{agg_name}({expr})" if expr else "double(NULL)")
            for expr in cast_exprs
        ]
    return aggregate_per_item(df, {"column_name": names, **metadata}, aggs)


def unpivot_categories(
    df: DataFrame, features: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into ``feature`` and string ``category`` columns, dropping null values."""
    stack_args = chain(
        *((F.lit(name), value.cast("string")) for name, value in features.items())
    )
    stack_expr = F.stack(F.lit(len(features)), *stack_args).alias("feature", "category")
    return df.select(*columns_by_name(keep), stack_expr).where("category IS NOT NULL")


def _label_counts(label: str) -> list[Column]:
    return [
        F.count_if(column(label)).alias("n_true"),
        F.count_if(~column(label)).alias("n_false"),
    ]


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Compute ``n_rows``, ``pct`` and rank (``place``) for each observed value of a boolean label.

    Percentages are relative to all rows. The majority class ranks first; on a tie, false does.
    """
    counts_df = df.agg(*_label_counts(label), F.count("*").alias("all_rows"))
    false_rank = F.expr("if(n_false >= n_true, 1, 2)")
    class_rows = expand_rows(
        {label: F.lit(False), "n_rows": F.col("n_false"), "place": false_rank},
        {label: F.lit(True), "n_rows": F.col("n_true"), "place": 3 - false_rank},
    )
    pct = percentage(F.col("n_rows"), F.col("all_rows"), decimals=1)
    return (
        counts_df.select(class_rows, "all_rows")
        .where("n_rows > 0")
        .select(column(label), "n_rows", pct.alias("pct"), "place")
        .orderBy("place")
    )


def count_by_label(df: DataFrame, feature: str, label: str) -> DataFrame:
    """Compute ``n_rows`` for each observed pair of non-null category and boolean label.

    ``category_rows`` is the category's total across both labels.
    """
    cells = expand_rows(
        {label: F.lit(False), "n_rows": F.col("n_false")},
        {label: F.lit(True), "n_rows": F.col("n_true")},
    )
    return (
        df.where(column(feature).isNotNull())
        .groupBy(column(feature))
        .agg(*_label_counts(label))
        .select(column(feature), cells, F.expr("n_true + n_false AS category_rows"))
        .where("n_rows > 0")
    )


def crosstab_by_label(
    df: DataFrame, features: Mapping[str, Column], label: str
) -> DataFrame:
    """Cross-tabulate each feature against a boolean label, excluding nulls pairwise.

    Returns ``feature``, ``category``, the label, ``n_rows`` and the ``label_share`` within the
    category. Every label observed for a feature is listed for each of its categories, even if the
    count is 0.
    """
    counts_df = (
        unpivot_categories(df.where(column(label).isNotNull()), features, keep=[label])
        .groupBy("feature", "category")
        .agg(*_label_counts(label))
    )
    observed_labels_df = counts_df.groupBy("feature").agg(
        F.expr("max(n_true) > 0 AS has_true"), F.expr("max(n_false) > 0 AS has_false")
    )
    cells = expand_rows(
        {label: F.lit(False), "n_rows": F.col("n_false"), "occurs": F.col("has_false")},
        {label: F.lit(True), "n_rows": F.col("n_true"), "occurs": F.col("has_true")},
    )
    label_share = F.expr("n_rows / (n_true + n_false) AS label_share")
    return (
        counts_df.join(F.broadcast(observed_labels_df), "feature")
        .select("*", cells)
        .where("occurs")
        .select("feature", "category", column(label), "n_rows", label_share)
    )
