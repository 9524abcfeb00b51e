"""Load folders of CSV files with schema inference and profile their columns."""

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.names import column
from rowsmith.operators.reshape import expand_rows, union_all
from rowsmith.runtime.actions import run_concurrently, create_small_dataframe
from rowsmith.runtime.scratch import temporary_tables
from rowsmith.runtime.session import WIDE_PLAN_SETTINGS, session_defaults
from rowsmith.sources.csv_cells import NULL_VALUES, read_cells
from rowsmith.sources.csv_types import infer_types, cast_columns
from rowsmith.sources.tables import save_each, save_table

_COLUMN_INFO_SCHEMA = "folder string, column_name string, column_type string"
_COUNT_METRICS = ("n_rows", "null_count", "distinct_values")
_METRIC_TYPES = dict.fromkeys(_COUNT_METRICS, "bigint") | {"total": "double"}


def load_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Load each named folder into a typed table and return a profile of every column.

    Each folder is written to ``<output>/table-<name>`` as ``rows``, plus ``rejected`` for records
    with too many fields or malformed quotes. Headers are preserved exactly. ``total`` is the sum
    for numeric columns, the true count for booleans, and the total length for strings.
    """

    def load_folder(name: str, path: str) -> DataFrame:
        with temporary_tables(spark) as save_temp:
            parsed = read_cells(spark, path, null_values, rename=str, store=save_temp)
            if not parsed.headers:
                return empty_profile
            raw_df = save_temp(parsed.cells, "cells")
            typed_df = cast_columns(
                raw_df, infer_types(raw_df, raw_df.columns, arithmetic=True)
            )
            tables = {"rows": typed_df, "rejected": parsed.rejected}
            saved_tables = save_each(
                save_table, tables, f"{output}/table-{quote(name, safe='')}"
            )
        return _profile_columns(saved_tables["rows"], name, parsed.headers)

    metrics_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items()
    )
    empty_profile = create_small_dataframe(
        spark, [], f"{_COLUMN_INFO_SCHEMA}, {metrics_schema}"
    )
    with session_defaults(spark, WIDE_PLAN_SETTINGS):
        profiles = run_concurrently(
            spark, *(partial(load_folder, *folder) for folder in folders.items())
        )
    return union_all([empty_profile, *profiles])


def _profile_columns(
    df: DataFrame, folder: str, headers: Mapping[str, str]
) -> DataFrame:
    """Profile columns from their value counts, so all metrics share a shuffle of distinct values."""

    def build_unpivot_fields(index: int, name: str, dtype: str) -> dict[str, Column]:
        value_type = "bigint" if dtype == "boolean" else dtype
        null_fields = {t: F.lit(None).cast(t) for t in ("bigint", "double", "string")}
        return {
            "place": F.lit(index),
            **null_fields,
            value_type: column(name).cast(value_type),
        }

    numeric_value = F.coalesce("double", "bigint", F.length("string"))
    frequency = F.col("count")
    metrics_df = (
        df.select(
            expand_rows(
                *(build_unpivot_fields(i, *field) for i, field in enumerate(df.dtypes))
            )
        )
        .groupBy("place", "bigint", "double", "string")
        .count()
        .groupBy("place")
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(F.when(numeric_value.isNull(), frequency)).alias("null_count"),
            F.count(numeric_value).alias("distinct_values"),
            F.sum(numeric_value * frequency).alias("total"),
        )
    )
    column_info = [
        (i, folder, headers[name], dtype) for i, (name, dtype) in enumerate(df.dtypes)
    ]
    columns_df = create_small_dataframe(
        df.sparkSession, column_info, f"place int, {_COLUMN_INFO_SCHEMA}"
    )
    profile_df = columns_df.join(F.broadcast(metrics_df), "place", "left")
    return profile_df.drop("place").fillna(0, list(_METRIC_TYPES))
