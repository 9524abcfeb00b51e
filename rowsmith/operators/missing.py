"""Missing value handling. Operators treat only null as missing, so readers convert NaN to null."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column, quoted


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: F.expr(f"nanvl({quoted(name)}, CAST(NULL AS {dtype}))")
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def count_row_nulls(names: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    # Summing doubles is twice as fast as summing integers, which Spark checks for overflow.
    null_flags = (f"double({quoted(name)} IS NULL)" for name in names)
    return F.expr(" + ".join(null_flags) or "0").cast("int")


def fill_constants(
    df: DataFrame, fill_values: Mapping[str, object], where: Column | None = None
) -> DataFrame:
    """Fill nulls with a constant per column, optionally only in rows matching ``where``.

    Rows where the condition is null are unchanged. Unlike ``fillna``, this widens an integer
    column instead of truncating a fractional fill value.
    """
    fills = {
        name: F.lit(value) for name, value in fill_values.items() if value is not None
    }
    if where is not None:
        fills = {name: F.when(where, fill) for name, fill in fills.items()}
    return df.withColumns(
        {name: F.coalesce(column(name), fill) for name, fill in fills.items()}
    )
