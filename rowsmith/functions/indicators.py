"""One-hot encoding and decoding of categorical values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.names import columns_by_name


def indicator(value: Column, category: object) -> Column:
    """Return 1 if the value equals ``category`` and 0 otherwise, using null-safe equality."""
    return value.eqNullSafe(category).cast("int")


def encode_indicator_string(value: Column, categories: Sequence) -> Column:
    """One-hot encode a value as a string of 0s and 1s, in the order of ``categories``."""
    if not categories:
        return F.lit("")
    zeros = F.lit("0" * len(categories))
    position = F.array_position(F.lit(list(categories)), value).cast("int")
    return F.when(position > 0, F.overlay(zeros, F.lit("1"), position)).otherwise(zeros)


def decode_indicators(category_by_column: Mapping[str, str]) -> Column:
    """Decode one-hot indicator columns back to a category.

    Selects the column with the largest value, breaking ties by ascending column name. Nulls are
    ignored, so the result is null only if there is no non-null indicator.
    """
    if not category_by_column:
        return F.lit(None).cast("string")
    column_names = sorted(category_by_column)
    values = F.array(*columns_by_name(column_names))
    position = F.array_position(values, F.array_max(values)).cast("int")
    return F.get(
        F.lit([category_by_column[name] for name in column_names]), position - 1
    )
