"""Helpers for splitting delimited strings and parsing strings into typed values.

The parsers return null for invalid input, regardless of the session's ANSI mode. They are
stricter than Spark's casts, which accept ``12d``, ``inf`` or ``yes``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_POINT_ZERO = r"\.0*+ *+\z"
_BOOLEAN = r"\A *+(?i:true|false) *+\z"


def get_split_part(text: Column, separator: str, index: int) -> Column:
    """Return the part at zero-based ``index``, or null if absent. Empty parts are preserved."""
    return F.get(F.split(text, re.escape(separator)), index)


def get_first_part(text: Column, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def last_piece(text: Column, separator: str, default: str | None = None) -> Column:
    """Return the last part, the whole string if there is no separator, or ``default`` for null."""
    return F.coalesce(F.substring_index(text, separator, -1), F.lit(default))


def parse_decimal(text: Column) -> Column:
    """Parse a double, allowing an optional sign, fraction, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing an optional sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_whole(text: Column) -> Column:
    """Parse an integer that may end in ``.0``, as written by tools without nullable integers."""
    return parse_integer(F.regexp_replace(text, _POINT_ZERO, ""))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, allowing surrounding spaces."""
    return F.when(text.rlike(_BOOLEAN), text.try_cast("boolean"))


def null_if_in(text: Column, null_values: Sequence[str]) -> Column:
    """Replace strings that exactly match one of ``null_values`` with null."""
    # Unlike isin, this compiles to a loop, which keeps the generated code small for wide tables.
    return F.when(
        ~F.array_contains(F.lit(list(null_values)).cast("array<string>"), text), text
    )


# Parser for each declared column type.
PARSERS = {
    "string": lambda text: text,
    "boolean": parse_boolean,
    "int": lambda text: parse_whole(text).try_cast("int"),
    "bigint": parse_whole,
    "double": parse_decimal,
}
