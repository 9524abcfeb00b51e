"""Null-safe boolean logic over nullable columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def as_bit(flag: Column) -> Column:
    """Encode true as 1 and false as 0, preserving nulls."""
    return flag.cast("int")


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return is_true(reduce(operator.or_, conditions, F.lit(False)))
