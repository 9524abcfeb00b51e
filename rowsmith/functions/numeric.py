"""Row-wise arithmetic: sums, binning, ratios and approximate equality."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MAX_LONG_AS_DOUBLE = float(2**63 - 1024)


def row_sum(values: Iterable[Column]) -> Column:
    """Sum values from left to right, treating nulls as 0. An empty input sums to 0."""
    zero = F.lit(0)
    return reduce(operator.add, (F.coalesce(value, zero) for value in values), zero)


def bin_right_closed(
    value: Column, lower_bound: float, upper_edges: Mapping[str, float]
) -> Column:
    """Return the bin label for a value, or null if it falls outside all bins.

    ``upper_edges`` maps each bin's label to its inclusive upper edge. The first bin also includes
    ``lower_bound``.
    """
    label = F.when(value < lower_bound, F.lit(None).cast("string"))
    for name, edge in sorted(upper_edges.items(), key=operator.itemgetter(1)):
        label = label.when(value <= edge, name)
    return label


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def truncate(value: Column) -> Column:
    """Truncate toward zero. Values outside the 64-bit range saturate instead of failing."""
    return clamp(value, -_MAX_LONG_AS_DOUBLE, _MAX_LONG_AS_DOUBLE).cast("bigint")


def is_close(
    value: Column, target: Column, relative: float = 1e-5, absolute: float = 1e-8
) -> Column:
    """Return whether a value is within tolerance of a target. Null matches only null."""
    within_tolerance = F.abs(value - target) <= absolute + relative * F.abs(
        target.cast("double")
    )
    return F.coalesce(within_tolerance, value.isNull() & target.isNull())


def ratio_or_zero(part: Column, whole: Column) -> Column:
    """Return ``part / whole``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def percentage(part: Column, whole: Column, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``whole``, using half-even rounding."""
    return F.bround(F.try_divide(part * 100.0, whole), decimals)


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
