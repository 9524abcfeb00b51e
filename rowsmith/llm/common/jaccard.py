"""Jaccard thresholds in integer arithmetic, so rounding never drops a pair at the boundary."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.llm.common.arrays import total


class JaccardThreshold:
    """Predicates and size bounds derived from ``intersection size / union size >= threshold``."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a Jaccard threshold lies above 0 and up to 1, not at {threshold}"
            )
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def reached(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        total_size = left_size.cast("long") + right_size
        return (
            overlap.cast("long") * (self._whole + self._part) >= total_size * self._part
        )

    def similar(self, left: Column, right: Column) -> Column:
        """Return whether two arrays of distinct elements meet the threshold."""
        overlap = F.size(F.array_intersect(left, right))
        return self.reached(overlap, F.size(left), F.size(right))

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap that a set of this size needs to meet the threshold."""
        return self._quotient(
            size.cast("long") * self._part + self._whole - 1, self._whole
        )

    def largest_union(self, overlap: Column) -> Column:
        """Return the maximum union size at which this overlap still meets the threshold."""
        return self._quotient(overlap.cast("long") * self._whole, self._part)

    @staticmethod
    def _quotient(dividend: Column, divisor: int) -> Column:
        return F.call_function("div", dividend, F.lit(divisor)).cast("int")


def symmetric_difference_lower_bound(
    left_parity: Column, right_parity: Column
) -> Column:
    """Return a lower bound on two sets' symmetric difference size from their parity bitmaps."""
    # Unrolling this per bitmap word makes a join's generated method too large for the JVM to compile.
    return total(
        F.zip_with(left_parity, right_parity, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    )
