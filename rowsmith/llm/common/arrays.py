"""Array expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 128


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark re-evaluates any expression referenced in a lambda for every element, unless it is bound
    to the variable of an outer lambda.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sum or maximum of an array of non-negative ints.

    Appending to an array copies it, so long arrays use a two-level prefix scan: one over the
    per-block aggregates and one within each block.
    """

    def scan(initial: Column, items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, item: combine(acc, item))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(F.lit(0), F.transform(blocks, reduce_block)),
            lambda prefixes: F.transform(
                blocks,
                lambda block, i: F.slice(scan(prefixes[i], block), 2, _SCAN_BLOCK),
            ),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))
