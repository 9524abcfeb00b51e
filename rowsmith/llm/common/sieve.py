"""Bitmap prefiltering for selective joins, to avoid shuffling rows that cannot match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name, make_unique_name
from rowsmith.runtime.sizing import fits_broadcast

# Maximum bitmap size in 64-bit words (one per row), regardless of the number of keys.
SIEVE_WORDS = 2**20


def hash_to_bitmask(hash_value: Column) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the low six bits of the hash."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )


class BitmapFilter:
    """A fixed-size, single-hash Bloom filter over a table's join keys.

    A row whose bit is unset is guaranteed to have no match in that table. The false positive rate
    grows with the number of keys, but does not affect correctness.
    """

    def __init__(self, lookup: DataFrame, key: str):
        self._key = key
        self._key_type = lookup.schema[key].dataType
        word_index, bitmask = self._place()
        self._words = lookup.groupBy(word_index).agg(F.bit_or(bitmask))

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may have a match, without a shuffle."""
        return self._sift(rows, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out, without a shuffle."""
        return self._sift(rows, "left_anti")

    def _place(self) -> tuple[Column, Column]:
        key_hash = F.xxhash64(column(self._key).cast(self._key_type))
        return F.shiftright(key_hash, 6).bitwiseAND(SIEVE_WORDS - 1), hash_to_bitmask(
            key_hash
        )

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        index_col, bits_col = (
            make_unique_name(name, rows.columns)
            for name in ("sieve_word", "sieve_bits")
        )
        word_index, bitmask = self._place()
        is_set = (word_index == F.col(index_col)) & (
            F.col(bits_col).bitwiseAND(bitmask) != 0
        )
        return rows.join(
            F.broadcast(self._words.toDF(index_col, bits_col)), is_set, how
        )


def prefilter_by_key(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows that may match a materialised table, with a false positive rate of at most 1/8.

    No rows are shuffled as long as the bitmap filter alone achieves that rate.
    """
    candidates = BitmapFilter(lookup, key).passed(rows)
    return (
        candidates
        if lookup.count() <= 8 * SIEVE_WORDS
        else candidates.join(lookup, [key], "left_semi")
    )


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with a materialised table of any size, shuffling only the rows that may match.

    ``how`` is ``inner``, ``left_semi``, ``left`` or ``left_anti``; the last two scan ``rows``
    twice. Both sides use plain shuffles, so adaptive query execution can split skewed partitions.
    The columns of ``rows`` come first, in their original order.
    """
    if how not in ("inner", "left_semi", "left", "left_anti"):
        raise ValueError(f"a sieved join cannot be a {how} join")
    if fits_broadcast(lookup):
        joined = rows.join(F.broadcast(lookup), [key], how)
    else:
        bitmap_filter = BitmapFilter(lookup, key)
        joined = bitmap_filter.passed(rows).join(lookup, [key], how)
        if how in ("left", "left_anti"):
            joined = joined.unionByName(
                bitmap_filter.stopped(rows), allowMissingColumns=True
            )
    lookup_cols = [name for name in joined.columns if name not in rows.columns]
    return joined.select(*columns_by_name([*rows.columns, *lookup_cols]))
