"""Deterministic random splits of exact sizes, without shuffling the input rows.

Rows are ordered by a seeded hash of their key. A few lightweight counting passes locate the split
boundaries in that order, and each row is assigned by comparing it with them. Assignment depends
only on the keys and the seed, never on partitioning, so a task retried after an executor failure
produces the same result.

Sizes are exact for unique keys. Rows with the same key and stratum always get the same split.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.logic import any_of, as_bit
from rowsmith.functions.names import column, columns_by_name
from rowsmith.functions.numeric import row_sum
from rowsmith.operators.running import running_totals
from rowsmith.runtime.actions import collect_at_most

FIT, VALIDATION = "fit", "validation"
SPLIT_NAME, FOLD = "split_name", "fold"
MAX_STRATA = 100

_HASH_BITS = 63
_BITS_PER_PASS = 10
_ROWS_PER_LISTING = 4096


class _BoundarySearch(NamedTuple):
    """A split boundary located at row ``rank`` of the ``size`` rows in one bucket of a stratum."""

    stratum: object
    bucket: object
    rank: int
    size: int


def holdout_split(
    df: DataFrame, key: str, share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split_name``: ``validation`` for ceil(share * n) random rows, ``fit`` for the rest."""
    fraction = _to_fraction(share)
    no_strata = F.lit(None).cast("int")
    split_idx = _compute_split_index(
        df, key, no_strata, seed, lambda n: [math.ceil(n * fraction)]
    )
    return df.withColumn(SPLIT_NAME, F.when(split_idx == 0, VALIDATION).otherwise(FIT))


def holdout_split_with_duplicate_keys(
    df: DataFrame, key: str, share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split like :func:`holdout_split`, but keep the sizes exact when keys are duplicated.

    Requires a shuffle. Only the key on the boundary can have rows in both splits.
    """
    fraction = _to_fraction(share)
    # The last sort key only distributes duplicate rows across tasks; their order is irrelevant.
    sort_keys = [
        F.xxhash64(F.lit(seed), column(key)),
        column(key),
        F.xxhash64(F.to_json(F.struct(*columns_by_name(df.columns)))),
        F.col("_copy"),
    ]
    indexed = df.withColumn("_copy", F.monotonically_increasing_id())
    ranked = running_totals(indexed, [], sort_keys, {"_rank": F.lit(1)})
    numerator, denominator = fraction.as_integer_ratio()
    is_held_out = (F.col("_rank") - 1) * denominator < F.col("_rank_total") * numerator
    split_name = F.when(is_held_out, VALIDATION).otherwise(FIT)
    return ranked.select(*columns_by_name(df.columns), split_name.alias(SPLIT_NAME))


def with_folds(
    df: DataFrame,
    key: str,
    label: str,
    folds: int = 5,
    seed: int = 42,
    repeated_keys: bool = False,
) -> DataFrame:
    """Add a zero-based, stratified ``fold``; fold sizes per label differ by at most one row.

    With ``repeated_keys``, folds are balanced by distinct keys instead of rows, so that a hot key
    cannot leave another fold empty.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    keys_df = df.select(column(key), column(label)).distinct() if repeated_keys else df

    def boundary_ranks(n: int) -> list[int]:
        return [math.ceil(Fraction(n * fold, folds)) for fold in range(1, folds)]

    return df.withColumn(
        FOLD, _compute_split_index(keys_df, key, column(label), seed, boundary_ranks)
    )


def _to_fraction(share: float) -> Fraction:
    if not 0 < share < 1:
        raise ValueError(f"the held-out share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(10**6)


def _compute_split_index(
    df: DataFrame,
    key: str,
    stratum: Column,
    seed: int,
    boundary_ranks: Callable[[int], list[int]],
) -> Column:
    """Return each row's split index; a stratum of n rows is split after ``boundary_ranks(n)``."""
    key_str = F.coalesce(column(key).cast("string"), F.lit(""))
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_str), 64 - _HASH_BITS)

    shift = _HASH_BITS - _BITS_PER_PASS
    bucket = F.shiftright(key_hash, shift)
    searches = []
    for value, counts in _count_rows_per_bucket(
        df, stratum, bucket, MAX_STRATA << _BITS_PER_PASS
    ).items():
        total = sum(size for _, size in counts)
        searches += [
            _find_bucket_for_rank(value, counts, rank) for rank in boundary_ranks(total)
        ]

    while shift and any(search.size > _ROWS_PER_LISTING for search in searches):
        shift = max(shift - _BITS_PER_PASS, 0)
        sub_bucket = F.shiftright(key_hash, shift)
        searches, bucket = (
            _refine_searches(df, stratum, searches, bucket, sub_bucket),
            sub_bucket,
        )

    sort_key = F.struct(key_hash.alias("draw"), key_str.alias("text"))
    boundaries = _refine_searches(df, stratum, searches, bucket, sort_key)
    return row_sum(
        as_bit(
            stratum.eqNullSafe(value)
            & (
                (key_hash > bound.draw)
                | ((key_hash == bound.draw) & (key_str > bound.text))
            )
        )
        for value, bound, _, _ in boundaries
    )


def _refine_searches(
    df: DataFrame,
    stratum: Column,
    searches: list[_BoundarySearch],
    bucket: Column,
    sub_bucket: Column,
) -> list[_BoundarySearch]:
    """Narrow each search by counting the rows in its current bucket per ``sub_bucket``."""
    predicate = any_of(
        stratum.eqNullSafe(s.stratum) & (bucket == s.bucket) for s in searches
    )
    parent = F.struct(stratum, bucket)
    counts = _count_rows_per_bucket(
        df.where(predicate), parent, sub_bucket, len(searches) * _ROWS_PER_LISTING
    )
    return [
        _find_bucket_for_rank(s.stratum, counts[s.stratum, s.bucket], s.rank)
        for s in searches
    ]


def _count_rows_per_bucket(
    df: DataFrame, parent: Column, bucket: Column, max_buckets: int
) -> dict[object, list]:
    """Return the (bucket, row count) pairs for each parent, sorted by bucket."""
    sizes = df.groupBy(parent.alias("parent"), bucket.alias("bucket")).count()
    rows = collect_at_most(
        sizes, max_buckets, f"hash buckets; use at most {MAX_STRATA} strata"
    )
    counts: dict[object, list] = {}
    for row in sorted(rows, key=lambda row: row.bucket):
        counts.setdefault(row.parent, []).append((row.bucket, row["count"]))
    return counts


def _find_bucket_for_rank(stratum: object, counts: list, rank: int) -> _BoundarySearch:
    """Find the bucket containing the row with the given one-based rank."""
    for bucket, size in counts:
        if rank <= size:
            return _BoundarySearch(stratum, bucket, rank, size)
        rank -= size
    raise RuntimeError("the table changed while it was being split")
