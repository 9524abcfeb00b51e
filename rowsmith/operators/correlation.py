"""Pearson correlations over pairwise-complete rows, i.e. those where both columns have a value.

MLlib's ``Correlation`` cannot skip nulls per pair, and Spark's ``corr`` fails on a constant column
in ANSI mode. Here an undefined correlation is null, and booleans are treated as 0 and 1. Both
operators return ``feature_a``, ``feature_b``, ``n_rows`` and ``correlation``.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.names import quoted
from rowsmith.functions.numeric import clamp
from rowsmith.operators.matrices import map_matrices
from rowsmith.runtime.actions import create_small_dataframe


def correlate_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute correlations for the given column pairs in one pass, entirely inside the JVM.

    The cost grows with the number of pairs; prefer :func:`correlation_matrix` for hundreds of them.
    """
    stack_args = ", ".join(
        f"{pair_id}, double({quoted(a)}), double({quoted(b)})"
        for pair_id, (a, b) in enumerate(pairs)
    )
    moments_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy("pair")
        .agg(
            F.regr_count("a", "b").alias("n_rows"),
            F.regr_sxy("a", "b").alias("products"),
            F.regr_syy("a", "b").alias("squares_a"),
            F.regr_sxx("a", "b").alias("squares_b"),
        )
    )
    return _moments_to_correlations(moments_df, pairs)


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute all pairwise correlations in one pass; ``feature_a`` is the earlier of two ``names``.

    Each task computes partial moments for all pairs with a few matrix products, and Spark merges
    them by pair.
    """
    a, b = np.triu_indices(len(names), k=1)

    def compute_partial_moments(
        matrices: Iterator[np.ndarray],
    ) -> Iterator[dict[str, np.ndarray]]:
        empty_moments = _Moments.of(np.empty((0, len(names))))
        moments = reduce(_Moments.merge, map(_Moments.of, matrices), empty_moments)
        stats = {
            "pair": np.arange(len(a)),
            "n": moments.n[a, b],
            "products": moments.products[a, b],
        }
        for field in ("mean", "squares", "low", "high"):
            matrix = getattr(moments, field)
            stats |= {f"{field}_a": matrix[a, b], f"{field}_b": matrix[b, a]}
        yield stats

    partials_df = map_matrices(
        df.select(*map(quoted, names)),
        compute_partial_moments,
        "pair bigint, n double, products double, mean_a double, mean_b double, squares_a double, "
        "squares_b double, low_a double, low_b double, high_a double, high_b double",
    ).where("n > 0")

    n = F.col("n")
    pair_window = Window.partitionBy("pair")
    delta_exprs, sum_sq_exprs = {}, []
    for side in "ab":
        mean = F.col(f"mean_{side}")
        delta = F.col(f"gap_{side}")
        delta_exprs[f"gap_{side}"] = mean - F.sum(n * mean).over(pair_window) / F.sum(
            n
        ).over(pair_window)
        value_range = F.max(f"high_{side}") - F.min(f"low_{side}")
        sum_sq = F.sum(F.col(f"squares_{side}") + n * delta * delta)
        sum_sq_exprs.append(
            F.when((value_range > 0) & (value_range < np.inf), sum_sq).alias(
                f"squares_{side}"
            )
        )
    moments_df = (
        partials_df.withColumns(delta_exprs)
        .groupBy("pair")
        .agg(
            F.sum(n).cast("bigint").alias("n_rows"),
            F.expr("sum(products + n * gap_a * gap_b)").alias("products"),
            *sum_sq_exprs,
        )
    )
    return _moments_to_correlations(moments_df, list(combinations(names, 2)))


def _moments_to_correlations(
    moments_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Convert moments (at most one row per pair) to correlations and join the feature names."""
    pairs_df = create_small_dataframe(
        moments_df.sparkSession,
        [(pair_id, a, b) for pair_id, (a, b) in enumerate(pairs)],
        "pair int, feature_a string, feature_b string",
    )
    correlation = F.expr(
        "nanvl(try_divide(products, sqrt(squares_a) * sqrt(squares_b)), NULL)"
    )
    return pairs_df.join(F.broadcast(moments_df), "pair", "left").select(
        "feature_a",
        "feature_b",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        clamp(correlation, -1.0, 1.0).alias("correlation"),
    )


class _Moments(NamedTuple):
    """Square matrices whose entry [i, j] describes column i over rows where i and j are present.

    ``squares`` and ``products`` are mean-centred sums. The minimum and maximum detect a constant
    column exactly, which a floating-point sum of squares cannot.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, batch: np.ndarray) -> "_Moments":
        is_present = ~np.isnan(batch)
        is_finite = np.isfinite(batch)
        col_means = batch.sum(axis=0, where=is_finite) / np.maximum(
            is_finite.sum(axis=0), 1
        )
        centred = np.where(is_finite, batch - col_means, 0.0)
        weights = is_present.astype(float)
        n, sums = weights.T @ weights, centred.T @ weights
        offset = sums / np.maximum(n, 1)
        return cls(
            n=n,
            mean=col_means[:, None] + offset,
            squares=(centred**2).T @ weights - sums * offset,
            products=centred.T @ centred - sums * offset.T,
            low=_pairwise_minimum(batch, is_present),
            high=-_pairwise_minimum(-batch, is_present),
        )

    def merge(self, other: "_Moments") -> "_Moments":
        """Combine the moments of two sets of rows, following Chan, Golub and LeVeque (1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / np.maximum(n, 1)
        return _Moments(
            n=n,
            mean=self.mean + delta * other_weight,
            squares=self.squares
            + other.squares
            + delta * delta * self.n * other_weight,
            products=self.products
            + other.products
            + delta * delta.T * self.n * other_weight,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
        )


def _pairwise_minimum(batch: np.ndarray, is_present: np.ndarray) -> np.ndarray:
    """Return the minimum of column i where j is present. Complete rows are reduced once for all j."""
    is_complete = is_present.all(axis=1)
    complete_mins = batch[is_complete].min(axis=0, initial=np.inf)
    incomplete_rows = batch[~is_complete]
    incomplete_mins = [
        np.fmin.reduce(incomplete_rows[mask], axis=0, initial=np.inf)
        for mask in is_present[~is_complete].T
    ]
    return np.minimum(complete_mins[:, None], np.column_stack(incomplete_mins))
