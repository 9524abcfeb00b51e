"""Skew handling that excludes hot keys from shuffles.

A shuffle sends all rows of a key to one task. These operators detect keys frequent enough to
cause skew and process their rows without a shuffle. This also works for exact duplicate rows,
which a deterministic salt cannot distribute.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.names import column, columns_by_name
from rowsmith.runtime.sizing import fits_broadcast


@dataclass(frozen=True)
class HotKeyRule:
    """Hot key thresholds: at least ``min_rows`` rows and at least ``1 / max_keys`` of all rows.

    This caps the number of hot keys at ``max_keys``. The thresholds only affect the execution
    strategy, not the results.
    """

    min_rows: int = 1000
    max_keys: int = 100_000


DEFAULT_HOT_KEY_RULE = HotKeyRule()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class HotKeys:
    """The hot keys of a DataFrame, detected from exact counts with map-side aggregation."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        rule: HotKeyRule = DEFAULT_HOT_KEY_RULE,
    ):
        counts = df.groupBy(*columns_by_name(keys)).agg(F.count("*").alias("_rows"))
        key_rows = F.col("_rows")
        total_rows = df.agg(F.count("*")).scalar()
        is_hot = (key_rows >= rule.min_rows) & (key_rows >= total_rows / rule.max_keys)
        self._keys = keys
        self._hot = F.broadcast(counts.where(is_hot).drop("_rows"))

    def settle(self) -> bool:
        """Materialize the hot keys to avoid recomputing them, and return whether any exist."""
        hot_keys = self._hot.toArrow()
        self._hot = F.broadcast(
            self._hot.sparkSession.createDataFrame(hot_keys, self._hot.schema)
        )
        return hot_keys.num_rows > 0

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key, without a shuffle."""
        return join_null_safe(df, self._hot, self._keys, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key, without a shuffle."""
        return join_null_safe(df, self._hot, self._keys, "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rule: HotKeyRule = DEFAULT_HOT_KEY_RULE,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with one row per key.

    A lookup table within the session's broadcast threshold is broadcast in full. Otherwise only
    its hot-key rows (at most ``rule.max_keys``) are broadcast, and the rest use a regular join.
    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be a {how} join")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    hot_keys = HotKeys(df, keys, rule)
    shuffle_joined = hot_keys.outside(df).join(lookup, list(keys), how)
    broadcast_joined = hot_keys.within(df).join(
        F.broadcast(hot_keys.within(lookup)), list(keys), how
    )
    return shuffle_joined.unionByName(broadcast_joined)
