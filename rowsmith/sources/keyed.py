"""Upserts on plain Parquet, for clusters without a transactional table format."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.functions.names import column, columns_by_name
from rowsmith.operators.relational import latest_per_key
from rowsmith.operators.reshape import union_all
from rowsmith.runtime.actions import create_small_dataframe
from rowsmith.runtime.files import (
    TempFolderRegistry,
    is_complete,
    mark_complete,
    glob_names,
    get_folder_size,
)
from rowsmith.sources.tables import save_table

NUM_BUCKETS = 2**16
_BUCKET = "_bucket"
# Parquet skips data at page granularity, so a lookup reads at least this many rows per bucket.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class _Segment(NamedTuple):
    """A folder holding the merged result of upsert versions ``first`` through ``last``."""

    first: int
    last: int


class KeyedTable:
    """A single-writer table with one row per non-null key, stored as versioned segments.

    Each upsert writes only its own rows to a new segment, which becomes visible once complete.
    Upserts are therefore atomic, and an interrupted job needs no recovery. Compaction merges at
    least ``merge_width`` segments once the newer ones together are as large as the oldest, so the
    segment count stays low and small upserts never rewrite a large table. Superseded segments are
    deleted two upserts later if this instance wrote them; for others, see :meth:`superseded`.

    With ``clustered_by``, rows are sorted by a hash of that column for :meth:`around` lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        clustered_by: str | None = None,
        merge_width: int = 4,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._clustered_by = clustered_by
        self._merge_width = merge_width
        self._own_folders = TempFolderRegistry(spark)
        self._retiring = []

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._live())

    def read(self) -> DataFrame:
        """Return the current rows. The oldest segment is anti-joined, not re-aggregated."""
        return self._combined(self._live())

    def around(self, lookup_df: DataFrame) -> DataFrame:
        """Return current rows matching ``lookup_df`` on ``clustered_by``, plus bucket collisions.

        Only the matching buckets are read, of which there are at most :data:`NUM_BUCKETS`.
        """
        if not (active := self._live()):
            return self._combined(active)
        buckets = [
            str(row[0]) for row in lookup_df.select(self._bucket()).distinct().collect()
        ]
        return self._combined(
            active, f"{_BUCKET} IN ({', '.join(buckets or ['NULL'])})"
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Insert or replace ``rows``, which must be unique by key, and return them as stored.

        Streaming jobs pass the batch id as ``version`` to make replays idempotent.
        """
        rows, active = rows.to(self._schema), self._live()
        last_version = active[-1].last if active else -1
        if version is None:
            version = last_version + 1
        elif version <= last_version:
            return rows
        expired_folders, self._retiring = self._retiring, self.superseded()
        segment = _Segment(version, version)
        self._write(rows, segment)
        self._merge_newest([*active, segment])
        self._own_folders.remove(expired_folders)
        return self._combined([segment])

    def add(self, counts: DataFrame, version: int | None = None) -> None:
        """Increment the stored counts, treating every non-key column as a counter."""
        sums = (
            F.sum(column(name)).alias(name)
            for name in self._schema.names
            if name not in self._keys
        )
        if self.exists():
            counts = save_table(counts, f"{self._path}/adding")
            existing = self.around(counts) if self._clustered_by else self.read()
            counts = existing.join(counts, self._keys, "left_semi").unionByName(counts)
        self.upsert(counts.groupBy(*columns_by_name(self._keys)).agg(*sums), version)

    def superseded(self) -> list[str]:
        """List the folders that new reads no longer need, for a retention policy to remove."""
        active = self._live()
        last_version = active[-1].last if active else -1
        return [
            self._folder(s)
            for s in self._runs()
            if s.last <= last_version and s not in active
        ]

    def _bucket(self) -> Column:
        return F.pmod(F.hash(column(self._clustered_by)), F.lit(NUM_BUCKETS))

    def _folder(self, segment: _Segment) -> str:
        return f"{self._path}/{segment.first:010d}-{segment.last:010d}"

    def _runs(self) -> list[_Segment]:
        names = glob_names(self._spark, f"{self._path}/[0-9]*-[0-9]*")
        return [_Segment(*map(int, name.split("-"))) for name in names]

    def _live(self) -> list[_Segment]:
        """Return the fewest complete segments that cover all committed upserts, oldest first."""
        active: list[_Segment] = []
        for segment in sorted(self._runs(), key=lambda s: (s.first, -s.last)):
            is_uncovered = not active or segment.first > active[-1].last
            if is_uncovered and is_complete(self._spark, self._folder(segment)):
                active.append(segment)
        return active

    def _write(self, rows: DataFrame, segment: _Segment) -> None:
        folder = self._own_folders.claim(self._folder(segment))
        options = {}
        if self._clustered_by:
            bucketed = rows.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            rows = bucketed.sortWithinPartitions(_BUCKET)
            options = _SMALL_PAGE_OPTIONS
        rows.write.options(**options).parquet(folder, mode="overwrite")
        mark_complete(self._spark, folder)

    def _merge_newest(self, active: Sequence[_Segment]) -> None:
        if len(active) < self._merge_width:
            return
        sizes = [
            get_folder_size(self._spark, self._folder(segment)) for segment in active
        ]
        for start in range(len(active) - self._merge_width + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self._write(
                    self._combined(active[start:]),
                    _Segment(active[start].first, active[-1].last),
                )
                return

    def _combined(
        self, segments: Sequence[_Segment], predicate: str = "true"
    ) -> DataFrame:
        if not segments:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(
            StructType([*self._schema]).add(_BUCKET, "integer")
        )
        base, *deltas = (
            reader.parquet(self._folder(s)).where(predicate).drop(_BUCKET)
            for s in segments
        )
        if not deltas:
            return base
        latest = deltas[0]
        if len(deltas) > 1:
            all_deltas = union_all(
                df.withColumn("_order", F.lit(i)) for i, df in enumerate(deltas)
            )
            latest = latest_per_key(all_deltas, self._keys, ["_order"]).drop("_order")
        return latest.unionByName(base.join(latest, self._keys, "left_anti"))
