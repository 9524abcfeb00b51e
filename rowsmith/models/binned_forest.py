"""Subforest training for tables too large for MLlib's overhead of 1.5 KB per row per subforest.

Each row is stored once, as one byte per feature, a label and a hash that determines its bootstrap
weights. Each job grows the trees by one level: tasks count their shards' labels by node, feature
and bin, a shuffle sums these histograms by tree, and only the best splits are collected to the
driver. Counts are integers, so the trees do not depend on partitioning. A single shard needs no
aggregation, so the trees are instead distributed across tasks and fully grown in one job.
"""

import base64
import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowsmith.functions.names import column
from rowsmith.models.array_rows import one_row, pack, rows_in, unpack
from rowsmith.models.forest_inputs import TARGET, input_value
from rowsmith.models.growth import Frontier, Growth, Rules
from rowsmith.models.trees import Branches, Histogram, Shard, Tree, Voters
from rowsmith.operators.reshape import union_all
from rowsmith.operators.stage import Stage, param
from rowsmith.runtime.actions import create_small_dataframe
from rowsmith.runtime.scratch import Materializer
from rowsmith.runtime.session import session_defaults
from rowsmith.runtime.workers import WorkerCachedValue, make_arrow_udf, map_batches

_HASH = "_hash"
# A task holds one shard in memory at a time. Duplicates of a row are numbered in chunks.
_SHARD_ROWS, _LOT_ROWS = 400_000, 10_000
_LEAST_SAMPLE_ROWS = 10_000
_MOST_SAMPLE_ROWS = 100_000
_MAX_TASKS_PER_SHARD = 4
# Otherwise Spark packs more shards into each task as the table grows, leaving cores idle at the end.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "128m"}
_BUNDLE_SEEDS = 25
# A bundle holds the trees for a batch of seeds, with one array element per rule set.
_BUNDLE_SCHEMA = "trees array<binary>, leaves array<long>, depths array<long>"


def hash_rows(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    passthrough_cols: Sequence[str] = (),
    key_col: str | None = None,
) -> DataFrame:
    """Hash each row's contents with its unique ``key_col``, or else with its duplicate index."""
    value_exprs = dict(
        zip(
            value_columns(len(feature_cols)),
            map(input_value, feature_cols),
            strict=True,
        )
    )
    label_error = F.raise_error(f"the forest's label {label_col} must be true or false")
    label_value = column(label_col).cast("double")
    target = F.when(label_value.isin(0, 1), label_value).otherwise(label_error)
    prepared_df = df.withColumns(value_exprs | {TARGET: target})
    data_cols = [*value_exprs, TARGET, *passthrough_cols]
    if key_col:
        return prepared_df.select(
            *data_cols, F.xxhash64(column(key_col), *data_cols).alias(_HASH)
        )
    copy_indices_sql = f"sequence(_first, least(_first + {_LOT_ROWS - 1}, _copies))"
    return (
        prepared_df.groupBy(*data_cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_first", F.expr(f"explode(sequence(1, _copies, {_LOT_ROWS}))"))
        .repartition(*data_cols, "_first")
        .withColumn("_copy", F.explode(F.expr(copy_indices_sql)))
        .select(*data_cols, F.xxhash64("_copy", *data_cols).alias(_HASH))
    )


def value_columns(n_features: int) -> list[str]:
    """Return the feature column names in the output of :func:`hash_rows`."""
    return [f"_value_{i}" for i in range(n_features)]


def collect_lowest_values(
    df: DataFrame, value_cols: Sequence[str], n_bins: int, part_expr: Column
) -> list[Row]:
    """Collect the ``n_bins`` lowest distinct ``values`` per column ``name`` and integer ``part``."""

    def find_lowest_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lowest_values = defaultdict(tuple)
        for batch in batches:
            part_ids = batch["part"].to_numpy()
            for part_id in np.unique(part_ids).tolist():
                part_batch = batch.filter(part_ids == part_id)
                for name in value_cols:
                    values = np.union1d(
                        lowest_values[part_id, name], part_batch[name].to_numpy()
                    )
                    lowest_values[part_id, name] = values[:n_bins]
        for (part_id, name), values in lowest_values.items():
            yield one_row(part=part_id, name=name, values=values.tolist())

    tagged_df = df.select(*value_cols, part_expr.alias("part"))
    return (
        map_batches(
            tagged_df,
            find_lowest_values,
            "part long, name string, values array<double>",
        )
        .withColumn("value", F.explode("values"))
        .groupBy("part", "name")
        .agg(F.slice(F.sort_array(F.collect_set("value")), 1, n_bins).alias("values"))
        .collect()
    )


class BinnedSubforest(Transformer, Stage, HasInputCols, HasOutputCol):
    """Appends both class probabilities, summed over its trees. Exposes MLlib forest properties."""

    packed = param("packed", "the arrays of all trees, as a NumPy archive in base 64")
    depth = param("depth", "the most levels in a tree")

    @classmethod
    def of(cls, trees: Sequence[Tree], **params) -> Self:
        """Serialize fitted trees into a pipeline stage."""
        end_offsets = np.cumsum([len(tree.branches.left) for tree in trees])
        archive = io.BytesIO()
        arrays = zip(*((*tree.branches, tree.counts) for tree in trees), strict=True)
        np.savez(archive, end_offsets, *map(np.hstack, arrays))
        return cls(packed=base64.b64encode(archive.getbuffer()).decode(), **params)

    @property
    def getNumTrees(self) -> int:
        return len(self._trees())

    @property
    def totalNumNodes(self) -> int:
        return sum(len(tree.branches.left) for tree in self._trees())

    @property
    def featureImportances(self) -> DenseVector:
        importances = sum(
            tree.importances(len(self.getInputCols())) for tree in self._trees()
        )
        return DenseVector(importances / (importances.sum() or 1))

    def _trees(self) -> list[Tree]:
        end_offsets, *arrays = np.load(
            io.BytesIO(base64.b64decode(self.getOrDefault("packed")))
        ).values()
        per_tree = zip(
            *(np.split(array, end_offsets[:-1], axis=-1) for array in arrays),
            strict=True,
        )
        return [Tree(Branches(*branches), counts) for *branches, counts in per_tree]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ensemble = Voters(self._trees(), self.getOrDefault("depth"))

        def predict_votes(*columns: pa.Array) -> pa.Array:
            positive_votes = ensemble.in_favour([array.to_numpy() for array in columns])
            votes = np.column_stack(
                [len(ensemble) - positive_votes, positive_votes]
            ).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(votes) + 1, 2, np.int32), votes
            )

        votes = make_arrow_udf(predict_votes, "array<double>")(
            *map(input_value, self.getInputCols())
        )
        return dataset.withColumn(self.getOutputCol(), votes)


@dataclass(frozen=True)
class BinnedRows:
    """Materialized training shards, upper bin edges and the number of concurrent subforest fits."""

    shards: DataFrame
    n_shards: int
    thresholds: np.ndarray
    fits_at_once: int = 1

    @classmethod
    def of(
        cls,
        hashed_df: DataFrame,
        n_rows: int,
        n_features: int,
        n_bins: int,
        materialize: Materializer,
        lowest_values: Sequence[Row] | None = None,
    ) -> Self:
        """Bin the full output of :func:`hash_rows`; ``n_rows`` is its approximate row count.

        Pass the result of :func:`collect_lowest_values` for the same rows to save a scan.
        """
        value_cols = value_columns(n_features)
        if lowest_values is None:
            lowest_values = collect_lowest_values(
                hashed_df, value_cols, n_bins, F.lit(0)
            )
        thresholds = _compute_thresholds(
            hashed_df, n_rows, value_cols, n_bins, lowest_values
        )
        return cls.cut_at(thresholds, hashed_df, n_rows, materialize)

    @classmethod
    def cut_at(
        cls,
        thresholds: np.ndarray,
        hashed_df: DataFrame,
        n_rows: int,
        materialize: Materializer,
    ) -> Self:
        """Bin hashed rows at given thresholds, so trees trained on the same bins can route them."""
        value_cols = value_columns(len(thresholds))
        bin_dtype = np.min_scalar_type(thresholds.shape[1] - 1)

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = np.empty((len(batch), len(value_cols)), bin_dtype)
                for i, name in enumerate(value_cols):
                    bins[:, i] = np.searchsorted(thresholds[i], batch[name].to_numpy())
                labels = batch[TARGET].to_numpy() == 1
                yield one_row(bins=bins, labels=labels, hashes=batch[_HASH].to_numpy())

        def concat_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if chunks := list(rows_in(batches)):
                yield one_row(
                    **{
                        name: b"".join(chunk[name] for chunk in chunks)
                        for name in chunks[0]
                    }
                )

        schema = "bins binary, labels binary, hashes binary"
        n_shards = math.ceil(n_rows / _SHARD_ROWS)
        chunks_df = map_batches(
            hashed_df.select(*value_cols, TARGET, _HASH), bin_batches, schema
        )
        shards_df = map_batches(chunks_df.repartition(n_shards), concat_chunks, schema)
        indexed_df = shards_df.withColumn("shard", F.spark_partition_id())
        return cls(materialize(indexed_df, "shards"), n_shards, thresholds)

    def grow(
        self, seeds: Sequence[tuple[int, ...]], rules: Rules
    ) -> tuple[list[Tree], int]:
        """Grow one tree per seed on all rows, and return the trees and the maximum depth reached."""
        if self.n_shards == 1:
            bundles = self._grow_in_tasks(seeds, [rules]).collect()
        else:
            bundles = [_bundle_trees(self._grow_by_levels(seeds, [rules]))]
        trees = (
            tree for bundle in bundles for tree in deserialize_trees(bundle["trees"][0])
        )
        depth = max(bundle["depths"][0] for bundle in bundles)
        return [tree.finished(self.thresholds) for tree in trees], depth

    def grow_bundles(
        self,
        seeds: Sequence[tuple[int, ...]],
        rule_sets: Sequence[Rules],
        materialize: Materializer,
    ) -> DataFrame:
        """Grow one tree per seed and rule set, and materialize the trees in bundles.

        Each row has ``trees`` (see :func:`deserialize_trees`), ``leaves`` and ``depths`` arrays,
        with one element per rule set.
        """
        if self.n_shards == 1:
            return materialize(self._grow_in_tasks(seeds, rule_sets), "trees")
        spark = self.shards.sparkSession
        builders = self._grow_by_levels(seeds, rule_sets)
        bundles = (
            _bundle_trees(batch).values() for batch in _batched(builders, _BUNDLE_SEEDS)
        )
        return union_all(
            materialize(
                create_small_dataframe(spark, [bundle], _BUNDLE_SCHEMA), "trees"
            )
            for bundle in bundles
        )

    def _free_cores(self) -> float:
        return (
            self.shards.sparkSession.sparkContext.defaultParallelism / self.fits_at_once
        )

    def _grow_in_tasks(
        self, seeds: Sequence[tuple[int, ...]], rule_sets: Sequence[Rules]
    ) -> DataFrame:
        """Distribute the seeds across tasks that each grow whole trees on the single shard."""
        shape = self.thresholds.shape
        seeds_per_task = math.ceil(len(seeds) / self._free_cores())
        seed_batches = list(_batched(seeds, min(seeds_per_task, _BUNDLE_SEEDS)))

        def grow_trees(
            shard: Shard, task_seeds: Sequence[tuple[int, ...]]
        ) -> Iterator[Growth]:
            for seed in task_seeds:
                builder = Growth(seed, rule_sets, *shape)
                builder.finish_on(shard)
                yield builder

        def build_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in rows_in(batches):
                yield one_row(
                    **_bundle_trees(
                        grow_trees(
                            deserialize_shard(row, *shape), seed_batches[row["share"]]
                        )
                    )
                )

        return map_batches(
            self._for_shares(len(seed_batches)), build_bundles, _BUNDLE_SCHEMA
        )

    def _grow_by_levels(
        self, seeds: Sequence[tuple[int, ...]], rule_sets: Sequence[Rules]
    ) -> list[Growth]:
        builders = [Growth(seed, rule_sets, *self.thresholds.shape) for seed in seeds]
        while frontiers := {
            i: builder.frontier
            for i, builder in enumerate(builders)
            if not builder.is_done
        }:
            for tree_id, packed in self._best_splits(frontiers):
                totals, *arrays = unpack(packed)
                builders[tree_id].split(totals, list(_batched(arrays, 4)))
        return builders

    def _best_splits(self, frontiers: dict[int, Frontier]) -> list[Row]:
        """Find the best splits for each tree's current level in one pass over the shards."""
        spark, (n_features, n_bins) = self.shards.sparkSession, self.thresholds.shape
        cached_frontiers = WorkerCachedValue(spark, lambda: frontiers)
        # With few shards, several tasks read each shard and each handles a subset of the trees.
        tasks_per_shard = min(
            math.ceil(self._free_cores() / self.n_shards), _MAX_TASKS_PER_SHARD
        )

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in rows_in(batches):
                shard = deserialize_shard(row, n_features, n_bins)
                for tree_id, frontier in islice(
                    cached_frontiers.get().items(), row["share"], None, tasks_per_shard
                ):
                    candidate_features = frontier.tried_features(n_features)
                    cells, counts = shard.count(
                        shard.locate(frontier.levels), candidate_features
                    )
                    yield one_row(
                        tree=tree_id, packed=pack([np.diff(cells, prepend=0), counts])
                    )

        def choose_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_id, rows in groupby(rows_in(batches), itemgetter("tree")):
                histogram = Histogram(np.zeros(0, np.int64), np.zeros((2, 0)))
                for partials in _batched(map(_deserialize_histogram, rows), 16):
                    histogram = Histogram.total([histogram, *partials])
                frontier = cached_frontiers.get()[tree_id]
                totals, splits = frontier.choose(
                    histogram, frontier.tried_features(n_features), n_bins
                )
                yield one_row(tree=tree_id, packed=pack(chain([totals], *splits)))

        schema = "tree long, packed binary"
        n_reducers = min(max(self.n_shards // 2, tasks_per_shard), len(frontiers))
        histograms_df = map_batches(
            self._for_shares(tasks_per_shard), build_histograms, schema
        )
        partitioned_df = histograms_df.repartitionById(
            n_reducers, F.col("tree").cast("int")
        )
        try:
            with session_defaults(spark, _ONE_FILE_PER_TASK):
                return map_batches(
                    partitioned_df.sortWithinPartitions("tree"), choose_splits, schema
                ).collect()
        finally:
            cached_frontiers.release()

    def _for_shares(self, tasks_per_shard: int) -> DataFrame:
        return union_all(
            self.shards.selectExpr("*", f"{i} AS share") for i in range(tasks_per_shard)
        )


def deserialize_shard(row: dict, n_features: int, n_bins: int) -> Shard:
    """Deserialize a row of :attr:`BinnedRows.shards`."""
    bins = np.frombuffer(row["bins"], np.min_scalar_type(n_bins - 1)).reshape(
        -1, n_features
    )
    labels = np.frombuffer(row["labels"], bool)
    hashes = np.frombuffer(row["hashes"], np.uint64)
    return Shard(bins, labels, hashes, n_bins)


def deserialize_trees(packed: bytes) -> Iterator[Tree]:
    """Deserialize a bundle's trees, which split on bin indices rather than feature values."""
    return (
        Tree(Branches(*branches), counts)
        for *branches, counts in _batched(unpack(packed), 4)
    )


def _bundle_trees(builders: Iterable[Growth]) -> dict[str, list]:
    packed, leaf_counts, depths = [], [], []
    for builder in builders:
        trees = [tree.fused() for tree in builder.trees]
        packed.append([pack([*tree.branches, tree.counts]) for tree in trees])
        # A binary tree has one more leaf than it has internal nodes.
        leaf_counts.append([(len(tree.branches.left) + 1) // 2 for tree in trees])
        depths.append(builder.depths)
    return {
        "trees": [
            b"".join(rule_set_trees) for rule_set_trees in zip(*packed, strict=True)
        ],
        "leaves": np.sum(leaf_counts, axis=0).tolist(),
        "depths": np.max(depths, axis=0).tolist(),
    }


def _compute_thresholds(
    hashed_df: DataFrame,
    n_rows: int,
    value_cols: Sequence[str],
    n_bins: int,
    lowest_values: Sequence[Row],
) -> np.ndarray:
    """Compute bin thresholds per feature: one bin per distinct value if they fit, else quantiles.

    Quantiles come from a bounded sample. The full dataset's lowest distinct values are added to
    the sample so that sampling leaves no bin unused.
    """
    lowest_by_col = {}
    for _, name, values in lowest_values:
        lowest_by_col[name] = np.union1d(lowest_by_col.get(name, []), values)[:n_bins]
    sample_size = min(max(n_bins**2, _LEAST_SAMPLE_ROWS), _MOST_SAMPLE_ROWS)
    sample = (
        hashed_df.where(F.pmod(_HASH, F.lit(n_rows)) < sample_size)
        .select(*value_cols)
        .toArrow()
    )

    thresholds = np.full((len(value_cols), n_bins), np.inf)
    for feature_thresholds, name in zip(thresholds, value_cols, strict=True):
        observed = np.append(sample[name].to_numpy(), lowest_by_col.get(name, []))
        values, counts = np.unique(observed, return_counts=True)
        cut_indices = bin_indices = np.arange(min(len(values), n_bins) - 1)
        if len(values) > n_bins:
            # Cap each value's count at one bin's size, and shift coinciding cut points apart.
            cum_counts = np.cumsum(counts.clip(max=len(observed) / n_bins))
            quantile_indices = np.searchsorted(
                cum_counts, (bin_indices + 1) * cum_counts[-1] / n_bins
            )
            cut_indices = bin_indices + np.maximum.accumulate(
                quantile_indices - bin_indices
            ).clip(0, len(values) - n_bins)
        midpoints = values[cut_indices] / 2 + values[cut_indices + 1] / 2
        feature_thresholds[bin_indices] = np.where(
            midpoints < values[cut_indices + 1], midpoints, values[cut_indices]
        )
    return thresholds


def _deserialize_histogram(row: dict) -> Histogram:
    cell_deltas, counts = unpack(row["packed"])
    return Histogram(np.cumsum(cell_deltas, dtype=np.int64), counts)


def _batched(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    while batch := list(islice(iterator, size)):
        yield batch
