"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition hashes its texts into a sorted, deduplicated run of digests. The runs are then
combined in a binomial tree: each round merges the runs of ``fan_in`` adjacent subtrees and keeps
only the entry with the smallest rank for each digest. This limits skew: even a text that makes up a
third of the corpus contributes just one entry per subtree.

Runs are split into slices by digest prefix. The prefix gets longer as subtrees grow, so slices stay
small and the last round is as parallel as the first. No text is ever shuffled, and everything runs
in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.common.arrays import let, total
from rowsmith.llm.common.corpus import Corpus
from rowsmith.operators.skew import lookup_join
from rowsmith.runtime.scratch import materialize

# Entries are merged only if the digest, the text size and a second, independent hash all match.
_FINGERPRINT_COLUMNS = ("digest", "size", "checksum")
_PREFIX_BITS = 60


def find_exact_copies(
    docs: DataFrame,
    keep: str = "smallest",
    *,
    fan_in: int = 8,
    slice_entries: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents with identical text, marking the ``smallest`` or ``largest`` id as kept.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Null and empty texts form one group, texts are hashed without truncation, and
    empty input gives an empty result. See :class:`Corpus` for how null ids, duplicate ids and other
    columns are handled. ``fan_in`` and ``slice_entries`` affect the merge tree, not the result.
    """
    return _group_duplicates(
        Corpus(docs, id_col, text_col).texts, keep, fan_in, slice_entries
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    *,
    fan_in: int = 8,
    slice_entries: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_exact_copies` keeps, preserving all columns."""
    corpus = Corpus(docs, id_col, text_col)
    groups = _group_duplicates(corpus.texts, keep, fan_in, slice_entries)
    return corpus.without(groups.where(~F.col("kept")))


def merge_tree(entries: DataFrame, fan_in: int, slice_entries: int) -> DataFrame:
    """Reduce materialized entries to one per fingerprint, with minimum ``rank`` and total ``copies``.

    Each entry has ``digest``, ``size``, ``checksum``, ``rank`` and its leaf ``node``.
    """
    if fan_in < 2:
        raise ValueError("a merge needs a fan-in of at least 2")
    max_node_id, max_leaf_entries, total_entries = (
        (
            entries.groupBy("node")
            .count()
            .agg(F.max("node"), F.max("count"), F.sum("count"))
        )
        .fillna(0)
        .first()
    )

    def get_slice_bits(num_leaves: int) -> int:
        num_slices = math.ceil(
            min(max_leaf_entries * num_leaves, total_entries) / slice_entries
        )
        return max(num_slices - 1, 0).bit_length()

    num_leaves = 1
    runs = _build_leaf_runs(entries, get_slice_bits(num_leaves))
    while num_leaves <= max_node_id:
        runs = _run_merge_round(
            runs,
            fan_in,
            get_slice_bits(num_leaves),
            get_slice_bits(num_leaves * fan_in),
        )
        num_leaves *= fan_in
    return (
        runs.select(F.inline_outer("run"))
        .select("key.*", "rank", "copies")
        .drop("lead")
    )


def _group_duplicates(
    texts: DataFrame, keep: str, fan_in: int, slice_entries: int
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(col_name: str) -> Column:
        # Bitwise NOT reverses the order of ids, cannot overflow and is its own inverse.
        return F.col(col_name) if keep == "smallest" else F.bitwise_not(col_name)

    entries = materialize(
        texts.select(
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("size"),
            F.xxhash64("text").alias("checksum"),
            apply_keep_order("doc_id").alias("rank"),
            F.spark_partition_id().alias("node"),
        ),
        "digests",
    )
    duplicate_groups = materialize(
        merge_tree(entries, fan_in, slice_entries)
        .where(F.col("copies") > 1)
        .select(
            *_FINGERPRINT_COLUMNS, apply_keep_order("rank").alias("keep_id"), "copies"
        ),
        "copied-texts",
    )
    doc_fingerprints = entries.select(
        *_FINGERPRINT_COLUMNS, apply_keep_order("rank").alias("doc_id")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(
        doc_fingerprints, duplicate_groups, _FINGERPRINT_COLUMNS, "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _slice_id(key: Column, bits: int) -> Column:
    return F.shiftright(key["lead"], _PREFIX_BITS - bits)


def _build_leaf_runs(entries: DataFrame, bits: int) -> DataFrame:
    digest_prefix = F.conv(
        F.substring(F.hex("digest"), 1, _PREFIX_BITS // 4), 16, 10
    ).cast("long")
    return (
        entries.groupBy("node", *_FINGERPRINT_COLUMNS)
        .agg(F.min("rank").alias("rank"), F.count("*").alias("copies"))
        .withColumn("key", F.struct(digest_prefix.alias("lead"), *_FINGERPRINT_COLUMNS))
        .groupBy("node", _slice_id(F.col("key"), bits).alias("slice"))
        .agg(
            F.sort_array(F.collect_list(F.struct("key", "rank", "copies"))).alias("run")
        )
    )


def _run_merge_round(
    runs: DataFrame, fan_in: int, bits: int, next_bits: int
) -> DataFrame:
    """Split each slice into subslices, then merge matching subslices across sibling nodes."""
    first_subslice_id = F.shiftleft("slice", next_bits - bits)
    subslice_ids = F.sequence(
        first_subslice_id, first_subslice_id + 2 ** (next_bits - bits) - 1
    )
    subslice_run = F.filter(
        "run", lambda entry: _slice_id(entry["key"], next_bits) == F.col("slice")
    )
    return (
        runs.select("node", "run", F.explode(subslice_ids).alias("slice"))
        .groupBy(F.floor(F.col("node") / fan_in).alias("node"), "slice")
        .agg(F.collect_list(subslice_run).alias("parts"))
        .select("node", "slice", _merge_sorted_runs(F.col("parts")).alias("run"))
    )


def _merge_sorted_runs(runs: Column) -> Column:
    """Merge sorted runs, keeping the first entry for each key and summing ``copies``."""

    def deduplicate(entries: Column) -> Column:
        def is_group_start(idx: Column) -> Column:
            return ~entries[idx]["key"].eqNullSafe(F.get(entries, idx - 1)["key"])

        def aggregate_group(start: Column, end: Column) -> Column:
            group = F.slice(
                entries, start + 1, F.coalesce(end, F.size(entries)) - start
            )
            return entries[start].withField("copies", total(group["copies"]))

        def aggregate_groups(starts: Column) -> Column:
            return F.transform(
                starts, lambda start, i: aggregate_group(start, F.get(starts, i + 1))
            )

        return let(
            F.filter(F.transform(entries, lambda _, idx: idx), is_group_start),
            aggregate_groups,
        )

    # The JVM sorts structs with a natural merge sort, which detects and merges the presorted runs.
    return let(F.sort_array(F.flatten(runs)), deduplicate)
