"""Near-duplicate detection using MinHash LSH and hub-and-spoke comparisons.

1. Each document is sketched once. Documents with identical shingle sets are treated as exact
   duplicates, and only the first is processed further.
2. In each bucket, the member with the most collisions overall becomes the hub. The other members
   are compared only with the hub, on their full sets, so a bucket of n members costs n - 1
   comparisons.
3. Two members can match each other without both matching the hub, so a bucket is unresolved while
   its other members span multiple components. Members that share too few shingles with other
   components to match are pruned, and new hubs are chosen from the rest until every bucket is
   resolved.

Nothing is capped: the components equal those from an all-pairs comparison within every bucket.
Buckets and hubs are joined to their members as materialized tables, so adaptive query execution
can split skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.common.components import connected_components
from rowsmith.llm.common.corpus import Corpus
from rowsmith.llm.common.jaccard import (
    JaccardThreshold,
    symmetric_difference_lower_bound,
)
from rowsmith.llm.common.sieve import hash_to_bitmask, prefiltered_join
from rowsmith.llm.common.words import split_batches_by_size
from rowsmith.llm.minhash import OnePermutationHasher, shingle_sets
from rowsmith.runtime.scratch import Materializer, materialize, temporary_tables
from rowsmith.runtime.workers import map_batches

# The number of hubs in an unresolved bucket grows by roughly this factor each round.
_HUB_GROWTH = 32
# Number of 64-bit words in a set's parity bitmap, where each shingle flips one bit.
_PARITY_WORDS = 16


@dataclass(frozen=True)
class MinHashSettings:
    """Shingle size, similarity threshold and LSH banding parameters.

    A pair with similarity s shares no bucket with probability ``(1 - s**rows_per_band) ** bands``.
    With the defaults, that is 5e-6 at 0.8 and below 1e-12 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows_per_band: int = 6


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by similar shingle sets.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its cluster) and ``kept`` (whether ``doc_id`` equals ``component_id``). The threshold is
    inclusive. Texts are never truncated, a text with no words never matches, and an empty input
    produces an empty result. See :class:`Corpus` for how null ids, duplicate ids and extra columns
    are handled.
    """
    return _group_similar(Corpus(docs, id_col, text_col).texts, settings)


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the first document of each :func:`find_near_duplicates` cluster, with all columns."""
    corpus = Corpus(docs, id_col, text_col)
    return corpus.without(_group_similar(corpus.texts, settings).where(~F.col("kept")))


def link_bucket_members(
    candidates: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Return the connected components of similar bucket members as (``node``, ``root``).

    ``candidates`` is a materialized table with ``doc_id``, ``buckets``, ``collisions``, ``size``
    and ``shingles``.
    """
    jaccard = JaccardThreshold(threshold)
    bucket = F.explode("buckets").alias("bucket")
    members = candidates.select("doc_id", "collisions", bucket)
    hub_id = F.max_by("doc_id", F.struct("collisions", F.bitwise_not("doc_id")))
    hubs = store(members.groupBy("bucket").agg(hub_id.alias("hub_id")), "hubs")
    spokes = store(members.join(hubs, "bucket").where("doc_id != hub_id"), "spokes")
    components = connected_components(
        store(_confirmed(spokes, candidates, jaccard), "links"), store
    )

    members = _with_component(spokes, components)
    unresolved_buckets = store(
        _find_cross_component_keys(members, "bucket"), "open-buckets"
    )
    if unresolved_buckets.isEmpty():
        return components
    unresolved_docs = store(
        members.join(unresolved_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.min("component").alias("component"),
            F.collect_list("bucket").alias("buckets"),
        )
        .join(candidates.select("doc_id", "size", "shingles"), "doc_id"),
        "undecided",
    )
    members = _filter_by_shared_shingles(unresolved_docs, jaccard, store)
    hubs_per_bucket = _HUB_GROWTH
    while not (
        buckets := store(_find_unresolved_buckets(members), "open-buckets")
    ).isEmpty():
        members = store(
            _with_hubs(members, buckets, hubs_per_bucket, jaccard), "members"
        )
        edges = store(
            _confirmed(_build_hub_pairs(members, jaccard), unresolved_docs, jaccard),
            "links",
        )
        components = connected_components(components.union(edges), store)
        members = _with_component(
            members.where(~F.col("is_hub")).drop("is_hub"), components
        )
        hubs_per_bucket *= _HUB_GROWTH
    return components


def _group_similar(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    with temporary_tables(texts.sparkSession) as store:
        sketches = store(_compute_sketches(texts, settings), "sketches")
        exact_duplicates = store(_copies(sketches, store), "copies")
        distinct_sketches = prefiltered_join(
            sketches.select("doc_id", "buckets"),
            exact_duplicates,
            "doc_id",
            "left_anti",
        )
        colliding_docs = prefiltered_join(
            texts,
            store(_find_bucket_collisions(distinct_sketches, store), "collisions"),
            "doc_id",
        )
        candidates = store(
            _with_shingles(colliding_docs, settings.shingle_words), "candidates"
        )
        components = link_bucket_members(candidates, settings.threshold, store)
        clusters = (
            sketches.join(exact_duplicates, "doc_id", "left")
            .withColumn("node", F.coalesce("first_id", "doc_id"))
            .join(components, "node", "left")
            .select(
                "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")
            )
        )
        is_canonical = F.col("doc_id") == F.col("component_id")
        return materialize(clusters, "near-copies").withColumn("kept", is_canonical)


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(settings.bands, settings.rows_per_band)
        for batch in split_batches_by_size(batches):
            sets = shingle_sets(batch["text"], settings.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths(),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "buckets": hasher.buckets(sets).to_arrow(),
                }
            )

    schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
    return map_batches(texts, sketch_batches, schema)


def _copies(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Map each document with a duplicate shingle set to its first occurrence, ``first_id``."""
    digests = sketches.where(F.col("n_shingles") > 0).select("doc_id", "set_digest")
    duplicate_digests = (
        digests.groupBy("set_digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    return (
        prefiltered_join(
            digests, store(duplicate_digests, "repeated-sets"), "set_digest"
        )
        .where("doc_id != first_id")
        .select("doc_id", "first_id")
    )


def _find_bucket_collisions(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return each document's shared ``buckets`` and its total number of ``collisions`` in them."""
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        members.groupBy("bucket").count().where(F.col("count") > 1), "shared-buckets"
    )
    return (
        prefiltered_join(members, shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum(F.col("count") - 1).alias("collisions"),
        )
    )


def _with_shingles(colliding_docs: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            passthrough = {
                name: batch[name] for name in ("doc_id", "buckets", "collisions")
            }
            yield pa.record_batch(
                passthrough | {"size": sets.lengths(), "shingles": sets.to_arrow()}
            )

    schema = "doc_id long, buckets array<long>, collisions long, size long, shingles array<long>"
    return map_batches(colliding_docs, shingle_batches, schema)


def _confirmed(
    pairs: DataFrame, candidates: DataFrame, alike: JaccardThreshold
) -> DataFrame:
    """Keep pairs whose full sets are similar. Hub sets are joined last to shuffle each only once."""
    sets = candidates.select("doc_id", "shingles")
    return (
        pairs.select("doc_id", "hub_id")
        .distinct()
        .join(sets, "doc_id")
        .join(sets.toDF("hub_id", "hub_shingles"), "hub_id")
        .where(alike.similar(F.col("shingles"), F.col("hub_shingles")))
        .select("doc_id", "hub_id")
    )


def _find_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows span more than one component."""
    spans_components = F.min("component") != F.max("component")
    return (
        rows.groupBy(key)
        .agg(spans_components.alias("mixed"))
        .where("mixed")
        .select(key)
    )


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _filter_by_shared_shingles(
    unresolved_docs: DataFrame, alike: JaccardThreshold, store: Materializer
) -> DataFrame:
    """Keep the bucket members that share enough shingles with other components to match.

    ``shared`` is the count of those shingles and ``parity`` is their bitmap. This avoids comparing
    documents that only have boilerplate in common.
    """
    shingles = unresolved_docs.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(_PARITY_WORDS))
    bitmask = hash_to_bitmask(F.col("shingle"))
    word_masks = (
        F.when(word_index == i, bitmask).otherwise(0) for i in range(_PARITY_WORDS)
    )
    parity = F.array(*map(F.bit_xor, word_masks))
    eligible_docs = (
        shingles.join(
            store(_find_cross_component_keys(shingles, "shingle"), "crossing-shingles"),
            "shingle",
        )
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"), parity.alias("parity"))
        .join(unresolved_docs.drop("shingles"), "doc_id")
        .where(F.col("shared") >= alike.least_overlap(F.col("size")))
    )
    return (
        store(eligible_docs, "hopeful")
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Summarize the buckets that have members outside their ``largest`` component."""
    return (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("members", "component")).alias("largest"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.min("size").alias("least_size"),
        )
        .where(F.col("outsiders") > 0)
    )


def _with_hubs(
    members: DataFrame,
    buckets: DataFrame,
    hubs_per_bucket: int,
    alike: JaccardThreshold,
) -> DataFrame:
    """Sample hubs from outside each bucket's largest component, which needs no internal edges.

    Members that could not reach the threshold even against the bucket's smallest set are dropped
    from that bucket.
    """
    # A document gets the same sample value in all its buckets, so their hub pairs mostly overlap.
    sample_value = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    is_sampled = sample_value * F.col("outsiders") < float(hubs_per_bucket)
    is_hub = is_sampled & (F.col("component") != F.col("largest"))
    return (
        members.join(buckets, "bucket")
        .where(alike.reached(F.col("shared"), F.col("size"), F.col("least_size")))
        .select(*members.columns, is_hub.alias("is_hub"))
    )


def _build_hub_pairs(members: DataFrame, alike: JaccardThreshold) -> DataFrame:
    """Pair each hub with the bucket members from other components that could match it."""
    hubs = members.where("is_hub").select(
        "bucket",
        F.struct("doc_id", "size", "component", "shared", "parity").alias("hub"),
    )
    min_difference = symmetric_difference_lower_bound(
        F.col("parity"), F.col("hub.parity")
    )
    bitmap_bound = F.shiftright(
        F.col("shared") + F.col("hub.shared") - min_difference, 1
    )
    max_overlap = F.least("shared", "hub.shared", bitmap_bound)
    return (
        members.join(hubs, "bucket")
        .where(F.col("component") != F.col("hub.component"))
        .where(~F.col("is_hub") | (F.col("doc_id") > F.col("hub.doc_id")))
        .where(alike.reached(max_overlap, F.col("size"), F.col("hub.size")))
        .select("doc_id", F.col("hub.doc_id").alias("hub_id"))
    )
