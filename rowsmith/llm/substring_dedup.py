"""Exact and near-duplicate passage removal across documents, keeping the first occurrence.

1. Extract seeds (word n-grams sampled with minimizers). Each seed is joined only to its first
   occurrence in the corpus, so a passage in n documents takes n - 1 comparisons.
2. Build collinear chains, with a gap penalty, from the seeds a document shares with each source.
3. Fetch and align the words around each chain to get the passage boundaries and edit count.
4. A passage assembled from several earlier texts has seeds that point to different sources, so it
   may not chain with another copy of itself. For each uncovered seed, search all earlier
   occurrences until one yields a passage covering the seed or none remain.
5. Repeat steps 1 to 3 on the remainder, using every n-gram of the minimum passage length as a seed.

Afterwards, no n-gram of that length remains intact in two documents. Seeds are joined to first
occurrences, and chains to sources, through materialized tables so that AQE can split skewed joins.
In step 4, occurrences of a frequent seed are searched in bounded-size blocks, earliest first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsmith.llm.alignment import Aligner
from rowsmith.llm.chaining import Match, find_collinear_chains, merge_anchors
from rowsmith.llm.common.corpus import Corpus
from rowsmith.llm.common.ragged import (
    RaggedArray,
    mark_run_starts,
    mix64,
    window_hashes,
)
from rowsmith.llm.common.sieve import prefilter_by_key, prefiltered_join
from rowsmith.llm.common.words import TokenizedTexts, split_batches_by_size
from rowsmith.llm.holders import SeedOccurrence, OccurrenceSearch
from rowsmith.llm.seeds import rolling_any, mark_minimizers
from rowsmith.operators.reshape import union_all
from rowsmith.operators.running import running_totals
from rowsmith.runtime.scratch import Materializer, materialize, temporary_tables
from rowsmith.runtime.workers import map_batches, map_to_rows

_PAIR_SCHEMA = "doc_id long, source_id long"
_PASSAGE_SCHEMA = (
    f"{_PAIR_SCHEMA}, start int, end int, source_start int, source_end int, edits int"
)
_SEED_SCHEMA = "doc_id long, place int, seed long"

# Source occurrences per search group, and roughly the number of open occurrences searched against
# them. Most passages align against the first block, so its groups are kept smaller.
_FIRST_BLOCK, _LATER_BLOCK = 2048, 8192
_SEARCH_KEY = ("seed", "block", "lot")


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds and search parameters for detecting repeated passages.

    A passage has at least ``min_words`` words, at most ``max_edit_share`` edits per word and at
    most ``max_gap_edits`` edits between two matches. Seeds are n-grams of ``seed_words`` words, and
    at least one of every ``seed_window`` consecutive seeds is sampled. ``gap_cost`` is the chaining
    penalty per skipped word; each matched word scores 1.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    max_gap_edits: int = 16
    seed_words: int = 8
    seed_window: int = 10
    gap_cost: float = 0.0625

    def __post_init__(self):
        if self.min_words < self.min_chain_words + 2 * (self.seed_window - 1):
            raise ValueError(
                "seeds this long and sparse could miss a passage of min_words"
            )

    @property
    def min_chain_words(self) -> int:
        """Return the minimum chain span to align; shorter chains are treated as common phrases."""
        return 2 * self.seed_words

    @property
    def context_words(self) -> int:
        """Return the context radius compared around a seed; longer passages are split."""
        return 2 * self.min_words


def find_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages in each document that also occur in a source document with a smaller id.

    Returns ``doc_id``, ``source_id``, ``start``, ``end``, ``source_start``, ``source_end`` (word
    offsets, end-exclusive) and ``edits``. Passages may overlap, and long ones may be split. Words
    are split on ASCII whitespace and compared ignoring case and punctuation. Repeats within a
    single document are ignored.

    Texts are never truncated. Null, empty and short texts yield no passages, as does an empty
    DataFrame. See :class:`Corpus` for how null ids, duplicate ids and other columns are handled.
    """
    return _find_passages(Corpus(docs, id_col, text_col).texts, settings)


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, keeping the first occurrence.

    Returns one row per document: ``doc_id``, the remaining ``text`` (empty for null), the number
    of ``removed_words``, the removed ``spans`` (``start`` and exclusive ``end``, in code points)
    and the ``source_ids``. Whitespace outside the spans is preserved.
    """
    texts = Corpus(docs, id_col, text_col).texts
    removal_ranges = materialize(
        _find_passages(texts, settings)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.array("start", "end"))).alias("cuts"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        ),
        "cuts",
    )
    schema = (
        "doc_id long, text string, removed_words long, "
        "spans array<struct<start int, end int>>, source_ids array<long>"
    )
    return map_to_rows(
        prefiltered_join(texts, removal_ranges, "doc_id", "left"),
        _remove_passages,
        schema,
    )


def _find_passages(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    with temporary_tables(texts.sparkSession) as store:
        hits = _find_shared_seeds(_extract_sparse_seeds(texts, settings), store)
        # A chain requires at least two hits in both the document and its source.
        candidates = store(
            hits.groupBy("doc_id").count().where(F.col("count") > 1), "involved"
        )
        encoded_docs = store(
            _encode_word_hashes(prefilter_by_key(texts, candidates, "doc_id")),
            "wordings",
        )
        passages = store(
            _align_chains(hits, settings.seed_words, encoded_docs, settings), "passages"
        )

        occurrences = store(
            _select_seed_occurrences(hits, passages, settings), "holders"
        )
        composite_passages = _search_remaining_sources(
            occurrences, encoded_docs, settings, store
        )
        passages = passages.union(store(composite_passages, "pieced-passages"))

        dense_hits = _find_shared_seeds(
            _extract_dense_seeds(encoded_docs, hits, passages, settings), store
        )
        remaining_docs = prefilter_by_key(encoded_docs, dense_hits, "doc_id")
        dense_passages = _align_chains(
            dense_hits, settings.min_words, remaining_docs, settings
        )
        return materialize(
            passages.union(dense_passages).distinct(), "repeated-passages"
        )


def _word_hashes(texts: pa.Array) -> RaggedArray:
    return TokenizedTexts.of(texts).folded(keep_symbols=True).hashes()


def _extract_sparse_seeds(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    def select_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            seeds = _word_hashes(batch["text"]).ngrams(settings.seed_words)
            seed_indices = np.flatnonzero(mark_minimizers(seeds, settings.seed_window))
            row_indices = np.searchsorted(seeds.bounds, seed_indices, side="right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "place": (seed_indices - seeds.bounds[row_indices]).astype(
                        np.int32
                    ),
                    "seed": seeds.values[seed_indices].view(np.int64),
                }
            )

    return map_batches(texts, select_minimizers, _SEED_SCHEMA)


def _find_shared_seeds(seeds: DataFrame, store: Materializer) -> DataFrame:
    """Keep seeds that occur in multiple documents, adding ``source_id`` and ``source_place``."""
    with temporary_tables(seeds.sparkSession) as temp_store:
        seeds = temp_store(seeds, "seeds")
        shared = (
            seeds.groupBy("seed")
            .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
            .where("source_id != last_id")
            .drop("last_id")
        )
        hits = temp_store(
            prefiltered_join(seeds, temp_store(shared, "shared"), "seed"), "hits"
        )
        source_hits = hits.where("doc_id = source_id")
        first_positions = source_hits.groupBy("seed").agg(
            F.min("place").alias("source_place")
        )
        return store(hits.join(temp_store(first_positions, "firsts"), "seed"), "hits")


def _encode_word_hashes(texts: DataFrame) -> DataFrame:
    """Encode each text as packed 32-bit word hashes so excerpts can be sliced in the JVM."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = _word_hashes(batch["text"])
            hashes32 = words.holding(words.values.astype(np.uint32))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "words": hashes32.to_binary()}
            )

    return map_batches(texts, encode, "doc_id long, words binary")


def _excerpt(words: str, start: Column, length: Column) -> Column:
    return F.substring(words, 4 * start + 1, 4 * length)


def _decode_word_hashes(encoded: pa.Array) -> RaggedArray:
    return RaggedArray.from_binary(encoded, np.int32)


def _build_chains(
    hits: DataFrame, seed_words: int, settings: PassageSettings
) -> DataFrame:
    """Return each chain's flattened ``matches`` and the excerpt ranges needed to align it."""
    margin = settings.min_words

    def chain_anchors(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = (batch[name].to_pylist() for name in ("doc_id", "source_id"))
        positions = (
            RaggedArray.from_arrow(batch[name]) for name in ("place", "source_place")
        )
        for doc_id, source_id, xs, ys in zip(*ids, *positions, strict=True):
            matches = merge_anchors(
                xs.tolist(), ys.tolist(), seed_words, settings.seed_window
            )
            for chain in find_collinear_chains(matches, settings.gap_cost):
                first, last = chain[0], chain[-1]
                if last.x_end - first.x >= settings.min_chain_words:
                    doc_range = [max(first.x - margin, 0), last.x_end + margin]
                    source_range = [max(first.y - margin, 0), last.y_end + margin]
                    yield doc_id, source_id, [
                        n for match in chain for n in match
                    ], doc_range, source_range

    # A document pair has at most one anchor per word of the later document.
    anchors = (
        hits.where("doc_id != source_id")
        .groupBy("doc_id", "source_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "source_place"))).alias(
                "anchors"
            ),
            (F.max("place") - F.min("place") + seed_words).alias("span"),
        )
        .where(F.col("span") >= settings.min_chain_words)
        .select("doc_id", "source_id", "anchors.place", "anchors.source_place")
    )
    schema = f"{_PAIR_SCHEMA}, matches array<int>, excerpt array<int>, source_excerpt array<int>"
    return map_to_rows(anchors, chain_anchors, schema)


def _align_chains(
    hits: DataFrame, seed_words: int, encoded_docs: DataFrame, settings: PassageSettings
) -> DataFrame:
    aligner = Aligner(settings.max_edit_share, settings.max_gap_edits)

    def align(batch: pa.RecordBatch) -> Iterator[tuple]:
        metadata_cols = ("doc_id", "source_id", "excerpt", "source_excerpt")
        word_hashes = (
            _decode_word_hashes(batch[name]) for name in ("words", "source_words")
        )
        arrays = RaggedArray.from_arrow(batch["matches"]), *word_hashes
        rows = zip(
            *(batch[name].to_pylist() for name in metadata_cols), *arrays, strict=True
        )
        for doc_id, source_id, (dx, _), (dy, _), flat_matches, text, source in rows:
            chain = [
                Match(x - dx, y - dy, n)
                for x, y, n in flat_matches.reshape(-1, 3).tolist()
            ]
            for x, x_end, y, y_end, edits in aligner.passages(text, source, chain):
                if x_end - x >= settings.min_words:
                    yield doc_id, source_id, x + dx, x_end + dx, y + dy, y_end + dy, edits

    def slice_excerpt(words: str, range_col: str) -> Column:
        start = F.col(range_col)[0]
        end = F.col(range_col)[1]
        return _excerpt(words, start, end - start)

    excerpts = (
        _build_chains(hits, seed_words, settings)
        .join(encoded_docs, "doc_id")
        .withColumn("words", slice_excerpt("words", "excerpt"))
        .join(encoded_docs.toDF("source_id", "source_words"), "source_id")
        .withColumn("source_words", slice_excerpt("source_words", "source_excerpt"))
    )
    return map_to_rows(excerpts, align, _PASSAGE_SCHEMA)


def _with_covered_ranges(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``covered`` column with the flattened (start, end) pairs of each document's passages."""
    covered_ranges = passages.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("covered")
    )
    joined = docs.join(covered_ranges, "doc_id", "left")
    return joined.withColumn("covered", F.coalesce("covered", F.array()))


def _select_seed_occurrences(
    hits: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Keep hits that could form a chain, flagging uncovered non-source hits as ``is_open``."""
    min_distance = settings.min_chain_words - settings.seed_words
    radius = settings.context_words

    def select_hits(batch: pa.RecordBatch) -> Iterator[tuple]:
        arrays = (
            RaggedArray.from_arrow(batch[name])
            for name in ("place", "seed", "later", "covered")
        )
        for doc_id, positions, seeds, later, covered in zip(
            batch["doc_id"].to_pylist(), *arrays, strict=True
        ):
            bounds = np.searchsorted(positions, np.add.outer(window_offsets, positions))
            keep_mask = (bounds[0] < bounds[1]) | (bounds[2] < bounds[3])
            if keep_mask.any():
                is_open = later > 0
                covered_seed_ranges = covered.reshape(-1, 2) - [
                    0,
                    settings.seed_words - 1,
                ]
                for start, end in np.searchsorted(positions, covered_seed_ranges):
                    is_open[start:end] = False
                keep_mask &= _mark_non_redundant_hits(
                    positions, seeds, is_open, settings
                )
                yield doc_id, positions[keep_mask], seeds[keep_mask], is_open[keep_mask]

    window_offsets = np.array([-radius, 1 - min_distance, min_distance, radius + 1])
    later = (F.col("doc_id") != F.col("source_id")).cast("int").alias("later")
    hits_by_doc = (
        hits.groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "seed", later))).alias("hits")
        )
        .where(F.size("hits") > 1)
        .select("doc_id", "hits.place", "hits.seed", "hits.later")
    )
    schema = "doc_id long, place array<int>, seed array<long>, is_open array<boolean>"
    selected = map_to_rows(
        _with_covered_ranges(hits_by_doc, passages), select_hits, schema
    )
    return selected.select("doc_id", F.inline(F.arrays_zip("place", "seed", "is_open")))


def _mark_non_redundant_hits(
    positions: np.ndarray,
    seeds: np.ndarray,
    is_open: np.ndarray,
    settings: PassageSettings,
) -> np.ndarray:
    """Return a mask that excludes redundant hits in tandem repeats, where a seed overlaps itself.

    A passage extending beyond a repeat contains its first or last seed. Only a repeat long enough
    to contain a whole passage needs more hits; if it is open, one is kept per seed length.
    """
    order = np.argsort(seeds, kind="stable")
    positions = positions[order]
    is_open = is_open[order]
    is_start = mark_run_starts(seeds[order]) | (
        np.diff(positions, prepend=0) > settings.seed_words
    )
    spans = positions[np.roll(is_start, -1)] - positions[is_start] + settings.seed_words
    is_long = (spans >= settings.min_words)[np.cumsum(is_start) - 1]
    keep_interior = (
        is_long & is_open & mark_run_starts(positions // settings.seed_words)
    )
    is_start |= mark_run_starts(is_open)
    keep_mask = np.empty(len(order), bool)
    keep_mask[order] = is_start | np.roll(is_start, -1) | keep_interior
    return keep_mask


def _search_remaining_sources(
    occurrences: DataFrame,
    encoded_docs: DataFrame,
    settings: PassageSettings,
    store: Materializer,
) -> DataFrame:
    """Search all earlier documents containing each open seed for a passage that covers it.

    Each iteration uses more blocks of a seed's occurrences as sources. Only open occurrences that
    are still unmatched carry over to the next iteration, until no earlier occurrences remain.
    """
    contexts = store(
        _build_contexts(occurrences, encoded_docs, settings, store), "contexts"
    )
    results = []
    size = _FIRST_BLOCK
    n_blocks = 1
    n_rows = contexts.count()
    while n_rows or not results:
        # Alignment is expensive relative to input bytes, so size the partitions by row count.
        n_partitions = max(math.ceil(n_rows * math.sqrt(n_blocks) / size), 1)
        searches = _build_search_groups(contexts, size, n_blocks, store).repartition(
            n_partitions, *_SEARCH_KEY
        )
        results.append(store(_searched(searches, settings), "found"))
        contexts = store(
            _filter_remaining_occurrences(
                contexts, results[-1], size * n_blocks, settings
            ),
            "contexts",
        )
        size = _LATER_BLOCK
        n_blocks = 4 * n_blocks
        n_rows = contexts.count()
    return union_all(results).drop("seed").distinct()


def _build_contexts(
    occurrences: DataFrame,
    encoded_docs: DataFrame,
    settings: PassageSettings,
    store: Materializer,
) -> DataFrame:
    """Return occurrences of open seeds with context ``words`` and a 1-based ``rank`` per seed."""
    radius = settings.context_words
    open_seeds = (
        occurrences.where("is_open")
        .groupBy("seed")
        .agg(F.max("doc_id").alias("last_id"))
    )
    candidates = prefiltered_join(occurrences, store(open_seeds, "open-seeds"), "seed")
    candidates = candidates.where("is_open OR doc_id < last_id")
    order = [F.col("doc_id"), F.col("place")]
    length = F.col("place") - F.col("start") + settings.seed_words + radius
    return (
        running_totals(candidates, ["seed"], order, {"rank": F.lit(1)}, store)
        .join(encoded_docs, "doc_id")
        .withColumn("start", F.greatest(F.col("place") - radius, F.lit(0)))
        .withColumn("words", _excerpt("words", F.col("start"), length))
        .select("seed", "rank", "doc_id", "place", "start", "is_open", "words")
    )


def _build_search_groups(
    contexts: DataFrame, size: int, n_blocks: int, store: Materializer
) -> DataFrame:
    """Hash a seed's open occurrences into ``lot`` buckets, paired with each leading ``block``."""
    bucket_counts = (
        contexts.where("is_open")
        .groupBy("seed")
        .agg(F.ceil(F.count("*") / size).alias("lots"))
    )
    occurrences = contexts.join(store(bucket_counts, "lots"), "seed")
    is_open = F.col("is_open")
    block_id = F.floor((F.col("rank") - 1) / size)
    bucket_id = F.pmod(F.xxhash64("doc_id"), "lots")
    sources = (
        occurrences.where(block_id < n_blocks)
        .withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .withColumns({"block": block_id, "is_source": F.lit(True)})
        .withColumn("is_open", is_open & (F.col("lot") == bucket_id))
    )
    probes = (
        occurrences.where(is_open & (block_id > 0))
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.least(block_id, F.lit(n_blocks)) - 1)),
        )
        .withColumns({"lot": bucket_id, "is_source": F.lit(False)})
    )
    return sources.unionByName(probes).select(*_SEARCH_KEY, *SeedOccurrence._fields)


def _searched(searches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return each search group's passages with their ``seed``. Groups must not span partitions."""
    search = OccurrenceSearch(
        settings.min_words,
        settings.max_edit_share,
        settings.max_gap_edits,
        settings.seed_words,
        settings.gap_cost,
        settings.context_words,
    )
    schema = f"seed long, {_PASSAGE_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = zip(*(batch[name].to_pylist() for name in _SEARCH_KEY), strict=True)
        scalar_columns = (
            batch[name].to_pylist() for name in SeedOccurrence._fields[:-1]
        )
        return zip(
            keys, *scalar_columns, _decode_word_hashes(batch["words"]), strict=True
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_rows(batch))
        for (seed, *_), group_rows in groupby(rows, itemgetter(0)):
            passages = search.passages(SeedOccurrence(*row[1:]) for row in group_rows)
            if results := [(seed, *passage) for passage in passages]:
                yield pa.record_batch(
                    [list(values) for values in zip(*results, strict=True)],
                    arrow_schema,
                )

    return map_batches(
        searches.sortWithinPartitions(*_SEARCH_KEY, "doc_id", "place"),
        search_partition,
        schema,
    )


def _filter_remaining_occurrences(
    contexts: DataFrame, passages: DataFrame, n_searched: int, settings: PassageSettings
) -> DataFrame:
    """Drop each seed's first ``n_searched`` occurrences and clear ``is_open`` on covered ones."""
    position = F.col("place")

    def contains_seed(span: Column) -> Column:
        return (span["start"] <= position) & (
            position + settings.seed_words <= span["end"]
        )

    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    is_covered = F.coalesce(F.exists("spans", contains_seed), F.lit(False))
    return (
        contexts.where(F.col("rank") > n_searched)
        .join(passages.groupBy("seed", "doc_id").agg(spans), ["seed", "doc_id"], "left")
        .withColumns(
            {
                "rank": F.col("rank") - n_searched,
                "is_open": F.col("is_open") & ~is_covered,
            }
        )
        .drop("spans")
    )


def _extract_dense_seeds(
    encoded_docs: DataFrame,
    hits: DataFrame,
    passages: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Hash every potentially duplicated ``min_words`` n-gram that no single passage fully covers.

    A candidate n-gram has a shared seed in each of its windows. It is skipped if all those seeds
    are first occurrences, since later copies have already matched it through them.
    """
    length = settings.min_words
    window = settings.seed_window
    seeds_per_ngram = length - settings.seed_words + 1

    def hash_candidates(batch: pa.RecordBatch) -> Iterator[tuple]:
        arrays = (
            RaggedArray.from_arrow(batch[name])
            for name in ("shared", "later", "covered")
        )
        for doc_id, words, shared, later, covered in zip(
            batch["doc_id"].to_pylist(),
            _decode_word_hashes(batch["words"]),
            *arrays,
            strict=True,
        ):
            is_shared, is_later = np.zeros(
                (2, len(words) - settings.seed_words + 1), bool
            )
            is_shared[shared] = is_later[later] = True
            has_gap = rolling_any(
                ~rolling_any(is_shared, window), seeds_per_ngram - window + 1
            )
            is_covered = np.zeros_like(has_gap)
            for start, end in covered.reshape(-1, 2):
                is_covered[start : end - length + 1] = True
            is_open = rolling_any(is_later, seeds_per_ngram) & ~has_gap & ~is_covered
            if is_open.any():
                seeds = window_hashes(mix64(words.astype(np.uint64)), length)
                yield doc_id, np.flatnonzero(is_open), seeds[is_open].view(np.int64)

    is_later = (F.col("doc_id") != F.col("source_id")) | (
        F.col("place") != F.col("source_place")
    )
    hits_by_doc = hits.groupBy("doc_id").agg(
        F.collect_list("place").alias("shared"),
        F.collect_list(F.when(is_later, F.col("place"))).alias("later"),
    )
    is_candidate = (F.size("later") > 0) & (
        F.size("shared") >= seeds_per_ngram // window
    )
    candidates = _with_covered_ranges(
        hits_by_doc.where(is_candidate).join(encoded_docs, "doc_id"), passages
    )
    ngrams = map_to_rows(
        candidates, hash_candidates, "doc_id long, place array<int>, seed array<long>"
    )
    return ngrams.select("doc_id", F.inline(F.arrays_zip("place", "seed")))


def _remove_passages(batch: pa.RecordBatch) -> Iterator[tuple]:
    for chunk in split_batches_by_size([batch]):
        columns = (
            chunk[name].to_pylist() for name in ("doc_id", "text", "cuts", "source_ids")
        )
        for doc_id, text, removal_ranges, source_ids in zip(*columns, strict=True):
            if removal_ranges is None:
                yield doc_id, text, 0, [], []
                continue
            words, intervals = _word_spans(text), _merge_intervals(removal_ranges)
            spans = [
                (words.item(start, 0), words.item(end - 1, 1))
                for start, end in intervals
            ]
            bounds = [0, *(offset for span in spans for offset in span), len(text)]
            remaining_text = "".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            yield doc_id, remaining_text, sum(
                end - start for start, end in intervals
            ), spans, source_ids


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end code point offsets of each word, splitting on ASCII whitespace."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


def _merge_intervals(sorted_intervals: list[list[int]]) -> list[list[int]]:
    """Merge adjacent or overlapping intervals."""
    merged = []
    for start, end in sorted_intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
