"""Detect training documents that leak benchmark test items.

Each document is split into passages with 50% overlap, and each passage queries a BM25 index of the
test questions. Block-max WAND retrieves all items above a threshold rather than the top k. Each
candidate is then verified by its question and answer overlap with the text around those passages.
Long verbatim matches are looked up by n-gram hash, since a short excerpt of a long item scores low.

The index is loaded on the workers, so no text is shuffled. Documents are scanned once per index
shard, and each task loads only that shard from shared storage. Typical benchmarks fit in one shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowsmith.functions.names import column
from rowsmith.llm.benchmark_index import (
    ENTRY_TERMS,
    MAX_SCORE,
    TERM_WORDS,
    Shard,
    index_shards,
)
from rowsmith.llm.common.corpus import Corpus
from rowsmith.llm.common.ragged import RaggedArray, lengths_to_offsets, window_hashes
from rowsmith.llm.common.words import TokenizedTexts, split_batches_by_size
from rowsmith.runtime.actions import create_small_dataframe
from rowsmith.runtime.workers import map_batches

_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class Benchmark:
    """A table of test items.

    Without ``answer_col``, items are completion tasks whose last quarter is the answer.
    Duplicate rows count once; distinct rows with the same id or a null id are all searched for.
    Questions that are null or shorter than four words are skipped. A null answer has zero overlap.
    """

    items: DataFrame
    id_col: str = "item_id"
    question_col: str = "text"
    answer_col: str | None = None

    def normalized(self) -> DataFrame:
        """Select ``item_id``, ``question`` and, if configured, ``answer``."""
        column_mapping = {
            "item_id": self.id_col,
            "question": self.question_col,
            "answer": self.answer_col,
        }
        return self.items.select(
            *(column(old).alias(new) for new, old in column_mapping.items() if old)
        )


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for deciding whether a document leaks a test item.

    A passage retrieves an item if its BM25 score, relative to that of a full copy, is at least
    ``min_score``. Overlap is the fraction of a question's or answer's words covered by n-grams of
    length ``run_words`` found around the passage. An item has leaked if its question overlap
    reaches ``min_overlap``, or half of that when its answer overlap reaches ``min_overlap``. It has
    also leaked, regardless of score and overlap, if the document contains ``verbatim_words``
    consecutive words of its question and answer.

    ``shard_bytes`` is the approximate limit on item text per index shard. Each shard is built and
    loaded as a unit.
    """

    min_score: float = 0.2
    min_overlap: float = 0.6
    run_words: int = 4
    shard_bytes: int = 8 * 2**20
    verbatim_words: int = 25

    def leaked(self, question_overlap: float, answer_overlap: float) -> bool:
        """Return whether a candidate's question and answer overlaps indicate a leak."""
        answer_matches = answer_overlap >= self.min_overlap
        return question_overlap >= (
            self.min_overlap / 2 if answer_matches else self.min_overlap
        )


def find_leaks(
    docs: DataFrame,
    benchmark: Benchmark,
    settings: LeakSettings = LeakSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find every (document, test item) pair in which the document leaks the item.

    Returns ``doc_id``, ``item_id``, ``score`` (0 to 1), ``question_overlap`` and
    ``answer_overlap``. Case and punctuation are ignored. Texts are never truncated. Null or empty
    texts, an empty corpus or an empty benchmark produce no pairs. See :class:`Corpus` for how null
    ids, duplicate ids and other columns are handled.
    """
    return _find_leaks(Corpus(docs, id_col, text_col).texts, benchmark, settings)


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    settings: LeakSettings = LeakSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents not flagged by :func:`find_leaks`, preserving all columns."""
    corpus = Corpus(docs, id_col, text_col)
    return corpus.without(_find_leaks(corpus.texts, benchmark, settings))


def ngram_overlap(
    query_tokens: np.ndarray, doc_tokens: np.ndarray, ngram_size: int
) -> float:
    """Return the fraction of ``query_tokens`` covered by n-grams that occur in ``doc_tokens``.

    A query shorter than ``ngram_size`` must match in full.
    """
    if len(query_tokens) == 0:
        return 0.0
    width = min(ngram_size, len(query_tokens))
    doc_ngrams = set(window_hashes(doc_tokens, width).tolist())
    is_match = [
        ngram in doc_ngrams for ngram in window_hashes(query_tokens, width).tolist()
    ]
    return np.count_nonzero(np.convolve(is_match, np.ones(width))) / len(query_tokens)


def _find_leaks(
    texts: DataFrame, benchmark: Benchmark, settings: LeakSettings
) -> DataFrame:
    items = benchmark.normalized()
    metric_fields = ", ".join(f"{name} double" for name in _METRIC_COLUMNS)
    schema = f"doc_id long, item_id {items.dtypes[0][1]}, {metric_fields}"

    def search_shard(shard_file: str) -> DataFrame:
        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = Shard.load(shard_file)
            for batch in split_batches_by_size(batches):
                yield _find_batch_leaks(batch, shard, settings)

        return map_batches(texts, search_batches, schema)

    shard_files = index_shards(items, settings.shard_bytes, settings.verbatim_words)
    shard_results = [search_shard(shard_file) for shard_file in shard_files]
    return reduce(
        DataFrame.union,
        shard_results or [create_small_dataframe(texts.sparkSession, [], schema)],
    )


def _retrieve_candidates(
    tokens: RaggedArray, shard: Shard, min_score: float
) -> dict[tuple[int, int], list]:
    """Map each (document, item) pair meeting the threshold to its passage offsets and scores.

    A passage spans two strides and an index entry at most one, so any copy of an entry is fully
    contained in some passage.
    """
    terms = tokens.ngrams(TERM_WORDS)
    passage_offsets = lengths_to_offsets(terms.lengths() // ENTRY_TERMS + 1)
    posting_list_ids = shard.index.lists_of(terms.values)
    matched_positions = np.flatnonzero(posting_list_ids >= 0)
    term_docs = np.searchsorted(terms.bounds, matched_positions, side="right") - 1
    strides = (matched_positions - terms.bounds[term_docs]) // ENTRY_TERMS
    passage_ids = np.concatenate(
        [passage_offsets[term_docs] + np.maximum(strides - n, 0) for n in (0, 1)]
    )

    candidates = {}
    threshold = max(1, math.ceil(min_score * MAX_SCORE))
    for hits in shard.index.search(
        passage_ids, np.tile(posting_list_ids[matched_positions], 2), threshold
    ):
        doc_indices = np.searchsorted(passage_offsets, hits.queries, side="right") - 1
        starts = (hits.queries - passage_offsets[doc_indices]) * ENTRY_TERMS
        columns = (
            doc_indices,
            shard.item_of_entry[hits.entries],
            starts,
            hits.scores / MAX_SCORE,
        )
        for doc_idx, item_idx, start, score in zip(
            *(values.tolist() for values in columns), strict=True
        ):
            candidates.setdefault((doc_idx, item_idx), []).append((start, score))
    return candidates


def _find_verbatim_matches(
    tokens: RaggedArray, shard: Shard, ngram_size: int
) -> dict[tuple[int, int], set]:
    """Map each (document, item) pair sharing an n-gram to the offsets of the matching passages."""
    matches = {}
    if len(shard.runs) == 0:
        return matches
    ngrams = tokens.ngrams(ngram_size)
    lower_bounds = np.searchsorted(shard.runs, ngrams.values)
    matched_positions = np.flatnonzero(
        shard.runs.take(lower_bounds, mode="clip") == ngrams.values
    )
    upper_bounds = np.searchsorted(
        shard.runs, ngrams.values[matched_positions], side="right"
    )
    doc_indices = np.searchsorted(ngrams.bounds, matched_positions, side="right") - 1
    starts = (
        (matched_positions - ngrams.bounds[doc_indices]) // ENTRY_TERMS * ENTRY_TERMS
    )
    columns = (doc_indices, starts, lower_bounds[matched_positions], upper_bounds)
    for doc_idx, start, lower, upper in zip(
        *(values.tolist() for values in columns), strict=True
    ):
        for item_idx in shard.item_of_run[lower:upper].tolist():
            matches.setdefault((doc_idx, item_idx), set()).add(start)
    return matches


def _score_passage(
    tokens: np.ndarray, start: int, shard: Shard, item_idx: int
) -> float:
    """Score one passage against one item without applying the score threshold."""
    passage = tokens[start : start + 2 * ENTRY_TERMS + TERM_WORDS - 1]
    candidates = _retrieve_candidates(
        RaggedArray(passage, lengths_to_offsets([len(passage)])), shard, 0
    )
    return max((score for _, score in candidates.get((0, item_idx), [])), default=0.0)


def _find_batch_leaks(
    batch: pa.RecordBatch, shard: Shard, settings: LeakSettings
) -> pa.RecordBatch:
    tokens = TokenizedTexts.of(batch["text"]).folded().hashes()
    candidates = _retrieve_candidates(tokens, shard, settings.min_score)
    verbatim = _find_verbatim_matches(tokens, shard, settings.verbatim_words)
    for doc_idx, item_idx in verbatim.keys() - candidates.keys():
        candidates[doc_idx, item_idx] = [
            (start, _score_passage(tokens[doc_idx], start, shard, item_idx))
            for start in verbatim[doc_idx, item_idx]
        ]
    pairs, metrics = [], []
    for (doc_idx, item_idx), passages in candidates.items():
        question = shard.items.questions[item_idx]
        answer = shard.items.answers[item_idx]
        starts, scores = zip(*passages, strict=True)
        starts = [*starts, *verbatim.get((doc_idx, item_idx), [])]
        margin = len(question) + len(answer) + ENTRY_TERMS
        context = tokens[doc_idx][
            max(min(starts) - margin, 0) : max(starts) + 2 * ENTRY_TERMS + margin
        ]
        question_overlap = ngram_overlap(question, context, settings.run_words)
        answer_overlap = (
            ngram_overlap(answer, context, settings.run_words)
            if question_overlap
            else 0.0
        )
        if (doc_idx, item_idx) in verbatim or settings.leaked(
            question_overlap, answer_overlap
        ):
            pairs.append((doc_idx, item_idx))
            metrics.append((round(max(scores), 4), question_overlap, answer_overlap))
    doc_indices, item_indices = np.array(pairs, np.int64).reshape(-1, 2).T
    id_columns = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "item_id": shard.item_ids.take(item_indices),
    }
    metric_values = np.array(metrics).reshape(-1, len(_METRIC_COLUMNS)).T
    return pa.record_batch(
        id_columns | dict(zip(_METRIC_COLUMNS, metric_values, strict=True))
    )
