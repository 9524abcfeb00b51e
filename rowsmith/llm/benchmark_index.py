"""A sharded BM25 index of benchmark questions, with a configurable shard size.

Terms are word bigrams, normalised to lower-case letters and digits: a copied question retains
nearly all of them, while a text that is merely on the same topic shares few. A long question is
split into several index entries, so that each fits within one passage of a training document.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.block_max_wand import BlockMaxIndex
from rowsmith.llm.common.ragged import RaggedArray, mark_run_starts, ranges
from rowsmith.llm.common.words import TokenizedTexts
from rowsmith.runtime.scratch import new_scratch_path, temporary_tables
from rowsmith.runtime.workers import map_batches, map_cogroups

TERM_WORDS = 2
ENTRY_TERMS = 64
# Shorter questions are common in ordinary text, so a match is not evidence of contamination.
MIN_QUESTION_WORDS = 4
# An entry's score when a passage contains all of its terms.
MAX_SCORE = 1_000_000
# Standard BM25 parameters: term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75


class ItemWords(NamedTuple):
    """Word hashes for the questions and answers in a batch of benchmark items."""

    questions: RaggedArray
    answers: RaggedArray

    @classmethod
    def of(cls, items: pa.RecordBatch) -> Self:
        """Tokenise and hash the ``question`` and ``answer`` columns.

        Without an answer column, items are treated as completion tasks, and the last quarter of
        their words is the answer.
        """
        words = TokenizedTexts.of(items["question"]).folded().hashes()
        if "answer" in items.column_names:
            return cls(words, TokenizedTexts.of(items["answer"]).folded().hashes())
        lengths = words.lengths()
        splits = np.maximum(
            lengths - lengths // 4, np.minimum(lengths, MIN_QUESTION_WORDS)
        )
        starts = words.bounds[:-1]
        return cls(
            words.slices(starts, splits),
            words.slices(starts + splits, lengths - splits),
        )

    def entries(self) -> tuple[RaggedArray, np.ndarray]:
        """Split question terms into evenly sized entries; return them and their item indices."""
        terms = self.questions.ngrams(TERM_WORDS)
        is_indexed = self.questions.lengths() >= MIN_QUESTION_WORDS
        counts = -(-terms.lengths() // ENTRY_TERMS) * is_indexed
        items = np.repeat(np.arange(len(terms)), counts)
        chunk_idx = ranges(np.zeros(len(terms), np.int64), counts)
        starts, ends = (
            (chunk_idx + n) * terms.lengths()[items] // counts[items] for n in (0, 1)
        )
        return terms.slices(terms.bounds[items] + starts, ends - starts), items

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted n-gram hashes of indexed items, answers included, with item indices."""
        ngrams = self.questions.followed_by(self.answers).ngrams(width).sorted_sets()
        ngrams = ngrams.where(
            (self.questions.lengths() >= MIN_QUESTION_WORDS)[ngrams.owners()]
        )
        order = np.argsort(ngrams.values)
        return ngrams.values[order], ngrams.owners()[order].astype(np.int32)


class Shard(NamedTuple):
    """A subset of benchmark items, with their inverted index and long n-gram hashes."""

    item_ids: pa.Array
    items: ItemWords
    item_of_entry: np.ndarray
    runs: np.ndarray
    item_of_run: np.ndarray
    index: BlockMaxIndex

    def packed(self) -> bytes:
        """Serialise the shard as a single Arrow row with one list column per array."""
        word_arrays = (
            array for part in self.items for array in (part.values, part.bounds)
        )
        numeric = (
            *word_arrays,
            self.item_of_entry,
            self.runs,
            self.item_of_run,
            *self.index,
        )
        arrays = [self.item_ids, *(pa.array(np.atleast_1d(field)) for field in numeric)]
        columns = [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]
        batch = pa.record_batch({str(i): column for i, column in enumerate(columns)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def load(cls, uri: str) -> Self:
        """Load a shard from a file URI returned by :func:`index_shards`."""
        # Arrow expects s3:// in place of Hadoop's s3a:// and s3n:// schemes.
        filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        with filesystem.open_input_file(path) as source:
            (payload,) = pq.ParquetFile(source).read(use_threads=False)["packed"]
        batch = pa.ipc.open_stream(payload.as_py()).read_next_batch()
        item_ids, *arrays = (column.flatten() for column in batch.columns)
        numeric = [array.to_numpy() for array in arrays]
        items = ItemWords(RaggedArray(*numeric[:2]), RaggedArray(*numeric[2:4]))
        item_of_entry, ngrams, item_of_ngram, *index_arrays, range_width, num_ranges = (
            numeric[4:]
        )
        index = BlockMaxIndex(*index_arrays, range_width.item(), num_ranges.item())
        return cls(item_ids, items, item_of_entry, ngrams, item_of_ngram, index)


def index_shards(items: DataFrame, shard_bytes: int, verbatim_words: int) -> list[str]:
    """Index ``item_id``, ``question`` and optional ``answer``, about ``shard_bytes`` per shard.

    Each shard is built in a task and written to shared storage; only the file URIs are collected.
    Document frequencies and lengths are computed globally, so scores do not depend on sharding.
    Each entry's BM25 weights are normalised to sum to :data:`MAX_SCORE`, so a single threshold
    works for both short and long questions.
    """
    with temporary_tables(items.sparkSession) as materialize:
        items = materialize(items.distinct(), "test-items")
        total_bytes = items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
        ).first()[0]
        num_shards = math.ceil((total_bytes or 1) / shard_bytes)
        items = items.withColumn(
            "shard", F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
        )
        schema = "shard long, term long, repeats long, opens_entry boolean"
        postings = materialize(
            map_batches(items, _build_posting_batches, schema), "postings"
        )
        num_entries, num_terms = postings.agg(
            F.count_if("opens_entry"), F.sum("repeats")
        ).first()
        if not num_entries:
            return []

        def build_shard_table(rows: pa.Table, doc_freqs: pa.Table) -> pa.Table:
            payloads = []
            if doc_freqs.num_rows:
                (batch,) = rows.combine_chunks().to_batches()
                shard = _build_shard(
                    batch,
                    doc_freqs,
                    num_entries,
                    num_terms / num_entries,
                    verbatim_words,
                )
                payloads.append(shard.packed())
            return pa.table({"packed": pa.array(payloads, pa.binary())})

        global_freqs = postings.groupBy("term").count()
        shard_terms = (
            postings.select("shard", "term").distinct().join(global_freqs, "term")
        )
        shards = map_cogroups(
            items, shard_terms, "shard", build_shard_table, "packed binary"
        )
        output_path = new_scratch_path(items.sparkSession, "index-shards")
        shards.write.option("maxRecordsPerFile", 1).parquet(output_path)
        saved_shards = items.sparkSession.read.schema(shards.schema).parquet(
            output_path
        )
        return [uri for (uri,) in saved_shards.select(F.input_file_name()).collect()]


def _build_postings(entries: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry id, term and term frequency for each distinct (entry, term) pair."""
    entry_ids = entries.owners()
    terms = entries.values[np.lexsort((entries.values, entry_ids))]
    run_starts = np.flatnonzero(mark_run_starts(entry_ids) | mark_run_starts(terms))
    return (
        entry_ids[run_starts],
        terms[run_starts],
        np.diff(run_starts, append=len(terms)),
    )


def _build_posting_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, item_of_entry = ItemWords.of(batch).entries()
        entry_ids, terms, term_freqs = _build_postings(entries)
        yield pa.record_batch(
            {
                "shard": batch["shard"].take(item_of_entry[entry_ids]),
                "term": terms.view(np.int64),
                "repeats": term_freqs,
                "opens_entry": mark_run_starts(entry_ids),
            }
        )


def _build_shard(
    batch: pa.RecordBatch,
    doc_freq_table: pa.Table,
    total_entries: int,
    mean_length: float,
    verbatim_words: int,
) -> Shard:
    items = ItemWords.of(batch)
    entries, item_of_entry = items.entries()
    entry_ids, terms, term_freqs = _build_postings(entries)

    doc_freq_table = doc_freq_table.sort_by("term")
    term_indices = np.searchsorted(
        doc_freq_table["term"].to_numpy(), terms.view(np.int64)
    )
    doc_freqs = doc_freq_table["count"].to_numpy()[term_indices]
    idf = np.log1p((total_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = _K1 * (1 - _B + _B * entries.lengths()[entry_ids] / mean_length)
    weights = idf * term_freqs * (_K1 + 1) / (term_freqs + length_norm)

    impacts = np.rint(MAX_SCORE * weights / np.bincount(entry_ids, weights)[entry_ids])
    index = BlockMaxIndex.build(
        terms, entry_ids.astype(np.int32), impacts.astype(np.int32)
    )
    return Shard(
        batch["item_id"], items, item_of_entry, *items.runs(verbatim_words), index
    )
