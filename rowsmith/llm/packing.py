"""Sequence packing by dataset decomposition (Pouransari et al., 2024).

Each document is split by the binary decomposition of its token count: 5,000 tokens become chunks of
2048, 2048, 512, 256, 128 and 8. Chunks of equal length form a bucket, and each batch is drawn from
a single bucket. No sequence crosses a document boundary or needs padding, and no token is dropped.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.common.corpus import Corpus
from rowsmith.llm.common.numbering import numbered
from rowsmith.llm.common.ragged import RaggedArray, lengths_to_offsets
from rowsmith.llm.common.words import split_batches_by_size
from rowsmith.llm.tokenizing import TextEncoder
from rowsmith.runtime.scratch import temporary_tables
from rowsmith.runtime.workers import WorkerCachedValue, map_batches

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
# Every batch is matched against the entire word cache, so batches are larger here than elsewhere.
_BATCH_BYTES = 4 * 2**20


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole documents, append ``end_id`` and split them into power-of-two chunks.

    Returns one row per chunk: ``doc_id``, ``start`` (the token offset in the document), ``length``,
    ``doc_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers). A null or empty text
    yields one chunk containing only ``end_id``, and a long text yields as many full-length chunks
    as needed. An empty input produces no rows. See :class:`Corpus` for how null ids, duplicate ids
    and extra columns are handled.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the machine that submits the job.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"the longest sequence must be a power of two, not {max_length}"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerCachedValue(docs.sparkSession, lambda: TextEncoder(tokenizer_json))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            token_ids = encoder.get().encode(batch["text"])
            ids_with_eos = np.insert(token_ids.values, token_ids.bounds[1:], end_id)
            tokens = RaggedArray(
                ids_with_eos, lengths_to_offsets(token_ids.lengths() + 1)
            )
            yield _split_into_chunks(batch["doc_id"], tokens, max_length)

    return map_batches(
        Corpus(docs, id_col, text_col).texts, chunk_batches, _CHUNK_SCHEMA
    )


def bucket_sequences(
    chunks: DataFrame, batch_tokens: int = 2**19, seed: int = 42
) -> DataFrame:
    """Bucket chunks by length, one sequence per chunk, in a reproducible random order.

    Adds ``sequence_id``, a zero-based index across all buckets from longest to shortest, and
    ``batch``, a zero-based index within each bucket. Every batch except a bucket's last contains
    ``batch_tokens`` tokens, provided that is a multiple of the bucket's sequence length.
    """
    sort_keys = [
        F.desc("length"),
        F.xxhash64("doc_id", "start", F.lit(seed)),
        F.col("doc_id"),
        F.col("start"),
    ]
    with temporary_tables(chunks.sparkSession) as store:
        sequences = numbered(store(chunks, "pieces"), sort_keys, "sequence_id")
    # One row per power of two, so this is small enough to broadcast.
    bucket_starts = sequences.groupBy("length").agg(F.min("sequence_id").alias("batch"))
    token_offset = (F.col("sequence_id") - F.col("batch")) * F.col("length")
    return (
        sequences.drop("batch")
        .join(F.broadcast(bucket_starts), "length")
        .withColumn("batch", F.call_function("div", token_offset, F.lit(batch_tokens)))
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``length``, with each file sorted by ``sequence_id``."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(path)


def _split_into_chunks(
    doc_ids: pa.Array, tokens: RaggedArray, max_length: int
) -> pa.RecordBatch:
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    doc_lengths = tokens.lengths()
    chunk_counts = doc_lengths[:, None] // chunk_sizes
    chunk_counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(chunk_sizes, len(tokens)), chunk_counts.ravel())
    doc_indices = np.repeat(np.arange(len(tokens)), chunk_counts.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - tokens.bounds[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "token_ids": RaggedArray(tokens.values.astype("<u4"), offsets).to_binary(),
        }
    )
