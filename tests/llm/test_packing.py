"""Tests that sequence packing preserves the tokenizer's exact token IDs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowsmith.llm.packing import bucket_sequences, tokenize_and_chunk, write_buckets
from rowsmith.llm.tokenizing import TextEncoder
from tests.llm.texts import TextGenerator
from tests.support import rows

EDGE_CASE_FRAGMENTS = (
    *"aZ9'.,é\u0301Σİ🚀 \t\n\v\f\r\xa0\x85\x1c\u2028",
    "'ll",
    "the",
    "<|endoftext|>",
)
EDGE_CASE_TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)
TEXTS = {n: TextGenerator(n).text(n * n) for n in range(1, 25)} | {
    30: None,
    31: "",
    32: "word " * 70_000,
}


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json, max_remembered=40), Tokenizer.from_str(
        tokenizer_json
    )


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return str(tokenizer_dir / "word_bpe_49k.json")


@pytest.fixture(scope="module")
def sequences(odd_corpus, path):
    return bucket_sequences(
        tokenize_and_chunk(odd_corpus(TEXTS), path, 1, 256), batch_tokens=512
    )


@settings(max_examples=300)
@given(st.lists(st.none() | EDGE_CASE_TEXT, max_size=5))
def test_word_cache_preserves_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    actual = [row.tolist() for row in encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_power_of_two_chunks_reconstruct_each_document(sequences, path):
    tokenizer = Tokenizer.from_file(path)
    chunks = rows(sequences, "doc_id", "start", "length", "doc_tokens", "token_ids")
    assert {chunk[0] for chunk in chunks} == set(TEXTS)
    for doc_id, text in TEXTS.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        n_full, remainder = divmod(len(ids), 256)
        lengths = [256] * n_full + [
            1 << bit for bit in reversed(range(8)) if remainder >> bit & 1
        ]
        starts = np.cumsum([0, *lengths[:-1]])
        assert [chunk[1:] for chunk in chunks if chunk[0] == doc_id] == [
            (
                start,
                length,
                len(ids),
                np.array(ids[start : start + length], "<u4").tobytes(),
            )
            for start, length in zip(starts, lengths, strict=True)
        ]


def test_sequences_are_numbered_longest_first_and_split_into_full_batches(sequences):
    actual = rows(sequences, "sequence_id", "length", "batch")
    assert [sequence_id for sequence_id, _, _ in actual] == list(range(len(actual)))
    assert [row[1:] for row in actual] == [
        (length, index * length // 512)
        for length, count in sorted(
            Counter(row[1] for row in actual).items(), reverse=True
        )
        for index in range(count)
    ]


def test_sequence_order_is_independent_of_partitioning(sequences):
    rebucketed = bucket_sequences(sequences.repartition(5), batch_tokens=512)
    assert rows(rebucketed, *sequences.columns) == rows(sequences)


def test_written_buckets_contain_all_sequences(spark, sequences, output):
    write_buckets(sequences, output)
    assert rows(spark.read.parquet(output), *sequences.columns) == rows(sequences)


def test_handles_empty_input_and_rejects_invalid_max_length(no_documents, path):
    assert rows(bucket_sequences(tokenize_and_chunk(no_documents, path, 1))) == []
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(no_documents, path, 1, max_length=100)
