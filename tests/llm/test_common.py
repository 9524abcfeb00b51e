"""Tests for shared corpus utilities against pure Python reference implementations."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsmith.llm.common import sieve
from rowsmith.llm.common.arrays import running
from rowsmith.llm.common.components import connected_components
from rowsmith.llm.common.corpus import Corpus
from rowsmith.llm.common.numbering import numbered
from rowsmith.llm.common.ragged import RaggedArray, lengths_to_offsets, window_hashes
from rowsmith.llm.common.words import TokenizedTexts, text_slices
from rowsmith.runtime.scratch import temporary_tables
from tests.llm.brute_force import components
from tests.llm.texts import CLASHING_NAMES
from tests.support import rows, session_settings

ROWS = st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=6)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _to_ragged(lists):
    values = np.array([value for row in lists for value in row], np.uint64)
    return RaggedArray(
        values, lengths_to_offsets(np.array([len(row) for row in lists], np.int64))
    )


def _to_lists(ragged):
    return [row.tolist() for row in ragged]


@settings(max_examples=200)
@given(ROWS)
def test_ragged_array_operations_apply_per_row(lists):
    ragged = _to_ragged(lists)
    assert _to_lists(ragged.sorted_sets()) == [sorted(set(row)) for row in lists]
    assert _to_lists(ragged.followed_by(ragged)) == [row + row for row in lists]
    assert _to_lists(ragged.ngrams(3)) == [
        window_hashes(row, 3).tolist() for row in ragged
    ]
    assert _to_lists(RaggedArray.from_arrow(ragged.to_arrow()[1:])) == lists[1:]


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("aB é\t\n\v\f\r\xa0\x1f🚀"), max_size=6))
def test_tokenization_splits_on_ascii_whitespace_only(texts):
    words = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        [words.vocabulary[code].as_py().encode() for code in row] for row in words.codes
    ]
    assert tokens == [(text or "").encode().split() for text in texts]


def test_normalization_ignores_case_and_punctuation():
    texts = pa.array(["«Élan», it's -- 4.2!", "élan its 42"])
    punctuated_hashes, plain_hashes = _to_lists(
        TokenizedTexts.of(texts).folded().hashes()
    )
    assert punctuated_hashes == plain_hashes
    assert TokenizedTexts.of(texts).folded(
        keep_symbols=True
    ).codes.lengths().tolist() == [4, 3]


def test_slices_cover_all_texts_without_splitting_long_texts():
    texts = pa.array(["aa", None, "b" * 50, "cc", "dd", "ee"])
    assert list(text_slices(texts, 4)) == [slice(0, 3), slice(3, 5), slice(5, 6)]


def test_cumulative_sum_carries_across_block_boundaries(table):
    lists = [
        [],
        [5],
        *([random.Random(n).randrange(9)] * n for n in (127, 128, 129, 700)),
    ]
    cumsum_df = table("v array<int>", zip(lists)).select(
        running(F.col("v"), lambda acc, x: acc + x)
    )
    assert [sums for (sums,) in cumsum_df.collect()] == [
        list(accumulate(v)) for v in lists
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_regular_join_with_saturated_bitmap(
    table, how, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    left_df = table(
        "sieve_word int, k int", [(1, None), (2, 4), *((3, k) for k in range(200))]
    )
    lookup_df = table("k long, v int", [(None, 0), *((k, k) for k in range(0, 80, 2))])
    joined_df = sieve.prefiltered_join(left_df, lookup_df, "k", how)
    assert joined_df.columns[:2] == left_df.columns
    assert rows(joined_df) == rows(
        left_df.join(lookup_df, "k", how), *joined_df.columns
    )


def test_bitmap_filter_has_low_false_positive_rate(spark):
    passed_count = (
        sieve.BitmapFilter(spark.range(1000), "id").passed(spark.range(100_000)).count()
    )
    assert 1000 <= passed_count < 1020


@pytest.mark.parametrize("keys", [30, 300])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, keys, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 4)
    candidates = rows(
        sieve.prefilter_by_key(spark.range(4000), spark.range(keys), "id")
    )
    assert candidates[:keys] == list(zip(range(keys))) and len(candidates) <= keys + 500


def test_connected_components_match_reference_across_multiple_tasks(spark, table):
    shuffled = random.Random(1).sample(range(-50, 150), 200)
    path, leaves = shuffled[:40], shuffled[40:140]
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in leaves),
        (7000, 7000),
        (801, 800),
    ]
    with temporary_tables(spark) as store:
        result_df = connected_components(
            table("a long, b long", edges), store, edges_per_task=50
        )
        assert rows(result_df) == sorted(
            pair for pair in components(edges).items() if len({*pair}) > 1
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = numbered(spark.range(500).toDF("range"), [F.desc("range")], "n")
        assert rows(numbered_df) == [(value, 499 - value) for value in range(500)]


def test_corpus_deduplicates_by_id_and_preserves_extra_columns(odd_corpus, table):
    docs = odd_corpus({1: "one", 2: None, 3: "three"}).withColumnsRenamed(
        {"doc_id": "my.id"}
    )
    corpus = Corpus(docs, "my.id")
    assert rows(corpus.texts) == [(1, "one"), (2, ""), (3, "three")]
    filtered_df = corpus.without(table("doc_id long", [(3,), (3,), (9,)]))
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df) == [
        (1, "one", *CLASHING_NAMES),
        (2, None, *CLASHING_NAMES),
    ]
