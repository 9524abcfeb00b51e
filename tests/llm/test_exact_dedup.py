"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re

import pytest

from rowsmith.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_copies,
    merge_tree,
)
from tests.llm.texts import CLASHING_NAMES, DOCUMENT_SCHEMA
from tests.support import physical_plan, rows

LONG_TEXT = "long text " * 300_000
TEXTS = {
    **{
        doc_id: "hot" if doc_id % 3 == 0 else f"text {doc_id % 100}"
        for doc_id in range(400)
    },
    **{-(2**63): "edge", 2**63 - 1: "edge", 500: None, 501: "", 502: " ", 503: "Hot"},
    **{
        504: LONG_TEXT,
        505: LONG_TEXT,
        506: LONG_TEXT + ".",
        507: "\u00e9",
        508: "e\u0301",
    },
}


def _expected_rows(select_id):
    groups = {}
    for doc_id, text in TEXTS.items():
        groups.setdefault(text or "", []).append(doc_id)
    return sorted(
        (
            n,
            select_id(ids),
            len(ids),
            n == select_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for n in ids
    )


def test_groups_duplicates_under_smallest_id_in_dirty_corpus(odd_corpus):
    assert rows(find_exact_copies(odd_corpus(TEXTS))) == _expected_rows(min)


def test_keeps_largest_id_with_deep_merge_tree_and_small_slices(table):
    docs = table(DOCUMENT_SCHEMA, TEXTS.items()).repartition(11)
    assert rows(
        find_exact_copies(docs, "largest", fan_in=3, slice_entries=8)
    ) == _expected_rows(max)


def test_merges_equal_digests_only_if_size_and_checksum_match(table):
    # No SHA-256 collision is known, so simulate one.
    digest = bytes(range(32))
    entries = [(5, 1, 30, 0), (5, 1, 20, 3), (5, 2, 10, 2), (6, 1, 0, 1)]
    schema = "digest binary, size int, checksum long, rank long, node int"
    merged_df = merge_tree(table(schema, [(digest, *entry) for entry in entries]), 2, 8)
    assert rows(merged_df, "rank", "copies") == [(0, 1), (10, 1), (20, 2)]
    assert not re.search("Python|Arrow", physical_plan(merged_df))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(odd_corpus):
    deduped_df = drop_exact_duplicates(odd_corpus({1: "a", 2: "a", 3: None, 4: ""}))
    assert rows(deduped_df) == [(1, "a", *CLASHING_NAMES), (3, None, *CLASHING_NAMES)]


def test_handles_empty_corpus_and_rejects_invalid_keep_option(no_documents):
    assert rows(find_exact_copies(no_documents)) == []
    with pytest.raises(ValueError, match="first"):
        find_exact_copies(no_documents, "first")
