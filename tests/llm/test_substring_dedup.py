"""Tests for substring deduplication: injected duplicates and brute-force chaining and alignment."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowsmith.llm import substring_dedup
from rowsmith.llm.alignment import edit_distance
from rowsmith.llm.chaining import Match, find_collinear_chains, merge_anchors
from rowsmith.llm.common.ragged import RaggedArray
from rowsmith.llm.seeds import mark_minimizers
from rowsmith.llm.substring_dedup import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.brute_force import levenshtein, shingles
from tests.llm.texts import DOCUMENT_SCHEMA, TextGenerator, collect_by_id
from tests.support import rows

TEXT_GENERATOR = TextGenerator(7)
EXACT, SHORT, FUZZY, MOSAIC, LEFT, RIGHT = (
    TEXT_GENERATOR.words(n) for n in (50, 49, 150, 60, 80, 80)
)
LONG_TEXT = TEXT_GENERATOR.text(40_000)


def _pad_with_unique_text(*passages):
    """Join passages with 30 random words before, between and after them."""
    return " ".join(
        word for part in (*passages, []) for word in (*TEXT_GENERATOR.words(30), *part)
    )


TEXTS = {
    1: _pad_with_unique_text(EXACT, SHORT, FUZZY),
    2: "é🚀\n" + _pad_with_unique_text([f"{word.upper()}," for word in EXACT]),
    3: _pad_with_unique_text(SHORT),
    4: _pad_with_unique_text(
        FUZZY[:20]
        + TEXT_GENERATOR.edited(" ".join(FUZZY[20:-20]), 7).split()
        + FUZZY[-20:]
    ),
    5: _pad_with_unique_text(MOSAIC[:40]),
    6: _pad_with_unique_text(MOSAIC[20:]),
    7: _pad_with_unique_text(MOSAIC),
    8: _pad_with_unique_text(MOSAIC),
    9: _pad_with_unique_text(LEFT, RIGHT),
    10: _pad_with_unique_text(LEFT, RIGHT),
    11: _pad_with_unique_text(RIGHT, LEFT),
    12: LONG_TEXT,
    13: LONG_TEXT,
    14: _pad_with_unique_text(LONG_TEXT.split()[-70:]),
    15: "echo " * 300,
    16: "echo " * 700,
    17: _pad_with_unique_text(*[TEXT_GENERATOR.words(60)] * 2),
    **{18: None, 19: "", 20: "few words", 21: "few words"},
}


@pytest.fixture(scope="module")
def cut(odd_corpus):
    return collect_by_id(remove_repeated_passages(odd_corpus(TEXTS)))


def test_removes_only_later_duplicates(cut):
    removed = {
        n: (row.removed_words, row.source_ids) for n, row in cut.items() if row.spans
    }
    assert removed == {
        2: (50, [1]),
        4: (len(TEXTS[4].split()) - 60, [1]),
        8: (60, [7]),
        10: (160, [9]),
        11: (160, [9]),
        13: (40_000, [12]),
        14: (70, [12]),
        16: (700, [15]),
    }
    assert all(
        cut[n].text == (text or "") for n, text in TEXTS.items() if n not in removed
    )


def test_spans_use_code_point_offsets(cut):
    ((start, end),) = cut[2].spans
    assert TEXTS[2][start:end] == " ".join(f"{word.upper()}," for word in EXACT)
    assert cut[2].text == TEXTS[2][:start] + TEXTS[2][end:]


def test_spliced_documents_yield_valid_matches_and_leave_no_long_duplicates(table):
    gen, words = TextGenerator(3, vocabulary=6), {}
    for doc_id in range(60):
        words[doc_id] = gen.words(10)
        for _ in range(5):
            source = words[gen.random.randrange(doc_id + 1)]
            start = gen.random.randrange(len(source))
            excerpt = source[start : start + gen.random.randrange(30)]
            words[doc_id] += excerpt + gen.words(doc_id % 3)
    docs = table(
        DOCUMENT_SCHEMA, [(n, " ".join(tokens)) for n, tokens in words.items()]
    )
    actual = find_repeated_passages(
        docs, PassageSettings(min_words=20, seed_words=4, seed_window=5)
    )

    remaining = {n: list(tokens) for n, tokens in words.items()}
    passages = rows(actual)
    assert len(passages) > 20
    for doc_id, source_id, start, end, source_start, source_end, edits in passages:
        distance = levenshtein(
            words[doc_id][start:end], words[source_id][source_start:source_end]
        )
        assert (
            source_id < doc_id
            and end - start >= 20
            and distance <= edits <= (end - start) / 5
        )
        remaining[doc_id][start:end] = [f"cut{doc_id}"] * (end - start)
    ngrams = [
        ngram
        for tokens in remaining.values()
        for ngram in shingles(" ".join(tokens), 20)
    ]
    assert len(ngrams) == len(set(ngrams))


def test_finds_fuzzy_duplicate_despite_earlier_partial_matches(table):
    gen = TextGenerator(11)
    edited = [*gen.words(30), *MOSAIC[:30], "changed", *MOSAIC[31:], *gen.words(30)]
    texts = {n: TEXTS[n] for n in (5, 6, 7)} | {8: " ".join(edited)}
    actual = find_repeated_passages(table(DOCUMENT_SCHEMA, texts.items()))
    assert rows(actual) == [(8, 7, 30, 90, 30, 90, 1)]


def test_adding_short_excerpts_does_not_change_matches(table):
    gen, pairs, excerpts = TextGenerator(12), [], []
    for i in range(40):
        passage = gen.words(60 + 8 * i)
        edited = gen.edited(" ".join(passage), 1 + i // 2)
        pairs += [
            f"{gen.text(30)} {text} {gen.text(30)}"
            for text in (" ".join(passage), edited)
        ]
        for start in [*range(0, len(passage), 20)] * (1 + i % 4 * 8):
            excerpts.append(
                " ".join(gen.words(9) + passage[start : start + 40] + gen.words(9))
            )
    all_docs = list(enumerate(excerpts + pairs))
    without_excerpts, with_excerpts = (
        {
            (doc_id, position)
            for doc_id, _, start, end, *_ in rows(
                find_repeated_passages(table(DOCUMENT_SCHEMA, docs))
            )
            for position in range(start, end)
        }
        for docs in (all_docs[len(excerpts) :], all_docs)
    )
    assert len({doc_id for doc_id, _ in without_excerpts}) == 40
    assert with_excerpts == without_excerpts


def test_frequent_seed_search_finds_source_with_bounded_block_size(table, monkeypatch):
    gen = TextGenerator(14)
    block_sizes = []
    original_search = substring_dedup._searched
    passage = gen.words(60)
    excerpts = {n: passage[20:] if n % 2 else passage[:40] for n in range(160)}
    excerpts |= {120: passage, 159: [*passage[:30], "changed", *passage[31:]]}
    texts = [
        (n, " ".join(gen.words(30) + words + gen.words(30)))
        for n, words in excerpts.items()
    ]

    def spy_search(searches, *args):
        block_sizes.extend(
            row["count"] for row in searches.groupBy(*keys).count().collect()
        )
        return original_search(searches, *args)

    keys = substring_dedup._SEARCH_KEY
    monkeypatch.setattr(substring_dedup, "_FIRST_BLOCK", 4)
    monkeypatch.setattr(substring_dedup, "_LATER_BLOCK", 8)
    monkeypatch.setattr(substring_dedup, "_searched", spy_search)
    assert rows(find_repeated_passages(table(DOCUMENT_SCHEMA, texts))) == [
        (159, 120, 30, 90, 30, 90, 1)
    ]
    assert max(block_sizes) <= 32


def test_partially_duplicated_span_can_be_a_match_source(table):
    prefix = TextGenerator(13).words(20)
    overlapping = [prefix + MOSAIC[:40], MOSAIC[20:], prefix + MOSAIC, MOSAIC]
    extended = [LEFT, [*LEFT, "more"], [*LEFT, "more"]]
    docs = table(DOCUMENT_SCHEMA, enumerate(map(" ".join, overlapping + extended)))
    removed = dict(rows(remove_repeated_passages(docs), "doc_id", "removed_words"))
    assert removed == {0: 0, 1: 0, 2: 60, 3: 60, 4: 0, 5: 80, 6: 81}


def test_handles_empty_input_and_rejects_low_min_words(no_documents):
    assert rows(remove_repeated_passages(no_documents)) == []
    with pytest.raises(ValueError, match="could miss"):
        PassageSettings(min_words=20)


@pytest.mark.parametrize("seed", range(30))
def test_first_chain_has_optimal_score(seed):
    rng, gap_cost = random.Random(seed), 0.125
    sampled = (
        Match(rng.randrange(90), rng.randrange(90), rng.randint(1, 9))
        for _ in range(40)
    )
    matches = sorted(set(sampled))

    def score_gap(prev, curr):
        gaps = (curr.x - prev.x_end, curr.y - prev.y_end)
        return -gap_cost * sum(gaps) if min(gaps) >= 0 else -np.inf

    best = {}
    for match in matches:
        best[match] = match.length + max(
            [0, *(best[prev] + score_gap(prev, match) for prev in best)]
        )
    first, *others = find_collinear_chains(matches, gap_cost)
    score = sum(match.length for match in first) + sum(
        score_gap(*pair) for pair in pairwise(first)
    )
    assert score == max(best.values())
    assert sorted(match for chain in (first, *others) for match in chain) == matches


def test_anchors_are_merged_on_same_diagonal_and_downsampled_in_repeats():
    merged = merge_anchors([0, 5, 30, 33], [10, 15, 40, 90], 4, 6)
    assert merged == [(0, 10, 9), (30, 40, 4), (33, 90, 4)]
    assert merge_anchors(range(10), [0] * 10, 4, 6) == [
        (0, 0, 4),
        (4, 0, 4),
        (8, 0, 4),
        (9, 0, 4),
    ]


@settings(max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=9)] * 2, st.integers(0, 5))
def test_edit_distance_is_exact_up_to_limit(left, right, limit):
    actual = edit_distance(np.array(left), np.array(right), limit)
    assert min(actual, limit + 1) == min(levenshtein(left, right), limit + 1)


def test_minimizers_are_window_minima_within_each_row():
    hashes = RaggedArray(
        np.array([5, 3, 4, 9, 8, 0, 1, 7, 7, 7], np.uint64), np.array([0, 5, 7, 10])
    )
    assert np.flatnonzero(mark_minimizers(hashes, 3)).tolist() == [1, 2, 7, 8, 9]
