"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowsmith.llm import near_dedup
from rowsmith.llm.minhash import OnePermutationHasher, shingle_sets
from rowsmith.llm.near_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from rowsmith.runtime.scratch import temporary_tables
from tests.llm import brute_force
from tests.llm.texts import CLASHING_NAMES, TextGenerator
from tests.support import rows


def _generate_texts():
    gen, texts = TextGenerator(5), []
    for length in (20, 60, 200):
        base = gen.text(length)
        texts += [
            gen.edited(base, edits) for edits in range(length // 12) for _ in range(3)
        ]
    source_words = gen.words(400)
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 8)]
    # Pairs share 40 and 39 of 50 four-word shingles: exactly at the threshold and just below it.
    for prefix_length in (43, 42):
        words = gen.words(53)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    long_text = gen.text(60_000)
    texts += [
        long_text,
        gen.edited(long_text, 50),
        long_text[:200_000] + " " + gen.text(30_000),
    ]
    texts += [None, None, "", " \n", "One two", "one\tTWO ", "two one"]
    texts += ["É", "é", "a a a a a a", "a a a a"]
    gen.random.shuffle(texts)
    return dict(enumerate(texts, -5))


def test_duplicate_groups_match_brute_force(odd_corpus):
    texts = _generate_texts()
    groups = brute_force.near_duplicate_groups(texts, 4)
    assert rows(
        find_near_duplicates(odd_corpus(texts), MinHashSettings(shingle_words=4))
    ) == [
        (n, len(brute_force.shingles(text, 4)), groups[n], groups[n] == n)
        for n, text in texts.items()
    ]


def test_skewed_bucket_finds_all_links_with_few_comparisons(spark, table, monkeypatch):
    rng = np.random.default_rng(2)
    boilerplate = list(range(60))

    def draw_shingles(count):
        return rng.integers(1000, 2**60, count).tolist()

    cluster_bases = [boilerplate + draw_shingles(40) for _ in range(12)]
    sets = [boilerplate + draw_shingles(30) for _ in range(400)]
    for i, base in enumerate(cluster_bases):
        sets += [base + draw_shingles(member % 14) for member in range(2 + i * i // 2)]
    schema = "doc_id long, buckets array<long>, collisions long, size long, shingles array<long>"
    candidates = table(
        schema, [(n, [7], 1, len(hashes), hashes) for n, hashes in enumerate(sets)]
    )

    pair_counts, confirm = [], near_dedup._confirmed
    monkeypatch.setattr(
        near_dedup,
        "_confirmed",
        lambda *args: pair_counts.append(args[0].count()) or confirm(*args),
    )
    with temporary_tables(spark) as store:
        actual = rows(
            near_dedup.link_bucket_members(store(candidates, "candidates"), 0.8, store)
        )
    sets = [set(hashes) for hashes in sets]
    pairs = list(combinations(range(len(sets)), 2))
    edges = [(a, b) for a, b in pairs if brute_force.similar(sets[a], sets[b])]
    roots = brute_force.components(edges)
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    assert sum(pair_counts) < len(pairs) / 10


@pytest.mark.parametrize("size", [2, 10, 1000])
def test_signatures_estimate_jaccard_similarity(size):
    gen = TextGenerator(size)
    hasher = OnePermutationHasher(40, 6)
    estimates = []
    for _ in range(40):
        shared_words = gen.words(size)
        texts = [" ".join(shared_words + gen.words(size // 2)) for _ in range(2)]
        signature_a, signature_b = hasher.signatures(shingle_sets(pa.array(texts), 1))
        assert signature_a.all() and signature_b.all()
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.std(estimates) < 0.06


def test_keeps_first_document_per_group_and_preserves_columns(odd_corpus):
    text = TextGenerator(1).text(50)
    deduped = drop_near_duplicates(
        odd_corpus({1: text, 2: f"{text} more", 3: None, 4: None})
    )
    assert rows(deduped) == [
        (n, t, *CLASHING_NAMES) for n, t in ((1, text), (3, None), (4, None))
    ]


def test_empty_input_returns_no_groups(no_documents):
    assert rows(find_near_duplicates(no_documents)) == []
