"""Tests for alignment optimisations against naive reference implementations."""

import numpy as np
import pytest

from rowsmith.llm import alignment
from rowsmith.llm.alignment import Aligner
from rowsmith.llm.chaining import Match
from rowsmith.llm.common.ragged import mix64, window_hashes
from rowsmith.llm.holders import _find_anchors


def test_exact_match_in_unrelated_text_skips_edit_distance_matrix(monkeypatch):
    compared = []
    original_fn = alignment._distance_rows
    monkeypatch.setattr(
        alignment, "_distance_rows", lambda *a: compared.extend(a[0]) or original_fn(*a)
    )
    text = np.r_[100:150, :60, 200:250]
    source = np.r_[300:350, :60, 400:450]
    passages = Aligner(0.2, 16).passages(text, source, [Match(60, 60, 20)])
    assert list(passages) == [(50, 110, 50, 110, 0)]
    assert compared == []


@pytest.mark.parametrize("vocabulary", [2, 6, 1000])
def test_passage_end_matches_full_edit_distance_matrix(vocabulary):
    rng = np.random.default_rng(vocabulary)
    for _ in range(100):
        source = rng.integers(vocabulary, size=rng.integers(60))
        is_edited = rng.random(len(source)) < rng.random() / 2
        text = np.where(is_edited, rng.integers(vocabulary, size=len(source)), source)
        text = text.repeat(rng.choice(3, len(text), p=[0.04, 0.92, 0.04]))
        row = list(range(len(source) + 1))
        best = (0, 1, 0, 1, 0)
        best_score = 0
        for i, word in enumerate(text, 1):
            prev_row, row = row, [i]
            for j, source_word in enumerate(source):
                row.append(
                    min(
                        row[j] + 1,
                        prev_row[j + 1] + 1,
                        prev_row[j] + (word != source_word),
                    )
                )
            score = (0.2 + 1e-9) * i - min(row)
            if score > best_score:
                best = (0, 1 + i, 0, 1 + np.argmin(row), min(row))
                best_score = score
            elif score < best_score - 8:
                break
        passages = Aligner(0.2, 16).passages(
            np.r_[-1, text], np.r_[-1, source], [Match(0, 0, 1)]
        )
        assert list(passages) == [best]


@pytest.mark.parametrize("shift", [-70, 0, 9, 70])
def test_seed_anchors_to_first_nearest_source_position(shift):
    rng = np.random.default_rng(0)
    seeds, source = (
        mix64(rng.integers(30, size=size, dtype=np.uint64)) for size in (90, 63)
    )
    expected = [
        (x, min(np.flatnonzero(source == seed), key=lambda y: abs(y - x - shift)))
        for x, seed in enumerate(seeds)
        if seed in source
    ]
    assert list(zip(*_find_anchors(seeds, source, shift), strict=True)) == expected


@pytest.mark.parametrize("width", [1, 2, 5, 8, 50, 60, 61])
def test_window_hashes_match_sequential_polynomial_hash(width):
    hashes = mix64(np.arange(60, dtype=np.uint64))
    expected = []
    for start in range(61 - width):
        combined = width
        for value in hashes[start : start + width].tolist():
            combined = (combined * 0x9E3779B97F4A7C15 + value) % 2**64
        expected.append(combined)
    assert (
        window_hashes(hashes, width).tolist()
        == mix64(np.array(expected, np.uint64)).tolist()
    )
