"""Align two texts along a chain of matches to find passage boundaries and edit counts."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rowsmith.llm.chaining import Match

_ROWS_PER_BATCH = 12


class Passage(NamedTuple):
    """A word-level alignment of ``text[x:x_end]`` to ``source[y:y_end]``, with its edit count."""

    x: int
    x_end: int
    y: int
    y_end: int
    edits: int


class Aligner:
    """Finds aligned passages with at most ``max_edit_share`` edits per word.

    An edit inserts, deletes or substitutes a word. A passage's score is its edit budget minus its
    edit count, and a passage is never extended if that would make the score negative. It also ends
    at any gap that needs more than ``max_gap_edits`` edits, so two copied spans are not merged
    across an original paragraph.
    """

    def __init__(self, max_edit_share: float, max_gap_edits: int):
        self._allowance = max_edit_share + 1e-9
        self._max_gap_edits = max_gap_edits

    def passages(
        self, text: np.ndarray, source: np.ndarray, chain: Sequence[Match]
    ) -> Iterator[Passage]:
        """Merge chained matches within the edit limits, then extend each passage at both ends."""
        current = None
        for match in _split_into_exact_matches(text, source, chain):
            merged = current and self._bridged(current, match, text, source)
            if current and not merged:
                yield self._extended(current, text, source)
            current = merged or Passage(match.x, match.x_end, match.y, match.y_end, 0)
        if current:
            yield self._extended(current, text, source)

    def _bridged(
        self, passage: Passage, match: Match, text: np.ndarray, source: np.ndarray
    ) -> Passage | None:
        remaining_budget = (
            int(self._allowance * (match.x_end - passage.x)) - passage.edits
        )
        limit = min(remaining_budget, self._max_gap_edits)
        edits = edit_distance(
            text[passage.x_end : match.x], source[passage.y_end : match.y], limit
        )
        if edits > limit:
            return None
        return Passage(
            passage.x, match.x_end, passage.y, match.y_end, passage.edits + edits
        )

    def _extended(
        self, passage: Passage, text: np.ndarray, source: np.ndarray
    ) -> Passage:
        x, x_end, y, y_end, edits = passage
        left_dx, left_dy, left_edits = self._extension(text[:x][::-1], source[:y][::-1])
        right_dx, right_dy, right_edits = self._extension(text[x_end:], source[y_end:])
        return Passage(
            x - left_dx,
            x_end + right_dx,
            y - left_dy,
            y_end + right_dy,
            edits + left_edits + right_edits,
        )

    def _extension(self, text: np.ndarray, source: np.ndarray) -> tuple[int, int, int]:
        """Return the text length, source length and edit count of the best prefix alignment."""
        prefix_len = _common_prefix_length(text, source)
        best = (prefix_len, prefix_len, 0)
        best_score = 0.0
        text = text[prefix_len:]
        source = source[prefix_len:]
        text = text[: self._promising(text, source)]
        text_len = 0
        for rows in _distance_rows(text, source):
            for source_len, edits in zip(rows.argmin(1).tolist(), rows.min(1).tolist()):
                text_len += 1
                score = self._allowance * text_len - edits
                if score > best_score:
                    best = (prefix_len + text_len, prefix_len + source_len, edits)
                    best_score = score
                elif score < best_score - self._max_gap_edits / 2:
                    return best
        return best

    def _promising(self, text: np.ndarray, source: np.ndarray) -> int:
        """Return an upper bound on extension length; each word not in the source costs an edit."""
        source_words = set(source.tolist())
        missing_count = 0
        max_len = 0
        for text_len, word in enumerate(text.tolist(), 1):
            missing_count += word not in source_words
            score = self._allowance * text_len - missing_count
            if score > 0:
                max_len = text_len
            elif score < -self._max_gap_edits / 2:
                break
        # The first words differ, so any extension needs at least one edit.
        return max_len if self._allowance * max_len > 1 else 0


def edit_distance(text: np.ndarray, source: np.ndarray, limit: int) -> int:
    """Return the Levenshtein distance, or an arbitrary value above ``limit`` if it is exceeded."""
    prefix_len = _common_prefix_length(text, source)
    suffix_len = _common_prefix_length(
        text[prefix_len:][::-1], source[prefix_len:][::-1]
    )
    text = text[prefix_len : len(text) - suffix_len]
    source = source[prefix_len : len(source) - suffix_len]
    if abs(len(text) - len(source)) > limit:
        return limit + 1
    distance = len(source)
    for rows in _distance_rows(text, source):
        if rows[-1].min() > limit:
            return limit + 1
        distance = int(rows[-1, -1])
    return distance


def _distance_rows(text: np.ndarray, source: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the edit distance matrix in batches, with one row per non-empty prefix of the text."""
    # Each table cell stores the sum of both prefix lengths minus their edit distance.
    last_row = 0
    for start in range(0, len(text), _ROWS_PER_BATCH):
        match_scores = (text[start : start + _ROWS_PER_BATCH, None] == source) + 1
        table = np.zeros((len(match_scores) + 1, len(source) + 1), match_scores.dtype)
        table[0] = last_row
        for scores, diag, above, row in zip(
            match_scores, table[:, :-1], table[:, 1:], table[1:, 1:]
        ):
            scores += diag
            np.maximum.accumulate(np.maximum(scores, above, out=scores), out=row)
        last_row = table[-1]
        lengths = np.arange(start + 1, start + len(table))
        yield lengths[:, None] + np.arange(len(source) + 1) - table[1:]


def _common_prefix_length(text: np.ndarray, source: np.ndarray) -> int:
    length = min(len(text), len(source))
    (mismatches,) = (text[:length] != source[:length]).nonzero()
    return int(mismatches[0]) if len(mismatches) else length


def _split_into_exact_matches(
    text: np.ndarray, source: np.ndarray, chain: Sequence[Match]
) -> Iterator[Match]:
    """Verify each match word by word, splitting it at any mismatches between seeds."""
    for x, y, length in chain:
        (mismatches,) = (text[x : x + length] != source[y : y + length]).nonzero()
        start = 0
        for end in (*mismatches.tolist(), length):
            if end > start:
                yield Match(x + start, y + start, end - start)
            start = end + 1
