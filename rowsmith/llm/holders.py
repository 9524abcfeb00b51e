"""Search all earlier occurrences of a seed for a matching passage, without aligning every pair.

An aligned passage starts and ends with a short, exactly matching boundary n-gram. A window shorter
than a passage cannot contain both, so each occurrence skips its most frequent such window and looks
up only the n-grams outside it. Texts that share only a frequent line never become candidate pairs.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from rowsmith.llm.alignment import Aligner, Passage
from rowsmith.llm.chaining import Match, find_collinear_chains, merge_anchors
from rowsmith.llm.common.ragged import (
    lengths_to_offsets,
    mark_run_starts,
    mix64,
    ranges,
    window_hashes,
)

_FIRST_PAIRS, _PAIRS_AT_ONCE = 16, 128
_WORD_SLOTS = 512


class SeedOccurrence(NamedTuple):
    """A seed at offset ``place``, with context ``words`` beginning at offset ``start``.

    ``is_open`` marks an occurrence that still needs to be matched to a source.
    """

    doc_id: int
    place: int
    start: int
    is_open: bool
    is_source: bool
    words: np.ndarray


class _PostingLists(NamedTuple):
    """An inverted index over a matrix of n-gram hashes.

    For each cell, ``firsts`` and ``earlier`` give the offset and length of the slice of ``rows``
    that lists the earlier sources containing the same hash.
    """

    rows: np.ndarray
    firsts: np.ndarray
    earlier: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, num_sources: int) -> Self:
        # Two unstable sorts are much faster than a stable one.
        order = np.argsort(hashes, axis=None)
        is_list_start = mark_run_starts(hashes.ravel()[order])
        order = np.sort(np.cumsum(is_list_start) << 32 | order) & (2**32 - 1)
        rows = (order // hashes.shape[1]).astype(np.int32)
        is_new_posting = is_list_start | mark_run_starts(rows)
        ranks = np.cumsum(is_new_posting, dtype=np.int32) - 1
        list_starts = np.maximum.accumulate(ranks * is_list_start)
        offsets, counts = np.empty((2, *hashes.shape), np.int32)
        list_ends = np.maximum.accumulate((ranks + 1) * (rows < num_sources)).clip(
            list_starts, ranks
        )
        offsets.ravel()[order], counts.ravel()[order] = (
            list_starts,
            list_ends - list_starts,
        )
        return cls(rows[is_new_posting], offsets, counts)

    def met_by(self, row: int, skip_width: int) -> Iterator[np.ndarray]:
        """Yield batches of earlier rows sharing a hash outside this row's most frequent window."""
        counts = self.earlier[row].astype(np.int64)
        prefix_sums = lengths_to_offsets(counts)
        skip_start = (prefix_sums[skip_width:] - prefix_sums[:-skip_width]).argmax()
        counts[skip_start : skip_start + skip_width] = 0
        (columns,) = counts.nonzero()
        offsets, unique_indices = np.unique(
            self.firsts[row, columns], return_index=True
        )
        counts = counts[columns[unique_indices]]
        # Read posting lists in growing batches, since a duplicate usually matches an early candidate.
        is_unseen = np.ones(row, bool)
        num_read = 0
        batch_size = 64
        while num_read < counts.max(initial=0):
            candidates = self.rows[
                ranges(offsets + num_read, np.clip(counts - num_read, 0, batch_size))
            ]
            candidates = np.sort(candidates[is_unseen[candidates]])
            is_unseen[candidates] = False
            yield candidates[mark_run_starts(candidates)]
            num_read = num_read + batch_size
            batch_size = 32 * batch_size


class OccurrenceSearch(NamedTuple):
    """Finds matching passages among seed occurrences with up to ``reach`` context words per side."""

    min_words: int
    max_edit_share: float
    max_gap_edits: int
    seed_words: int
    gap_cost: float
    reach: int

    def passages(self, occurrences: Iterable[SeedOccurrence]) -> Iterator[tuple]:
        """Yield ``(doc_id, source_id, *passage)`` for each open occurrence that has a match.

        Document ids must be non-decreasing, and sources must come first.
        """
        occurrences = list(_deduplicate_sources(occurrences))
        if occurrences[0].doc_id == occurrences[-1].doc_id or not any(
            occ.is_open for occ in occurrences
        ):
            return
        tokens = self._lined_up(occurrences)
        boundary_ngrams = _runs(tokens, self._end_words)
        buckets = self._slots(tokens)
        doc_ids = np.array([occ.doc_id for occ in occurrences])
        postings = _PostingLists.of(
            boundary_ngrams, sum(occ.is_source for occ in occurrences)
        )
        has_bucket = np.zeros((len(occurrences), 2 * _WORD_SLOTS), bool)
        for row, occ in enumerate(occurrences):
            has_bucket[row, buckets[row, self._columns(occ)]] = True
        seed_buckets = buckets[0, self.reach : self.reach + self.seed_words]
        has_bucket[:, seed_buckets % _WORD_SLOTS] = True

        def iter_candidate_sources(query_row: int) -> Iterator[int]:
            columns = self._columns(occurrences[query_row])
            for candidates in postings.met_by(query_row, min_distance):
                candidates = candidates[doc_ids[candidates] < doc_ids[query_row]]
                if len(candidates):
                    candidates = candidates[
                        self._has_words(
                            buckets[query_row], columns, has_bucket, candidates
                        )
                    ]
                starts = (
                    [0, *range(_FIRST_PAIRS, len(candidates), _PAIRS_AT_ONCE)]
                    if len(candidates)
                    else []
                )
                for start, end in pairwise([*starts, len(candidates)]):
                    batch = candidates[start:end]
                    rows = np.append(query_row, batch)
                    yield from batch[
                        self._has_pairs(tokens[rows], boundary_ngrams[rows])
                    ].tolist()

        min_distance = self.min_words - self._end_words
        in_earlier_doc = (
            postings.rows[postings.firsts] < np.searchsorted(doc_ids, doc_ids)[:, None]
        )
        in_earlier_doc &= postings.earlier > 0
        has_start_match = np.logical_or.accumulate(in_earlier_doc, axis=1)
        has_both_boundaries = (
            has_start_match[:, :-min_distance] & in_earlier_doc[:, min_distance:]
        ).any(axis=1)
        query_rows = np.flatnonzero(
            has_both_boundaries & [occ.is_open for occ in occurrences]
        ).tolist()
        get_seeds = cache(lambda: _runs(tokens, self.seed_words))
        covered_until = {}
        for query_row in query_rows:
            occ = occurrences[query_row]
            if occ.place + self.seed_words <= covered_until.get(occ.doc_id, 0):
                continue
            for src_row in iter_candidate_sources(query_row):
                if passage := self._passage(
                    occ,
                    occurrences[src_row],
                    get_seeds()[query_row],
                    get_seeds()[src_row],
                ):
                    covered_until[occ.doc_id] = passage.x_end
                    yield occ.doc_id, occurrences[src_row].doc_id, *passage
                    break

    @property
    def _end_words(self) -> int:
        """Return the minimum number of matching words the aligner needs to extend past an edit."""
        return max(1, min(int(1 / (self.max_edit_share + 1e-9)), self.seed_words))

    def _columns(self, occurrence: SeedOccurrence) -> slice:
        start = self.reach - (occurrence.place - occurrence.start)
        return slice(start, start + len(occurrence.words))

    def _lined_up(self, occurrences: list[SeedOccurrence]) -> np.ndarray:
        """Build a matrix of token hashes, aligned on the seed and padded with unique values."""
        width = 2 * self.reach + self.seed_words
        rows = 2**32 + np.arange(len(occurrences) * width).reshape(-1, width)
        for row, occ in zip(rows, occurrences, strict=True):
            row[self._columns(occ)] = occ.words
        return mix64(rows.view(np.uint64))

    def _slots(self, tokens: np.ndarray) -> np.ndarray:
        """Hash tokens into buckets, using a separate bucket range for tokens before the seed."""
        buckets = (tokens % _WORD_SLOTS).astype(np.int16)
        buckets[:, self.reach :] += _WORD_SLOTS
        return buckets

    def _has_words(
        self,
        buckets: np.ndarray,
        columns: slice,
        has_bucket: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Flag candidates within the edit budget, counting each missing query token as one edit."""
        starts = columns.start + np.flatnonzero(mark_run_starts(buckets[columns]))
        bounds = np.append(starts, columns.stop)
        gains = (
            self.max_edit_share + 1e-9 - ~has_bucket[candidates, buckets[starts, None]]
        )
        slack = np.zeros((len(bounds), len(candidates)))
        np.cumsum(gains * (bounds[1:] - starts)[:, None], axis=0, out=slack[1:])
        start_limits = np.searchsorted(
            bounds, np.minimum(bounds - self.min_words, self.reach), "right"
        )
        is_valid_end = (start_limits > 0) & (bounds >= self.reach + self.seed_words)
        return (
            slack[is_valid_end]
            >= np.minimum.accumulate(slack)[start_limits[is_valid_end] - 1]
        ).any(axis=0)

    def _has_pairs(self, tokens: np.ndarray, boundary_ngrams: np.ndarray) -> np.ndarray:
        """Flag candidate rows that share enough bigrams with the first row, in both directions.

        An edit breaks at most two bigrams and shortens the source by at most one word.
        """
        (bigram_mask, src_bigram_mask), (is_end, is_src_end) = _shared(
            _runs(tokens, 2)
        ), _shared(boundary_ngrams)
        min_length_ratio = max(
            1 - self.max_edit_share, self.seed_words / self.min_words
        )
        return self._is_dense(bigram_mask, is_end, 1) & self._is_dense(
            src_bigram_mask, is_src_end, min_length_ratio
        )

    def _is_dense(
        self, bigram_mask: np.ndarray, is_end: np.ndarray, scale: float
    ) -> np.ndarray:
        max_miss_rate = 2 * self.max_edit_share / scale + 1e-9
        min_length = int(scale * self.min_words)
        gains = max_miss_rate - ~bigram_mask
        slack = np.cumsum(gains, axis=1) - gains
        start_slack = np.where(is_end, slack, np.inf)
        start_slack[:, self.reach + 1 :] = np.inf
        end_slack = np.where(
            np.roll(is_end, self._end_words - 1, 1), slack + max_miss_rate, -np.inf
        )
        end_slack[:, : self.reach + self.seed_words - 1] = -np.inf
        min_start_slack = np.minimum.accumulate(start_slack, axis=1)
        return (
            end_slack[:, min_length - 1 :] >= min_start_slack[:, : 1 - min_length]
        ).any(axis=1)

    def _passage(
        self,
        query: SeedOccurrence,
        source: SeedOccurrence,
        seeds: np.ndarray,
        source_seeds: np.ndarray,
    ) -> Passage | None:
        dx = query.start
        dy = source.start
        width = self.seed_words
        seed_offset = query.place - dx
        shift = source.place - dy - (query.place - dx)
        seeds = seeds[self._columns(query)][: len(query.words) - width + 1]
        source_seeds = source_seeds[self._columns(source)][
            : len(source.words) - width + 1
        ]
        matches = merge_anchors(*_find_anchors(seeds, source_seeds, shift), width, 1)
        aligner = Aligner(self.max_edit_share, self.max_gap_edits)
        # Full matches can overlap at insertions or deletions; their seed start positions do not.
        trimmed_matches = [
            Match(x, y, max(length - width + 1, 1)) for x, y, length in matches
        ]
        for chain in find_collinear_chains(trimmed_matches, self.gap_cost / width):
            if (
                chain[0].x >= seed_offset + width
                or chain[-1].x_end + width <= seed_offset
            ):
                continue
            extended_matches = [
                Match(
                    match.x,
                    match.y,
                    min(match.length + width - 1, x - match.x, y - match.y),
                )
                for match, (x, y, _) in zip(
                    chain, [*chain[1:], (2**31, 2**31, 0)], strict=True
                )
            ]
            for x, x_end, y, y_end, edits in aligner.passages(
                query.words, source.words, extended_matches
            ):
                if x_end - x >= self.min_words and x <= seed_offset <= x_end - width:
                    return Passage(x + dx, x_end + dx, y + dy, y_end + dy, edits)
        return None


def _deduplicate_sources(
    occurrences: Iterable[SeedOccurrence],
) -> Iterator[SeedOccurrence]:
    seen = set()
    for occ in occurrences:
        key = (occ.place - occ.start, occ.words.tobytes())
        if occ.is_open or key not in seen:
            seen.add(key)
            yield occ


def _find_anchors(
    seeds: np.ndarray, source_seeds: np.ndarray, shift: int
) -> tuple[list, list]:
    """Pair each shared seed's position with its source position closest to ``position + shift``.

    Positions are packed into the low hash bits, so one binary search finds both seed and position.
    """
    span = 2 << len(source_seeds).bit_length()
    max_position = len(source_seeds) - 1
    source_keys = np.sort(
        source_seeds.view(np.int64) & -span | np.arange(max_position + 1)
    )
    expected_positions = np.minimum(
        np.maximum(np.arange(shift, shift + len(seeds)), 0), max_position
    )
    query_keys = seeds.view(np.int64) & -span | expected_positions
    indices = source_keys.searchsorted(query_keys)
    lower = source_keys.take(indices - 1, mode="clip")
    upper = source_keys.take(indices, mode="clip")
    nearest = np.where(
        np.abs(query_keys - lower) <= np.abs(upper - query_keys), lower, upper
    )
    (positions,) = ((nearest ^ query_keys) & -span == 0).nonzero()
    return positions.tolist(), (nearest[positions] % span).tolist()


def _runs(rows: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each cell. N-grams that overrun their row get unique values."""
    ngrams = np.resize(window_hashes(rows.ravel(), ngram_size), rows.shape)
    padding = ngrams[:, rows.shape[1] - ngram_size + 1 :]
    padding[:] = np.arange(padding.size).reshape(padding.shape)
    return ngrams


def _shared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the values that each candidate row shares with the first (query) row.

    Returns two masks: one over the query's positions and one over the candidate's.
    """
    query_values = np.sort(rows[0])
    candidates = rows[1:]
    positions = np.minimum(
        np.searchsorted(query_values, candidates), len(query_values) - 1
    )
    in_query = query_values[positions] == candidates
    in_candidate = np.zeros(candidates.shape, bool)
    in_candidate[in_query.nonzero()[0], positions[in_query]] = True
    return in_candidate[:, np.searchsorted(query_values, rows[0])], in_query
