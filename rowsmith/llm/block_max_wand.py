"""Threshold retrieval with block-max WAND (Ding and Suel, 2011), vectorised across queries."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from rowsmith.llm.common.ragged import mark_run_starts, ranges


class Hits(NamedTuple):
    """Matching (query, index entry) pairs and their scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class BlockMaxIndex(NamedTuple):
    """An inverted index whose posting lists are partitioned into blocks by entry id range.

    A query's score for an entry is the sum of the integer impacts of the terms they share.
    Blocks are sorted by key, ``list id * ranges_count + range id``, and are followed by a
    sentinel key past the last list.
    """

    terms: np.ndarray
    list_maxima: np.ndarray
    block_keys: np.ndarray
    block_maxima: np.ndarray
    block_bounds: np.ndarray
    entries: np.ndarray
    impacts: np.ndarray
    range_width: int
    ranges_count: int

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        range_width: int = 16,
    ) -> Self:
        """Build an index from one or more postings, which must be unique by (term, entry)."""
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        impacts = impacts[order]
        ranges_count = int(entries.max()) // range_width + 1
        is_list_start = mark_run_starts(terms)
        keys = (np.cumsum(is_list_start) - 1) * ranges_count + entries // range_width
        list_starts = np.flatnonzero(is_list_start)
        block_starts = np.flatnonzero(mark_run_starts(keys))
        return cls(
            terms=terms[list_starts],
            list_maxima=np.maximum.reduceat(impacts, list_starts),
            block_keys=np.append(keys[block_starts], len(list_starts) * ranges_count),
            block_maxima=np.maximum.reduceat(impacts, block_starts),
            block_bounds=np.append(block_starts, len(keys)),
            entries=entries,
            impacts=impacts,
            range_width=range_width,
            ranges_count=ranges_count,
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 if the term is not indexed."""
        indices = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[indices] == terms, indices, -1)

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> Iterator[Hits]:
        """Yield all (query, entry) pairs scoring at least ``threshold``, which must be positive.

        The arrays pair small query ids with their terms' posting lists; duplicates count once.
        Each pair has a cursor. In each iteration every query finds its pivot, skips its cursors
        to it, and reads the postings only if the sum of the block maxima reaches the threshold.
        """
        queries, list_ids = np.divmod(
            np.unique(queries * len(self.terms) + list_ids), len(self.terms)
        )
        cursors = np.searchsorted(self.block_keys, list_ids * self.ranges_count)
        while len(queries):
            pivots = self._pivots(queries, list_ids, cursors, threshold)
            is_active = pivots < self.ranges_count
            queries = queries[is_active]
            list_ids = list_ids[is_active]
            cursors = cursors[is_active]

            pivot_keys = list_ids * self.ranges_count + pivots[is_active]
            cursors = np.maximum(cursors, np.searchsorted(self.block_keys, pivot_keys))
            at_pivot = np.flatnonzero(self.block_keys[cursors] == pivot_keys)
            upper_bounds = np.bincount(
                queries[at_pivot], self.block_maxima[cursors[at_pivot]]
            )
            candidates = at_pivot[upper_bounds[queries[at_pivot]] >= threshold]
            yield self._score_blocks(
                queries[candidates], cursors[candidates], threshold
            )

            cursors[at_pivot] += 1
            is_active = self.block_keys[cursors] // self.ranges_count == list_ids
            queries = queries[is_active]
            list_ids = list_ids[is_active]
            cursors = cursors[is_active]

    def _pivots(
        self,
        queries: np.ndarray,
        list_ids: np.ndarray,
        cursors: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return, per cursor, the first range in which its query could reach the threshold."""
        current_ranges = self.block_keys[cursors] % self.ranges_count
        order = np.argsort(queries * self.ranges_count + current_ranges)
        maxima = self.list_maxima[list_ids[order]]
        sums = np.cumsum(maxima, dtype=np.int64)
        query_offsets = np.maximum.accumulate(
            np.where(mark_run_starts(queries[order]), sums - maxima, 0)
        )
        candidates = order[sums - query_offsets >= threshold]
        pivots = np.full(queries.max() + 1, self.ranges_count)
        np.minimum.at(pivots, queries[candidates], current_ranges[candidates])
        return pivots[queries]

    def _score_blocks(
        self, queries: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Hits:
        starts = self.block_bounds[blocks]
        sizes = self.block_bounds[blocks + 1] - starts
        postings = ranges(starts, sizes)
        query_stride = self.ranges_count * self.range_width
        pairs, pair_of_posting = np.unique(
            np.repeat(queries, sizes) * query_stride + self.entries[postings],
            return_inverse=True,
        )
        scores = np.bincount(pair_of_posting, self.impacts[postings])
        is_hit = scores >= threshold
        return Hits(*np.divmod(pairs[is_hit], query_stride), scores[is_hit])
