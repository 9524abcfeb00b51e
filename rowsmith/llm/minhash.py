"""One-permutation MinHash with optimal densification (Shrivastava, 2017).

Each shingle is hashed once. The hash range is divided into bins, and a set's signature is its
minimum hash in each bin. An empty bin copies the first non-empty bin in its own random probe
sequence, which is the same for all sets. Two signatures then agree in a bin with probability equal
to the sets' Jaccard similarity, at the cost of one hash per shingle rather than one per shingle
and bin.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowsmith.llm.common.ragged import (
    RaggedArray,
    lengths_to_offsets,
    mark_run_starts,
    mix64,
)
from rowsmith.llm.common.words import TokenizedTexts


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct n-grams of ``shingle_words`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts)).hashes()
    lengths = words.lengths()
    shingles = words.ngrams(shingle_words)
    is_short = (lengths > 0) & (lengths < shingle_words)
    if is_short.any():
        text_hashes = np.zeros(len(words), np.uint64)
        for length in np.unique(lengths[is_short]):
            rows = np.flatnonzero(lengths == length)
            text_hashes[rows] = (
                words.slices(words.bounds[rows], lengths[rows]).ngrams(length).values
            )
        shingles = shingles.followed_by(
            RaggedArray(text_hashes[is_short], lengths_to_offsets(is_short))
        )
    return shingles.sorted_sets()


class OnePermutationHasher:
    """Computes MinHash signatures of ``bands * rows_per_band`` bins from sorted sets of hashes."""

    def __init__(self, bands: int, rows_per_band: int):
        self._bands = bands
        self._bins = bands * rows_per_band
        random_values = mix64(np.arange(1, self._bins**2 + 1, dtype=np.uint64))
        # Column b is the probe sequence for bin b.
        self._paths = random_values.reshape(self._bins, self._bins).argsort(axis=0)
        self._salts = random_values[: self._bins]

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature row per set. Empty sets get an all-zero placeholder."""
        shift = np.uint64(32)
        bins = (((sets.values >> shift) * np.uint64(self._bins)) >> shift).astype(
            np.int64
        )
        flat_indices = sets.owners() * self._bins + bins
        is_bin_min = mark_run_starts(flat_indices)
        signatures = np.zeros((len(sets), self._bins), np.uint64)
        is_filled = np.zeros(signatures.shape, bool)
        signatures.put(flat_indices[is_bin_min], sets.values[is_bin_min])
        is_filled.put(flat_indices[is_bin_min], True)

        rows, empty_bins = np.nonzero(~is_filled & (sets.lengths() > 0)[:, None])
        for probes in self._paths:
            if len(rows) == 0:
                break
            is_hit = is_filled[rows, probes[empty_bins]]
            signatures[rows[is_hit], empty_bins[is_hit]] = signatures[
                rows[is_hit], probes[empty_bins[is_hit]]
            ]
            rows = rows[~is_hit]
            empty_bins = empty_bins[~is_hit]
        return signatures

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Hash each band of a set's signature to an LSH bucket key. Empty sets get no buckets."""
        has_shingles = sets.lengths() > 0
        salted = mix64(self.signatures(sets)[has_shingles] ^ self._salts)
        keys = salted.reshape(-1, self._bins // self._bands).sum(
            axis=1, dtype=np.uint64
        )
        return RaggedArray(keys, lengths_to_offsets(has_shingles * self._bands))
