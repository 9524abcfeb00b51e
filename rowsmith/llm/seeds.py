"""Selection of seed n-grams for finding texts that share a passage."""

import numpy as np

from rowsmith.llm.common.ragged import RaggedArray, lengths_to_offsets


def mark_minimizers(hashes: RaggedArray, window_size: int) -> np.ndarray:
    """Return a mask of the minimum hashes, including ties, in each sliding window within a row.

    Identical windows select the same minimizers regardless of position, and consecutive
    minimizers in a row are at most ``window_size`` apart.
    """
    values = hashes.values
    n_windows = max(len(values) - window_size + 1, 0)
    row_ids = hashes.owners()
    within_row = (
        row_ids[:n_windows] == row_ids[window_size - 1 : window_size - 1 + n_windows]
    )
    minima = values[:n_windows].copy()
    for offset in range(1, window_size):
        np.minimum(minima, values[offset : offset + n_windows], out=minima)
    mask = np.zeros(len(values), bool)
    for offset in range(window_size):
        mask[offset : offset + n_windows] |= within_row & (
            values[offset : offset + n_windows] == minima
        )
    return mask


def rolling_any(mask: np.ndarray, window_size: int) -> np.ndarray:
    """Return whether each sliding window of ``window_size`` elements contains a true value."""
    prefix_sums = lengths_to_offsets(mask)
    return (
        prefix_sums[window_size:]
        > prefix_sums[: max(len(prefix_sums) - window_size, 0)]
    )
