"""Collinear chaining of the matches between two texts."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from operator import sub
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` words, at offset ``x`` in a text and offset ``y`` in its source."""

    x: int
    y: int
    length: int

    @property
    def x_end(self) -> int:
        return self.x + self.length

    @property
    def y_end(self) -> int:
        return self.y + self.length


class PrefixMaxTree:
    """A Fenwick tree that answers prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, identity: tuple):
        self._tree = [identity] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the zero-based ``index`` to the maximum of its current value and ``value``."""
        tree, node = self._tree, index + 1
        # Stopping early is safe: ancestors cover this node's range, so they are never smaller.
        while node < len(tree) and value > tree[node]:
            tree[node] = value
            node += node & -node

    def best(self, count: int) -> tuple:
        """Return the maximum of the first ``count`` values."""
        maximum = self._tree[0]
        while count:
            maximum = max(maximum, self._tree[count])
            count &= count - 1
        return maximum


def merge_anchors(
    xs: Sequence[int], ys: Sequence[int], width: int, max_step: int
) -> list[Match]:
    """Merge anchors of ``width`` words, sorted by ``xs``, into a minimal set of covering matches.

    Adjacent anchors on a diagonal merge if they start at most ``max_step`` apart. A match fully
    covered by its two neighbours is dropped, which prunes the many matches in repetitive text.
    """
    if not xs:
        return []
    steps = enumerate(zip(map(sub, xs[1:], xs), map(sub, ys[1:], ys), strict=True), 1)
    run_starts = [0, *(i for i, (dx, dy) in steps if dx != dy or dx > max_step)]
    matches = []
    for start, end in zip(run_starts, [*run_starts[1:], len(xs)], strict=True):
        if not matches or end == len(xs) or xs[end] > matches[-1].x_end:
            matches.append(Match(xs[start], ys[start], xs[end - 1] + width - xs[start]))
    return matches


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> Iterator[list[Match]]:
    """Partition matches into chains that advance in both texts, highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    A sweep over the text inserts each completed match into a Fenwick tree, keyed by its end offset
    in the source. Because the gap cost is linear, the best predecessor is a prefix maximum.
    """
    if len(matches) == 1:
        yield list(matches)
        return
    indices = range(len(matches))
    source_ends = sorted({match.y_end for match in matches})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    pending = sorted(indices, key=lambda i: matches[i].x_end, reverse=True)
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for i in sorted(indices, key=matches.__getitem__):
        x, y, length = matches[i]
        while (completed := matches[pending[-1]]).x_end <= x:
            prev_idx = pending.pop()
            adjusted_score = scores[prev_idx] + gap_cost * (
                completed.x_end + completed.y_end
            )
            tree.offer(
                bisect_left(source_ends, completed.y_end), (adjusted_score, prev_idx)
            )
        adjusted_score, prev_idx = tree.best(bisect_right(source_ends, y))
        gain = adjusted_score - gap_cost * (x + y)
        scores[i], predecessors[i] = (
            (length + gain, prev_idx) if gain > 0 else (length, -1)
        )

    unassigned = set(indices)
    for i in sorted(indices, key=lambda i: -scores[i]):
        chain = []
        while i in unassigned:
            unassigned.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]
