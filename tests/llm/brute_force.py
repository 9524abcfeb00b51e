"""Brute-force reference implementations of the corpus operators."""

import re
from fractions import Fraction
from itertools import combinations

IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def similar(left: set, right: set, threshold: float = 0.8) -> bool:
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicate_groups(texts: dict, width: int) -> dict:
    """Map each document to the smallest ID in its group, using all-pairs Jaccard similarity."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    roots = components(
        [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])]
    )
    return {doc_id: roots.get(doc_id, doc_id) for doc_id in texts}


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_plausible(kind, match[0])
    ]


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def _is_plausible(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
