"""Test helpers for synthetic text and the dirty rows that every corpus operator must handle."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    *(
        "count",
        "id",
        "row",
        "rank",
        "node",
        "size",
        "score",
        "kept",
        "keep_id",
        "spans",
        "line",
    ),
    *("start", "length", "batch", "shingles", "words", "new_text", "sieve_word", "a.b"),
)


class TextGenerator:
    """Seeded text generator. The large default vocabulary avoids accidental near-duplicates."""

    def __init__(self, seed: int, vocabulary: int = 10**6):
        self.random = random.Random(seed)
        self._vocabulary = vocabulary

    def words(self, count: int) -> list[str]:
        return [f"w{self.random.randrange(self._vocabulary)}" for _ in range(count)]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        """Replace, insert or delete words at random positions."""
        words = text.split()
        for _ in range(n_edits):
            position = self.random.randrange(len(words))
            n_removed, n_added = self.random.choice([(1, 1), (0, 1), (1, 0)])
            words[position : position + n_removed] = self.words(n_added)
        return " ".join(words)


def make_dirty_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Return the document rows plus a duplicate, a conflicting null-text row and a null-ID row."""
    first_id = next(doc_id for doc_id, text in texts.items() if text)
    return [
        *texts.items(),
        (first_id, texts[first_id]),
        (first_id, None),
        (None, texts[first_id]),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
