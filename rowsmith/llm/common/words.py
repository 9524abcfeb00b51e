"""Batch text tokenization, with normalization and hashing done once per distinct token."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowsmith.llm.common.ragged import RaggedArray, lengths_to_offsets, mark_run_starts

# Per-token arrays are tens of times larger than their text; this limit keeps them in the CPU cache.
SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts, stored as indices into a vocabulary."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace. A null text has no tokens."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(),
            lengths_to_offsets(tokens.value_lengths().to_numpy()),
        )
        return cls(encoded.dictionary, codes)._without_empty()

    def lowered(self) -> Self:
        """Lowercase all tokens."""
        return type(self)(pc.utf8_lower(self.vocabulary), self.codes)

    def folded(self, keep_symbols: bool = False) -> Self:
        """Normalize tokens to lowercase letters and digits.

        Symbol-only tokens are dropped, or left unchanged if ``keep_symbols`` is set.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        if keep_symbols:
            normalized = pc.if_else(
                pc.equal(normalized, ""), self.vocabulary, normalized
            )
        return type(self)(normalized, self.codes)._without_empty()

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each token. Hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return self.codes.holding(vocab_hashes[self.codes.values])

    def _without_empty(self) -> Self:
        is_nonempty = pc.binary_length(self.vocabulary).to_numpy() > 0
        if is_nonempty.all():
            return self
        return type(self)(
            self.vocabulary, self.codes.where(is_nonempty[self.codes.values])
        )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each. An oversized text is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(mark_run_starts(offsets // max_bytes)).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to bound worker memory."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()
