"""Encoding batches of texts with a ``tokenizers`` vocabulary."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowsmith.llm.common.ragged import RaggedArray, lengths_to_offsets
from rowsmith.llm.common.words import TokenizedTexts, text_slices

# The library's encodings take some hundreds of times the size of their text.
_ENCODE_BYTES = 2**16
# Words beside every kind of ASCII white space, to see whether a tokenizer takes notice of it.
_PROBE_TEXT = " It's  one\ttext,\nof 12\r\n\nwords\v(or\fso) .  "


class TextEncoder:
    """Gives the ids that the tokenizer gives each whole text, without special tokens.

    A tokenizer that drops white space encodes a word alike wherever it stands. Its ids are then
    looked up among about ``max_remembered`` words seen before, which is several times faster.
    """

    def __init__(self, definition: str, max_remembered: int = 1_500_000):
        # A task has one core, on which the library's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_remembered = max_remembered
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        whole, by_word = (
            self._encode_each(pa.array(x)) for x in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_space = np.array_equal(whole.values, by_word.values)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Give one row of 32-bit ids per text; a null text has none."""
        if not self._drops_space:
            return self._encode_each(texts.fill_null(""))
        words = TokenizedTexts.of(texts)
        ids = self._look_up(words.vocabulary.cast(pa.string()))
        per_word = RaggedArray.from_arrow(ids.take(words.codes.values))
        return RaggedArray(per_word.values, per_word.bounds[words.codes.bounds])

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        if len(self._words) > self._max_remembered:
            # Frequent words are met early, so the older half is the one worth keeping.
            half = self._max_remembered // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        wanted_as = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        known = np.flatnonzero(wanted_as >= 0)
        places = np.full(len(vocabulary), -1)
        places[wanted_as[known]] = known
        new = vocabulary.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(new).to_arrow()]
        )
        return self._word_ids.take(places)

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        ids, lengths = [np.empty(0, np.int32)], []
        for rows in text_slices(texts, _ENCODE_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            encoded = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.extend(map(len, encoded))
        return RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))
        )
