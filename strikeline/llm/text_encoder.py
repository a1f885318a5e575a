"""Encode batches of texts to token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from strikeline.llm import arrays
from strikeline.llm.unit_memo import TokenCache

_LETTERS = arrays.byte_class(string.ascii_letters.encode())
_TRAILING_PUNCTUATION = arrays.byte_class(b'.,;:!?")]#$%&*')
_PROBE_TEXT = 'One two,  three\n\tfour. It\'s 42 (five) "six"!'
_WORDS_PER_LINE = 64


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently of context, so it is
    called only for words that aren't cached. Any other tokenizer is called on whole texts.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.n_ids = max(vocabulary.values()) + 1
        self._ends_word = np.zeros(self.n_ids, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]
        ] = True
        self._memo = TokenCache(self._encode_units)
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_words = (
            bool(suffix)
            and self._encode_by_words(pa.array([_PROBE_TEXT]))[0].tolist()
            == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_words:
            return self._encode_by_words(texts)
        ids = self._ask_library(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(texts)
        is_unit_start = ~arrays.in_class(data, arrays.NOT_WHITESPACE)
        is_unit_start[1:] |= (
            arrays.in_class(data, _TRAILING_PUNCTUATION)[1:]
            & arrays.in_class(data, _LETTERS)[:-1]
        )
        return self._memo.encode(data, offsets, is_unit_start)

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        """Encode units. Alphabetic words are joined into lines to halve the cost, then split at end-of-word tokens."""
        is_alpha = pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(units)).to_numpy(
            zero_copy_only=False
        )
        words = units.filter(is_alpha)
        words_by_line = arrays.as_lists(
            words, np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        )
        ids = self._ask_library(
            pc.binary_join(words_by_line, pa.scalar(" ", words.type))
        ).values.to_numpy()
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._ask_library(units)
        combined_ids = pa.concat_arrays(
            [
                arrays.as_lists(ids, np.append(0, word_ends)),
                self._ask_library(units.filter(~is_alpha)),
            ]
        )
        return combined_ids.take(
            np.where(is_alpha, np.cumsum(is_alpha), len(words) + np.cumsum(~is_alpha))
            - 1
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in arrays.batch_slices(arrays.flatten_bytes(texts)[1], 1 << 16):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)
