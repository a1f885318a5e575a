"""Extract sparse word n-gram features from paragraphs."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from strikeline.llm import arrays

_WORD_BYTES = arrays.byte_class(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_SENTENCE_ENDS = arrays.byte_class(b".!?")
_LONGEST_NGRAM = 3
# Unicode noncharacters used as paragraph start and end tokens.
_OPENING, _CLOSING = "\ufdd0", "\ufdd1"
# Lines up to _BLANK_COLUMNS long (e.g. a lone comment marker) count as blank; lines over _WRAP_COLUMNS as not wrapped.
_BLANK_COLUMNS, _WRAP_COLUMNS = 3, 100


class Paragraphs(NamedTuple):
    """A batch's paragraphs, each text's offset into that array, and each paragraph's byte offset within its text."""

    texts: pa.Array
    offsets: np.ndarray
    starts: np.ndarray


def split_paragraphs(texts: pa.Array) -> Paragraphs:
    """Split texts into paragraphs at newlines, except after hard-wrapped lines (short lines ending mid-sentence)."""
    data, offsets = arrays.flatten_bytes(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    line_starts = np.union1d(offsets, newlines + 1)
    line_ends = newlines - (data[newlines - 1] == ord("\r"))
    line_lengths = (
        line_ends - line_starts[line_starts.searchsorted(newlines, "right") - 1]
    )
    ends_sentence = arrays.in_class(
        data.take(line_ends - 1, mode="clip"), _SENTENCE_ENDS
    )
    is_wrapped = (
        (line_lengths > _BLANK_COLUMNS)
        & (line_lengths <= _WRAP_COLUMNS)
        & ~ends_sentence
    )
    bounds = np.union1d(offsets, newlines[~is_wrapped] + 1)
    first_idx = bounds.searchsorted(offsets)
    return Paragraphs(
        arrays.as_strings(data, bounds),
        first_idx,
        bounds[:-1] - offsets[arrays.segment_ids(first_idx)],
    )


def add_boundary_markers(paragraphs: pa.Array) -> pa.Array:
    """Add start and end tokens to each paragraph, so n-grams can distinguish a licence's title from a mention of it."""
    start_token, end_token, space = (
        pa.scalar(text, paragraphs.type) for text in (_OPENING, _CLOSING, " ")
    )
    return pc.binary_join_element_wise(start_token, paragraphs, end_token, space)


class NgramSpace:
    """A vocabulary mapping the word n-grams (n <= 3) in the given phrases to ids, ignoring case and punctuation."""

    def __init__(self, phrases: Sequence[str]):
        self.phrases = list(phrases)
        words = _words(pa.array(phrases))
        self._words = pd.Index(np.unique(words.hashes))
        ngrams = [arrays.hash_ngrams(words, n)[0] for n in range(1, _LONGEST_NGRAM + 1)]
        self._ngrams = pd.Index(np.unique(np.concatenate(ngrams)))

    def __len__(self) -> int:
        return len(self._ngrams)

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's sorted, distinct n-gram ids as a flat array, with per-paragraph offsets."""
        words = _words(paragraphs)
        known_idx = np.flatnonzero(self._words.get_indexer(words.hashes) >= 0)
        paragraph_ids = arrays.segment_ids(known_idx.searchsorted(words.offsets))
        starts = np.flatnonzero(
            arrays.run_starts(paragraph_ids)
            | arrays.run_starts(known_idx - np.arange(len(known_idx)))
        )
        word_runs = arrays.WordHashes(
            words.hashes[known_idx], np.append(starts, len(known_idx))
        )
        matches = []
        for n in range(1, _LONGEST_NGRAM + 1):
            hashes, first_word = arrays.hash_ngrams(word_runs, n)
            ngram_ids = self._ngrams.get_indexer(hashes)
            matches.append(
                (paragraph_ids[first_word] * len(self) + ngram_ids)[ngram_ids >= 0]
            )
        pairs = np.sort(np.concatenate(matches))
        pairs = pairs[arrays.run_starts(pairs)]
        return pairs % len(self), pairs.searchsorted(
            np.arange(len(paragraphs) + 1) * len(self)
        )


def _words(paragraphs: pa.Array) -> arrays.WordHashes:
    normalized = pc.replace_substring(pc.ascii_lower(paragraphs), "licenc", "licens")
    return arrays.hash_words(*arrays.flatten_bytes(normalized), _WORD_BYTES)
