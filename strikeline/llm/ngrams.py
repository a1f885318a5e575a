"""Tokenize blocks of complete texts into hashed tokens, and extract each block's distinct n-grams.

A token is a run of bytes other than ASCII whitespace, with A to Z lowercased. Each text is wrapped in a start marker,
which is only used as context, and an end token. Words and n-grams are identified by 63-bit hash keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strikeline.llm import arrays

START, END = 0, 1
_BATCH_BYTES = 1 << 20


class Ngrams(NamedTuple):
    """The distinct n-grams of one order in a block, sorted by ``keys``.

    ``context`` is the n-gram without its last word, and ``parent`` is the n-gram without its first. Both are indices
    into the (n-1)-grams. ``at`` holds the index of the n-gram that ends at each token.
    """

    keys: np.ndarray
    context: np.ndarray
    parent: np.ndarray
    at: np.ndarray


def token_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Tokenize rows of ``doc_id`` and binary ``text``, yielding (ids, token keys) about every ``block_tokens`` tokens."""
    doc_ids, tokens = [], []
    for batch in batches:
        for row_slice in arrays.batch_slices(
            arrays.flatten_bytes(batch["text"])[1], min(_BATCH_BYTES, block_tokens)
        ):
            doc_ids.append(
                batch["doc_id"].take(np.arange(row_slice.start, row_slice.stop))
            )
            tokens.append(_tokenize(batch["text"][row_slice]))
            if sum(map(len, tokens)) >= block_tokens:
                block = (pa.concat_arrays(doc_ids), np.concatenate(tokens))
                doc_ids = []
                tokens = []
                yield block
    if doc_ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(tokens)


def ngrams_up_to(
    order: int, word_keys: np.ndarray, token_ids: np.ndarray
) -> list[Ngrams]:
    """Return a block's n-grams for each length up to ``order``, left-padding each text with start markers.

    ``token_ids`` holds the block's tokens as indices into the sorted ``word_keys``.
    """
    empty_context = np.zeros(len(word_keys), np.int32)
    levels = [
        Ngrams(word_keys, empty_context, empty_context, token_ids.astype(np.int32))
    ]
    for _ in range(order - 1):
        lower_order = levels[-1]
        context = np.where(
            token_ids == START, lower_order.at, np.roll(lower_order.at, 1)
        )
        keys, indices, inverse = arrays.distinct(
            combine_keys(lower_order.keys[context], lower_order.keys[lower_order.at])
        )
        levels.append(Ngrams(keys, context[indices], lower_order.at[indices], inverse))
    return levels


def combine_keys(context_keys: np.ndarray, parent_keys: np.ndarray) -> np.ndarray:
    """Compute the keys of n-grams of two or more words from their context and parent keys."""
    return _as_keys(
        arrays.mix64(
            context_keys.view(np.uint64) * arrays.GOLDEN_GAMMA
            + parent_keys.view(np.uint64)
        )
    )


def _tokenize(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)
    words = arrays.hash_words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    return np.insert(
        _as_keys(words.hashes),
        words.offsets.repeat(2)[1:-1],
        np.tile([START, END], len(texts)),
    )


def _as_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(1)).view(np.int64)
