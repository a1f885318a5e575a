"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The phrase count,
multiplied by the bits needed to encode an offset into that reference, estimates the text's cross-entropy under the
language.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.llm import arrays
from strikeline.llm.sampling import sample_texts
from strikeline.llm.tasks import (
    Columns,
    apply_text_kernel,
    broadcast_model,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# Texts are parsed in vectorised lanes, with start states predicted by a warm-up pass. Neither size affects the result.
_LANE_BYTES, _RUN_UP_BYTES = 512, 64
_MAX_REFERENCE_BYTES = 1 << 20
_SPACE = ord(" ")
# Map digits, ASCII punctuation and control characters to spaces, since they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)
# This byte never occurs in UTF-8, so it marks unused cells in the transition table.
_NO_LABEL = 0xFF


class LanguageModel(NamedTuple):
    """One language's suffix automaton, with all states' transitions interleaved in one table.

    A state is an offset into ``cells``. Its transition on a byte is stored at index ``state + byte``, encoded as
    ``target_state << 8 | byte``. State 0 has no transitions.
    """

    lang: str
    reference_bytes: int
    root: int
    cells: np.ndarray


def train_languages(
    labelled: DataFrame,
    max_docs: int = 200,
    reference_bytes: int = 1 << 17,
    max_languages: int = 1000,
) -> list[LanguageModel]:
    """Build one automaton per value of ``lang``, each in a separate task.

    Each language's reference text is built from a hash sample of ``max_docs`` distinct texts, shortest first for
    variety, and truncated to ``reference_bytes``. A model uses about 12 bytes per reference byte. Rows with a null
    language or no letters are ignored; ids, row order and duplicate rows have no effect. Every worker loads all models,
    so inputs with more than ``max_languages`` languages are rejected. Increase the limit if worker memory allows.
    """
    if not 0 < reference_bytes <= _MAX_REFERENCE_BYTES:
        raise ValueError(
            f"reference_bytes must be between 1 and {_MAX_REFERENCE_BYTES}"
        )

    def build_model(sample):
        texts = pa.array(
            sorted(sample["text"].to_pylist(), key=lambda text: (len(text), text))
        )
        reference = normalize(texts)[0][:reference_bytes].tobytes()
        root, cells = pack_transitions(build_suffix_automaton(reference))
        lang = sample["label"][0].as_py()
        return pa.table(
            {
                "lang": [lang],
                "size": [len(reference)],
                "root": [root],
                "cells": [cells.tobytes()],
            }
        )

    training_df = labelled.select(
        F.col("lang").cast("string").alias("label"), sanitize_text().alias("text")
    )
    training_df = training_df.where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    by_language = sample_texts(training_df, max_docs, max_languages).groupBy("label")
    model_rows = by_language.applyInArrow(
        build_model, "lang string, size long, root long, cells binary"
    ).collect()
    return [
        LanguageModel(*row[:3], np.frombuffer(row.cells, np.uint32))
        for row in sorted(model_rows)
    ]


def identify_languages(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and its cross-entropy ``bits_per_byte``.

    The prediction is the language with the lowest normalised phrase count, with ties broken by model order. The score
    is its share of the total odds, where each extra phrase halves a language's odds. Only ``text`` is read, in full
    and independently for each row. Texts that are null or have no letters, or all texts if there are no models, get
    ``und`` with score 0 and null entropy. Existing columns with the same names are overwritten.
    """
    get_models = broadcast_model(docs.sparkSession, list(models))
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_struct_fields(
        docs,
        apply_text_kernel(
            lambda texts: _identify_batch(texts, get_models()),
            schema,
            sanitize_text(),
            1 << 22,
        ),
    )


def normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, with a single space before, between and after words."""
    empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    )
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    keep_mask = (data != _SPACE) | arrays.run_starts(data)
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], arrays.lengths_to_offsets(
        arrays.piece_sums(keep_mask, offsets)
    )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton's per-state transitions. Paths from state 0 match the substrings of ``reference``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions


def pack_transitions(transitions: list[dict[int, int]]) -> tuple[int, np.ndarray]:
    """Return the root and cells of a ``LanguageModel``, compressed by row displacement to fit in the CPU cache."""
    capacity = 4 * sum(map(len, transitions)) + (1 << 16)
    occupied, used_bases = bytearray(capacity), set()
    bases = [0] * len(transitions)
    degree = 0
    cursor = 0
    for state in sorted(
        range(len(transitions)), key=lambda state: -len(transitions[state])
    ):
        labels = sorted(transitions[state])
        if not labels:
            break
        if len(labels) != degree:
            degree, cursor = len(labels), 256
        while True:
            cursor = occupied.index(0, cursor + 1)
            if cursor + 512 > len(occupied):
                occupied.extend(bytes(capacity))
            base = cursor - labels[0]
            if base not in used_bases and not any(
                occupied[base + label] for label in labels
            ):
                break
        used_bases.add(base)
        bases[state] = base
        for label in labels:
            occupied[base + label] = 1

    cells = [_NO_LABEL] * (max(bases) + 256)
    for base, state_transitions in zip(bases, transitions):
        for label, target in state_transitions.items():
            cells[base + label] = bases[target] << 8 | label
    return bases[0], np.array(cells, np.uint32)


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, models: Sequence[LanguageModel]
) -> np.ndarray:
    """Count phrases per text (rows) and model (columns). A byte missing from the reference counts as one phrase.

    Greedy parses that start at different offsets converge quickly, so parsing the end of the previous lane almost
    always predicts a lane's start state. The few mispredicted lanes are reparsed sequentially.
    """
    lengths = np.diff(offsets)
    lane_offsets = arrays.lengths_to_offsets(-(-lengths // _LANE_BYTES))
    padded = np.zeros(lane_offsets[-1] * _LANE_BYTES, np.uint8)
    for lane, start, length in zip(
        lane_offsets.tolist(), offsets.tolist(), lengths.tolist()
    ):
        padded[lane * _LANE_BYTES : lane * _LANE_BYTES + length] = data[
            start : start + length
        ]
    lanes = padded.reshape(-1, _LANE_BYTES)
    steps = np.ascontiguousarray(lanes.T[: lengths.max()])
    is_continuation = np.ones(len(lanes) + 1, bool)
    is_continuation[lane_offsets] = False

    phrase_counts = np.empty((len(lengths), len(models)), np.int64)
    for model_idx, model in enumerate(models):
        predicted_states, _ = _parse_lanes(
            model, steps[-_RUN_UP_BYTES:], np.zeros(len(lanes), np.uint32)
        )
        start_states = np.roll(predicted_states, 1) * is_continuation[:-1]
        end_states, n_extensions = _parse_lanes(model, steps, start_states)
        for lane in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while is_continuation[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], n_extensions[lane] = _parse_lane(
                    model, lanes[lane].tobytes(), int(start_states[lane])
                )
                lane += 1
        phrase_counts[:, model_idx] = lengths - arrays.piece_sums(
            n_extensions, lane_offsets
        )
    return phrase_counts


def _parse_lanes(
    model: LanguageModel, steps: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's final state and count of bytes that extended a phrase, given one row of bytes per step."""
    root_cells = model.cells[model.root : model.root + 256]
    restart_cells = np.where(root_cells & 0xFF == np.arange(256), root_cells, 0)
    n_extensions = np.zeros(len(state), np.int16)
    for byte in steps:
        cell = model.cells.take(state + byte)
        extends_phrase = cell.astype(np.uint8) == byte
        n_extensions += extends_phrase
        state = (
            cell * extends_phrase + restart_cells.take(byte) * ~extends_phrase
        ) >> 8
    return state, n_extensions


def _parse_lane(model: LanguageModel, lane: bytes, state: int) -> tuple[int, int]:
    """Parse a single lane like ``_parse_lanes``, using scalars to avoid array overhead."""
    cells = model.cells.data
    root = model.root
    n_extensions = 0
    for byte in lane:
        if (cell := cells[state + byte]) & 0xFF == byte:
            n_extensions += 1
        elif (cell := cells[root + byte]) & 0xFF != byte:
            cell = 0
        state = cell >> 8
    return state, n_extensions


def _identify_batch(texts: pa.Array, models: list[LanguageModel]) -> Columns:
    if not models:
        n = len(texts)
        return {
            "lang_pred": [UNDETERMINED] * n,
            "score": np.zeros(n),
            "bits_per_byte": [None] * n,
        }
    data, offsets = normalize(texts)
    pointer_bits = np.array([math.log2(model.reference_bytes + 1) for model in models])
    bits = count_phrases(data, offsets, models) * pointer_bits
    best_model_idx = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    odds = np.exp2((min_bits[:, None] - bits) / pointer_bits.mean())
    has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    )
    labels = pa.array([*(model.lang for model in models), UNDETERMINED])
    return {
        "lang_pred": labels.take(np.where(has_no_letters, len(models), best_model_idx)),
        "score": np.where(has_no_letters, 0.0, 1 / odds.sum(axis=1)),
        "bits_per_byte": pa.array(min_bits / np.diff(offsets), mask=has_no_letters),
    }
