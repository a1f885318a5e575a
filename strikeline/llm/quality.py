"""Line-level quality filtering: remove failing lines, and reject documents that lose too much of their text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import unique_column_name
from strikeline.llm import arrays
from strikeline.llm.tasks import (
    Columns,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)

_REPORT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long,
    lost_share double"""

_REPEAT_WINDOW = 5
_CONTINUATION_BYTES = range(0x80, 0xC0)
_WORD_CHARACTERS = arrays.byte_class(
    set(range(256)) - set(arrays.WHITESPACE) - set(_CONTINUATION_BYTES)
)
_SYMBOLS = arrays.byte_class(b"#*$%&|<>")
_NOISE = arrays.byte_class(b"#*$%&|<>!~^=_")
_SEPARATOR = r"\||\s[>»›•·/]\s"
_SENTENCE_END = r"""[.!?:;…。！？؟۔।።]\s?["'”“’»«」』)\]]*"""
# Allow a few trailing words after the last sentence of a prose line, such as an attribution or a phone number.
_PROSE_WORDS, _TRAILING_WORDS = 10, 4


@dataclass(frozen=True)
class QualityRules:
    """Phrase lists and thresholds for the line-level and document-level filters."""

    # Navigation link labels, matched only when they make up the whole line.
    menu_items: tuple[str, ...] = (
        "home",
        "menu",
        "search",
        "log in",
        "login",
        "sign in",
        "sign up",
        "register",
        "contact us",
        "about us",
        "read more",
        "next page",
        "previous page",
        "back to top",
        "skip to content",
        "skip to main content",
    )
    # Phrases from legal footers, consent banners and calls to action. Only short lines are checked for them.
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "terms of use",
        "terms of service",
        "privacy policy",
        "cookie policy",
        "uses cookies",
        "use cookies",
        "use of cookies",
        "enable javascript",
        "javascript is disabled",
        "lorem ipsum",
        "click here",
        "subscribe to our",
        "follow us on",
        "share this",
        "add to cart",
    )
    max_boilerplate_words: int = 25
    max_words_per_separator: float = 4.0
    max_noise_per_word: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), with_text: bool = True
) -> DataFrame:
    """Add each document's quality metrics, the ``kept`` flag and, if ``with_text`` is set, its ``clean_text``.

    Lines are split on line feeds and words on ASCII whitespace. A non-blank line is removed by the first rule
    that it fails, and counted in that rule's column:

    - navigation: it is a single menu item, or a list of short entries between separators such as ``|``;
    - boilerplate: it duplicates an earlier line of the document, or is short and contains a boilerplate phrase;
    - punctuation: it lacks terminal punctuation, or has too many symbols and exclamation marks.

    ``lost_share`` is the fraction of ``word_chars`` (code points in words) on removed lines. ``n_repeat_words`` counts
    the words covered by a duplicate 5-gram. ``base_failed`` flags too few words or too many repeated words. A document
    is kept if ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    Null and empty texts have all counts 0 and are rejected. Each row is evaluated independently and in full, regardless
    of ids, duplicate rows or length, and no shuffle is needed. Output columns replace input columns of the same name.
    """
    ddl = f"{_REPORT_SCHEMA}, clean_text string" if with_text else _REPORT_SCHEMA
    return with_struct_fields(
        docs,
        apply_text_kernel(partial(_evaluate_batch, rules=rules), ddl, sanitize_text()),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the same columns and failing lines removed from ``text``."""
    result_col_name = unique_column_name("verdict", docs)
    result_col = apply_text_kernel(
        partial(_evaluate_batch, rules=rules),
        "kept boolean, clean_text string",
        sanitize_text(),
    )
    valid_df = docs.withColumn(result_col_name, result_col).where(
        F.col(result_col_name)["kept"]
    )
    return valid_df.withColumn("text", F.col(result_col_name)["clean_text"]).drop(
        result_col_name
    )


def _evaluate_batch(texts: pa.Array, rules: QualityRules) -> Columns:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = line_lists.offsets.to_numpy()
    data, byte_offsets = arrays.flatten_bytes(lines)
    words = arrays.hash_words(data, byte_offsets)
    words_per_line = np.diff(words.offsets)

    def count_per_line(byte_class: bytes) -> np.ndarray:
        return arrays.piece_sums(arrays.in_class(data, byte_class), byte_offsets)

    sum_per_text = partial(arrays.piece_sums, offsets=line_offsets)
    is_duplicate = (words_per_line > 0) & _is_duplicate_line(lines, line_offsets)
    is_navigation = _is_navigation(lines, words_per_line, rules)
    is_boilerplate = ~is_navigation & (
        is_duplicate | _has_stock_phrase(lines, words_per_line, rules)
    )
    is_noisy = count_per_line(_NOISE) > np.maximum(
        2, rules.max_noise_per_word * words_per_line
    )
    fails_punctuation = (
        ~is_navigation
        & ~is_boilerplate
        & (words_per_line > 0)
        & (is_noisy | ~_ends_sentence(lines, words_per_line))
    )
    is_removed = is_navigation | is_boilerplate | fails_punctuation

    chars_per_line = count_per_line(_WORD_CHARACTERS)
    n_words = sum_per_text(words_per_line)
    word_chars = sum_per_text(chars_per_line)
    n_repeat_words = _count_repeated_words(
        arrays.WordHashes(words.hashes, words.offsets[line_offsets])
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = sum_per_text(chars_per_line * is_removed) / np.maximum(word_chars, 1)
    clean_lines = arrays.as_lists(
        lines.filter(~is_removed), arrays.lengths_to_offsets(sum_per_text(~is_removed))
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_per_text(count_per_line(_SYMBOLS)),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "n_navigation_lines": sum_per_text(is_navigation),
        "n_boilerplate_lines": sum_per_text(is_boilerplate),
        "n_punctuation_lines": sum_per_text(fails_punctuation),
        "lost_share": lost_share,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive regex that matches any of the literal phrases. With no phrases, it never matches."""
    return "(?i:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or r"\b\B") + ")"


def _ends_sentence(lines: pa.Array, words_per_line: np.ndarray) -> np.ndarray:
    has_sentence_end = _matches(lines, rf"{_SENTENCE_END}[\s\v]*$")
    is_unterminated_prose = ~has_sentence_end & (words_per_line >= _PROSE_WORDS)
    has_sentence_end[is_unterminated_prose] = _matches(
        lines.filter(is_unterminated_prose),
        rf"{_SENTENCE_END}(\s+\S+){{1,{_TRAILING_WORDS}}}\s*$",
    )
    return has_sentence_end


def _is_navigation(
    lines: pa.Array, words_per_line: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, _SEPARATOR).to_numpy()
    is_link_list = (n_separators >= 2) & (
        words_per_line <= rules.max_words_per_separator * n_separators
    )
    return is_link_list | _matches(
        lines, rf"^[\s\pP\pS]*{_build_phrase_pattern(rules.menu_items)}[\s\pP\pS]*$"
    )


def _has_stock_phrase(
    lines: pa.Array, words_per_line: np.ndarray, rules: QualityRules
) -> np.ndarray:
    is_short = words_per_line <= rules.max_boilerplate_words
    has_phrase = np.zeros(len(lines), bool)
    has_phrase[is_short] = _matches(
        lines.filter(is_short), _build_phrase_pattern(rules.boilerplate_phrases)
    )
    return has_phrase


def _is_duplicate_line(lines: pa.Array, line_offsets: np.ndarray) -> np.ndarray:
    dedup_keys = (
        arrays.segment_ids(line_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(words: arrays.WordHashes) -> np.ndarray:
    ngram_hashes, first_word = arrays.hash_ngrams(words, _REPEAT_WINDOW)
    ngram_hashes += arrays.segment_ids(words.offsets)[first_word].view(np.uint64)
    sort_order = np.argsort(ngram_hashes)
    duplicate_index = np.flatnonzero(~arrays.run_starts(ngram_hashes[sort_order]))
    starts = first_word[
        sort_order[np.concatenate([duplicate_index - 1, duplicate_index])]
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    for shift in range(_REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return arrays.piece_sums(is_covered, words.offsets)
