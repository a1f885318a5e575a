"""Remove duplicate passages from text while preserving word boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import unique_column_name
from strikeline.llm.arrays import WHITESPACE
from strikeline.llm.expressions import bind
from strikeline.llm.repeats import (
    RepeatSearchConfig,
    find_duplicate_spans,
    segments_outside_spans,
    utf8_text,
)

# The size of 50 three-letter words plus spaces, so duplicate passages of over 50 short words are detected.
MIN_PASSAGE_BYTES = 200
# A duplicate span within both limits is treated as a short notice rather than a passage, and is kept.
MAX_NOTICE_BYTES, MAX_NOTICE_WORDS = 249, 50
# A longer run without whitespace is assumed to be in a script that doesn't use it, and may be split at any character.
_WORD_BYTES = 64


def remove_repeated_passages(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """Remove duplicate passages from ``text``, optionally keeping the first occurrence. Rows and columns are preserved.

    The first occurrence is the earliest one in the document with the smallest id. Null and empty texts are unchanged,
    long texts are searched in full, and a text may end up empty. With ``keep_first``, duplicate rows count as a single
    occurrence.
    """
    spans_col = unique_column_name("spans", docs)
    docs_with_spans = find_duplicate_spans(
        docs, RepeatSearchConfig(MIN_PASSAGE_BYTES, keep_first=keep_first), spans_col
    )
    return docs_with_spans.withColumn("text", without_passages(F.col(spans_col))).drop(
        spans_col
    )


def without_passages(spans: Column) -> Column:
    """Return ``text`` without the duplicate spans that are long enough to count as passages.

    Words only partly covered by a span are kept intact, and each removed span is replaced with a newline.
    """

    def get_passage_spans(text_bytes: Column) -> Column:
        def slice_bytes(start: Column, length: Column | int) -> Column:
            return F.decode(F.substring(text_bytes, start + 1, length), "ISO-8859-1")

        def is_passage(span: Column) -> Column:
            length = span["stop"] - span["start"]
            n_words = F.regexp_count(slice_bytes(span["start"], length), F.lit(r"\S+"))
            return (length > MAX_NOTICE_BYTES) | (n_words > MAX_NOTICE_WORDS)

        def trim_to_word_boundaries(span: Column) -> Column:
            """Shrink a span to whole words. Each boundary search starts at the byte just outside the span."""
            start, stop = span["start"], span["stop"]
            head = F.regexp_extract(
                slice_bytes(start - 1, _WORD_BYTES + 1), r"\A\S(\S*)\s", 1
            )
            tail = F.regexp_extract(
                slice_bytes(stop - _WORD_BYTES, _WORD_BYTES + 1), r"\s(\S*)\S\z", 1
            )
            start = start + F.when(start > 0, F.length(head)).otherwise(0)
            stop = stop - F.when(stop < F.length(text_bytes), F.length(tail)).otherwise(
                0
            )
            return F.struct(start.alias("start"), stop.alias("stop"))

        return F.transform(F.filter(spans, is_passage), trim_to_word_boundaries)

    def remove_spans(passage_spans: Column) -> Column:
        segments = F.transform(
            segments_outside_spans(passage_spans, True),
            lambda segment: F.btrim(segment, F.lit(WHITESPACE.decode())),
        )
        return F.when(
            F.size(passage_spans) > 0, F.array_join(F.array_remove(segments, ""), "\n")
        ).otherwise(F.col("text"))

    return bind(bind(utf8_text(), get_passage_spans), remove_spans)
