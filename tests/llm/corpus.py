"""Synthetic test documents, and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ten",
    "ré",
    "su",
    "va",
    "dor",
    "ne",
    "pi",
    "gü",
    "os",
    "the",
    "an",
)


def generate_words(
    n_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_sentence(
    n_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a single line of ``n_words`` random words, ending in a full stop."""
    return " ".join(generate_words(n_words, seed, syllables)) + "."


def replace_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words) - 1), n_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


# Covers null and duplicate IDs; null, empty and blank texts; a duplicate row; non-Latin scripts; and two long texts.
EDGE_CASE_ROWS = [
    (None, generate_sentence(90, "no id")),
    (None, None),
    (-1, None),
    (-2, ""),
    (-3, " \n\t\n"),
    (-4, generate_sentence(80, "twice")),
    (-4, generate_sentence(80, "twice")),
    (-4, generate_sentence(85, "same id")),
    (-5, "日本語のテキスト。\r\n😀 𝕏 a b \x00 end"),
    (2**63 - 1, generate_sentence(30_000, "long")),
    (-(2**63), "z" * 70_000),
]


def to_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Convert ``(doc_id, text[, lang[, source]])`` rows to an Arrow table and add an ``n_chars`` column."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return table.append_column(
        "n_chars",
        pa.array(
            [text and len(text) or 0 for text in table["text"].to_pylist()], pa.int64()
        ),
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame with a column name that needs quoting, plus ``extra_columns`` to test collisions."""
    docs = spark.createDataFrame(to_documents_table(rows)).repartition(2)
    return docs.withColumns(
        {name: F.lit("theirs") for name in ("odd.name", *extra_columns)}
    )


def normalize_rows(rows: Iterable[Sequence]) -> list[str]:
    """Convert rows to sorted strings for null-safe, order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)
