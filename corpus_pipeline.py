"""Build a tokenised training dataset: clean, deduplicate documents and passages, mix sources and tokenise.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet and read by the next stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import new_work_folder
from strikeline.llm.mixing import mix_sources, tempered_weights
from strikeline.llm.near_duplicates import drop_near_duplicates
from strikeline.llm.passages import remove_repeated_passages
from strikeline.llm.pieces import encode_pieces
from strikeline.llm.quality import clean_documents
from strikeline.llm.queries import (
    SENTENCEPIECE_MODEL,
    read_documents,
    get_tokenizer_path,
)
from strikeline.llm.staging import claim_folder, stage_once, with_row_position
from strikeline.operators.rows import filter_without_pushdown


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents.

    Long texts are evaluated in full, and duplicate rows are treated identically. ``n_chars`` is recomputed; other
    columns pass through.
    """
    return _with_char_count(clean_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Repeated rows count as duplicates, as do all null and empty texts. Long texts are compared in full, null ids sort
    last, and all columns pass through.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages at word boundaries, keeping each only in the document with the lowest id.

    Documents that are null or have no words left are dropped. Long texts are searched in full, and duplicate rows are
    treated identically. ``n_chars`` is recomputed; other columns pass through.
    """
    return _with_char_count(
        filter_without_pushdown(
            remove_repeated_passages(docs), F.col("text").rlike(r"\S")
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, dropping each source's excess documents.

    A null source is treated as its own source. Null, empty and long texts and duplicate rows count as one document
    each, and all columns pass through.
    """
    return mix_sources(docs, tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether they round-trip. Null texts have no ids.

    Encoding redistributes long texts, so each row carries its ``position`` in the mix to define the training order.
    Duplicate rows are kept. Existing ``position``, ``token_ids``, ``round_trip`` and ``n_tokens`` columns are replaced.
    """
    encoded = encode_pieces(
        with_row_position(docs), get_tokenizer_path(SENTENCEPIECE_MODEL), verify=True
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder. An empty table gives an empty result.

    Stage outputs are written to ``work_dir``, by default a new subfolder of the shared folder. Passing an interrupted
    run's folder resumes after the last completed stage. A folder already used for a different input is rejected.
    """
    docs = read_documents(spark, sf_dir)
    work_dir = work_dir or new_work_folder(spark, "corpus-pipeline")
    claim_folder(spark, work_dir, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage_once(
            spark, f"{work_dir}/{name}", partial(stage_fn, spark, docs, sf_dir)
        )
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
