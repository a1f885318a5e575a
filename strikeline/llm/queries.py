"""Predefined queries on the ``documents`` table of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import new_work_folder
from strikeline.llm.language import identify_languages, train_languages
from strikeline.llm.licenses import scan_licenses, train_license_model
from strikeline.llm.merkle import write_manifest
from strikeline.llm.mixing import schedule_mix, tempered_weights
from strikeline.llm.near_duplicates import near_duplicate_classes
from strikeline.llm.passages import MIN_PASSAGE_BYTES, without_passages
from strikeline.llm.perplexity import score_texts
from strikeline.llm.pieces import encode_pieces
from strikeline.llm.pitman_yor import train_language_model
from strikeline.llm.quality import evaluate_quality
from strikeline.llm.repeats import find_duplicate_spans, bytes_outside_spans
from strikeline.llm.spelling import VariantRules, extract_words, group_variants
from strikeline.llm.token_store import write_token_store

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate spans of at least 400 bytes, their total size, and a hash of the remaining bytes.

    A duplicate passage of over fifty words can be shorter than 400 bytes, so those are also removed from ``text``.
    """
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + (span["stop"] - span["start"])
    )
    return find_duplicate_spans(
        read_documents(spark, data_dir), passages=MIN_PASSAGE_BYTES
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(F.col("spans")), 256).alias("kept_sha256"),
        "spans",
        without_passages(F.col("passages")).alias("text"),
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir),
        get_tokenizer_path(SENTENCEPIECE_MODEL),
        verify=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "round_trip",
        "token_ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line statistics and whether it passes quality filtering."""
    return evaluate_quality(
        read_documents(spark, data_dir).select("doc_id", "text"), with_text=False
    ).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the labels and holding out the rest for evaluation."""
    hash_bucket = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", hash_bucket.eqNullSafe(1)
    )
    models = train_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that downweights large sources to the square root of their size."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", F.xxhash64("text").alias("digest")
    )
    return schedule_mix(
        docs, tempered_weights(docs), shuffle_by=("doc_id", "digest")
    ).drop("digest")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family and the paragraphs that identify it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return scan_licenses(docs, train_license_model(docs)).drop("text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, fetch every document by key, and return its offset and a checksum of its token ids."""
    folder = new_work_folder(spark, "token-store")
    token_store = write_token_store(
        read_documents(spark, data_dir),
        folder,
        get_tokenizer_path(WORD_VOCABULARY),
        EOS_TOKEN_ID,
    )
    fetched_df = token_store.fetch(token_store.keys(), packed=True)
    return fetched_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a probability Jaccard threshold of 0.8 over five-word shingles."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def membership_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of the corpus with each document's leaf and inclusion proof."""
    return write_manifest(
        read_documents(spark, data_dir), new_work_folder(spark, "manifest")
    ).proofs()


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to its canonical spelling, a much more frequent word at edit distance 1."""
    rules = VariantRules()
    return group_variants(
        extract_words(read_documents(spark, data_dir), rules.min_length), rules
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor model trained on four fifths of the corpus, holding out the rest."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(docs.where(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
