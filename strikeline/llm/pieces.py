"""SentencePiece encoding and decoding, using a max-plus scan to distribute oversized documents across the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import unique_column_name
from strikeline.llm import arrays
from strikeline.llm.expressions import bind
from strikeline.llm.piece_lattice import (
    Chunk,
    PieceLattice,
    as_entries,
    build_transition_matrix,
    boundary_states,
)
from strikeline.llm.piece_vocabulary import PieceVocabulary
from strikeline.llm.staging import stage_table
from strikeline.llm.tasks import (
    Columns,
    map_batches,
    apply_text_kernel,
    broadcast_model,
    release_memory,
    sanitize_text,
    with_struct_fields,
)

_CHUNKS_PER_BATCH = 512


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    verify: bool = False,
    giant_chars: int = 1 << 15,
    chunk_chars: int = 1 << 12,
) -> DataFrame:
    """Add ``token_ids``, the best path through each text's piece lattice under a unigram or BPE model.

    Texts of up to ``giant_chars`` characters are encoded whole, without a shuffle. Longer texts are split into chunks and
    repartitioned; their small transition matrices are grouped by document, and each chunk is then backtraced
    independently. Neither size affects the ids. BPE ids match SentencePiece exactly. Unigram ids match except on ties,
    where SentencePiece depends on floating-point rounding and this function prefers the longest last piece.

    With ``verify``, the ids are also decoded, and ``round_trip`` indicates whether the result equals the text. It is
    false if normalisation changes the text or the text contains the model's space marker. Null and empty texts have no
    tokens. Document ids and duplicate rows don't affect encoding. Output columns overwrite columns of the same name.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")
    vocabulary = _load_vocabulary(Path(model_path).read_bytes())
    get_lattice = broadcast_model(docs.sparkSession, PieceLattice(vocabulary))

    def encode_texts(texts: pa.Array) -> Columns:
        lattice = get_lattice()
        ids, offsets = lattice.encode(lattice.vocabulary.normalize(texts))
        round_trip = (
            pc.equal(lattice.vocabulary.decode(ids, offsets), texts) if verify else None
        )
        return {"token_ids": arrays.as_lists(ids, offsets), "round_trip": round_trip}

    is_oversized = F.length(sanitize_text()) > giant_chars
    ddl = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    regular_docs = with_struct_fields(
        docs.where(~is_oversized),
        apply_text_kernel(encode_texts, ddl, sanitize_text(), 1 << 22),
    )
    oversized_docs = _encode_in_chunks(
        docs.where(is_oversized), get_lattice, chunk_chars
    )
    if verify:
        oversized_docs = oversized_docs.withColumn(
            "round_trip", _decode_token_ids(get_lattice) == sanitize_text()
        )
    encoded = regular_docs.union(oversized_docs)
    if vocabulary.byte_ids is None:
        encoded = encoded.withColumn(
            "token_ids", _collapse_unknown_runs(F.col("token_ids"), vocabulary.unknown)
        )
    return encoded


def decode_pieces(
    encoded: DataFrame, model_path: str, column: str = "text"
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``column``, overwriting any existing column of that name.

    A null or empty list decodes to an empty string. Control ids are skipped, null and out-of-range ids decode to the
    unknown piece, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    get_lattice = broadcast_model(
        encoded.sparkSession,
        PieceLattice(_load_vocabulary(Path(model_path).read_bytes())),
    )
    return encoded.withColumn(column, _decode_token_ids(get_lattice))


@lru_cache(maxsize=2)
def _load_vocabulary(model_file: bytes) -> PieceVocabulary:
    return PieceVocabulary(model_file)


def _encode_in_chunks(
    docs: DataFrame, get_lattice: Callable[[], PieceLattice], chunk_chars: int
) -> DataFrame:
    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for batch_slice in arrays.batch_slices(
                arrays.flatten_bytes(batch["text"])[1], 1 << 21
            ):
                texts = (
                    get_lattice()
                    .vocabulary.normalize(batch["text"][batch_slice])
                    .to_pylist()
                )
                rows = [
                    (document_id, chunk_index, *chunk)
                    for document_id, text in zip(
                        batch["document"][batch_slice].to_pylist(), texts
                    )
                    for chunk_index, chunk in enumerate(
                        get_lattice().split(text, chunk_chars)
                    )
                ]
                yield dict(zip(("document", "number", *Chunk._fields), zip(*rows)))

    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, chunks in _iter_chunk_batches(batches):
            entries = list(map(as_entries, get_lattice().transfer_matrices(chunks)))
            yield {
                "document": batch["document"],
                "number": batch["number"],
                "matrix": entries,
            }

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, chunks in _iter_chunk_batches(batches):
            texts = map(
                get_lattice().between,
                chunks,
                batch["enter"].to_pylist(),
                batch["leave"].to_pylist(),
            )
            ids = arrays.as_lists(*get_lattice().encode(pa.array(list(texts))))
            yield {"document": batch["document"], "number": batch["number"], "ids": ids}

    doc_key = unique_column_name("document", docs)
    chunk_keys = ["document", "number"]
    docs = stage_table(
        docs.withColumn(doc_key, F.monotonically_increasing_id()), "giant-documents"
    )
    texts = docs.select(F.col(doc_key).alias("document"), sanitize_text().alias("text"))
    chunks = map_batches(
        texts,
        split_into_chunks,
        "document long, number int, before string, body string, after string",
    )
    chunks = chunks.repartition(*chunk_keys)
    matrices = map_batches(
        chunks,
        compute_matrices,
        "document long, number int, matrix array<struct<enter int, leave int, score double, rank int>>",
    )
    states = matrices.groupBy("document").applyInArrow(
        _resolve_chunk_states, "document long, number int, enter long, leave long"
    )
    encoded_chunks = map_batches(
        chunks.join(states, chunk_keys),
        backtrace,
        "document long, number int, ids array<int>",
    )
    ordered_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("number", "ids")))["ids"]
    )
    ids_column = unique_column_name("ids", docs)
    joined = docs.join(
        encoded_chunks.groupBy(F.col("document").alias(doc_key)).agg(
            ordered_ids.alias(ids_column)
        ),
        doc_key,
    )
    return joined.withColumn("token_ids", F.col(ids_column)).drop(doc_key, ids_column)


def _iter_chunk_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Chunk]]]:
    for input_batch in batches:
        for start in range(0, len(input_batch), _CHUNKS_PER_BATCH):
            batch = input_batch[start : start + _CHUNKS_PER_BATCH]
            yield batch, list(
                map(Chunk, *(batch[name].to_pylist() for name in Chunk._fields))
            )


def _resolve_chunk_states(chunks: pa.Table) -> pa.Table:
    """Return the best path's entry and exit states for each chunk of one document."""
    chunks = chunks.sort_by("number")
    matrices = [
        build_transition_matrix(entry.values() for entry in entries)
        for entries in chunks["matrix"].to_pylist()
    ]
    states = pa.array(boundary_states(matrices))
    return (
        chunks.drop_columns("matrix")
        .append_column("enter", states[:-1])
        .append_column("leave", states[1:])
    )


def _decode_token_ids(get_lattice: Callable[[], PieceLattice]) -> Column:
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = arrays.lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for batch_slice in arrays.batch_slices(offsets, 1 << 20):
                ids = id_lists[batch_slice].flatten().fill_null(-1).to_numpy()
                slice_offsets = (
                    offsets[batch_slice.start : batch_slice.stop + 1]
                    - offsets[batch_slice.start]
                )
                yield get_lattice().vocabulary.decode(ids, slice_offsets).cast(
                    pa.string()
                )
        release_memory()

    return F.arrow_udf(decode, "string")(F.col("token_ids").try_cast("array<int>"))


def _collapse_unknown_runs(ids: Column, unknown_id: int) -> Column:
    return bind(
        ids,
        lambda ids: F.filter(
            ids,
            lambda token_id, i: (token_id != unknown_id)
            | ~F.get(ids, i - 1).eqNullSafe(unknown_id),
        ),
    )
