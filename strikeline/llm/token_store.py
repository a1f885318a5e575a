"""Store a tokenised corpus as raw binary shards, with constant-time document lookup by key.

A store is a folder containing:

- ``ids/*.bin``: raw little-endian token ids, two bytes each, or four if the vocabulary requires it;
- ``index/*.mph``: minimal perfect hash indexes that map a document's key to its shard, offset and length;
- ``shards``, ``index_files``, ``documents`` and ``keys``: Parquet metadata tables.

Each task attempt writes a uniquely named file, and only files listed in Spark's committed tables are read, so a failed
or speculative task can't corrupt a store.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikeline.cluster import join_aggregates, task_count
from strikeline.llm import arrays
from strikeline.llm.perfect_hash import ENTRY, build_index, look_up
from strikeline.llm.staging import (
    create_file,
    open_file,
    qualified,
    get_shuffle_partitions,
    write_and_reload,
)
from strikeline.llm.tasks import Columns, map_batches, broadcast_model, sanitize_text
from strikeline.llm.text_encoder import TextEncoder

_KEY_SCHEMA = "doc_id long, occurrence long"
_FEWEST_KEYS_PER_FILE = 10_000
_MOST_KEYS_PER_FILE = 1_000_000
_MIN_SHARD_BYTES = 1 << 21
_TOKENS_PER_READ = 1 << 21
_TOKENS_PER_REGION_BITS = 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    n_shards: int | None = None,
    shard_bytes: int = 1 << 27,
) -> TokenStore:
    """Tokenise each text, append ``eos_id``, and write the token ids to a new store in ascending ``doc_id`` order.

    Documents are keyed by ``doc_id`` and ``occurrence``, which is 0 unless the id is duplicated. All duplicates are
    stored, ordered by text hash. Null is a valid id and sorts first. A null or empty text is stored as just ``eos_id``,
    and long texts are not truncated. Empty input produces an empty store. Other columns are not read.

    Unless ``n_shards`` is given, shards average ``shard_bytes`` of text, or less if needed to keep all cores busy.
    Fails if the folder already contains a store.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    folder = qualified(spark, folder)
    if not 0 <= eos_id < 1 << 31:
        raise ValueError("end_id must fit a 32-bit integer and not be negative")
    id_bytes = 2 if max(encoder.n_ids - 1, eos_id) < 1 << 16 else 4
    get_encoder = broadcast_model(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"ids/{first_batch['shard'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
        n_rows = 0
        n_tokens_written = 0
        with create_file(f"{folder}/{file_name}") as file:
            for input_batch in itertools.chain([first_batch], batches):
                for batch_slice in arrays.batch_slices(
                    arrays.flatten_bytes(input_batch["text"])[1], 6 << 20
                ):
                    batch = input_batch[batch_slice]
                    ids, offsets = get_encoder().encode(batch["text"])
                    file.write(
                        np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], eos_id)
                    )
                    shard_offsets = n_tokens_written + arrays.lengths_to_offsets(
                        np.diff(offsets) + 1
                    )
                    yield {
                        "doc_id": batch["doc_id"],
                        "shard": batch["shard"],
                        "file": [file_name] * len(batch),
                        "row": n_rows + np.arange(len(batch)),
                        "offset": shard_offsets[:-1],
                        "n_tokens": np.diff(shard_offsets),
                    }
                    n_rows, n_tokens_written = n_rows + len(batch), shard_offsets[-1]

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    # Use the source partition id as a tiebreaker, so duplicate rows can be split across range partitions.
    texts = texts.withColumn("origin", F.spark_partition_id())
    texts = texts.repartitionByRange(
        n_shards or _shard_count(texts, shard_bytes), *sort_keys, "origin"
    )
    texts = texts.sortWithinPartitions(*sort_keys).drop("origin")
    documents_schema = (
        "doc_id long, shard int, file string, row long, offset long, n_tokens long"
    )
    documents = map_batches(
        texts.withColumn("shard", F.spark_partition_id()), write_shard, documents_schema
    )
    documents = write_and_reload(documents, f"{folder}/documents")

    def exclusive_cumsum(column: str) -> Column:
        return F.sum(column).over(Window.orderBy("shard")) - F.col(column)

    shards = documents.groupBy("shard", "file").agg(
        F.count("*").alias("n_rows"), F.sum("n_tokens").alias("n_ids")
    )
    shards = shards.withColumns(
        {
            "first_row": exclusive_cumsum("n_rows"),
            "first_id": exclusive_cumsum("n_ids"),
            "id_bytes": F.lit(id_bytes),
        }
    )
    shards = write_and_reload(shards, f"{folder}/shards")
    _write_index(
        write_and_reload(_with_occurrence(documents, shards), f"{folder}/keys"), folder
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for the token store in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = qualified(spark, folder)

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` and ``occurrence`` of every stored document."""
        return self._table("keys").select("doc_id", "occurrence")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return each row's key with its ``shard``, ``offset`` and ``n_tokens``, using two index reads.

        ``occurrence`` defaults to 0 if the column is absent. Keys that aren't in the store get nulls.
        """
        folder = self.folder
        index_files = self._table("index_files")
        n_files = index_files.agg(F.max("n_files")).first()[0] or 1

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for file_name, batch in _split_batches_by_file(batches):
                entries, found = np.zeros(len(batch), ENTRY), np.zeros(len(batch), bool)
                if file_name:
                    with open_file(f"{folder}/{file_name}") as file:
                        entries, found = look_up(
                            file,
                            _to_uint64(batch["hash"]),
                            _to_uint64(batch["fingerprint"]),
                        )
                locations = {
                    field: pa.array(entries[field].astype(np.int64), mask=~found)
                    for field in ENTRY.names[1:]
                }
                yield {
                    "doc_id": batch["doc_id"],
                    "occurrence": batch["occurrence"],
                    **locations,
                }

        occurrence = F.col("occurrence") if "occurrence" in keys.columns else F.lit(0)
        lookup_keys = _with_hash_partition(
            keys.select(
                F.col("doc_id").cast("long"),
                occurrence.cast("long").alias("occurrence"),
            ),
            n_files,
        )
        # Range partitioning limits the index files each task opens, while still splitting hot keys across tasks.
        lookup_keys = lookup_keys.withColumn("origin", F.spark_partition_id()).join(
            index_files, "part", "left"
        )
        n_tasks = max(n_files, get_shuffle_partitions(self._spark))
        lookup_keys = lookup_keys.repartitionByRange(
            n_tasks, "part", "hash", "origin"
        ).sortWithinPartitions("part")
        return map_batches(
            lookup_keys,
            probe_index,
            f"{_KEY_SCHEMA}, shard int, offset long, n_tokens long",
        )

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return each row's key with its ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        If ``packed`` is set, the ids are binary: little-endian 32-bit integers. Keys that aren't in the store get nulls.
        """
        folder = self.folder

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for file_name, file_batch in _split_batches_by_file(batches):
                lengths = file_batch["n_tokens"].fill_null(0).to_numpy()
                for batch_slice in arrays.batch_slices(
                    arrays.lengths_to_offsets(lengths), _TOKENS_PER_READ
                ):
                    batch = file_batch[batch_slice]
                    ids = (
                        _read_token_ids(f"{folder}/{file_name}", batch, packed)
                        if file_name
                        else [None] * len(batch)
                    )
                    yield {
                        **dict(zip(batch.schema.names, batch.columns)),
                        "token_ids": ids,
                    }

        locations = self.locate(keys).join(self._table("shards"), "shard", "left")
        locations = locations.withColumn("start", F.col("first_id") + F.col("offset"))
        # These rows are small but expand to many tokens, so set the partition count rather than relying on AQE.
        region = F.coalesce(
            F.shiftright("start", _TOKENS_PER_REGION_BITS),
            F.xxhash64("doc_id", "occurrence"),
        )
        locations = locations.repartition(
            get_shuffle_partitions(self._spark), region
        ).sortWithinPartitions("start")
        return map_batches(
            locations,
            read_tokens,
            f"{_KEY_SCHEMA}, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}",
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.folder}/{name}")


def _shard_count(texts: DataFrame, shard_bytes: int) -> int:
    [n_bytes] = texts.agg(F.sum(F.octet_length("text") + 1)).first()
    min_shard_bytes = min(_MIN_SHARD_BYTES, shard_bytes)
    return task_count(
        texts.sparkSession, n_bytes or 0, min_shard_bytes, shard_bytes, tasks_per_core=4
    )


def _with_occurrence(documents: DataFrame, shards: DataFrame) -> DataFrame:
    """Compute ``occurrence`` as the distance from the id's first row, since duplicates are stored contiguously."""
    numbered = documents.join(shards.select("shard", "first_row"), "shard")
    numbered = numbered.withColumns(
        {"row": F.col("first_row") + F.col("row"), "id": F.array("doc_id")}
    )
    duplicate_ids = (
        numbered.groupBy("id")
        .agg(F.min("row").alias("first"), F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    occurrence = F.coalesce(F.col("row") - F.col("first"), F.lit(0)).alias("occurrence")
    return join_aggregates(numbered, duplicate_ids, ["id"], "left").select(
        "doc_id", occurrence, "shard", "offset", "n_tokens"
    )


def _write_index(keys: DataFrame, folder: str) -> None:
    n_files = task_count(
        keys.sparkSession, keys.count(), _FEWEST_KEYS_PER_FILE, _MOST_KEYS_PER_FILE
    )

    def write_index_file(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if buffered := list(batches):
            partition = pa.concat_batches(buffered)
            entries = np.zeros(len(partition), ENTRY)
            for field in ENTRY.names:
                entries[field] = partition[field].to_numpy()
            file_name = (
                f"index/{partition['part'][0].as_py():06d}-{uuid.uuid4().hex}.mph"
            )
            with create_file(f"{folder}/{file_name}") as file:
                file.write(build_index(_to_uint64(partition["hash"]), entries))
            yield {
                "part": partition["part"][:1],
                "file": [file_name],
                "n_files": [n_files],
            }

    partitioned_keys = _with_hash_partition(keys, n_files).repartitionById(
        n_files, "part"
    )
    write_and_reload(
        map_batches(
            partitioned_keys, write_index_file, "part int, file string, n_files int"
        ),
        f"{folder}/index_files",
    )


def _with_hash_partition(keys: DataFrame, n_files: int) -> DataFrame:
    key_cols = [F.col("doc_id").isNull(), "doc_id", "occurrence"]
    hashed = keys.withColumns(
        {
            "hash": F.xxhash64(F.lit(1), *key_cols),
            "fingerprint": F.xxhash64(F.lit(2), *key_cols),
        }
    )
    return hashed.withColumn("part", F.pmod("hash", F.lit(n_files)).cast("int"))


def _read_token_ids(
    shard_path: str, locations: pa.RecordBatch, packed: bool
) -> pa.Array:
    """Read token ids at sorted locations in one shard, coalescing adjacent documents into a single read."""
    id_bytes = locations["id_bytes"][0].as_py()
    starts = locations["offset"].to_numpy()
    lengths = locations["n_tokens"].to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    run_indices = np.flatnonzero(arrays.run_starts(starts - offsets[:-1]))
    with open_file(shard_path) as file:
        extents = zip(
            np.add.reduceat(lengths, run_indices).tolist(), starts[run_indices].tolist()
        )
        ids = np.frombuffer(
            b"".join(
                file.read_at(n * id_bytes, start * id_bytes) for n, start in extents
            ),
            f"<u{id_bytes}",
        )
    if len(ids) != offsets[-1]:
        raise OSError(f"{shard_path} is shorter than its index says")
    ids = ids.astype("<i4")
    return (
        arrays.as_strings(ids, 4 * offsets).view(pa.large_binary())
        if packed
        else arrays.as_lists(ids, offsets)
    )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield each run of consecutive rows with the same ``file``. A null file name becomes the empty string."""
    for batch in batches:
        file_names = batch["file"].fill_null("")
        starts = np.flatnonzero(
            arrays.run_starts(file_names.dictionary_encode().indices.to_numpy())
        ).tolist()
        for start, stop in itertools.pairwise([*starts, len(batch)]):
            yield file_names[start].as_py(), batch[start:stop]


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
