"""Shuffle hashed keys in batched messages: each row holds all records from one sender for one key range.

With one row per n-gram, row overhead would be several times the payload. Batched this way, a key costs eight bytes.
Any number of small messages can be encoded or decoded in a few array operations, and large ones are also compressed.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.llm.arrays import flatten_bytes, run_starts
from strikeline.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    to_record_batch,
    release_memory,
)

MESSAGE_SCHEMA = "kind string, shard long, sender long, number long, data binary"
KEY_BITS = 63
_COMPRESSION_THRESHOLD = 1 << 15
_DELTA_SUFFIX = ".gaps"


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each key. Shards are equal-width key ranges, so sorted keys yield sorted shard ids."""
    return (keys >> (KEY_BITS - 32)) * n_shards >> 32


def build_messages(
    kind: str, sender: int, shards: np.ndarray, records: np.ndarray
) -> Columns:
    """Build one message for each run of consecutive ``records`` with the same destination shard."""
    starts = np.flatnonzero(run_starts(shards))
    offsets = np.append(starts, len(records)) * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(records).view(np.uint8)),
    ]
    data = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    if records.nbytes > _COMPRESSION_THRESHOLD * len(starts):
        payloads = (
            min(chunk.tobytes(), _compress(chunk), key=len)
            for chunk in np.split(records, starts[1:])
        )
        data = pa.array(payloads, pa.large_binary())
    return {
        "kind": pa.repeat(kind, len(starts)),
        "shard": shards[starts],
        "sender": np.full(len(starts), sender),
        "number": np.diff(offsets) // records.itemsize,
        "data": data,
    }


def _compress(records: np.ndarray) -> bytes:
    """Compress records with zstd.

    Plain int64 keys are usually sorted, so they are delta-encoded first, leaving the high byte planes mostly zero.
    """
    if records.dtype == np.int64:
        records = np.diff(records, prepend=0).view(np.uint8).reshape(-1, 8).T.copy()
    return pa.compress(records.tobytes(), "zstd", asbytes=True)


def _decompress(compressed: np.ndarray, n_bytes: int, dtype: np.dtype) -> np.ndarray:
    data = np.frombuffer(pa.decompress(compressed, n_bytes, "zstd"), np.uint8)
    return (
        data.reshape(8, -1).T.copy().view(np.int64).cumsum()
        if dtype == np.int64
        else data
    )


def pack_array_message(
    kind: str, shard: int, number: int = 0, **arrays: np.ndarray
) -> Columns:
    """Pack arrays of non-negative integers into one compressed message, with a ``number`` that Spark can sum.

    Sorted arrays are delta-encoded, and all arrays are split into byte planes, which compresses much better.
    """
    planes = {}
    for name, values in arrays.items():
        deltas = np.diff(values, prepend=0)
        name, values = (
            (name + _DELTA_SUFFIX, deltas)
            if deltas.min(initial=0) >= 0
            else (name, values)
        )
        n_bytes = (int(values.max(initial=0)).bit_length() + 7) // 8
        planes[name] = (
            values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :n_bytes].T.copy()
        )
    np.savez(uncompressed := io.BytesIO(), **planes)
    with pa.CompressedOutputStream(sink := pa.BufferOutputStream(), "zstd") as stream:
        stream.write(uncompressed.getvalue())
    return {
        "kind": [kind],
        "shard": [shard],
        "sender": [shard],
        "number": [number],
        "data": [bytes(sink.getvalue())],
    }


class Inbox:
    """The messages received by one ``shard``."""

    def __init__(self, table: pa.Table) -> None:
        self._table = table
        self.shard = table["shard"][0].as_py()

    def records(self, kind: str, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Return the records of the given kind, sorted by sender, and the sender of each record."""
        messages = self._of(kind).sort_by("sender")
        (data, offsets), counts = (
            flatten_bytes(messages["data"].combine_chunks()),
            messages["number"].to_numpy(),
        )
        if len(data) < counts.sum() * dtype.itemsize:
            payloads = zip(
                np.split(data, offsets[1:-1]), (counts * dtype.itemsize).tolist()
            )
            uncompressed = (
                payload if len(payload) == size else _decompress(payload, size, dtype)
                for payload, size in payloads
            )
            data = np.frombuffer(b"".join(uncompressed), np.uint8)
        return data.view(dtype), np.repeat(messages["sender"].to_numpy(), counts)

    def arrays(self, kind: str) -> Mapping[str, np.ndarray]:
        """Unpack the single ``pack_array_message`` message of the given kind. If there is none, all arrays are empty."""
        arrays = defaultdict(lambda: np.zeros(0, np.int64))
        for data in self._of(kind)["data"]:
            uncompressed = pa.CompressedInputStream(
                pa.BufferReader(data.as_buffer()), "zstd"
            ).read()
            for name, planes in np.load(io.BytesIO(uncompressed)).items():
                values = np.zeros(planes.shape[1], "<i8")
                values.view(np.uint8).reshape(-1, 8)[:, : len(planes)] = planes.T
                arrays[name.removesuffix(_DELTA_SUFFIX)] = (
                    values.cumsum() if name.endswith(_DELTA_SUFFIX) else values
                )
        return arrays

    def _of(self, kind: str) -> pa.Table:
        return self._table.filter(pc.equal(self._table["kind"], kind))


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Filter messages to the given kinds. If the table is partitioned by kind, other partitions are pruned."""
    return messages.where(F.col("kind").isin(*kinds))


def sum_by_kind(messages: DataFrame) -> Mapping[str, int]:
    """Sum the ``number`` column by message kind. Kinds with no messages default to 0."""
    return defaultdict(int, messages.groupBy("kind").sum("number").collect())


def apply_per_shard(
    tables: Iterable[DataFrame],
    n_tasks: int,
    handler: Callable[[Inbox], Iterable[Columns]],
    ddl: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``handler`` to each shard's messages. Shards are equal in size, so they are assigned to tasks round-robin."""
    schema = ddl_to_arrow_schema(ddl)

    def process_shard(table):
        result = pa.Table.from_batches(
            [to_record_batch(columns, schema) for columns in handler(Inbox(table))],
            schema,
        )
        release_memory()
        return result

    messages = reduce(DataFrame.unionByName, tables).withColumn(
        "task", F.pmod("shard", F.lit(n_tasks)).cast("int")
    )
    return (
        messages.repartitionById(n_tasks, "task")
        .groupBy("task", "shard")
        .applyInArrow(process_shard, ddl)
    )
