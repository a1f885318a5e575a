"""Helpers for running vectorised kernels on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikeline.cluster import unique_column_name
from strikeline.llm.arrays import flatten_bytes, batch_slices

T = TypeVar("T")
Columns = Mapping[str, Any]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def apply_text_kernel(
    kernel: Callable[[pa.Array], Columns],
    ddl: str,
    text: Column,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Apply ``kernel`` to batches of texts and return its output columns as a struct. Only the text leaves the JVM."""
    schema = ddl_to_arrow_schema(ddl)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in batch_slices(flatten_bytes(texts)[1], batch_bytes):
                yield to_record_batch(
                    kernel(texts[batch_slice]), schema
                ).to_struct_array()
        release_memory()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for every filter on its result.
    return F.arrow_udf(run, StructType.fromDDL(ddl)).asNondeterministic()(text)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name("fields", df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column mappings instead of record batches."""
    schema = ddl_to_arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, schema) for columns in func(batches))
        release_memory()

    return df.mapInArrow(run, ddl)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so an idle Python worker doesn't stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a bounded-size model and return a getter. Python workers reuse the model and its caches across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get_model() -> T:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("pickled"))
        return cache["model"]

    return get_model
