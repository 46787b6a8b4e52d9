"""Helpers for Python tasks: flat byte buffers, size-bounded Arrow batches and per-worker state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

SLICE_BYTES = 2 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``SLICE_BYTES`` unless the session already sets a limit.

    Transferring a batch to Python holds several copies of it in off-heap memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)


def select_text_bytes(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text`` for a Python task. Null text becomes empty."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        *extra_columns,
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's contiguous byte buffer and its zero-based value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from ``flatten_binary`` output without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list, 10x faster than ``to_pylist`` for short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def release_memory() -> None:
    """Return freed memory to the OS. The allocator would otherwise retain it indefinitely."""
    # PyArrow always releases the default pool, regardless of which pool the call is made on.
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()
    pa.set_memory_pool(original_pool)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of data in ``column``.

    A row that exceeds the limit is yielded as its own slice.
    """
    # Workers are reused across tasks, and Arrow's default allocator retains much freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        offsets = flatten_binary(batch[column])[1]
        start = 0
        while start < batch.num_rows:
            max_end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            end = max(start + 1, int(max_end))
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def cache_per_worker(
    spark: SparkSession, payload: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Return a getter that lazily computes ``factory(payload)`` once per Python worker.

    The payload is broadcast, so its size must not depend on the data.
    """
    broadcast_state = spark.sparkContext.broadcast({"payload": payload})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["payload"])
            release_memory()
        return state["built"]

    return get_or_create
