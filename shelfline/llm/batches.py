"""Utilities for converting between Spark's Arrow batches and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, object]

# Process text in slices small enough for intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**19
# A task flushes its merged partial counts once they exceed this many keys.
MAX_PENDING_KEYS = 2**20


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for chunks that exceed ``limit`` by at most their first item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[1:] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and per-row sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack contiguous numeric segments into a binary column, which Spark treats as opaque bytes."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data])


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and per-row sizes; inverse of :func:`pack_binary`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy() + 1, target_bytes
        ):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of rows with a ``text`` column, producing the given schema."""
    output_schema = arrow_schema(schema)

    def process_batches(batches):
        for batch in slice_batches(batches):
            yield pa.record_batch(func(batch), schema=output_schema)

    return rows.mapInArrow(process_batches, schema)


def _merge_key_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials, strict=True))
    codes, unique_keys = pd.factorize(keys)
    return unique_keys, np.bincount(codes, counts).astype(np.int64)


def count_keys(rows: DataFrame, key_fn: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` in the texts, pre-aggregating within each task."""

    def count_partition_keys(batches):
        partials = []
        for batch in slice_batches(batches):
            partials.append(
                np.unique(key_fn(batch["text"]).view(np.int64), return_counts=True)
            )
            if sum(len(keys) for keys, _ in partials) > 2 * MAX_PENDING_KEYS:
                partials = [_merge_key_counts(partials)]
                if len(partials[0][0]) > MAX_PENDING_KEYS:
                    yield pa.record_batch(list(partials.pop()), ["key", "count"])
        if partials:
            yield pa.record_batch(list(_merge_key_counts(partials)), ["key", "count"])

    partial_counts = rows.select("text").mapInArrow(
        count_partition_keys, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
