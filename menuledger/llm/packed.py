"""Pack arrays of numbers or strings into binary values, so that Spark shuffles one row instead of thousands."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from menuledger.llm.corpus import low_footprint_settings
from menuledger.llm.tasks import sizes_to_offsets
from menuledger.workspace import session_settings

_LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "parquet.page.size.row.check.min": "1",
}
_VARINT_BITS = 7
_CONTINUATION_BIT = 1 << _VARINT_BITS


@contextmanager
def bulky_rows(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`low_footprint_settings` plus small Parquet read and write batches, for megabyte-sized rows."""
    with low_footprint_settings(spark), session_settings(spark, _LARGE_ROW_SETTINGS):
        yield


def choose_shard_count(
    spark: SparkSession, total: int | None, max_per_shard: int
) -> int:
    """Return enough shards to hold at most ``max_per_shard`` of ``total`` each, and at least one per core."""
    return max(
        math.ceil((total or 0) / max_per_shard), spark.sparkContext.defaultParallelism
    )


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into shards, so sorted hashes produce sorted shard IDs."""
    return ((hashes >> 32) * shards >> 32).astype(np.int64)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_binary_array(data: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack ``data`` into one binary value per pair of consecutive ``offsets``, or a single value if omitted."""
    bounds = np.array([0, len(data)]) if offsets is None else offsets
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and each value's offset into them."""
    values = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative integers as varints, grouped by ``offsets`` as in :func:`to_binary_array`.

    Each byte holds seven bits. The high bit is set on every byte of a value except the first.
    """
    sizes = np.ones(len(values), np.int8)
    indices_by_byte = [np.flatnonzero(values >= _CONTINUATION_BIT)]
    while len(indices := indices_by_byte[-1]):
        sizes[indices] += 1
        indices_by_byte.append(
            indices[
                values[indices] >> _VARINT_BITS * len(indices_by_byte)
                >= _CONTINUATION_BIT
            ]
        )
    starts = sizes_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    data[starts[:-1]] = values & (_CONTINUATION_BIT - 1)
    for byte_index, indices in enumerate(indices_by_byte, 1):
        data[starts[indices] + byte_index] = (
            values[indices] >> _VARINT_BITS * byte_index
        ) & (_CONTINUATION_BIT - 1) | _CONTINUATION_BIT
    return to_binary_array(data, None if offsets is None else starts[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`encode_varints` into a flat array of integers."""
    data, _ = flatten_bytes(column)
    starts = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[starts].astype(np.int64)
    sizes = np.diff(starts, append=len(data))
    indices, byte_index = np.flatnonzero(sizes > 1), 1
    while len(indices):
        values[indices] |= (
            data[starts[indices] + byte_index] - _CONTINUATION_BIT
        ).astype(np.int64) << _VARINT_BITS * byte_index
        byte_index += 1
        indices = indices[sizes[indices] > byte_index]
    return values


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the exact integer sum of the values in each group."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums
