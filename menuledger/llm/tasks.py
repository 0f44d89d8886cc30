"""Utilities for Python tasks: shipping the library to executors, bounding batch sizes and accessing shared storage."""

from __future__ import annotations

import ctypes
import platform
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from menuledger import storage
from menuledger.workspace import ship_library

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays stay within a small multiple of this size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 << 20


def _run_and_release_memory(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Apply ``function`` to the batches, then release unused memory to the OS.

    Python workers are reused across tasks and would otherwise retain their largest buffers in later stages. Arrow has
    its own memory pool. NumPy and the tokenizers use the C heap, where glibc only releases fragmented free memory on
    an explicit ``malloc_trim``.
    """
    yield from function(batches)
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``function`` with ``mapInArrow``."""
    ship_library(frame.sparkSession)
    return frame.mapInArrow(partial(_run_and_release_memory, function), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and run ``applyInArrow``. The caller must bound the size of each group."""
    ship_library(left_df.sparkSession)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(lambda left, right: function(left, right), schema)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into consecutive ``(start, end)`` ranges whose total size exceeds ``limit`` by at most one item."""
    starts = np.cumsum(sizes) - sizes
    bounds = [
        *np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist(),
        len(sizes),
    ]
    return zip(bounds, bounds[1:])


def _replace_invalid_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, as Spark's regex functions do.

    This is needed because Spark strings can contain arbitrary bytes.
    """
    texts = batch["text"]
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        sanitized = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            pa.array(sanitized, texts.type),
        )
    return batch


def slice_text_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Slice batches to about ``target_bytes`` of valid UTF-8 ``text`` each. Individual texts are never split."""
    for batch in map(_replace_invalid_utf8, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, end in split_by_size(sizes, target_bytes):
            yield batch.slice(start, end - start)


def coalesce_text_batches(batches: Batches, target_bytes: int) -> Batches:
    """Like :func:`slice_text_batches`, but concatenate small batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in slice_text_batches(batches, min(target_bytes, SLICE_BYTES)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    # Map the Hadoop-specific s3a and s3n schemes to s3.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def open_file(location: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads. ``location`` must include the URI scheme."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    file_system, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder, raising ``FileExistsError`` if it is not empty."""
    if storage.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return storage.qualify_path(spark, folder)
