"""Read and write a tokenized corpus as Simple-8b files, sorted by document id.

A corpus folder contains shard files and a ``manifest`` table, written last, that lists each shard with its offset in
the global token stream. A shard is a sequence of little-endian 64-bit integers:

=========  ==============================================================================
header     magic, then counts of documents, leading null-id documents, blocks and escapes
doc ids    one per document
offsets    start offset of each document's token ids, followed by the final end offset
blocks     token, word and escape offsets of each block, followed by the end offsets
escapes    values too large for a word's payload
words      Simple-8b code words
=========  ==============================================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from menuledger import storage
from menuledger.llm import simple8b
from menuledger.llm.corpus import select_texts, low_footprint_settings
from menuledger.llm.tasks import (
    Batches,
    create_file,
    map_batches,
    sizes_to_offsets,
    open_file,
    split_by_size,
    slice_text_batches,
    require_empty_folder,
)
from menuledger.llm.tokens import Vocabulary, ids_to_binary_array
from menuledger.operators.frames import with_columns
from menuledger.operators.skew import with_group_position
from menuledger.workspace import stored

MAGIC = b"S8BIDS01"
TOKENS_PER_SHARD = 16 << 20
_HEADER = struct.Struct("<8s4q")
_DECODE_BATCH_TOKENS = 1 << 20
_MANIFEST_SCHEMA = "file_name string, n_docs long, n_tokens long, n_bytes long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class _EncodedDocuments(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    coded: simple8b.EncodedBlocks


def _write_shard(location: str, chunks: list[_EncodedDocuments]) -> dict[str, int]:
    doc_ids = pa.concat_arrays([chunk.doc_ids for chunk in chunks])
    offsets = sizes_to_offsets(np.concatenate([chunk.lengths for chunk in chunks]))
    block_offsets = np.cumsum(
        np.vstack([[0, 0, 0], *(chunk.coded.block_sizes for chunk in chunks)]), axis=0
    )
    with create_file(location) as file:
        file.write(
            _HEADER.pack(
                MAGIC,
                len(doc_ids),
                doc_ids.null_count,
                len(block_offsets) - 1,
                block_offsets[-1, 2],
            )
        )
        for section in (doc_ids.fill_null(0).to_numpy(), offsets, block_offsets):
            file.write(section.astype("<i8").tobytes())
        for section in [
            *(chunk.coded.escapes for chunk in chunks),
            *(chunk.coded.words for chunk in chunks),
        ]:
            file.write(section.tobytes())
        return {
            "n_docs": len(doc_ids),
            "n_tokens": int(offsets[-1]),
            "n_bytes": file.tell(),
        }


class ShardReader:
    """Random-access reader that decodes any range of token ids without decoding the whole shard."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, n_docs, n_null_ids, n_blocks, n_escapes = _HEADER.unpack(
            self._numbers(_HEADER.size // 8)
        )
        if magic != MAGIC:
            raise ValueError("This is not a token shard")
        self.doc_ids = pa.array(
            self._numbers(n_docs), mask=np.arange(n_docs) < n_null_ids
        )
        self.offsets = self._numbers(n_docs + 1)
        self._blocks = self._numbers(3 * (n_blocks + 1)).reshape(-1, 3)
        self._escapes = self._numbers(n_escapes).view(simple8b.WORD_DTYPE)
        self._words_at = file.tell()

    def _numbers(self, count: int) -> np.ndarray:
        content = self._file.read(8 * int(count))
        if len(content) < 8 * count:
            raise ValueError("The token shard is cut short")
        return np.frombuffer(content, "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``, relative to the start of this shard."""
        start_token, start_word, start_escape = self._blocks[
            np.searchsorted(self._blocks[:, 0], start, "right") - 1
        ]
        _, end_word, end_escape = self._blocks[np.searchsorted(self._blocks[:, 0], end)]
        self._file.seek(self._words_at + 8 * int(start_word))
        words = self._numbers(end_word - start_word).view(simple8b.WORD_DTYPE)
        return simple8b.decode(words, self._escapes[start_escape:end_escape])[
            start - start_token : end - start_token
        ]


def _encode_shards(
    batches: Batches, vocabulary: Vocabulary, shard_ids: int
) -> Iterator[list[_EncodedDocuments]]:
    chunks, n_tokens = [], 0
    for batch in slice_text_batches(batches):
        ids, offsets = vocabulary.encode(batch["text"])
        doc_ids = pa.array(batch["doc_id"].to_pylist(), pa.int64())
        chunks.append(
            _EncodedDocuments(doc_ids, np.diff(offsets), simple8b.encode(ids))
        )
        n_tokens += len(ids)
        if n_tokens >= shard_ids:
            yield chunks
            chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _write_shards(
    batches: Batches, folder: str, vocabulary: Vocabulary, shard_ids: int
) -> Batches:
    for shard_index, chunks in enumerate(
        _encode_shards(batches, vocabulary, shard_ids)
    ):
        file_name = (
            f"tokens-{TaskContext.get().partitionId():08d}-{shard_index:06d}.s8b"
        )
        yield pa.RecordBatch.from_pylist(
            [{"file_name": file_name, **_write_shard(f"{folder}/{file_name}", chunks)}]
        )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_ids: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenize all documents, write them to a new corpus folder and return its manifest.

    Each task writes one range of document ids and starts a new shard after about ``shard_ids`` tokens. Documents never
    span shards. A null or empty text is encoded as just the end-of-document token. Rows with a null id sort first, and
    rows with duplicate ids are all written, ordered by text hash. An empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    folder = require_empty_folder(spark, folder)
    # Use the input partition id as the last sort key, so even identical rows can be split across range partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts_df = with_columns(
        select_texts(docs_df), text_hash="xxhash64(text)", origin="spark_partition_id()"
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    writer = partial(
        _write_shards, folder=folder, vocabulary=vocabulary, shard_ids=shard_ids
    )
    with low_footprint_settings(spark), stored(
        map_batches(sorted_df, writer, _MANIFEST_SCHEMA), "shards"
    ) as shards_df:
        streams_df = with_columns(
            shards_df, stream="substring_index(file_name, '-', 1)"
        )
        offsets_df = with_group_position(
            streams_df, ["stream"], ["file_name"], "n_tokens"
        )
        offsets_df.selectExpr(
            *shards_df.columns, "weight_before AS start"
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per shard: ``file_name``, ``n_docs``, ``n_tokens``, ``n_bytes`` and ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def _read_shards(batches: Batches, folder: str) -> Batches:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{manifest_row['file_name']}") as file:
            shard = ShardReader(file)
            for start, end in split_by_size(
                np.diff(shard.offsets), _DECODE_BATCH_TOKENS
            ):
                offsets = shard.offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:end],
                        "start": manifest_row["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids_to_binary_array(
                            shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tokenized documents from a corpus folder.

    Each row has ``doc_id``, ``start`` (offset in the global token stream), ``n_tokens`` (including the end-of-document
    token) and ``ids`` (little-endian 32-bit integers).
    """
    manifest_df = read_manifest(spark, folder)
    partitioned_df = manifest_df.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name"
    )
    return map_batches(
        partitioned_df,
        partial(_read_shards, folder=storage.qualify_path(spark, folder)),
        _DOCUMENT_SCHEMA,
    )
