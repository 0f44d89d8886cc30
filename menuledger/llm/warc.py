"""Serialize records and read archives into a DataFrame using the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from menuledger.llm.arc import read_up_to
from menuledger.llm.tasks import SLICE_BYTES, Batches, map_batches, open_file
from menuledger.operators.bloom import filter_possible_matches
from menuledger.operators.frames import aggregate
from menuledger.operators.skew import skew_safe_join

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("path", "record_id", "record_type", "url", "date", "refers_to"),
            pa.string(),
        ),
        **{
            "payload_digest": pa.string(),
            "http_headers": pa.string(),
            "payload": pa.binary(),
            "intact": pa.bool_(),
        },
    }
)
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def compute_digest(content: bytes) -> str:
    """Return the SHA-256 digest in the ``algorithm:value`` format used by WARC headers."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    match = _END_OF_HEADERS.search(block)
    return (block[: match.end()], block[match.end() :]) if match else (block, b"")


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting empty fields, as a separate gzip member so that readers can seek to it."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    headers = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return gzip.compress(
        f"WARC/1.1\r\n{headers}\r\n".encode(errors="replace") + block + b"\r\n\r\n",
        3,
        mtime=0,
    )


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the ``path`` of each file in a folder that matches the glob pattern, without reading content."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true")
        .load(folder)
    )
    return files.select("path")


def repartition_by_archive(df: DataFrame) -> DataFrame:
    """Distribute archives evenly. The partition count is explicit, as Spark would coalesce small path-only partitions."""
    return df.repartitionByRange(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path"
    )


def batch_rows(rows: Iterable[tuple[dict, int]], schema: pa.Schema) -> Batches:
    """Group (row, size in bytes) pairs into Arrow record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row, size in rows:
        buffer.append(row)
        buffered_bytes += size + 256
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _records(stream: BinaryIO, path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has {line[:40]!r} where a WARC record should start"
            )
        fields, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip():
            if header_line[0] in " \t":
                fields[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        yield fields, read_up_to(stream, int(fields["content-length"]))


def _iter_archive_rows(batches: Batches) -> Iterator[tuple[dict, int]]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_archive(path) as stream:
            for fields, block in _records(stream, path):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = (
                    split_http_response(block) if is_http else (b"", block)
                )
                expected_digest = fields.get("warc-block-digest", "")
                digest_ok = not re.fullmatch(
                    "sha256:[0-9a-f]{64}", expected_digest
                ) or expected_digest == compute_digest(block)
                row = {
                    column: fields.get(field)
                    for column, field in _HEADER_FIELDS.items()
                }
                row |= {
                    "path": path,
                    "http_headers": headers.decode("latin-1"),
                    "payload": payload,
                }
                yield row | {
                    "intact": digest_ok and len(block) == int(fields["content-length"])
                }, len(block)


def _read_archives(batches: Batches) -> Batches:
    return batch_rows(_iter_archive_rows(batches), _RECORD_SCHEMA)


def read_warc(archives: DataFrame) -> DataFrame:
    """Read all records from the WARC files listed in the ``path`` column. Each file is streamed by a single task.

    Returns ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``, ``payload_digest``,
    ``http_headers``, ``payload`` and ``intact``, which is false if the block is truncated or fails its SHA-256 check.
    """
    paths = archives.select("path").dropna().distinct()
    return map_batches(
        repartition_by_archive(paths),
        _read_archives,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to each revisit record, holding the given columns of the record it refers to.

    ``records`` must be a materialized table with the ``record_id`` and ``refers_to`` columns of :func:`read_warc`.
    The struct is null for other records and when the original is not in the table. If several records share an ID,
    the minimum struct is used.
    """
    revisits = records.where("refers_to IS NOT NULL")
    candidates = records.selectExpr(
        "record_id AS refers_to", f"struct({', '.join(columns)}) AS original"
    )
    originals = aggregate(
        filter_possible_matches(candidates, revisits, "refers_to"),
        ["refers_to"],
        original="min(original)",
    )
    resolved = skew_safe_join(revisits, originals, ["refers_to"])
    return resolved.unionByName(
        records.where("refers_to IS NULL"), allowMissingColumns=True
    )
