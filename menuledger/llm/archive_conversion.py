"""Convert a collection of ARC files to WARC, deduplicating payloads.

The first pass lists every capture with its payload digest, and Spark selects one original per digest. The second pass
rewrites each file, replacing duplicate captures with revisit records. Payloads are never shuffled, and each task holds
one record in memory at a time.
"""

from __future__ import annotations

import hashlib
import ipaddress
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from menuledger.llm.arc import DESCRIPTION_SCHEME, ArcReader, ArcRecord
from menuledger.llm.corpus import low_footprint_settings
from menuledger.llm.tasks import Batches, create_file, map_batches, require_empty_folder
from menuledger.llm.warc import (
    repartition_by_archive,
    compute_digest,
    batch_rows,
    open_archive,
    serialize_record,
    split_http_response,
)
from menuledger.operators.frames import aggregate
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import stored

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;=~"
_CAPTURE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("path", "record_id", "url", "date", "http_headers", "payload_digest"),
            pa.string(),
        ),
        **dict.fromkeys(("offset", "payload_bytes"), pa.int64()),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("arc_path", "path"), pa.string()),
        **dict.fromkeys(
            ("arc_version", "n_records", "n_revisits", "n_truncated", "skipped_bytes"),
            pa.int64(),
        ),
        "problem": pa.string(),
    }
)


def _get_record_identifiers(path: str, record: ArcRecord) -> dict[str, str]:
    """Return a capture's WARC record id, URL and date. The id is deterministic across passes and runs."""
    return {
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>",
        "url": quote(record.url, _URI_SAFE_CHARACTERS, errors="surrogateescape"),
        "date": f"{record.captured_at.isoformat()}Z",
    }


def _is_http_response(record: ArcRecord) -> bool:
    return record.url.lower().startswith(
        ("http:", "https:")
    ) and record.content.startswith(b"HTTP/")


def _validate_ip(ip: str) -> str | None:
    try:
        return None if ipaddress.ip_address(ip).is_unspecified else ip
    except ValueError:
        return None


def _to_warc_record(
    path: str, record: ArcRecord, original: dict[str, str] | None
) -> bytes:
    """Serialize an ARC record as a WARC record, or as a revisit record if ``original`` is given."""
    identifiers = _get_record_identifiers(path, record)
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": identifiers["record_id"],
        "WARC-Date": identifiers["date"],
    }
    if record.url.startswith(DESCRIPTION_SCHEME):
        return serialize_record(
            fields
            | {
                "WARC-Filename": _build_warc_filename(path),
                "Content-Type": "text/plain",
            },
            record.content,
        )
    http_headers, payload = (
        split_http_response(record.content)
        if _is_http_response(record)
        else (b"", record.content)
    )
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields |= {
        "WARC-Type": (
            "response" if http_headers or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": identifiers["url"],
        "WARC-IP-Address": _validate_ip(record.ip),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": (
            "application/http; msgtype=response"
            if http_headers
            else " ".join(content_type.split())
        ),
    }
    if original is None:
        return serialize_record(fields, record.content)
    if original["payload_digest"] != fields["WARC-Payload-Digest"]:
        raise RuntimeError(f"{path} changed while it was being converted")
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return serialize_record(fields, http_headers)


def _build_warc_filename(path: str) -> str:
    """Build the WARC filename from the ARC file's stem and a path hash, which avoids collisions across folders."""
    stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    return f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"


def _iter_capture_rows(batches: Batches) -> Iterator[tuple[dict, int]]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_archive(path) as stream:
            for record in ArcReader(stream):
                if _is_http_response(record) and not record.truncated:
                    http_headers, payload = split_http_response(record.content)
                    row = {
                        "path": path,
                        "offset": record.offset,
                        "http_headers": http_headers.decode("latin-1"),
                    }
                    row |= {
                        "payload_digest": compute_digest(payload),
                        "payload_bytes": len(payload),
                    }
                    yield row | _get_record_identifiers(path, record), len(http_headers)


def _read_capture_batches(batches: Batches) -> Batches:
    return batch_rows(_iter_capture_rows(batches), _CAPTURE_SCHEMA)


def _find_revisits(captures: DataFrame, precedence: str, min_bytes: int) -> DataFrame:
    """Return the ``path``, ``offset`` and ``original`` of each capture with a duplicate payload."""
    eligible = captures.where(f"payload_bytes >= {min_bytes}")
    sort_key = f"struct(({precedence}) IS NULL, {precedence}, path, offset)"
    original_expr = f"min_by(struct(record_id, url, date, payload_digest), {sort_key})"
    originals = aggregate(
        eligible, ["payload_digest"], original=original_expr, row_count="count(1)"
    ).where("row_count > 1")
    duplicates = skew_safe_join(eligible, originals, ["payload_digest"], "inner")
    return duplicates.where("record_id <> original.record_id").select(
        "path", "offset", "original"
    )


def _convert_file(path: str, revisits: Iterator[dict], folder: str) -> dict:
    """Convert one file and return its manifest row. ``revisits`` must be sorted by offset."""
    output_path = f"{folder}/{_build_warc_filename(path)}"
    counts = Counter()
    next_revisit = next(revisits, None)
    with open_archive(path) as stream, create_file(output_path) as output:
        reader = ArcReader(stream)
        for record in reader:
            original = None
            if next_revisit and next_revisit["offset"] == record.offset:
                original, next_revisit = next_revisit["original"], next(revisits, None)
            output.write(_to_warc_record(path, record, original))
            counts.update(
                n_records=1,
                n_revisits=int(original is not None),
                n_truncated=int(record.truncated),
            )
    diagnostics = {
        "arc_version": reader.version,
        "skipped_bytes": reader.skipped_bytes,
        "problem": reader.problem,
    }
    record_counts = {
        name: counts[name] for name in ("n_records", "n_revisits", "n_truncated")
    }
    return {"arc_path": path, "path": output_path, **record_counts, **diagnostics}


def _convert_partition(batches: Batches, folder: str) -> Batches:
    for path, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
    ):
        yield pa.RecordBatch.from_pylist(
            [_convert_file(path, filter(itemgetter("original"), rows), folder)],
            _MANIFEST_SCHEMA,
        )


def convert_archives(
    archives: DataFrame,
    folder: str,
    precedence: str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each ARC file in column ``path`` to a gzipped WARC file in the empty ``folder`` and return the manifest.

    HTTP and DNS captures become response records, other captures resource records, and ``filedesc`` a warcinfo record.
    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by
    ``precedence`` is kept and the rest become revisit records. ``precedence`` is a SQL expression over ``date``,
    ``url`` and ``http_headers``; nulls sort last, and ties are broken by path and offset.

    The manifest, also written to the folder, has each ``arc_path``, the output ``path``, and counts of written records
    and corrupt data. Null paths are ignored, duplicate paths are converted once, and an empty input file produces an
    empty output file.
    """
    spark = archives.sparkSession
    folder = require_empty_folder(spark, folder)
    with (
        low_footprint_settings(spark),
        stored(archives.select("path").dropna().distinct(), "archives") as paths,
    ):
        capture_rows = map_batches(
            repartition_by_archive(paths),
            _read_capture_batches,
            from_arrow_schema(_CAPTURE_SCHEMA).toDDL(),
        )
        with (
            stored(capture_rows, "captures") as captures,
            stored(
                _find_revisits(captures, precedence, min_revisit_bytes), "revisits"
            ) as revisits,
        ):
            num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            partitioned = revisits.unionByName(
                paths, allowMissingColumns=True
            ).repartition(num_partitions, "path")
            ordered = partitioned.sortWithinPartitions("path", "offset")
            manifest = map_batches(
                ordered,
                partial(_convert_partition, folder=folder),
                from_arrow_schema(_MANIFEST_SCHEMA).toDDL(),
            )
            manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")
