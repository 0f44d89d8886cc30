"""Round-trip tests for ARC-to-WARC conversion, using synthetic ARC files, some deliberately corrupted."""

import gzip
import hashlib
import io
import random
import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from menuledger.llm import tasks
from menuledger.llm.arc import ArcReader
from menuledger.llm.archive_conversion import convert_archives
from menuledger.llm.warc import list_archives, read_warc, resolve_revisits
from tests.llm.support import VERY_LONG_TEXT, collect_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics both an ARC and a WARC record header.
FAKE_HEADER_PAYLOAD = b"\nhttp://decoy.test/ 192.0.2.9 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00".ljust(
    100, b"."
)


def record(
    version,
    url,
    content,
    date="19961104142103",
    content_type="text/html",
    ip="192.0.2.1",
):
    v2_fields = "200 - - 0 crawl.arc " if version == 2 else ""
    return (
        f"{url} {ip} {date} {content_type} {v2_fields}{len(content)}\n".encode(
            "latin-1"
        )
        + content
        + b"\n"
    )


def build_arc_records(version, *captures):
    version_block = record(
        version,
        "filedesc://crawl.arc",
        b"%d 0 Tests\nURL ...\n" % version,
        ip="0.0.0.0",
    )
    return [version_block, *(record(version, *capture) for capture in captures)]


def convert_and_read_archives(spark, tmp_path, files, **options):
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    manifest = convert_archives(
        list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out"), **options
    )
    return manifest, read_warc(manifest).collect()


@pytest.mark.parametrize("version", [1, 2])
def test_records_are_split_by_declared_length(version):
    captures = [
        (
            "http://a.test/two words",
            FAKE_HEADER_PAYLOAD,
            "199611041421",
            "text/html; charset=x",
        ),
        ("http://a.test/", b""),
    ]
    raw_records = build_arc_records(version, *captures)
    reader = ArcReader(io.BytesIO(b"".join(raw_records)))
    _, first, second = reader
    assert (first.url, first.content, first.content_type) == (
        captures[0][0],
        FAKE_HEADER_PAYLOAD,
        captures[0][3],
    )
    assert first.captured_at == datetime(1996, 11, 4, 14, 21)
    assert (second.offset, second.content, second.truncated) == (
        len(raw_records[0] + raw_records[1]),
        b"",
        False,
    )
    assert (reader.version, reader.skipped_bytes, reader.problem) == (version, 0, None)


def test_skips_record_with_mismatched_header_version():
    reader = ArcReader(
        io.BytesIO(build_arc_records(2)[0] + record(1, "http://a.test/", b"x"))
    )
    assert len(list(reader)) == 1 and reader.skipped_bytes > 0


def test_conversion_sets_types_ids_dates_digests_and_revisits(cluster, tmp_path):
    v1_records = build_arc_records(
        1,
        ("http://a.test/later", HTTP_HEADER + FAKE_HEADER_PAYLOAD, "19970101000000"),
        ("http://a.test/small", HTTP_HEADER + FAKE_HEADER_PAYLOAD[:99]),
        ("dns:a.test", b"a.test. 60 IN A 192.0.2.1", "19961104142103", "text/dns"),
        ("ftp://a.test/caf\xe9 menu", FAKE_HEADER_PAYLOAD, "19961104", "no-type"),
    )
    v2_records = build_arc_records(
        2,
        ("http://b.test/first", b"HTTP/1.0 200 OK\n\n" + FAKE_HEADER_PAYLOAD),
        ("http://b.test/tied", HTTP_HEADER + FAKE_HEADER_PAYLOAD),
        ("http://b.test/small", HTTP_HEADER + FAKE_HEADER_PAYLOAD[:99]),
        ("http://b.test/empty", HTTP_HEADER),
        ("http://b.test/long", HTTP_HEADER + VERY_LONG_TEXT.encode()),
    )
    files = {
        "a/crawl.arc": b"".join(v1_records),
        "b c/crawl.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    manifest, records = convert_and_read_archives(cluster, tmp_path, files)
    assert collect_sorted_tuples(
        manifest, "arc_version", "n_records", "n_revisits", "skipped_bytes"
    ) == [(1, 5, 1, 0), (2, 6, 1, 0)]

    by_url = {row.url: row for row in records}
    assert {
        url: (row.record_type, row.payload) for url, row in by_url.items() if url
    } == {
        "http://a.test/later": ("revisit", b""),
        "http://a.test/small": ("response", FAKE_HEADER_PAYLOAD[:99]),
        "dns:a.test": ("response", b"a.test. 60 IN A 192.0.2.1"),
        "ftp://a.test/caf%E9%20menu": ("resource", FAKE_HEADER_PAYLOAD),
        "http://b.test/first": ("response", FAKE_HEADER_PAYLOAD),
        "http://b.test/tied": ("revisit", b""),
        "http://b.test/small": ("response", FAKE_HEADER_PAYLOAD[:99]),
        "http://b.test/empty": ("response", b""),
        "http://b.test/long": ("response", VERY_LONG_TEXT.encode()),
    }
    revisit = by_url["http://a.test/later"]
    assert (revisit.date, revisit.refers_to) == (
        "1997-01-01T00:00:00Z",
        by_url["http://b.test/first"].record_id,
    )
    assert (
        revisit.payload_digest
        == f"sha256:{hashlib.sha256(FAKE_HEADER_PAYLOAD).hexdigest()}"
    )
    assert revisit.http_headers == HTTP_HEADER.decode()
    assert by_url[None].record_type == "warcinfo" and all(row.intact for row in records)
    assert (
        len(
            {
                row.record_id
                for row in records
                if re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", row.record_id)
            }
        )
        == 11
    )


def test_payloads_round_trip_and_deduplication_matches_reference(cluster, tmp_path):
    rng = random.Random(6)
    payloads = [rng.randbytes(rng.choice([0, 99, 100, 3000])) for _ in range(25)]
    pages = {f"http://a.test/{i:03d}": rng.choice(payloads) for i in range(200)}
    captures = rng.sample(
        [(url, HTTP_HEADER + payload) for url, payload in pages.items()], len(pages)
    )
    files = {
        f"{i}.arc": b"".join(build_arc_records(1 + i % 2, *captures[i::5]))
        for i in range(5)
    }
    manifest, _ = convert_and_read_archives(cluster, tmp_path, files, precedence="url")
    records = resolve_revisits(
        read_warc(manifest).filter("url IS NOT NULL"), "url", "payload"
    )

    first_url_by_payload = {
        payload: url for url, payload in reversed(pages.items()) if len(payload) >= 100
    }
    original_urls = {
        url: first_url_by_payload[payload]
        for url, payload in pages.items()
        if first_url_by_payload.get(payload, url) != url
    }
    expected = [
        (url, url in original_urls, original_urls.get(url), payload)
        for url, payload in pages.items()
    ]
    resolved_df = records.selectExpr(
        "url",
        "record_type = 'revisit'",
        "original.url",
        "coalesce(original.payload, payload)",
    )
    assert collect_sorted_tuples(resolved_df) == expected


def test_s3a_scheme_resolves_to_s3(monkeypatch):
    monkeypatch.setattr(tasks.fs, "FileSystem", SimpleNamespace(from_uri=str))
    assert (
        tasks._resolve_filesystem("s3a://made-up/s3a:1.warc.gz")
        == "s3://made-up/s3a:1.warc.gz"
    )


def test_output_framing_follows_warc_spec(spark, tmp_path):
    convert_and_read_archives(
        spark,
        tmp_path,
        {
            "crawl.arc": b"".join(
                build_arc_records(1, ("http://a.test/", HTTP_HEADER + b"page"))
            )
        },
    )
    content = gzip.decompress(
        next((tmp_path / "out").glob("crawl-*.warc.gz")).read_bytes()
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" in content
    assert b"\r\nWARC-IP-Address: 192.0.2.1\r\n" in content
    assert content.endswith(
        b"\r\nContent-Length: %d\r\n\r\n%spage\r\n\r\n"
        % (len(HTTP_HEADER) + 4, HTTP_HEADER)
    )

    (tmp_path / "changed.warc").write_bytes(content.replace(b"page", b"Page"))
    assert collect_sorted_tuples(
        read_warc(list_archives(spark, str(tmp_path), "*.warc")), "intact"
    ) == [(False,), (True,)]


def test_corrupt_archives_are_reported_without_failing_conversion(spark, tmp_path):
    version_block, first, second = build_arc_records(
        1,
        ("http://a.test/1", HTTP_HEADER + FAKE_HEADER_PAYLOAD),
        ("http://a.test/2", HTTP_HEADER + b"0123456789"),
    )
    files = {
        "1.arc": version_block
        + b"noise\n"
        + record(1, "http://a.test/", b"", "19961345")
        + first
        + second[:-5],
        "2.arc.gz": gzip.compress(version_block + second) + gzip.compress(first)[:30],
        "3.arc": b"<html>An error page</html>\n",
    }
    manifest, _ = convert_and_read_archives(spark, tmp_path, files)
    report = collect_sorted_tuples(
        manifest, "arc_path", "n_records", "n_truncated", "skipped_bytes", "problem"
    )
    assert [row[1:4] for row in report] == [(3, 1, 52), (2, 0, 0), (0, 0, 27)]
    assert [row[4] and row[4].split(":")[0] for row in report] == [
        None,
        "broken compression",
        "no version block",
    ]


def test_null_paths_duplicate_paths_and_empty_input(spark, tmp_path):
    (tmp_path / "one.arc").write_bytes(
        b"".join(
            build_arc_records(
                2,
                *[
                    (f"http://a.test/{n}", HTTP_HEADER + FAKE_HEADER_PAYLOAD)
                    for n in (7, "", 3)
                ],
            )
        )
    )
    (tmp_path / "empty.arc").touch()
    paths = [
        (None, 0),
        *[(f"file:{tmp_path}/{name}.arc", 0) for name in ("one", "one", "empty")],
    ]
    paths_df = spark.createDataFrame(paths, "path string, offset int")
    manifest = convert_archives(
        paths_df,
        str(tmp_path / "out"),
        precedence="try_cast(substring(url, 15) AS int)",
    )
    assert collect_sorted_tuples(manifest, "n_records") == [(0,), (4,)]
    assert collect_sorted_tuples(
        read_warc(manifest).filter("record_type = 'response'"), "url"
    ) == [("http://a.test/3",)]
    assert read_warc(
        convert_archives(paths_df.limit(0), str(tmp_path / "none"))
    ).isEmpty()
