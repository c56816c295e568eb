from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.warc_records import decode_record
from tickerloom.llm.web_archives import (
    find_archives,
    locate_records,
    read_records,
    resolve_revisits,
    write_archives,
)
from tickerloom.llm.zip_directory import zip_members

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURED_AT = dt.datetime(2025, 7, 1)


def build_zip_archive(
    members: dict[str, bytes], deflated: tuple[str, ...] = (), comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def build_resource_record(url: str, payload: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        f"WARC-Target-URI: {url}",
        *headers,
        f"content-length: {len(payload)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + payload + b"\r\n\r\n"


def test_archive_round_trip_preserves_pages(spark, tmp_path):
    edge_case_text = "\r\n\r\nWARC/1.1\r\né\U0001f600\x00"
    long_text = generate_text(0, 300_000)
    rows = [
        (1, "http://a/", edge_case_text),
        (2, None, edge_case_text),
        (None, "http://b/", edge_case_text),
    ]
    rows += [(3, "", None), (4, "http://c/", "")]
    rows += [
        (5, "http://d/", long_text),
        *[(6, "http://e/", "twice")] * 2,
        (-7, "http://f/\r\nX: y", "odd url"),
    ]
    rows += [(i, f"http://hot/{i}", "common page") for i in range(100, 400)]
    pages_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)).coalesce(
        2
    )
    archives_df = write_archives(
        pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=1, archive_bytes=50_000
    )
    records_df = resolve_revisits(
        read_records(locate_records(archives_df), split_bytes=20_000), "payload"
    )

    revisit_targets = {1: 2, None: 2, **dict.fromkeys(range(100, 399), 399)}
    expected = [
        (
            page_id,
            url,
            (html or "").encode(),
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
        )
        for page_id, url, html in rows
    ]
    expected[8] = (-7, "http://f/%0D%0AX:%20y", *expected[8][2:])
    assert_rows_equal(
        records_df.select("page_id", "url", "payload", "record_type", "refers_to"),
        expected,
    )

    assert len(collect_rows(archives_df)) > 3
    for path, n_records in collect_rows(archives_df):
        with zipfile.ZipFile(path) as archive:
            assert (
                gzip.decompress(archive.read("archive/data.warc.gz")).count(
                    b"\r\nWARC-Type: "
                )
                == n_records
            )
            for entry in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    entry["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(entry['path'])).hexdigest()}"
                )


def test_reads_selected_records_from_third_party_archive_by_byte_range(spark, tmp_path):
    # The padding is deliberately invalid WARC data: byte-range reads must never parse it.
    padding = b"?" * 200_000
    plain = build_resource_record("x:1", b"one")
    compressed = gzip.compress(build_resource_record("x:2", b"two"))
    locations = [
        ("x:1", "a.warc", len(padding), len(plain)),
        ("x:2", "b.warc.gz", 0, len(compressed)),
        ("x:3", "a.warc", 0, 9),
    ]
    fields = ("url", "filename", "offset", "length")
    index = '!meta 0 {"format": "cdxj"}\n' + "\n".join(
        f"key 2025 {json.dumps(dict(zip(fields, map(str, location))))}"
        for location in locations
    )
    members = {
        "indexes/i.cdxj": index.encode(),
        "archive/a.warc": padding + plain + padding,
        "archive/b.warc.gz": compressed,
    }
    (tmp_path / "their crawl.wacz").write_bytes(
        build_zip_archive(members, deflated=("indexes/i.cdxj",))
    )
    selected_df = locate_records(find_archives(spark, str(tmp_path))).filter(
        "url != 'x:3'"
    )
    assert_rows_equal(
        read_records(selected_df).select("url", "payload"),
        [("x:1", b"one"), ("x:2", b"two")],
    )


def test_rejects_archive_without_index(spark, tmp_path):
    (tmp_path / "bare.wacz").write_bytes(
        build_zip_archive({"archive/a.warc": build_resource_record("x:1", b"one")})
    )
    with pytest.raises(ValueError, match="bare.wacz: it has no CDXJ index"):
        locate_records(find_archives(spark, str(tmp_path)))


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT
    )
    assert_rows_equal(
        resolve_revisits(read_records(locate_records(archives_df)), "payload"), []
    )
    assert not list(Path(tmp_path).iterdir())


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 150, 0])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "small": b"s" * 10,
        "größer": b"g" * 300,
        "empty": b"",
        "late": b"PK\x05\x06" * 10,
    }
    data = build_zip_archive(
        members, comment=b"PK\x05\x06 is also in this rather long comment"
    )
    assert (b"PK\x06\x06" in data) == (zip64_from < 1_000)
    parsed_members = zip_members(pa.BufferReader(data))
    assert {
        member.name: data[member.data_offset :][: member.stored_bytes]
        for member in parsed_members
    } == members


def test_rejects_corrupt_zip_and_warc_data():
    # These inputs are corrupted on purpose.
    valid_zip = build_zip_archive({"a": b"content"})
    for data in (b"", valid_zip[:-5], valid_zip.replace(b"PK\x03\x04", b"????")):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_members(pa.BufferReader(data)))
    with pytest.raises(ValueError, match="not a whole WARC record"):
        decode_record(build_resource_record("x:1", b"payload")[:-8])
    with pytest.raises(ValueError, match="doesn't match its digest"):
        decode_record(
            build_resource_record(
                "x:1", b"payload", f"WARC-Payload-Digest: sha1:{'A' * 32}"
            )
        )


def test_archived_pages_returns_metadata_for_every_page(spark, small_market):
    payloads = {
        page_id: html.encode()
        for page_id, html in read_table_rows(small_market, "pages", "page_id", "html")
    }
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows_equal(queries.archived_pages(spark, small_market).drop("url"), expected)
