"""Encode and decode individual WARC 1.1 records and format their CDXJ index lines."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
import uuid
import zlib
from typing import Any

GZIP_WBITS = 16 + zlib.MAX_WBITS

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST = re.compile(r"(?:[^:/?#]+://)?(?:[^/?#]*@)?(?:www\.)?([^/?#]*)([^#]*)")


def _record_id(page_id: int | None, url: str | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url}#{page_id}:{sha1.hex()}').urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and _INVALID_URL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def encode_record(page: dict[str, Any], captured_at: dt.datetime) -> bytes:
    """Encode a page as one gzip member: a response record, or a revisit of the original if its payload is None."""
    payload = page["payload"]
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http_header.encode() + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if payload is None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(
                page["original_id"], page["original_url"], page["sha1"]
            ),
            "WARC-Refers-To-Target-URI": _escape_header_url(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        level=1,
        wbits=GZIP_WBITS,
    )


def format_index_line(
    url: str | None, captured_at: dt.datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line with the URL's SURT sort key, the timestamp and the record's location in its WARC file."""
    url = _escape_header_url(url) or ""
    host, path_and_query = _HOST_AND_REST.match(url.lower()).groups()
    location = json.dumps(
        {"url": url, "filename": filename, "offset": offset, "length": length}
    )
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'} {captured_at:%Y%m%d%H%M%S} {location}\n"


def decode_record(data: bytes) -> dict[str, Any]:
    """Parse the main fields of a plain or gzipped record. `payload` is the raw body, or None for a revisit.

    The payload digest is recomputed. Raises `ValueError` if the record is truncated or its payload doesn't match the
    declared SHA-1 digest.
    """
    record = zlib.decompress(data, GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
    header, _, block = record.partition(b"\r\n\r\n")
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(block) < (
        length := int(fields.get("content-length", 0))
    ):
        raise ValueError(
            "The index points at something that is not a whole WARC record."
        )
    declared_digest = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    payload = None
    digest = declared_digest and declared_digest[1]
    if fields.get("warc-type") != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = (
            block[:length].partition(b"\r\n\r\n")[2] if is_http else block[:length]
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if declared_digest and declared_digest[1] != digest:
            raise ValueError(
                f"The payload of {fields.get('warc-record-id')} doesn't match its digest."
            )
    page_id = fields.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }
