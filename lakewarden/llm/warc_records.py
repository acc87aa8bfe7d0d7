"""Serialization, parsing and verification of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DIGEST_LABEL = "sha256:"


def sha256(content: bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(content).hexdigest()


def build_warcinfo_record(file_label: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_label),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: lakewarden\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    date: str,
    refers_to: int | None,
    duplicate_index: int,
) -> bytes:
    """Build a response record or, if `refers_to` is set, a revisit with only the HTTP headers.

    Record ids are derived from the page id and digest, so a revisit can reference its response
    without reading it. `duplicate_index` distinguishes rows with the same page id and digest.
    """
    is_revisit = refers_to is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(f"{page_id}/{digest}/{duplicate_index}"),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else "about:blank"
        ),
        "WARC-Payload-Digest": _DIGEST_LABEL + digest,
        "Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(f"{refers_to}/{digest}/0") if is_revisit else None,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
    }
    return _serialize_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def parse_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records in an uncompressed stream.

    Raises ValueError on a digest mismatch.
    """
    while version := stream.readline():
        headers = _fields(iter(stream.readline, b"\r\n")) if version == _VERSION else {}
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(4) != b"\r\n\r\n" or (
            headers.get("WARC-Block-Digest") != _DIGEST_LABEL + sha256(block)
        ):
            raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page_record(headers, block)


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": _DIGEST_LABEL + sha256(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return b"".join([_VERSION, header_text.encode(), b"\r\n", block, b"\r\n\r\n"])


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError("a header is cut off")
        fields[name] = value.strip()
    return fields


def _parse_page_record(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL)
    is_response = headers["WARC-Type"] == "response"
    if is_response and sha256(payload) != digest:
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to,
        "payload_bytes": int(
            _fields(http_headers.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
