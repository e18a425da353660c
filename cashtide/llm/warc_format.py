"""Encode and decode individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import io
import re
import uuid
from typing import Any, BinaryIO
from urllib.parse import quote

MAGIC = b"WARC/1."
RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to_id string, page_id long, url string, "
    "headers map<string, string>, http_headers binary, payload binary"
)

_RECORD_TERMINATOR = b"\r\n\r\n"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n", re.DOTALL)
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_PLACEHOLDER_URL = "about:invalid"


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    """Encode a response record, or a revisit if ``original_id`` (the page with the same payload) is set."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (payload if original_id is None else b"")
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL
            if url is None
            else _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _make_record_id(original_id, digest)
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [_VERSION_LINES[1], header.encode(), b"\r\n", block, _RECORD_TERMINATOR]
    )


def decode_record(data: bytes) -> dict[str, Any] | None:
    """Decode the record at the start of ``data`` into a row matching :data:`RECORD_SCHEMA`.

    Returns None if the header is invalid or the record does not end at its declared length.
    The final line feed is optional.
    """
    stream = io.BytesIO(data)
    if not (fields := _read_header(stream)):
        return None
    http_headers = None
    payload = stream.read(int(fields["content-length"]))
    if stream.read(len(_RECORD_TERMINATOR)) not in (
        _RECORD_TERMINATOR,
        _RECORD_TERMINATOR[:-1],
    ):
        return None
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_RECORD_TERMINATOR)
    url = fields.get("warc-target-uri", _PLACEHOLDER_URL).strip("<>")
    page_id = fields.get("page-id", "")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": int(page_id) if _INTEGER_PATTERN.fullmatch(page_id) else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "headers": list(fields.items()),
        "http_headers": http_headers,
        "payload": payload,
    }


def parse_record_length(data: bytes) -> int | None:
    """Return the total length implied by the header at the start of ``data``, or None without a valid header."""
    stream = io.BytesIO(data)
    fields = _read_header(stream)
    return fields and stream.tell() + int(fields["content-length"]) + len(
        _RECORD_TERMINATOR
    )


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Return header fields by lower-case name, or None if the header is malformed or lacks a valid Content-Length."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".strip()
            )
        elif match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            return None
    length = fields.get("content-length", "")
    return (
        fields
        if _INTEGER_PATTERN.fullmatch(length) and 0 <= int(length) < 2**62
        else None
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"
