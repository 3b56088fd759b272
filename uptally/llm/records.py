"""Serialize WARC 1.1 records with generated headers and digests, and parse them with integrity checks."""

import hashlib
import string
import uuid
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Target URI for pages without a URL.
PLACEHOLDER_URI = "about:invalid"


class CaptureKey(NamedTuple):
    """Unique key of a page's record. ``copy`` counts earlier rows with the same id, URL and payload."""

    page_id: int | None
    url: str | None
    digest: bytes
    copy: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(ascii(tuple(self)))

    @property
    def target(self) -> str:
        """The URL with spaces, control characters and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) if self.url else PLACEHOLDER_URI


class ParsedRecord(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def build_warcinfo_record(filename: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of ``filename``."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename + date),
        "WARC-Date": date,
    }
    return _record(
        headers,
        "application/warc-fields",
        b"software: uptally\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(
    capture: CaptureKey, payload: bytes, date: str, original: CaptureKey | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` already stores it."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": _format_digest(capture.digest),
        "Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    return _record(
        headers,
        "application/http; msgtype=response",
        block if original else block + payload,
    )


def read_records(stream: BinaryIO) -> Iterator[ParsedRecord]:
    """Yield page records from an uncompressed stream. Raise ``ValueError`` on a length or digest mismatch."""
    while version := stream.readline():
        if version.rstrip() != VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _compute_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"the record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> ParsedRecord:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"]
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return ParsedRecord(
        page_id=page_id,
        url=(
            None
            if headers["WARC-Target-URI"] == PLACEHOLDER_URI
            else headers["WARC-Target-URI"]
        ),
        record_type=headers["WARC-Type"],
        record_id=headers["WARC-Record-ID"],
        payload=payload if is_response else None,
        payload_bytes=(
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length: ")[2])
        ),
        payload_digest=digest.removeprefix("sha1:"),
        refers_to=refers_to,
    )


def _record(headers: dict[str, object], content_type: str, block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}"
        for name, value in (headers | block_headers).items()
        if value is not None
    )
    return b"".join([VERSION, lines.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"
