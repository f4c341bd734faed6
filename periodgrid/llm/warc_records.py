"""WARC 1.1 records, each compressed as a separate gzip member so that it can be read by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

COMPRESSION_LEVEL = 5
# Defined by the WARC 1.1 standard.
WARC_VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The fields that identify a WARC record."""

    page_id: int | None
    url: str | None
    sha1: bytes

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target} {self.page_id} {self.sha1.hex()}').urn}>"

    @property
    def target(self) -> str:
        """The target URI, with spaces and control characters percent-encoded for safe use in a header."""
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            self.url or f"urn:page:{self.page_id}",
        )


class Record(NamedTuple):
    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to_record: str | None
    payload_digest: str
    payload: bytes | None


def build_response_record(capture: Capture, date: str, payload: bytes) -> bytes:
    return _build_gzip_member(
        "response", capture, date, {}, _build_http_headers(len(payload)) + payload
    )


def build_revisit_record(
    capture: Capture, date: str, payload_bytes: int, original: Capture
) -> bytes:
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(
        "revisit", capture, date, revisit_headers, _build_http_headers(payload_bytes)
    )


def parse(member: bytes) -> Record:
    """Parse one gzip-compressed record, validating its length and payload digest."""
    raw_headers, _, body = gzip.decompress(member).partition(BLANK_LINE)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = {
        name.lower(): value.strip(" ")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers["content-length"])
    if not version.startswith("WARC/") or body[length:] != BLANK_LINE:
        raise ValueError("not a complete WARC record")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    payload = (
        body[:length].partition(BLANK_LINE)[2]
        if headers["warc-type"] == "response"
        else None
    )
    if payload is not None and _encode_base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    return Record(
        int(headers["page-id"]) if "page-id" in headers else None,
        headers["warc-target-uri"],
        headers["warc-type"],
        headers["warc-record-id"],
        headers.get("warc-refers-to"),
        digest,
        payload,
    )


def _build_gzip_member(
    record_type: str,
    capture: Capture,
    date: str,
    extra_headers: dict[str, str],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{_encode_base32(capture.sha1)}",
        **extra_headers,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            WARC_VERSION,
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def _build_http_headers(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
