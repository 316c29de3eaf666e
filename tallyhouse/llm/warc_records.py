"""Serialize and parse WARC 1.1 records. Each record is a separate gzip member to allow random access."""

from __future__ import annotations

import zlib
from base64 import b32encode
from hashlib import sha1
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
COMPRESSION_LEVEL = 3

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed record: its WARC header fields and HTTP response body."""

    fields: dict[str, str]
    payload: bytes

    def number(self, name: str) -> int | None:
        """Return a header field as an integer, or None if it is missing."""
        return int(self.fields[name]) if name in self.fields else None


def labelled_digest(payload: bytes) -> str:
    """Return the payload digest in the WARC `sha1:<base32>` format."""
    return f"sha1:{b32encode(sha1(payload).digest()).decode()}"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record with no payload if `original` (`page_id`, `url`) already stores it."""
    digest = labelled_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _compress_record(
        fields, http_header + _BLANK_LINE + (b"" if original else payload)
    )


def parse_record(gzip_member: bytes) -> WarcRecord:
    """Decompress a single gzip member and parse its WARC record."""
    header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    content_length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("the bytes are not one whole WARC record")
    return WarcRecord(fields, body[:content_length].partition(_BLANK_LINE)[2])


def _compress_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, COMPRESSION_LEVEL, _GZIP_WBITS
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is safe in a header."""
    return quote(url, safe=punctuation) if url else PLACEHOLDER_URL
