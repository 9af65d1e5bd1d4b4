"""Encode and parse WARC/1.1 records (ISO 28500:2017), each compressed as a separate gzip member."""

import gzip
import re
from collections.abc import Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F]")


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters, which would break the record's header."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def build_http_response(payload: bytes, content_length: int) -> bytes:
    """Build an HTTP response with the given Content-Length. The payload is empty for revisit records."""
    return _HTTP_HEADER_TEMPLATE % content_length + _BLANK_LINE + payload


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def write_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Return a gzip-compressed record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(("WARC/1.1", *lines, f"Content-Length: {len(block)}")).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def read_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed record into its header fields, keyed by lowercase name, and its content block."""
    header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(fields.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or content_length < 0
        or body[content_length:] != _BLANK_LINE
    ):
        raise ValueError("not one whole WARC record")
    return fields, body[:content_length]
