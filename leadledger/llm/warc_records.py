"""Format and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import gzip
import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from leadledger.llm.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"
# An extension field, which the standard allows and other readers ignore.
PAGE_ID_FIELD = "WARC-Page-ID"

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header fields keyed by lowercase name, and the payload without HTTP headers."""

    fields: Mapping[str, str]
    payload: bytes


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to make a URL header-safe. A missing URL becomes `about:blank`."""
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or "about:blank")


def format_record(
    fields: Mapping[str, object], payload: bytes | None, payload_size: int
) -> bytes:
    """Serialize an HTML response record, or a revisit record if `payload` is None. Fields set to None are omitted."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_size}"
    block = b"".join([http_header.encode(), _HEADER_TERMINATOR, payload or b""])
    header_fields = {
        "WARC-Type": REVISIT if payload is None else RESPONSE,
        **fields,
        "WARC-Profile": _IDENTICAL_PAYLOAD if payload is None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in header_fields.items()
            if value is not None
        ),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse one plain or gzipped record. The payload's transfer and content encodings are not decoded."""
    header, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise ArchiveError(
            "the index points to something other than a whole WARC record"
        )
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return WarcRecord(
        fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    )


def _surt_key(url: str) -> str:
    """Return the URL's SURT key (host reversed, e.g. `org,example)/page`) so that a site's pages sort together."""
    if not (match := _HOST_AND_PATH.match(url.lower())):
        return url.lower()
    host, port, path = match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path}"


def format_index_line(url: str, timestamp: str, **fields: object) -> str:
    return f"{_surt_key(url)} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> dict:
    """Parse the JSON fields of a CDXJ line, including `url`, `filename`, `offset` and `length`."""
    return json.loads(line.split(b" ", 2)[-1])
