"""Serialization and parsing of WARC 1.1 HTTP response records and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_URL_PARTS = re.compile(r"\w+://(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)([^#]*)")
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_record(page: dict, captured_at: str, record_key: str) -> bytes:
    """Serialize a page's record as one gzip member. ``record_key`` must be unique among records written together.

    If the page is ``referred_to``, its record id omits the key so that revisits can derive it from the same digest.
    """
    digest = page["digest"]
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = http_header.encode() + _BLANK_LINE + (page["payload"] or b"")
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(
            captured_at, digest if page["referred_to"] else f"{digest}/{record_key}"
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(captured_at, digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        zlib.Z_BEST_SPEED,
        _GZIP_WBITS,
    )


def read_record(data: bytes) -> dict:
    """Parse a gzipped or uncompressed record. Raises ``ValueError`` or ``zlib.error`` if it is corrupt."""
    header, _, body = (
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    fields = _fields(header)
    length = int(fields.get("content-length", -1))
    if not header.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError("The range does not hold a whole WARC record.")
    http_header, payload = b"", body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    if fields.get("warc-type") == REVISIT:
        size = _number(_fields(http_header).get("content-length"))
        digest = _hex_sha1(fields.get("warc-payload-digest", ""))
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    url = fields.get("warc-target-uri")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _number(fields.get("page-id")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "captured_at": fields.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _number(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }


def format_index_line(
    page: dict, captured_at: str, filename: str, offset: int, length: int
) -> str:
    """Format the CDXJ line for a page's record: the reversed-host URL key, the timestamp and a JSON object."""
    url = _target(page["url"])
    parts = _URL_PARTS.match(url.lower())
    key = (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}" if parts else url
    )
    mime = "text/html" if page["refers_to"] is None else "warc/revisit"
    entry = {
        "url": url,
        "mime": mime,
        "status": "200",
        "digest": f"sha1:{page['digest']}",
    }
    location = {"filename": filename, "offset": offset, "length": length}
    return (
        f"{key} {re.sub(r'[^0-9]', '', captured_at)} {json.dumps(entry | location)}\n"
    )


def read_index_entries(
    blocks: Iterable[bytes], gzipped: bool
) -> Iterator[tuple[str, int, int]]:
    """Yield the filename, offset and length of each index entry."""
    remainder = b""
    for block in _decompress_gzip(blocks) if gzipped else blocks:
        *lines, remainder = (remainder + block).split(b"\n")
        yield from _parse_index_lines(lines)
    yield from _parse_index_lines([remainder])


def _parse_index_lines(lines: Iterable[bytes]) -> Iterator[tuple[str, int, int]]:
    for line in lines:
        if line.strip() and not line.startswith(b"!meta "):
            entry = json.loads(line.split(b" ", 2)[-1])
            yield entry["filename"], int(entry["offset"]), int(entry["length"])


def _decompress_gzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _hex_sha1(labelled_digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed digest to hex. Most crawlers encode it as Base32."""
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def _record_id(captured_at: str, name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{captured_at}/{name}').urn}>"


def _target(url: str | None) -> str:
    return (
        _INVALID_URL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)
        if url
        else _PLACEHOLDER_URL
    )
