"""ZIP central directory parsing, using a few range reads from the end of the file (PKWARE APPNOTE, section 4.3)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class _RecordFormat:
    """A ZIP record type: its signature and the ``struct`` format of the fields to extract."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(f"The ZIP record {self.signature!r} is damaged.")
        return struct.unpack_from(self.layout, data, offset)


_END = _RecordFormat(b"PK\x05\x06", "<4x6xHIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<4x28xQQQ")
_ENTRY = _RecordFormat(b"PK\x01\x02", "<4x4xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<4x22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


@dataclass(frozen=True)
class Member:
    """An entry in the central directory."""

    name: str
    method: int
    crc32: int
    size: int
    packed_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of a ZIP or ZIP64 file. Raises ``ValueError`` for non-ZIP, corrupt or encrypted files."""
    n_entries, size, offset = _find_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(n_entries):
        (
            flags,
            method,
            crc32,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _ENTRY.parse(directory, pos)
        name_offset = pos + _ENTRY.size
        extra_offset = name_offset + name_size
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted.")
        resolved_values = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[extra_offset : extra_offset + extra_size],
        )
        members.append(Member(name, method, crc32, *resolved_values))
        pos = extra_offset + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of the member's data. This requires reading the local header, which has its own extra fields."""
    fixed_size = _LOCAL_HEADER.size
    return (
        member.header_offset
        + fixed_size
        + sum(_LOCAL_HEADER.parse(file.read_at(fixed_size, member.header_offset)))
    )


def read_blocks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in blocks, verifying its CRC-32 after the last block."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}.")
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for bytes_read in range(0, member.packed_size, BLOCK_BYTES):
        block = file.read_at(
            min(BLOCK_BYTES, member.packed_size - bytes_read), start + bytes_read
        )
        block = decompressor.decompress(block) if member.method == DEFLATED else block
        crc32 = zlib.crc32(block, crc32)
        yield block
    if crc32 != member.crc32:
        raise ValueError(f"{member.name} does not match its checksum.")


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    signature = _END.signature
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = tail.rfind(signature, 0, max(len(tail) - _END.size + len(signature), 0))
    # The archive comment may also contain the signature, so require the record and its comment to end exactly at EOF.
    while pos >= 0 and pos + _END.size + _END.parse(tail, pos)[-1] != len(tail):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ValueError("There is no ZIP directory at the end of the file.")
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        (zip64_end_offset,) = _ZIP64_LOCATOR.parse(tail, pos - locator_size)
        return _ZIP64_END.parse(file.read_at(_ZIP64_END.size, zip64_end_offset))
    return _END.parse(tail, pos)[:3]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the 64-bit values from the ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values
