"""Locate the members of a ZIP file of any size by reading only the central directory at the end of the file."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20

# ZIP record signatures and struct layouts. Fields not needed for reading are skipped.
_END_RECORD = b"PK\x05\x06", struct.Struct("<4x H 4x H I I H")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4x 4x Q 4x")
_ZIP64_END_RECORD = b"PK\x06\x06", struct.Struct("<4x 12x I 12x Q Q Q")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4x 4x H H 4x I I I H H H 8x I")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4x 22x H H")
_ZIP64_EXTRA = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800

_RecordFormat = tuple[bytes, struct.Struct]


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or cannot be read in place."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    crc32: int
    stored_bytes: int
    header_offset: int


def _unpack(
    record_format: _RecordFormat, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ArchiveError(f"a ZIP record {signature!r} is missing or cut short")
    return layout.unpack_from(data, offset)


def _read(
    record_format: _RecordFormat, file: pa.NativeFile, offset: int
) -> tuple[int, ...]:
    return _unpack(record_format, file.read_at(record_format[1].size, offset))


def _find_end_record(file: pa.NativeFile) -> int:
    """Return the offset of the end of central directory record, skipping false signature matches in its comment."""
    signature, layout = _END_RECORD
    start = max(0, file.size() - layout.size - _LONGEST_COMMENT)
    tail = file.read_at(file.size() - start, start)
    pos = len(tail) - layout.size + 1
    while pos > 0 and (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        if pos + layout.size + _unpack(_END_RECORD, tail, pos)[-1] == len(tail):
            return start + pos
    raise ArchiveError("not a ZIP file, or one that is cut short")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    end_offset = _find_end_record(file)
    disk, *directory_info, _ = _read(_END_RECORD, file, end_offset)
    signature, locator = _ZIP64_LOCATOR
    if (
        end_offset >= locator.size
        and file.read_at(len(signature), end_offset - locator.size) == signature
    ):
        disk, *directory_info = _read(
            _ZIP64_END_RECORD,
            file,
            *_read(_ZIP64_LOCATOR, file, end_offset - locator.size),
        )
    if disk:
        raise ArchiveError("the ZIP file is one of several volumes")
    return tuple(directory_info)


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the entry's ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    num_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(num_entries):
        entry = _unpack(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            crc32,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        name_start = pos + _DIRECTORY_ENTRY[1].size
        extra_start = name_start + name_len
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + extra_len]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        members.append(ZipMember(name, method, crc32, compressed_size, header_offset))
        pos = extra_start + extra_len + comment_len
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its central directory entry."""
    name_len, extra_len = _read(_LOCAL_HEADER, file, member.header_offset)
    return member.header_offset + _LOCAL_HEADER[1].size + name_len + extra_len


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams. `window_bits` selects the format, as in zlib."""
    inflater = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield inflater.decompress(chunk, CHUNK_BYTES)
            chunk = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            if inflater.eof:
                inflater = zlib.decompressobj(window_bits)
    yield inflater.flush()


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's uncompressed content in chunks, verifying its checksum after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    start = data_offset(file, member)
    end, crc32 = start + member.stored_bytes, 0
    chunks = (
        file.read_at(min(CHUNK_BYTES, end - offset), offset)
        for offset in range(start, end, CHUNK_BYTES)
    )
    for chunk in (
        chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
    ):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ArchiveError(f"{member.name} does not match its checksum")
