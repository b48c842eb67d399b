"""Locate and read ZIP members with range reads, without extracting the file. Supports ZIP64."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
_READ_CHUNK_BYTES = 1 << 20
_ZIP64_FIELD = 1
_OVERFLOW = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11


class CorruptArchiveError(ValueError):
    """Raised when a file does not conform to its archive format."""


@dataclass(frozen=True)
class ZipMember:
    """An entry in the central directory."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int


@dataclass(frozen=True)
class _ZipRecordFormat:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise CorruptArchiveError(
                f"a ZIP record {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.layout, data, offset)


# Signatures and struct layouts of the ZIP records; ``x`` skips unused fields.
_EOCD = _ZipRecordFormat(b"PK\x05\x06", "<4x8xIIH")
_ZIP64_EOCD_LOCATOR = _ZipRecordFormat(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_EOCD = _ZipRecordFormat(b"PK\x06\x06", "<4x36xQQ")
_CENTRAL_DIRECTORY_HEADER = _ZipRecordFormat(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipRecordFormat(b"PK\x03\x04", "<4x22xHH")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Read the central directory's size and offset from the end-of-central-directory records."""
    tail_bytes = min(file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT)
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    pos = len(tail) - _EOCD.size + 1
    # The comment may also contain the signature. The real EOCD is followed only by its comment.
    while (
        pos > 0
        and (pos := tail.rfind(_EOCD.signature, 0, pos + len(_EOCD.signature) - 1)) >= 0
    ):
        size, offset, comment_length = _EOCD.unpack(tail, pos)
        if pos + _EOCD.size + comment_length != len(tail):
            continue
        if pos < _ZIP64_EOCD_LOCATOR.size or not tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, pos - _ZIP64_EOCD_LOCATOR.size
        ):
            return size, offset
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(
            tail, pos - _ZIP64_EOCD_LOCATOR.size
        )
        return _ZIP64_EOCD.unpack(file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset))
    raise CorruptArchiveError("the end of the ZIP directory is missing")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed values from the ZIP64 extra field, which stores only those values."""
    pos, zip64_values = 0, []
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
        pos += 4 + length
    if len(zip64_values) < values.count(_OVERFLOW):
        raise CorruptArchiveError("a ZIP64 field is missing")
    return [zip64_values.pop(0) if value == _OVERFLOW else value for value in values]


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List all members, using at most three reads near the end of the file."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    members = []
    while pos < len(directory):
        flags, method, compressed_size, uncompressed_size, *lengths, offset = (
            _CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        )
        name_start = pos + _CENTRAL_DIRECTORY_HEADER.size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, offset], extra
        )
        members.append(ZipMember(name, method, compressed_size, offset))
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data.

    Reads the local header, because it may be longer than the central directory entry.
    """
    header = file.read_at(_LOCAL_HEADER.size, member.header_offset)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in bounded chunks."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _READ_CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("compressed data is cut off")


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream a member's uncompressed content in bounded chunks."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_bytes
    chunks = (
        file.read_at(min(_READ_CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, _READ_CHUNK_BYTES)
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
