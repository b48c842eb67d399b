"""Read and write WACZ web archive packages: ZIP files of stored WARC members and their indexes."""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs

from corate.llm.warc import GZIP_WBITS, Capture
from corate.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    data_offset,
    inflate,
    read_central_directory,
    read_member,
)

_ARCHIVE_NAME = "archive/data.warc.gz"
_INDEX_NAME = "indexes/index.cdx.gz"
_ARCHIVES = re.compile(r".*\.warc(\.gz)?")
_INDEXES = re.compile(r".*\.cdxj?(\.gz)?")
# Capped because each package's index is sorted in memory.
MAX_RECORDS_PER_PACKAGE = 250_000
# Records at most _MAX_GAP bytes apart are coalesced into one read of up to _MAX_READ bytes.
_MAX_GAP, _MAX_READ = 64 << 10, 8 << 20


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path for use in a task."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@")
    )


def open_package(uri: str) -> pa.NativeFile:
    """Open a package for range reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _build_resource_entry(name: str, sha256: str, size: int) -> dict[str, object]:
    basename = posixpath.basename(name)
    return {"name": basename, "path": name, "hash": f"sha256:{sha256}", "bytes": size}


def write_package(
    uri: str, captures: Iterator[Capture], max_bytes: int, compression: int
) -> int:
    """Stream captures into a new package until it is full, and return the number written."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    index_lines = []
    bytes_written = 0
    checksum = hashlib.sha256()
    file_name = posixpath.basename(_ARCHIVE_NAME)
    stream = fs.open_output_stream(path, None, 2**20)
    with stream, zipfile.ZipFile(stream, "w") as package:
        with package.open(_ARCHIVE_NAME, "w", force_zip64=True) as archive:
            for capture in captures:
                record = capture.record(compression)
                archive.write(record)
                checksum.update(record)
                index_lines.append(
                    capture.index_line(file_name, bytes_written, len(record))
                )
                bytes_written += len(record)
                if (
                    bytes_written >= max_bytes
                    or len(index_lines) >= MAX_RECORDS_PER_PACKAGE
                ):
                    break
        index = zlib.compress(
            "".join(sorted(index_lines)).encode(), compression, GZIP_WBITS
        )
        package.writestr(_INDEX_NAME, index)
        resources = [
            _build_resource_entry(_ARCHIVE_NAME, checksum.hexdigest(), bytes_written),
            _build_resource_entry(
                _INDEX_NAME, hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def read_index_entries(file: pa.NativeFile) -> Iterator[dict[str, object]]:
    """Yield the entries of all indexes, with each ``offset`` relative to the start of the package."""
    members = read_central_directory(file)
    archive_ranges = {
        posixpath.basename(member.name): (
            data_offset(file, member),
            member.stored_bytes,
        )
        for member in members
        if _ARCHIVES.fullmatch(member.name) and member.method == STORED
    }
    indexes = [member for member in members if _INDEXES.fullmatch(member.name)]
    if not indexes:
        raise CorruptArchiveError("the package has no index")
    for index in indexes:
        chunks = read_member(file, index)
        for line in _iter_lines(
            inflate(chunks, GZIP_WBITS) if index.name.endswith(".gz") else chunks
        ):
            if not line.strip() or line.startswith(b"!"):
                continue
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            offset = int(entry["offset"])
            length = int(entry["length"])
            archive_start, archive_size = archive_ranges.get(
                posixpath.basename(entry["filename"]), (0, -1)
            )
            if not 0 <= offset <= offset + length <= archive_size:
                raise CorruptArchiveError(
                    f"no stored member holds {entry['filename']} at {offset}"
                )
            metadata = {
                "url": entry.get("url"),
                "timestamp": timestamp,
                "mime": entry.get("mime"),
            }
            yield metadata | {"offset": archive_start + offset, "length": length}


def read_ranges(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """Yield the bytes of each (offset, length) range, coalescing nearby consecutive reads."""
    start_idx = 0
    while start_idx < len(ranges):
        start = ranges[start_idx][0]
        end = sum(ranges[start_idx])
        end_idx = start_idx + 1
        while (
            end_idx < len(ranges)
            and 0 <= ranges[end_idx][0] - end <= _MAX_GAP
            and sum(ranges[end_idx]) - start <= _MAX_READ
        ):
            end, end_idx = sum(ranges[end_idx]), end_idx + 1
        data = file.read_at(end - start, start)
        for offset, length in ranges[start_idx:end_idx]:
            yield data[offset - start : offset - start + length]
        start_idx = end_idx
