"""Serialize and parse individual WARC 1.1 records, and format their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

from corate.llm.zip_directory import CorruptArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS
PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_PATTERN = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that the URL is safe in a header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _surt_key(url: str) -> str:
    """Return the URL's SURT sort key, in which the host labels are reversed."""
    if not (match := _URL_PATTERN.match(url.lower())):
        return url
    return f"{','.join(reversed(match[1].split('.')))})/{match[2]}"


@dataclass(frozen=True)
class Capture:
    """A page to archive. If ``payload`` is None, it is a revisit of the page ``first_id``."""

    page_id: object
    url: str | None
    payload: bytes | None
    payload_bytes: int
    sha1: bytes
    first_id: object
    date: str

    def _record_id(self, page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {self.sha1.hex()} {self.date}').urn}>"

    @property
    def _digest(self) -> str:
        return f"sha1:{base64.b32encode(self.sha1).decode()}"

    def record(self, compression_level: int) -> bytes:
        """Serialize the record as a separate gzip member, so it can be read independently."""
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": self.payload_bytes,
        }
        block = _format_header("HTTP/1.1 200 OK", http_headers) + (self.payload or b"")
        is_revisit = self.payload is None
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(self.page_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": _sanitize_target_uri(self.url),
            "WARC-Payload-Digest": self._digest,
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": self._record_id(self.first_id) if is_revisit else None,
            PAGE_ID_FIELD: None if self.page_id is None else quote(str(self.page_id)),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        content = _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR
        return zlib.compress(content, compression_level, GZIP_WBITS)

    def index_line(self, file_name: str, offset: int, length: int) -> str:
        """Format the CDXJ index line that gives the record's location."""
        url = _sanitize_target_uri(self.url)
        mime = "warc/revisit" if self.payload is None else "text/html"
        metadata = {"url": url, "mime": mime, "status": "200", "digest": self._digest}
        location = {"filename": file_name, "offset": offset, "length": length}
        timestamp = "".join(filter(str.isdigit, self.date))
        return f"{_surt_key(url)} {timestamp} {json.dumps(metadata | location)}\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    split_lines = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in split_lines}


def parse_record(raw_record: bytes) -> dict[str, object]:
    """Parse a record into ``fields`` (keyed by lowercase name), ``http_status`` and ``payload``.

    The payload is the raw HTTP body, or the entire content block for non-HTTP records.
    ``payload_digest`` is computed from the payload. Revisit records have no payload, so their
    declared digest is returned instead.
    """
    content = (
        zlib.decompress(raw_record, GZIP_WBITS)
        if raw_record.startswith(b"\x1f\x8b")
        else raw_record
    )
    header, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header).split(b"\r\n")
    fields = _fields(lines)
    length = fields.get("content-length", "")
    if (
        not version.startswith(b"WARC/")
        or not length.isdigit()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("a WARC record is malformed or cut off")

    payload, status = body[: int(length)], None
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_HEADER_TERMINATOR)
        if status_match := re.match(rb"HTTP/\S+ (\d{3})", http_header):
            status = int(status_match[1])
    if fields.get("warc-type") == "revisit":
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "fields": fields,
        "http_status": status,
        "payload": payload,
        "payload_digest": digest,
    }
