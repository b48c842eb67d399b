"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest

from corate.llm import web_archives
from corate.llm.packages import read_index_entries
from corate.llm.zip_directory import (
    CorruptArchiveError,
    read_central_directory,
    read_member,
)
from tests.llm.corpus import generate_text
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = [
    (5, "http://example.org/a", HTML_WITH_WARC_HEADER),
    (3, "http://example.org/b c\r\nWARC-Type: x", HTML_WITH_WARC_HEADER),
    (3, "http://example.org/b c\r\nWARC-Type: x", HTML_WITH_WARC_HEADER),
    (None, "https://www.example.org/ü", HTML_WITH_WARC_HEADER),
    (6, None, None),
    (7, "", ""),
    (8, "http://example.org/long", generate_text(0, 50_000)),
    (None, "http://example.org/own", "only here"),
]


def expected_inventory_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    page_id_str = None if page_id is None else str(page_id)
    return (
        page_id_str,
        len(payload),
        digest,
        "revisit" if refers_to else "response",
        refers_to,
    )


def read_inventory(packages_df):
    return web_archives.page_inventory(
        web_archives.read_records(web_archives.read_index(packages_df))
    )


@pytest.mark.parametrize(("least", "empty_refers_to"), [(0, "6"), (1, None)])
def test_pages_round_trip_with_duplicates_as_revisits(
    table, tmp_path, least, empty_refers_to
):
    pages_df = table(PAGES_SCHEMA, ROWS).selectExpr("*", "1 AS payload")
    output_dir = tmp_path / "my archive"
    packages_df = web_archives.write_archives(
        pages_df.coalesce(2), str(output_dir), least, package_bytes=700
    )
    (output_dir / "pages-of-a-lost-task.wacz").write_bytes(b"PK")
    revisit_targets = ["3", None, None, "3", None, empty_refers_to, None, None]
    expected = [
        expected_inventory_row(row[0], row[2], target)
        for row, target in zip(ROWS, revisit_targets)
    ]
    assert_rows(read_inventory(packages_df), expected)
    with pytest.raises(FileExistsError):
        web_archives.write_archives(pages_df, str(output_dir))


def test_packages_are_readable_by_standard_tools(table, tmp_path):
    web_archives.write_archives(table(PAGES_SCHEMA, ROWS[:1]), str(tmp_path))
    with zipfile.ZipFile(*tmp_path.glob("*.wacz")) as package:
        record = gzip.decompress(package.read("archive/data.warc.gz"))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{HTML_WITH_WARC_HEADER}\r\n\r\n".encode()
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_empty_input_produces_no_records(table, tmp_path):
    assert (
        read_inventory(
            web_archives.write_archives(table(PAGES_SCHEMA, []), str(tmp_path))
        ).count()
        == 0
    )


def write_external_package(path, compression=zipfile.ZIP_STORED):
    """Write a package with two non-gzipped records, one corrupt record and a deflated index."""
    header = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n urn:{}\r\nContent-Length: 2"
    records = [f"{header.format(n)}\r\n\r\nn{n}\r\n\r\n" for n in range(2)] + [
        "\x1f broken"
    ]
    locations = [
        {
            "filename": "a.warc",
            "offset": str(n * len(records[0])),
            "length": len(record),
        }
        for n, record in enumerate(records)
    ]
    index_lines = [
        f"k 2024 {json.dumps({'url': f'urn:{n}'} | location)}"
        for n, location in enumerate(locations)
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/i.cdxj",
            "\n".join(["!meta 0 {}", *index_lines]),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("archive/a.warc", "".join(records), compression)
        package.writestr("größe.txt", "x" * 3_000_000, zipfile.ZIP_DEFLATED)
    return path


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 10])
def test_central_directory_reader_matches_zipfile(tmp_path, monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    path = write_external_package(tmp_path / "a.zip")
    assert (b"PK\x06\x06" in path.read_bytes()) == (zip64_limit == 10)
    with zipfile.ZipFile(path, "a") as package:
        expected = {name: package.read(name) for name in package.namelist()}
        package.comment = b"PK\x05\x06 looks like the end of the directory"
    with pa.OSFile(str(path)) as file:
        assert {
            m.name: b"".join(read_member(file, m)) for m in read_central_directory(file)
        } == expected


def test_reads_only_selected_records_and_reports_corruption(spark, tmp_path):
    write_external_package(tmp_path / "a b.zip")
    index_df = web_archives.read_index(web_archives.list_packages(spark, str(tmp_path)))
    records_df = web_archives.read_records(index_df.filter("url != 'urn:0'"))
    result = records_df.selectExpr("url", "payload", "error IS NULL")
    assert_rows(result, [("urn:1", b"n1", True), (None, None, False)])


def test_rejects_unreadable_packages(tmp_path):
    package_bytes = write_external_package(
        tmp_path / "a.zip", zipfile.ZIP_DEFLATED
    ).read_bytes()
    for content in (package_bytes, package_bytes[:-80], b""):
        with pytest.raises(CorruptArchiveError):
            list(read_index_entries(pa.BufferReader(content)))
