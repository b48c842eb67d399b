"""Tests for idempotent, incremental ingestion. All lines and messages are synthetic."""

import gzip
import json
import os

import pytest
from corate.jobs.ingest import (
    RatingFileStore,
    ingest_scraped_messages,
    store_message_ratings,
)
from corate.sources.archive import restore_files, restore_lines
from corate.sources.lines import read_lines, with_line_numbers
from corate.sources.warehouse import SCHEMAS
from tests.support import assert_rows, at


def test_each_rating_file_is_loaded_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "first.tsv").write_text('u\t"A\t4\nu\t"A\t4\n bad \t\n')

    def load():
        return RatingFileStore(spark, f"{tmp_path}/out").load({"book": str(input_dir)})

    load()
    load()
    (input_dir / "second.tsv").write_text('u\t"A\t4\nu\tB\tN/A\n')
    accepted, quarantine = load()
    assert_rows(
        accepted.drop("file_name", "line_number"), [("book", "u", '"A', 4.0)] * 3
    )
    assert_rows(
        quarantine.drop("source"),
        [
            ("first.tsv", 3, " bad \t", "too_few_fields"),
            ("second.tsv", 2, "u\tB\tN/A", "bad_rating"),
        ],
    )
    assert list(tmp_path.glob("out/accepted/*/source=book"))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "a+b 50%.tsv").write_text("".join(f"{n}\n" for n in range(1, 3001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    numbered_lines = with_line_numbers(read_lines(session, str(tmp_path)))
    assert_rows(
        numbered_lines.select("file_name", "line_number", "line"),
        [("a+b 50%.tsv", n, str(n)) for n in range(1, 3001)],
    )


@pytest.mark.parametrize("restore", [restore_lines, restore_files])
def test_restore_accepts_appended_archive_and_rejects_modified_archive(
    spark, table, tmp_path, restore
):
    rows = [
        (1, "a.tsv", "x"),
        (2, "a.tsv", ""),
        (3, "b: %.tsv", "x"),
        (4, "c.tsv", "y"),
    ]
    for count in (3, 4, 4):
        output_dir = restore(
            table(SCHEMAS["book_rating_lines"], rows[:count]), f"{tmp_path}/out"
        )
    assert_rows(read_lines(spark, output_dir).select("line"), [row[2:] for row in rows])
    with pytest.raises(FileExistsError):
        restore(
            table(SCHEMAS["book_rating_lines"], [(1, "a.tsv", "z"), *rows[1:]]),
            output_dir,
        )


def test_loaded_file_is_not_reopened(spark, tmp_path):
    def write_input_file(name, content, mtime):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
        os.utime(tmp_path / "in" / name, (mtime, mtime))

    store = RatingFileStore(spark, f"{tmp_path}/out")
    source_dirs = {"book": f"{tmp_path}/in"}
    write_input_file("old one.tsv.gz", gzip.compress(b"u\tA\t4\n"), mtime=2000)
    store.load(source_dirs)
    # Deliberately corrupt the file so that the load fails if it is opened again.
    write_input_file("old one.tsv.gz", b"no archive", mtime=2000)
    write_input_file("new.tsv", b"u\tB\t5\n", mtime=3000)
    assert_rows(store.load(source_dirs).accepted.select("item"), [("A",), ("B",)])


@pytest.mark.parametrize("failing_table", ["accepted", "quarantine"])
def test_interrupted_load_is_completed_on_next_run(
    spark, tmp_path, monkeypatch, failing_table
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.tsv").write_text("u\tA\t4\nbad\n")
    failing_store = RatingFileStore(spark, f"{tmp_path}/out")
    source_dirs = {"book": f"{tmp_path}/in"}
    monkeypatch.setattr(
        getattr(failing_store, failing_table), "append", raise_interrupt
    )
    with pytest.raises(KeyboardInterrupt):
        failing_store.load(source_dirs)

    (tmp_path / "in" / "backdated.tsv").write_text("u\tB\t5\n")
    os.utime(tmp_path / "in" / "backdated.tsv", (1000, 1000))
    accepted, quarantine = RatingFileStore(spark, f"{tmp_path}/out").load(source_dirs)
    assert_rows(accepted.select("item"), [("A",), ("B",)])
    assert_rows(quarantine.select("line"), [("bad",)])


def test_keeps_latest_valid_message_version_regardless_of_load_order(table, tmp_path):
    def make_json_line(text):
        fields = {"id": 1, "user": {"id": 2}, "created_at": "2024-12-01T00:00:00Z"}
        return json.dumps({**fields, "text": text})

    def load(*lines):
        scraped_lines = table(SCHEMAS["scraped_message_lines"], lines)
        return ingest_scraped_messages(scraped_lines, str(tmp_path))

    load((2, make_json_line("first")))
    load((5, make_json_line("edited")), (9, make_json_line(None)))
    load((5, make_json_line("edited")), (9, make_json_line(None)))
    accepted, quarantine = load((3, make_json_line("stale")))
    assert_rows(accepted, [(1, 2, "edited", at())])
    assert_rows(quarantine, [(9, make_json_line(None))])


def test_reprocessing_month_overwrites_only_that_partition(table, tmp_path):
    def store_ratings(text, **options):
        timestamps = [at(microseconds=-1), at()]
        rows = [
            (message_id, 7, text, ts, ts) for message_id, ts in enumerate(timestamps)
        ]
        stored = store_message_ratings(
            table(SCHEMAS["messages"], rows), str(tmp_path), **options
        )
        return stored.select("message_id", "kind", "item")

    store_ratings("I'm at Old (1 Main St, New York)")
    assert list(tmp_path.glob("*/month=2024-11/kind=checkin"))
    reprocessed = store_ratings(
        "My review for 'New' on Rotten Tomatoes: 4 stars", months=["2024-12"]
    )
    assert_rows(reprocessed, [(0, "checkin", "Old"), (1, "review", "New")])
