"""Tests for readers and writers. The malformed lines are synthetic test data."""

import gzip
import json
from math import inf, nan

import pytest
from pyspark.errors import PySparkException

from corate import (
    as_ratings,
    read_ratings,
    read_similarities,
    write_ratings,
    write_similarities,
)
from corate.sources.messages import parse_scraped_lines
from corate.sources.ratings import (
    validate_ratings,
    get_latest_ratings,
    aggregate_ratings,
)
from corate.sources.tsv import SIMILARITY_FIELDS, parse_rating_lines
from corate.sources.warehouse import SCHEMAS
from tests.support import RATINGS_SCHEMA, assert_rows, at, collect_tuples

SIMILARITIES_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in SIMILARITY_FIELDS.items()
)

VALID_LINES = {
    'u1\t"Quoted" title\t4': ("u1", '"Quoted" title', 4.0),
    'u2\t"open\t3': ("u2", '"open', 3.0),
    "u5\tB\t2\textra": ("u5", "B", 2.0),
    "u6\t pad \t 1 ": ("u6", " pad ", 1.0),
    "u8\ta\\b\t0": ("u8", "a\\b", 0.0),
    "#9\t#1 Hit\t-.5E+1": ("#9", "#1 Hit", -5.0),
}
INVALID_RATING_STRINGS = ("", "x", "NaN", "Infinity", "4,5", "4d", "0x1p2", "1e999")
INVALID_LINES = {
    "": "too_few_fields",
    "u4\tB": "too_few_fields",
    "u7\t\tx": "empty_key",
    "\tB\t5": "empty_key",
    **{f"u3\tB\t{rating}": "bad_rating" for rating in INVALID_RATING_STRINGS},
}


def test_parser_assigns_status_to_every_line(table):
    lines_df = table(
        "line string", [(line,) for line in (*VALID_LINES, *INVALID_LINES)]
    )
    valid_rows = [(line, "ok", *values) for line, values in VALID_LINES.items()]
    invalid_rows = [
        (line, reason, None, None, None) for line, reason in INVALID_LINES.items()
    ]
    assert_rows(parse_rating_lines(lines_df), valid_rows + invalid_rows)


def test_read_fails_on_malformed_lines_unless_dropped(spark, tmp_path):
    (tmp_path / "plain.tsv").write_text("\n".join(INVALID_LINES))
    (tmp_path / "packed.tsv.gz").write_bytes(
        gzip.compress("\r\n".join(VALID_LINES).encode())
    )
    assert_rows(read_ratings(spark, str(tmp_path), on_bad="drop"), VALID_LINES.values())
    with pytest.raises(PySparkException, match="malformed rating"):
        read_ratings(spark, str(tmp_path)).count()


def test_ratings_round_trip(spark, table, tmp_path):
    write_ratings(table(RATINGS_SCHEMA, VALID_LINES.values()), f"{tmp_path}/out")
    assert_rows(read_ratings(spark, f"{tmp_path}/out"), VALID_LINES.values())


def test_similarities_round_trip_as_unquoted_tsv(spark, table, tmp_path):
    rows = [('#1 "a\\', " NaN ", None, None, 1 / 3, 1e-7, 2, 3, 2**40)]
    write_similarities(table(SIMILARITIES_SCHEMA, rows), f"{tmp_path}/out")
    text = "".join(part.read_text() for part in tmp_path.glob("out/part-*"))
    assert (
        text
        == '#1 "a\\\t NaN \tNaN\tNaN\t0.3333333333333333\t1.0E-7\t2\t3\t1099511627776\n'
    )
    assert collect_tuples(read_similarities(spark, f"{tmp_path}/out")) == rows


def test_write_rejects_key_containing_delimiter(table, tmp_path):
    with pytest.raises(Exception, match="tab or a line break"):
        write_ratings(table(RATINGS_SCHEMA, [("u", "a\tb", 1.0)]), f"{tmp_path}/out")


def test_arbitrary_columns_can_be_mapped_to_ratings_schema(table):
    rows = [
        (1, 10, "4.5"),
        (None, 10, "1"),
        (2, None, "1"),
        (3, 9, "none"),
        (4, 9, "inf"),
    ]
    orders_df = table("user int, rating int, item string", rows)
    status_counts_df = (
        validate_ratings(orders_df, "user", "rating", "item").groupBy("status").count()
    )
    assert_rows(status_counts_df, [("ok", 1), ("empty_key", 2), ("bad_rating", 2)])
    assert_rows(
        as_ratings(orders_df, "user", "rating", "item", on_bad="drop"), [(1, "10", 4.5)]
    )
    implicit_df = as_ratings(
        orders_df, "user", "rating", None, native_ids=True, on_bad="drop"
    )
    assert_rows(implicit_df, [(1, 10, 1.0), (3, 9, 1.0), (4, 9, 1.0)])


def test_missing_column_raises_even_if_name_matches_sql_builtin(table):
    with pytest.raises(PySparkException, match="user"):
        as_ratings(table("item int, rating double", [(1, 1.0)]), user="user")


def test_aggregate_ratings_returns_one_row_per_user_and_item(table):
    ratings_df = table(RATINGS_SCHEMA, [("u", "A", 1.0), ("u", "A", 4.0)])
    assert_rows(aggregate_ratings(ratings_df, "max"), [("u", "A", 4.0)])
    assert_rows(aggregate_ratings(ratings_df, "avg"), [("u", "A", 2.5)])


def test_get_latest_ratings_keeps_latest_valid_rating(table):
    events = [
        (9, 1.0, 0),
        (1, 2.0, 1),
        (2, 1.5, 1),
        (3, nan, 2),
        (4, inf, 2),
        (5, None, 2),
    ]
    events_df = table(
        SCHEMAS["ratings"],
        [
            (rating_id, 7, 8, rating, at(days=day), at())
            for rating_id, rating, day in events
        ],
    )
    assert_rows(get_latest_ratings(events_df), [(7, 8, 1.5)])


def make_scraped_line(**overrides):
    fields = {"id": 2**63 - 1, "created_at": "2024-12-01T00:00:00Z", "user": {"id": 2}}
    return json.dumps({**fields, "text": "é\t🌙", **overrides})


def test_valid_message_requires_single_json_object_matching_schema(table):
    valid_lines = [
        make_scraped_line(),
        f" {make_scraped_line(extra=[1, {'id': 'x'}], seal='x')} ",
    ]
    invalid_lines = [
        *(
            "",
            "null",
            "<p>",
            make_scraped_line()[:-1],
            make_scraped_line().replace('"', "'"),
        ),
        *(
            make_scraped_line() + suffix
            for suffix in (
                " x",
                "]",
                ",",
                make_scraped_line(),
                f",{make_scraped_line()}",
                ",{}]",
            )
        ),
        f"[{make_scraped_line()}]",
        make_scraped_line(extra=nan),
        *(make_scraped_line(id=value) for value in (None, "1", 1.0, 2**63, True)),
        *(
            make_scraped_line(user=value)
            for value in (None, 2, {}, {"id": "2"}, [{"id": 2}])
        ),
        *(make_scraped_line(text=value) for value in (None, 5, True, ["a"], {"a": 1})),
        *(
            make_scraped_line(created_at=f"2024-{suffix}")
            for suffix in ("11-31T00:00:00Z", "12-01T24:00:00Z")
        ),
        *(
            make_scraped_line(created_at=f"2024-12-01T00:00:{suffix}")
            for suffix in ("00", "60Z", "00.5Z", "00Z\n")
        ),
        make_scraped_line(created_at=1733011200),
    ]
    parsed_df = parse_scraped_lines(
        table("line string", [(line,) for line in valid_lines + invalid_lines])
    )
    expected = [(line, 2**63 - 1, 2, "é\t🌙", at(), True) for line in valid_lines]
    assert_rows(parsed_df.filter("is_valid"), expected)
    assert parsed_df.filter("NOT is_valid").count() == len(invalid_lines)
