"""Edge-case rows to add to a sample warehouse. All rows, including malformed ones, are synthetic."""

from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from corate.sources.warehouse import SCHEMAS, table_path
from tests.support import at

FIRST_ID = 4 * 10**18
LARGEST_ID = 2**63 - 1

EDGE_CASE_ITEMS = (9, -7, 0, 5000, 5001, LARGEST_ID)
EDGE_CASE_TITLES = (
    '"open',
    " pad ",
    "#1 Hit",
    "a\\b",
    "NaN",
    "10",
    "9",
    "Café",
    "CAFE\u0301",
    "🌙",
    "～",
)

RATINGS = [
    # Accounts with identical ratings, plus users who rate the same items differently.
    *(
        (user, item, 4.7, at(), at())
        for user in (-1, -2, -3)
        for item in EDGE_CASE_ITEMS
    ),
    *(
        (user, item, float(user * item % 5), at(), at())
        for user in range(5)
        for item in EDGE_CASE_ITEMS
    ),
    # Re-ratings with tied event timestamps, followed by later invalid ratings.
    (0, 9, 1.0, at(days=1), at(days=9)),
    (0, 9, 2.0, at(days=1), at(days=1)),
    *((0, 9, rating, at(days=2), at(days=2)) for rating in (None, nan, inf, -inf)),
    (None, 9, 3.0, at(days=40), at(days=40)),
    (1, None, 3.0, at(), at()),
    (1, 5002, -1.0, at(), at()),
]

RATING_CHANGES = [
    (0, 9, "delete", None, at(days=1), at(days=3)),
    (0, 9, "set", 5.0, at(hours=23), at(days=4)),
    (1, 9, "delete", 2.0, at(days=5), at(days=5)),
    (1, 9, "set", 3.0, at(days=5), at(days=5)),
    (2, 9, "set", 5.0, at(days=-1), at(days=5)),
    (7, 5000, "set", 0.0, at(), at()),
    (8, 5000, "delete", None, at(), at()),
    *(
        (3, 9, change_type, 1.0, at(days=6), at(days=6))
        for change_type in ("SET", "flag", None)
    ),
    *((3, 9, "set", rating, at(days=6), at(days=6)) for rating in (None, nan, inf)),
    (None, 9, "delete", None, at(), at()),
]

ITEM_TITLES = [
    (-7, None, ["drama", "drama", None]),
    (0, "", []),
    (5000, 'Say "when"\t\\', None),
    (5002, "Cold", ["Drama", "drama", ""]),
    (5003, "Unrated", ["", "comedy"]),
    (LARGEST_ID, "Last", ["", None]),
]

STORY_VISITS = [
    # Gaps between visits of exactly 30 minutes, and of 30 minutes plus one microsecond.
    *(
        (user, story, at(minutes=30 * i, microseconds=i // 3), at(days=i))
        for user in range(-3, 9)
        for i, story in enumerate(EDGE_CASE_ITEMS)
    ),
    (0, 5002, at(), at()),
    (None, 9, at(days=45), at(days=45)),
    (1, None, at(minutes=75), at()),
]

TEXTS = [
    None,
    "",
    "🌙 e\u0301\n",
    "I'm at Twin (1 Main St, New York) My review for 'Twin' on Rotten Tomatoes: 0 stars",
    "I'm at Tab\tBar (1 Main St, New York) #Tag #other",
    "I'm at Twin (2 Side St, Elsewhere) #TAG",
    "I'm at Split\r(1 Main St, New York) #tag_2",
    "I'm at Split (1 Main St,\u2028 New York)",
    "rated Stand by Me by Some Band 9 stars http://example.com #iTunes",
    "rated A\tB by C 3 stars http://example.com #ITUNES #iTunes",
    "filler " * 900 + "My review for ' \"Far\\' on Rotten Tomatoes: 5 stars",
]

MESSAGES = [
    # Messages that arrive exactly one day late, and one day plus one microsecond late.
    (user, text, at(hours=24 * i), at(hours=24 * i + 24, microseconds=extra_delay))
    for extra_delay, user in ((0, -1), (0, 0), (1, 1), (0, 2), (0, 3), (0, None))
    for i, text in enumerate(TEXTS)
]

RATING_STRINGS = (
    "4",
    " 2.5 ",
    "+1",
    "-1e0",
    ".5",
    "3.",
    "0",
    "1e999",
    "0x10",
    "4d",
    "NaN",
    "4,5",
    "",
)

RATING_LINES = [
    *(
        (
            f"odd {user % 2}:%.tsv",
            f"u{user}\t{title}\t{RATING_STRINGS[user * i % len(RATING_STRINGS)]}\tmore",
        )
        for user in range(6)
        for i, title in enumerate(EDGE_CASE_TITLES)
    ),
    *(
        ("", line)
        for line in ("", "\t\t", "u1\t9", "\t9\t1", "u1\t\t1", "u1\t9\t4", "u1\t  \t4")
    ),
]

_VALID_JSON_LINE = (
    '{"id":7,"created_at":"2024-02-29T23:59:59Z","user":{"id":-1},"text":"a\\u00e9\\n"}'
)
SCRAPED_LINES = [
    _VALID_JSON_LINE,
    _VALID_JSON_LINE.replace('"a\\u00e9\\n"', '""'),
    _VALID_JSON_LINE.replace("02-29", "02-30"),
    _VALID_JSON_LINE.replace('"a\\u00e9\\n"', "5"),
    _VALID_JSON_LINE.replace(":7", ":7.0"),
    _VALID_JSON_LINE.replace(":7", f":{LARGEST_ID}"),
    _VALID_JSON_LINE.replace(":7", f":{LARGEST_ID + 1}"),
    _VALID_JSON_LINE + _VALID_JSON_LINE,
    f"[{_VALID_JSON_LINE}]",
]


def _assign_ids(rows, copies=False):
    """Prepend a sequential ID to each row. If ``copies`` is set, duplicate every third row."""
    rows_with_ids = [(FIRST_ID + i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + (rows_with_ids[::3] if copies else [])


EDGE_CASE_ROWS = {
    "ratings": _assign_ids(RATINGS, copies=True),
    "rating_changes": _assign_ids(RATING_CHANGES, copies=True),
    "item_titles": ITEM_TITLES,
    "story_visits": _assign_ids(STORY_VISITS, copies=True),
    "messages": _assign_ids(MESSAGES, copies=True),
    "scraped_message_lines": _assign_ids((line,) for line in SCRAPED_LINES),
    "movie_rating_lines": _assign_ids(RATING_LINES),
    "book_rating_lines": _assign_ids(RATING_LINES),
    "orders": [(-1, None), (-2, None), (-3, 1)],
    "lineitem": [
        (order, part) for order in (-1, -2, -3, -3, -4) for part in (1, 2, None)
    ],
}


def write_warehouse(sample_dir, output_dir):
    """Copy each sample table to ``output_dir`` with its edge-case rows appended."""
    for name in SCHEMAS:
        sample_table = pq.read_table(table_path(sample_dir, name))
        edge_cases = [
            dict(zip(sample_table.column_names, row)) for row in EDGE_CASE_ROWS[name]
        ]
        combined = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(edge_cases, sample_table.schema)]
        )
        pq.write_table(combined, table_path(output_dir, name))
    return str(output_dir)
