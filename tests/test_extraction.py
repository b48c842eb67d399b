"""Tests for extracting ratings from message text. All messages are synthetic."""

import pytest

from corate import MessageFormat, as_messages, message_ratings
from corate.operators.extraction import (
    CHECKIN,
    RATING_FORMATS,
    REVIEW,
    SONG,
    checkins_in,
    extract_ratings,
)
from tests.support import assert_rows

MESSAGES_SCHEMA = "user_id bigint, text string"
LINK = "http://example.com/a"

SONGS = {
    f"rated Blue by Ann 5 stars {LINK} #iTunes": ("Blue by Ann", 5.0),
    f"rated Stand by Me by Some Band 4 stars {LINK} #iTunes": (
        "Stand by Me by Some Band",
        4.0,
    ),
    f"RT rated Blue by Ann 9 stars {LINK} #iTunes": ("Blue by Ann", 9.0),
    "word " * 20_000
    + f"rated Late by Ann 0 stars {LINK} #iTunes": ("Late by Ann", 0.0),
    f"rated Blue by Ann 1 star {LINK} #iTunes": None,
    "rated Blue by Ann 5 stars #iTunes": None,
    f"rated Blue by Ann 5 stars {LINK} #itunes": None,
    f"rated Blue by Ann 4.5 stars {LINK} #iTunes": None,
    f"rated Blue\tMoon by Ann 4 stars {LINK} #iTunes": None,
    f"rated Blue by\nAnn 4 stars {LINK} #iTunes": None,
}
CHECKINS = {
    "I'm at Cafe (Upstairs) (1 Main St, New York)": ("Cafe", 1.0),
    "I'm at Diner (12 New York Ave, Washington)": ("Diner", 1.0),
    "I'm at Cafe (New York)": None,
    "I'm at Cafe (1 Main St, Boston)": None,
    "I’m at Cafe (1 Main St, New York)": None,
}
_REVIEW_TEMPLATE = "My review for '{}' on Rotten Tomatoes: {}"
REVIEWS = {
    _REVIEW_TEMPLATE.format("Ann's Day (Annas dag)", "1 star"): (
        "Ann's Day (Annas dag)",
        1.0,
    ),
    _REVIEW_TEMPLATE.format("X", "2 stars ")
    + _REVIEW_TEMPLATE.format("Y", "5 stars"): ("X", 2.0),
    _REVIEW_TEMPLATE.format("X", "3.5 stars"): None,
}


@pytest.mark.parametrize(
    ("message_format", "cases"), [(SONG, SONGS), (CHECKIN, CHECKINS), (REVIEW, REVIEWS)]
)
def test_each_format_extracts_expected_ratings(table, message_format, cases):
    cases = {**cases, None: None, "": None}
    ratings = message_ratings(table(MESSAGES_SCHEMA, enumerate(cases)), message_format)
    assert_rows(
        ratings,
        [(user, *rating) for user, rating in enumerate(cases.values()) if rating],
    )


def test_songs_keep_duplicates_and_reviews_drop_exact_duplicates(table):
    song = next(iter(SONGS))
    review = _REVIEW_TEMPLATE.format("X", "2 stars")
    texts = [song, song, review, review, _REVIEW_TEMPLATE.format("X", "3 stars")]
    messages = table(
        MESSAGES_SCHEMA, [(user, text) for text in texts for user in (1, None)]
    )
    assert_rows(message_ratings(messages, SONG), [(1, "Blue by Ann", 5.0)] * 2)
    assert_rows(message_ratings(messages, REVIEW), [(1, "X", 2.0), (1, "X", 3.0)])


def test_message_can_match_multiple_formats(table):
    text = "I'm at Cinema (1 Main St, New York) " + _REVIEW_TEMPLATE.format(
        "X", "4 stars"
    )
    ratings = extract_ratings(table(MESSAGES_SCHEMA, [(1, text)]), RATING_FORMATS)
    assert_rows(ratings, [(1, "checkin", "Cinema", 1.0), (1, "review", "X", 4.0)])


def test_city_name_is_regex_escaped(table):
    texts = ["I'm at Arch (1 Main St, St. Louis)", "I'm at Arch (1 Main St, Sty Louis)"]
    ratings = message_ratings(
        table(MESSAGES_SCHEMA, enumerate(texts)), checkins_in("St. Louis")
    )
    assert_rows(ratings, [(0, "Arch", 1.0)])


def test_supports_custom_format_and_input_schema(table):
    posts = table(
        "author string, body string", [("a", "7.5/10 for SOUP"), ("b", "../10 for tea")]
    )
    pattern = r"([\d.]+)/10 for (\w+)"
    dish_format = MessageFormat(
        "dish", pattern, item_groups=(2,), rating_group=1, fold_case=True
    )
    assert_rows(
        message_ratings(as_messages(posts, "author", "body"), dish_format),
        [("a", "soup", 7.5)],
    )
