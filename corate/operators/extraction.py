"""Extract ratings from the text of short messages.

Patterns are case-sensitive Java regular expressions. The first match anywhere in the text is
used, and a dot does not match a line break.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
)

from corate.functions.scalars import is_finite


@dataclass(frozen=True)
class MessageFormat:
    """Rules for parsing a rating from one type of message.

    Attributes:
        kind: Short name of the format.
        pattern: Regex that matches messages in this format.
        keyword: Substring present in every match, used as a cheap prefilter for the regex.
        item_groups: Capture groups that make up the item name.
        separator: String used to concatenate the item groups.
        rating_group: Capture group holding the rating, or None for an implicit rating of 1.
        fold_case: Whether to lowercase item names so they compare case-insensitively.
        distinct: Whether to deduplicate identical ratings.
    """

    kind: str
    pattern: str
    keyword: str = ""
    item_groups: tuple[int, ...] = (1,)
    separator: str = " "
    rating_group: int | None = None
    fold_case: bool = False
    distinct: bool = True

    def matches(self, text: Column) -> Column:
        """Return whether the text matches this format."""
        return text.contains(self.keyword) & text.rlike(self.pattern)

    def rating_in(self, text: Column) -> Column:
        """Parse text into a struct of ``kind``, ``item`` and ``rating``; null if it has no match."""
        item = concat_ws(
            self.separator, *(self.group(text, idx) for idx in self.item_groups)
        )
        rating = (
            lit(1) if self.rating_group is None else self.group(text, self.rating_group)
        )
        parsed = struct(
            lit(self.kind).alias("kind"),
            (lower(item) if self.fold_case else item).alias("item"),
            rating.try_cast("double").alias("rating"),
        )
        return when(self.matches(text), parsed)

    def group(self, text: Column, index: int) -> Column:
        """Extract a capture group from the first match."""
        return regexp_extract(text, self.pattern, index)


# Patterns for messages posted by music players, check-in apps and review sites.
SONG_PATTERN = r"rated (.+?) by (.+?) ([0-9]) stars .*? #iTunes"
CHECKIN_PATTERN = r"I'm at (.+?) \(.*? {city}"
ANY_CITY_PATTERN = r"I'm at (.+?) \([^()]*, ([^,()]+)\)"
REVIEW_PATTERN = r"My review for '(.+?)' on Rotten Tomatoes: ([0-9]) star"
HASHTAG_PATTERN = r"#([A-Za-z0-9_]+)"


def checkins_in(city: str) -> MessageFormat:
    """Build the format for check-ins whose address contains ``city``."""
    return MessageFormat(
        "checkin", CHECKIN_PATTERN.format(city=re.escape(city)), keyword=city
    )


SONG = MessageFormat(
    "song",
    SONG_PATTERN,
    keyword="#iTunes",
    item_groups=(1, 2),
    separator=" by ",
    rating_group=3,
    distinct=False,
)
CHECKIN = checkins_in("New York")
CHECKIN_ANYWHERE = MessageFormat("checkin", ANY_CITY_PATTERN, "I'm at ")
REVIEW = MessageFormat("review", REVIEW_PATTERN, "Rotten Tomatoes", rating_group=2)
RATING_FORMATS = (SONG, CHECKIN, REVIEW)


def filter_by_keyword(messages: DataFrame, keyword: str) -> DataFrame:
    """Return the messages whose text contains ``keyword`` (case-sensitive)."""
    return messages.filter(col("text").contains(keyword))


def extract_groups(
    messages: DataFrame, message_format: MessageFormat, groups: Mapping[str, int]
) -> DataFrame:
    """Filter to matching messages and replace ``text`` with one column per capture group."""
    text = col("text")
    parsed = struct(
        *(message_format.group(text, idx).alias(name) for name, idx in groups.items())
    )
    # Emit the groups through a generator so that downstream filters do not re-evaluate the regex.
    matched = messages.filter(message_format.matches(text))
    return matched.select(*messages.drop("text").columns, inline(array(parsed)))


def extract_ratings(messages: DataFrame, formats: Sequence[MessageFormat]) -> DataFrame:
    """Parse messages into one row per message and matching format.

    Replaces ``text`` with ``kind``, ``item`` and ``rating``, applying all formats in a single pass.
    Drops rows with a null ``user_id``, an item that is empty or contains a tab, or a rating that
    is not a finite number.
    """
    parsed = array(
        *(message_format.rating_in(col("text")) for message_format in formats)
    )
    return (
        messages.filter("user_id IS NOT NULL")
        .select(*messages.drop("text").columns, inline(parsed))
        .filter(
            (col("item") != "") & ~col("item").contains("\t") & is_finite(col("rating"))
        )
    )


def message_ratings(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Extract ``user_id``, ``item`` and ``rating`` rows as input for a similarity job."""
    ratings = extract_ratings(messages, [message_format]).select(
        "user_id", "item", "rating"
    )
    return ratings.distinct() if message_format.distinct else ratings
