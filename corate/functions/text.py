"""String expressions for titles and message text."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_title(title: Column) -> Column:
    """Normalize a title to lowercase Unicode NFC, then collapse and trim spaces."""

    @pandas_udf("string")
    def to_lowercase_nfc(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_lowercase_nfc(title), " +", " "))


def contains_ignoring_ascii_case(text: Column, substring: str) -> Column:
    """Return whether ``text`` contains ``substring``, ignoring case for ASCII letters only."""
    return text.rlike(f"(?i){re.escape(substring)}")


def has_tab_or_newline(field: Column) -> Column:
    """Whether a value holds a tab or a line break, which unquoted files cannot carry."""
    return field.contains("\t") | field.contains("\n") | field.contains("\r")
