"""Read short messages from any table or from scraped JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

MESSAGE_COLUMNS = ("message_id", "user_id", "text", "created_at")

# The text is read as a variant, because a string field would also accept numbers and objects.
_SCRAPED_SCHEMA = "struct<id: bigint, user: struct<id: bigint>, text: variant, created_at: string, seal: bigint>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}Z\z"
)


def as_messages(df: DataFrame, user: str = "user_id", text: str = "text") -> DataFrame:
    """Select the author and text columns as ``user_id`` and ``text``."""
    return df.select(df[user].alias("user_id"), df[text].cast("string").alias("text"))


def _parse_json_line(line: Column) -> Column:
    """Parse a line as the first element of an array whose second element is its checksum.

    The JSON parser stops after one value, so the checksum is used to detect trailing content:
    it is parsed intact only if nothing follows the line's first value.
    """
    wrapped_json = concat(lit("["), line, lit(',{"seal":'), xxhash64(line), lit("}]"))
    return from_json(wrapped_json, f"array<{_SCRAPED_SCHEMA}>", _STRICT_JSON)


def parse_scraped_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding the message columns and an ``is_valid`` flag.

    A valid line is exactly one JSON object with integers at ``id`` and ``user.id``, a string at
    ``text``, and a valid UTC timestamp such as ``2024-01-31T23:59:59Z`` at ``created_at``.
    """
    record = get("parsed", 0)
    checksum = get("parsed", 1)["seal"]
    is_single_object = (size("parsed") == 2) & (checksum == xxhash64("line"))
    text = record["text"]
    created_at = record["created_at"]
    columns = {
        "message_id": when(is_single_object, record["id"]),
        "user_id": record["user"]["id"],
        "text": when(schema_of_variant(text) == "STRING", text.cast("string")),
        "created_at": when(
            created_at.rlike(_UTC_TIMESTAMP_PATTERN), created_at.try_cast("timestamp")
        ),
    }
    return (
        lines_df.withColumn("parsed", _parse_json_line(col("line")))
        .withColumns(columns)
        .withColumn(
            "is_valid", expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        )
        .drop("parsed")
    )
