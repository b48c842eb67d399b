"""Parquet source tables for the built-in queries and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_RATING_LINES_SCHEMA = "line_id bigint, file_name string, line string"

# Only the columns that the library uses. Source tables may have more.
SCHEMAS = {
    "ratings": (
        "rating_id bigint, user_id bigint, item_id bigint, rating double, "
        "rated_at timestamp, received_at timestamp"
    ),
    "rating_changes": (
        "change_id bigint, user_id bigint, item_id bigint, change_kind string, rating double, "
        "changed_at timestamp, received_at timestamp"
    ),
    "item_titles": "item_id bigint, title string, genres array<string>",
    "story_visits": (
        "visit_id bigint, user_id bigint, story_id bigint, "
        "visited_at timestamp, received_at timestamp"
    ),
    "messages": (
        "message_id bigint, user_id bigint, text string, "
        "created_at timestamp, received_at timestamp"
    ),
    "scraped_message_lines": "line_id bigint, line string",
    "movie_rating_lines": _RATING_LINES_SCHEMA,
    "book_rating_lines": _RATING_LINES_SCHEMA,
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
