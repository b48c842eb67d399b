"""Page visits as implicit feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame


def to_visits(log_df: DataFrame) -> DataFrame:
    """Project a story visit log to ``user_id``, ``item``, ``at`` (event time) and ``event_id``."""
    return log_df.selectExpr(
        "user_id", "story_id AS item", "visited_at AS at", "visit_id AS event_id"
    )


def get_valid_visits(log_df: DataFrame) -> DataFrame:
    """Return the visits with a non-null user and story."""
    return to_visits(log_df).filter("user_id IS NOT NULL AND item IS NOT NULL")
