"""Convert any table to the ratings schema: ``user_id``, ``item`` and ``rating``."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit, raise_error, struct, when

from corate.functions.scalars import is_finite
from corate.operators.skew import lookup_join
from corate.storage.scratch import materialize

RATING_COLUMNS = ("user_id", "item", "rating")
STATUS_OK = "ok"

BadRowPolicy = Literal["raise", "drop"]


def rating_status(has_keys: Column, rating: Column) -> Column:
    """Return a row's validation status: ``ok``, ``empty_key`` or ``bad_rating``."""
    value_status = when(is_finite(rating), STATUS_OK).otherwise("bad_rating")
    return when(has_keys, value_status).otherwise("empty_key")


def validate_ratings(
    df: DataFrame,
    user: str = "user_id",
    item: str = "item",
    rating: str | None = "rating",
    *,
    native_ids: bool = False,
) -> DataFrame:
    """Map three columns of ``df`` to the ratings schema and add a validation ``status``.

    Args:
        rating: None for implicit feedback, where every row is a rating of 1.
        native_ids: Preserve the item id type. By default ids are cast to strings, so "10"
            sorts before "9" in a pair.
    """
    rating_value = lit(1.0) if rating is None else df[rating].try_cast("double")
    ratings_df = df.select(df[user], df[item], rating_value).toDF(*RATING_COLUMNS)
    has_user, has_item = (
        col(key) != "" if data_type == "string" else col(key).isNotNull()
        for key, data_type in ratings_df.dtypes[:2]
    )
    validated_df = ratings_df.withColumn(
        "status", rating_status(has_user & has_item, col("rating"))
    )
    return (
        validated_df
        if native_ids
        else validated_df.withColumn("item", col("item").cast("string"))
    )


def accepted(validated_df: DataFrame, on_bad: BadRowPolicy = "drop") -> DataFrame:
    """Return ratings with an ``ok`` status. Others are dropped or fail the job, per ``on_bad``."""
    if on_bad not in ("raise", "drop"):
        raise ValueError(f"on_bad must be 'raise' or 'drop', not {on_bad!r}")
    is_valid = col("status") == STATUS_OK
    if on_bad == "raise":
        error_message = concat(lit("malformed rating: "), "status")
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return validated_df.filter(is_valid).select(*RATING_COLUMNS)


def as_ratings(
    df: DataFrame,
    user: str = "user_id",
    item: str = "item",
    rating: str | None = "rating",
    *,
    native_ids: bool = False,
    on_bad: BadRowPolicy = "raise",
) -> DataFrame:
    """Convert any table to ratings. See ``validate_ratings`` and ``accepted`` for the arguments."""
    return accepted(
        validate_ratings(df, user, item, rating, native_ids=native_ids), on_bad
    )


def deduplicate_ratings(ratings_df: DataFrame) -> DataFrame:
    """Drop exact duplicates. Different ratings of an item by the same user are all kept."""
    return ratings_df.select(*RATING_COLUMNS).distinct()


def aggregate_ratings(
    ratings_df: DataFrame, keep: Literal["max", "avg"] = "max"
) -> DataFrame:
    """Return the maximum or mean rating per user and item, materialized."""
    agg_expr = {"max": F.max, "avg": avg}[keep]("rating")
    return materialize(
        ratings_df.groupBy("user_id", "item").agg(agg_expr.alias("rating"))
    )


def is_valid_rating() -> Column:
    """Return a predicate for rating log rows that have a user, an item and a finite rating."""
    return (
        col("user_id").isNotNull()
        & col("item_id").isNotNull()
        & is_finite(col("rating"))
    )


def get_latest_ratings(log_df: DataFrame, with_order: bool = False) -> DataFrame:
    """Return the latest valid rating per user and item in a rating log, materialized.

    Args:
        with_order: Keep ``rated_at`` and ``rating_id``, the sort keys of a user's ratings.
    """
    latest = F.max(struct("rated_at", "rating_id", "rating")).alias("newest")
    grouped = log_df.filter(is_valid_rating()).groupBy(
        "user_id", col("item_id").alias("item")
    )
    projection = "newest.*" if with_order else "newest.rating"
    return materialize(grouped.agg(latest).select("user_id", "item", projection))


def get_interactions(
    events_df: DataFrame, user: str = "user_id", item: str = "item"
) -> DataFrame:
    """Return the distinct non-null ``user_id`` and ``item`` pairs, materialized."""
    interactions_df = events_df.select(
        events_df[user].alias("user_id"), events_df[item].alias("item")
    )
    return materialize(
        interactions_df.filter("user_id IS NOT NULL AND item IS NOT NULL").distinct()
    )


def get_purchases(orders_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
    """Return distinct customer and purchased part pairs, in the ``get_interactions`` schema."""
    order_customers_df = orders_df.select(
        col("o_orderkey").alias("l_orderkey"), "o_custkey"
    ).dropna()
    return get_interactions(
        lookup_join(order_lines_df, order_customers_df, "l_orderkey"),
        "o_custkey",
        "l_partkey",
    )
