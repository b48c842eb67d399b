"""Clean ratings for similarity: normalize titles, find duplicate profiles, filter to the k-core."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    broadcast,
    col,
    expr,
    grouping,
    lit,
    when,
    xxhash64,
)

from corate.functions.text import normalize_title
from corate.operators import skew
from corate.operators.skew import lookup_join
from corate.storage.scratch import materialize, make_state_checkpointer


def normalize_item_titles(ratings: DataFrame) -> DataFrame:
    """Normalize item titles and drop ratings whose normalized title is blank."""
    titles = materialize(
        ratings.select("item")
        .distinct()
        .withColumn("title", normalize_title(col("item")))
    )
    joined = lookup_join(ratings, titles.filter(col("title") != ""), "item")
    return joined.withColumn("item", col("title")).drop("title")


def _fingerprint() -> Column:
    """Aggregate a user's ratings into an order-independent hash, treating -0.0 as 0.0."""
    return bit_xor(xxhash64("item", col("rating") + 0.0))


def find_duplicate_profiles(ratings: DataFrame, min_items: int = 5) -> DataFrame:
    """Find users whose full set of ratings is identical to another user's.

    Users with the same fingerprint are verified, rating by rating, against the one with the
    smallest id. Mismatches are regrouped, so hash collisions cannot affect the result.

    Returns:
        ``user_id``, the group's smallest user id as ``group_id``, its ``group_size``, and the
        number of ``profile_items``.
    """
    ratings = ratings.select("user_id", "item", "rating")
    group_keys = ["fingerprint", "profile_items"]
    pending = materialize(
        ratings.groupBy("user_id")
        .agg(_fingerprint().alias("fingerprint"), F.count("*").alias("profile_items"))
        .filter(col("profile_items") >= min_items)
    )
    confirmed = []
    while not confirmed or not pending.isEmpty():
        representatives = pending.groupBy(*group_keys).agg(
            F.min("user_id").alias("group_id"), F.count("*").alias("n")
        )
        candidates = lookup_join(
            pending, representatives.filter("n > 1").drop("n"), group_keys
        )
        reference_ratings = ratings.selectExpr(
            "user_id AS group_id", "item", "rating AS model_rating"
        )
        candidate_ratings = lookup_join(ratings, candidates, "user_id")
        compared = lookup_join(
            candidate_ratings, reference_ratings, ["group_id", "item"], "left"
        )
        is_duplicate = bool_and(col("rating").eqNullSafe(col("model_rating"))).alias(
            "is_copy"
        )
        match_results = materialize(
            compared.groupBy(*candidates.columns).agg(is_duplicate)
        )
        confirmed.append(match_results.filter("is_copy"))
        pending = match_results.filter("NOT is_copy").select("user_id", *group_keys)
    members = reduce(DataFrame.union, confirmed)
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    groups = lookup_join(members, sizes.filter("group_size > 1"), "group_id")
    return groups.select("user_id", "group_id", "group_size", "profile_items")


def _count_ratings_per_key(ratings: DataFrame) -> DataFrame:
    """Count ``ratings`` per user and per item, with ``is_user`` indicating the key type."""
    grouped = ratings.groupingSets([["user_id"], ["item"]], "user_id", "item")
    return grouped.agg(
        (grouping("item") == 1).alias("is_user"), F.count("*").alias("ratings")
    )


def _flag_pruned_ratings(
    ratings: DataFrame, pruned_keys: DataFrame, count: int
) -> DataFrame:
    """Add ``is_lost``, true if a rating's user or item is among the ``count`` pruned keys."""
    flagged = ratings
    for key, predicate in (("user_id", "is_user"), ("item", "NOT is_user")):
        pruned = pruned_keys.filter(predicate).selectExpr(key, f"true AS lost_{key}")
        can_broadcast = count <= skew.MAX_BROADCAST_ROWS
        flagged = lookup_join(
            flagged, broadcast(pruned) if can_broadcast else pruned, key, "left"
        )
    return flagged.select(
        *ratings.columns, expr("(lost_user_id OR lost_item) <=> true is_lost")
    )


def filter_k_core(
    ratings: DataFrame, min_items: int = 10, min_raters: int = 10
) -> DataFrame:
    """Return the largest subset of ratings in which every user and item meets its minimum count.

    Removing a user can disqualify an item and vice versa, so pruning repeats until convergence.
    Most iterations remove very little, so they only scan the ratings and subtract the pruned ones
    from the checkpointed counts. The remaining ratings are rewritten only at convergence, or when
    the pruned ones are too many to broadcast.
    """
    checkpoint_ratings, checkpoint_counts, checkpoint_pruned = (
        make_state_checkpointer(ratings.sparkSession) for _ in range(3)
    )
    min_count = when(col("is_user"), min_items).otherwise(min_raters)

    def find_keys_to_prune(
        counts: DataFrame, decrement: Column
    ) -> tuple[DataFrame, int, int]:
        """Return the keys below the minimum, their count, and an upper bound on their ratings."""
        pruned_keys = checkpoint_pruned(
            counts.filter(col("ratings") - decrement < min_count)
        )
        return (
            pruned_keys,
            *pruned_keys.selectExpr("count(*)", "nvl(sum(ratings), 0)").first(),
        )

    while True:
        counts = checkpoint_counts(_count_ratings_per_key(ratings))
        prev_num_pruned, (pruned_keys, num_pruned, max_pruned_rows) = (
            0,
            find_keys_to_prune(counts, lit(0)),
        )
        while (
            num_pruned > prev_num_pruned and max_pruned_rows <= skew.MAX_BROADCAST_ROWS
        ):
            decrements = _count_ratings_per_key(
                _flag_pruned_ratings(ratings, pruned_keys, num_pruned).filter("is_lost")
            )
            decrements = broadcast(decrements.withColumnRenamed("ratings", "lost"))
            joined = lookup_join(
                counts, decrements, ["is_user", "user_id", "item"], "left"
            )
            prev_num_pruned, (pruned_keys, num_pruned, max_pruned_rows) = (
                num_pruned,
                find_keys_to_prune(joined, expr("nvl(lost, 0)")),
            )
        remaining = (
            _flag_pruned_ratings(ratings, pruned_keys, num_pruned)
            .filter("NOT is_lost")
            .drop("is_lost")
        )
        ratings = checkpoint_ratings(remaining)
        if num_pruned == prev_num_pruned:
            return ratings
