"""Frequent itemset mining over user-item interactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, sort_array, struct

from corate.operators.pairing import pair_sums, rows_of_pairs
from corate.operators.similarity import rater_counts
from corate.operators.skew import lookup_join
from corate.storage.scratch import materialize


def frequent_itemsets(
    interactions: DataFrame, min_users: int = 10, max_size: int = 4
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items with a support of at least ``min_users``.

    Candidates are generated by pairing frequent itemsets that differ only in their last item, using
    the same logic as for item pairs. Items are ordered by ascending frequency, so popular items
    appear in few prefixes, and a user's itemsets are paired only when they share a prefix.

    Returns:
        The sorted ``items``, the item count ``set_size``, and the support count ``users``.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    counts = rater_counts(interactions).filter(col("num_raters") >= min_users)
    singleton = array(struct("num_raters", "item")).alias("item")
    user_itemsets = lookup_join(interactions, counts, "item").select(
        "user_id", singleton
    )
    merged = array_union("item", "item2").alias("item")
    levels = []
    for size in range(2, max_size + 1):
        key = struct("user_id", F.slice("item", 1, size - 2).alias("start")).alias(
            "user_id"
        )
        entries = materialize(user_itemsets.select(key, "item"))
        frequent = materialize(pair_sums(entries, min_size=min_users))
        levels.append(frequent.select(merged, "size"))
        user_itemsets = rows_of_pairs(frequent, entries).select(
            "user_id.user_id", merged
        )
    return reduce(DataFrame.union, levels).select(
        sort_array("item.item").alias("items"),
        F.size("item").alias("set_size"),
        col("size").alias("users"),
    )
