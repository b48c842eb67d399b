"""Prune heavy users' pairs that cannot reach the minimum size.

Each item *defers* the entries of its heaviest users while their squared weights sum to less than
the minimum size. By the Cauchy-Schwarz inequality, the deferred entries of two items then
contribute less than that minimum to their pair. Deferred entries therefore need not be joined to
each other: any qualifying pair is generated by other entries, and the deferred terms are added to
its sums afterwards. The cost of a user who rated every item becomes linear instead of quadratic.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_from_entries,
    struct,
)

from corate.operators.ordering import top_k
from corate.operators.pairing.columns import (
    Between,
    Folded,
    Terms,
    attach_to_both,
    get_entry_value_columns,
)
from corate.operators.pairing.rows import build_self_join_sides
from corate.operators.pairing.stripes import build_tiled_stripes
from corate.operators.skew import JoinLoad, exclude_flagged_pairs, lookup_join
from corate.storage.scratch import materialize

# Deferral adds two joins, so use it only when it prunes more than this fraction of all pairs.
DEFER_ABOVE_SHARE = 0.4
# Maximum number of deferred entries per item. The rest are paired normally.
MAX_DEFERRED = 64


class MinSumThreshold(NamedTuple):
    """A lower bound on one of the pair sums.

    Attributes:
        total: Name of the sum column.
        at_least: Minimum value, inclusive.
        is_weighted: Whether each user contributes the product of their two weights instead of 1.
    """

    total: str
    at_least: float
    is_weighted: bool


class HeavyUserPairs(NamedTuple):
    """The result of pairing heavy users' entries.

    Attributes:
        stripes: Pairs that must be generated, packed by ``build_tiled_stripes``.
        joined_rows: Row count of the underlying join.
        crowded: Skewed items with too many pairs to aggregate in one task, if any.
        deferred: Input for ``add_deferred_terms``, or None if the stripes are complete.
    """

    stripes: DataFrame
    joined_rows: float
    crowded: DataFrame | None
    deferred: DataFrame | None = None


def _collect_deferred_entries(
    entries: DataFrame, load: JoinLoad, threshold: MinSumThreshold
) -> DataFrame:
    """Build each item's ``deferred`` map (user to entry) and ``mass`` (sum of squared weights)."""
    heaviest_first = [desc(col("left_rows") + col("right_rows")), "user_id"]
    ranked = top_k(
        lookup_join(entries, load.hot_keys, "user_id"),
        "item",
        heaviest_first,
        MAX_DEFERRED,
    )
    squared_weight = F.pow("weight", 2) if threshold.is_weighted else lit(1)
    cumulative_mass = F.sum(squared_weight).over(
        Window.partitionBy("item").orderBy("rank")
    )
    user_entries = collect_list(
        struct("user_id", struct(*get_entry_value_columns(entries)))
    )
    return materialize(
        ranked.withColumn("mass", cumulative_mass)
        .filter(col("mass") < threshold.at_least)
        .groupBy("item")
        .agg(
            map_from_entries(user_entries).alias("deferred"),
            F.max("mass").alias("mass"),
        )
    )


def _pair_excluding_deferred(
    entries: DataFrame, deferred: DataFrame, between: Between | None
) -> HeavyUserPairs:
    """Self-join the entries, skipping pairs in which both entries are deferred."""
    is_deferred = expr(
        "coalesce(map_contains_key(deferred, user_id), false) AS is_deferred"
    )
    flagged = lookup_join(entries, deferred, "item", "left").select(
        *entries.columns, is_deferred
    )
    left, right = build_self_join_sides(flagged, between)
    right = exclude_flagged_pairs(right, "is_deferred")
    keys = ["user_id", "is_deferred"]
    load = JoinLoad.of_join(left, right, keys)
    stripes = build_tiled_stripes(
        (left, right), keys, load, get_entry_value_columns(entries), between
    )
    return HeavyUserPairs(
        stripes, load.joined_rows, load.crowded(left, keys, "item"), deferred
    )


def pair_heavy_users(
    entries: DataFrame,
    load: JoinLoad,
    between: Between | None,
    threshold: MinSumThreshold,
) -> HeavyUserPairs:
    """Pair the materialized entries of the hot keys in ``load``, using deferral if worthwhile."""
    min_rows_saved = DEFER_ABOVE_SHARE * load.joined_rows
    if load.hot_rows > min_rows_saved and (
        threshold.at_least > 1 or threshold.is_weighted
    ):
        pruned = _pair_excluding_deferred(
            entries, _collect_deferred_entries(entries, load, threshold), between
        )
        if load.hot_rows - pruned.joined_rows > min_rows_saved:
            return pruned
    left, right = build_self_join_sides(entries, between)
    stripes = build_tiled_stripes(
        (left, right), "user_id", load, get_entry_value_columns(entries), between
    )
    return HeavyUserPairs(stripes, load.hot_rows, load.crowded(left, "user_id", "item"))


def add_deferred_terms(
    sums: DataFrame, terms: Terms, deferred: DataFrame, threshold: MinSumThreshold
) -> DataFrame:
    """Add to each pair's sums the terms of users who were deferred for both items.

    Pairs whose upper bound is below the threshold are filtered out first, which is much cheaper
    than computing their terms.
    """

    def merge_deferred(name: str, aggregator: Folded) -> Column:
        def add_user_term(acc: Column, user_id: Column) -> Column:
            value = aggregator.term(col("deferred")[user_id], col("deferred2")[user_id])
            return aggregator.combine(acc, value)

        return coalesce(aggregate("shared", col(name), add_user_term), name).alias(name)

    upper_bound = col(threshold.total) + expr("coalesce((mass + mass2) / 2, 0)")
    return (
        attach_to_both(sums, deferred, "left")
        .filter(upper_bound >= threshold.at_least)
        .withColumn(
            "shared", expr("array_intersect(map_keys(deferred), map_keys(deferred2))")
        )
        .select(
            "item",
            "item2",
            *(merge_deferred(name, Folded.of(terms[name])) for name in terms),
        )
    )
