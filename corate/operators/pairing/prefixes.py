"""Pair items with few users by intersecting their user lists (prefix filtering).

Shuffle volume is quadratic in items per user for stripes, and in users per item for lists. Lists
are much cheaper when baskets are large and items have few users, as when the user and item roles
are swapped.

Each item's list is replicated to its users, and a pair is aggregated at its first common user. If
two items share n users, that user cannot be among the last n - 1 of either list, so those users
get no copy. Users with the largest baskets are sorted last, which avoids most comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    sort_array,
    struct,
    try_divide,
    when,
)

from corate.operators.pairing.columns import (
    Terms,
    get_entry_value_columns,
    one_per_user,
)
from corate.operators.pairing.sums import sum_terms
from corate.operators.skew import JoinLoad, estimate_num_tasks
from corate.storage.scratch import materialize_with_metrics

# Comparison cost is linear in list length, so items with more users than this use stripes.
MAX_LISTED_USERS = 64
# Lists take more steps, so use them only below this fraction of the shuffle volume of stripes.
LIST_BELOW_SHARE = 0.5


def is_list_eligible() -> Column:
    """Return whether an item's ``num_raters`` is small enough for list-based pairing."""
    return col("num_raters") <= MAX_LISTED_USERS


def should_use_lists(counts: DataFrame, load: JoinLoad, min_size: int) -> bool:
    """Estimate from each item's ``num_raters`` whether lists are cheaper than stripes."""
    num_users = col("num_raters").cast("double")
    list_size = when(is_list_eligible() & (num_users >= min_size), num_users)
    # Each entry is shuffled once per copy of its list, plus twice to build the list.
    shuffles_per_entry = num_users - (min_size - 1) + 2
    shuffle_volume, eligible_ratio = counts.select(
        F.sum(list_size * shuffles_per_entry),
        try_divide(F.sum(list_size), F.sum(num_users)),
    ).first()
    return (
        bool(shuffle_volume)
        and shuffle_volume < LIST_BELOW_SHARE * eligible_ratio**2 * load.joined_rows / 2
    )


def with_basket_sizes(entries: DataFrame) -> DataFrame | None:
    """Add each user's ``basket_size`` and materialize. Each user's entries must fit in one tile.

    Returns None if any entry has a null or duplicate key, which lists cannot represent.
    """
    window = Window.partitionBy("user_id")
    is_duplicate = lag("item").over(window.orderBy("item")) == col("item")
    sized = entries.withColumns(
        {"is_repeat": is_duplicate, "basket_size": count("*").over(window)}
    )
    invalid_count = count_if(expr("is_repeat OR user_id IS NULL OR item IS NULL"))
    materialized, metrics = materialize_with_metrics(sized, odd=invalid_count)
    return None if metrics["odd"] else materialized.drop("is_repeat")


def _build_suffix_lists(
    entries: DataFrame, values: list[str], min_size: int
) -> DataFrame:
    """Replicate each item's list to every ``user_id`` that could be a pair's first common user.

    Each row holds the suffix ``users`` starting at that user, their values as arrays, and the
    preceding users in ``earlier``.
    """
    user_list = sort_array(collect_list(struct("basket_size", "user_id", *values)))
    prefix = f"slice(audience.user_id, 1, greatest(size(audience) - {min_size - 1}, 0))"
    return (
        entries.groupBy("item")
        .agg(user_list.alias("audience"))
        .selectExpr("*", f"posexplode({prefix}) AS (at, user_id)")
        .selectExpr(
            "user_id",
            "item",
            "slice(audience.user_id, 1, at) AS earlier",
            "slice(audience.user_id, at + 1, size(audience)) AS users",
            *(
                f"slice(audience.`{name}`, at + 1, size(audience)) AS `{name}`"
                for name in values
            ),
        )
    )


def compute_list_pair_sums(
    entries: DataFrame, terms: Terms, min_size: int, load: JoinLoad
) -> DataFrame:
    """Compute ``pair_sums`` for list-eligible items, given entries from ``with_basket_sizes``."""
    values = get_entry_value_columns(entries.drop("basket_size"))[1:]
    lists = sort_array(collect_list(struct("item", "earlier", "users", *values)))
    common_users = "array_intersect(list.users, list2.users)"
    by_item = entries.repartition(estimate_num_tasks(entries, load.joined_rows), "item")
    pairs = (
        _build_suffix_lists(by_item, values, min_size)
        .repartition(
            estimate_num_tasks(entries, load.joined_rows, prefer_small=True), "user_id"
        )
        .groupBy("user_id")
        .agg(lists.alias("lists"))
        .selectExpr("*", "posexplode(lists) AS (at, list)")
        .selectExpr(
            "user_id", "list", "explode(slice(lists, at + 2, size(lists))) AS list2"
        )
        .filter(
            f"NOT arrays_overlap(list.earlier, list2.earlier) AND size({common_users}) >= {min_size}"
        )
    )
    value_exprs = (
        f"list{suffix}.`{name}`[array_position(list{suffix}.users, shared) - 1] AS `{name}{suffix}`"
        for name in values
        for suffix in ("", "2")
    )
    exploded = pairs.selectExpr("*", f"explode({common_users}) AS shared").selectExpr(
        "user_id", "list.item AS item", "list2.item AS item2", *value_exprs
    )
    # Rows are already partitioned by the first common user, so grouping by it avoids a shuffle.
    return sum_terms(exploded, {"size": one_per_user, **terms}, "user_id")
