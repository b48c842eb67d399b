"""Aggregate terms over the common users of each item pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corate.operators.pairing.columns import (
    Between,
    Folded,
    Terms,
    get_entry_value_columns,
    is_weighted,
    one_per_user,
    product_of,
    swap_where,
)
from corate.operators.pairing.deferral import (
    MinSumThreshold,
    add_deferred_terms,
    pair_heavy_users,
)
from corate.operators.pairing.rows import measure_users, split_heavy_users
from corate.operators.pairing.stripes import build_stripes, explode_stripes
from corate.operators.skew import JoinLoad, lookup_join, estimate_num_tasks

# Maximum number of users an item can have for all its pairs to be aggregated in a single task.
MAX_USERS_PER_STRIPED_ITEM = 20_000


def sum_terms(rows: DataFrame, terms: Terms, *extra_keys: str) -> DataFrame:
    """Group the rows by item pair and aggregate each term."""
    value_columns = [name for name in rows.columns if f"{name}2" in rows.columns]
    first = {name: col(name) for name in value_columns}
    second = {name: col(f"{name}2") for name in value_columns}
    agg_specs = {name: Folded.of(term) for name, term in terms.items()}
    agg_exprs = (
        spec.aggregate(spec.term(first, second)).alias(name)
        for name, spec in agg_specs.items()
    )
    return rows.groupBy("item", "item2", *extra_keys).agg(*agg_exprs).drop(*extra_keys)


def _sum_stripes(
    stripes: DataFrame,
    value_columns: list[str],
    terms: Terms,
    between: Between | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate stripes by pair, first repartitioning them by item if ``num_partitions`` is set."""
    if num_partitions:
        stripes = stripes.repartition(num_partitions, "item")
    rows = explode_stripes(stripes, value_columns)
    extra_keys = []
    if between is not None:
        if num_partitions:
            # Include the partitioning column in the grouping keys to avoid another shuffle.
            rows = rows.withColumn("gathered_by", col("item"))
            extra_keys = ["gathered_by"]
        rows = swap_where(rows.filter("item != item2"), "item > item2", value_columns)
    return sum_terms(rows, terms, *extra_keys)


def _compute_unfiltered_sums(
    entries: DataFrame,
    terms: Terms,
    threshold: MinSumThreshold,
    between: Between | None,
    gather_by_item: bool,
    load: JoinLoad,
) -> DataFrame:
    """Compute complete sums for all pairs that meet the threshold, and for some that do not."""
    value_columns = get_entry_value_columns(entries)
    light_entries, heavy_entries = split_heavy_users(entries, load)
    heavy_pairs = (
        None
        if heavy_entries is None
        else pair_heavy_users(heavy_entries, load, between, threshold)
    )
    heavy_row_count = 0.0 if heavy_pairs is None else heavy_pairs.joined_rows
    num_agg_tasks = estimate_num_tasks(
        entries, load.light_rows + heavy_row_count, prefer_small=True
    )
    num_basket_tasks = estimate_num_tasks(
        entries, load.light_rows, prefer_small=not gather_by_item
    )

    stripes = build_stripes(light_entries, between, num_basket_tasks)
    if heavy_row_count > 0:
        stripes = stripes.union(heavy_pairs.stripes)

    if not gather_by_item:
        sums = _sum_stripes(stripes, value_columns, terms, between)
    elif heavy_pairs is None or heavy_pairs.crowded is None:
        sums = _sum_stripes(stripes, value_columns, terms, between, num_agg_tasks)
    else:
        regular, skewed = (
            lookup_join(stripes, heavy_pairs.crowded, "item", how)
            for how in ("anti", "semi")
        )
        sums = _sum_stripes(regular, value_columns, terms, between, num_agg_tasks)
        sums = sums.union(_sum_stripes(skewed, value_columns, terms, between))
    if heavy_pairs is None or heavy_pairs.deferred is None:
        return sums
    return add_deferred_terms(sums, terms, heavy_pairs.deferred, threshold)


def pair_sums(
    entries: DataFrame,
    terms: Terms | None = None,
    min_size: float = 1,
    *,
    min_users: int = 1,
    between: Between | None = None,
    gather_by_item: bool = False,
    load: JoinLoad | None = None,
) -> DataFrame:
    """Compute the ``size`` and the sum of each term for every item pair with common users.

    Args:
        entries: A materialized table, or a cheap view of one, because it is read more than once.
        terms: Terms to sum, keyed by output column name.
        min_size: Drop pairs with a smaller size. The size is the number of common users, or
            the sum of the products of their two weights if entries have a ``weight``.
        min_users: Also drop pairs with fewer common users, regardless of weights.
        between: Optional restriction on which pairs are generated.
        gather_by_item: Repartition by left item so that all its pairs are aggregated in one task
            and no partial sums are shuffled. Suitable for items with at most
            ``MAX_USERS_PER_STRIPED_ITEM`` users, and requires ``between`` to evaluate the same
            for all entries of an item. By default, pairs are partially aggregated map-side and
            then shuffled, which works however popular an item is. The default is always used for
            items whose pairs from heavy users would not fit in one task.
        load: Precomputed result of ``measure_users`` for these entries or a superset, if available.
    """
    size_term = product_of("weight") if is_weighted(entries) else one_per_user
    terms = {"size": size_term, **(terms or {})}
    threshold = MinSumThreshold("size", min_size, is_weighted(entries))
    if min_users > 1:
        terms["common_users"] = one_per_user
        threshold = MinSumThreshold("common_users", min_users, is_weighted=False)
    load = load or measure_users(entries, between)
    sums = _compute_unfiltered_sums(
        entries, terms, threshold, between, gather_by_item, load
    )
    meets_thresholds = (col("size") >= min_size) & (
        col(threshold.total) >= threshold.at_least
    )
    return sums.filter(meets_thresholds).drop("common_users")
