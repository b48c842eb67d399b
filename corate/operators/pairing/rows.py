"""Generate one row per item pair and common user, using tiled joins to handle skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from corate.operators.pairing.columns import (
    Between,
    as_second,
    attach_to_both,
    get_entry_value_columns,
    swap_where,
)
from corate.operators.skew import JoinLoad, lookup_join, tiled_join
from corate.storage.scratch import materialize


def measure_users(entries: DataFrame, between: Between | None = None) -> JoinLoad:
    """Measure the size of the self-join on ``user_id``. Its hot keys are the heavy users."""
    return JoinLoad.of_self_join(entries, "user_id", *(between or Between.everything()))


def split_heavy_users(
    entries: DataFrame, load: JoinLoad
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries into those of light users, who fit in one tile, and those of heavy users.

    The heavy users' entries are materialized, or None if there are no heavy users.
    """
    if load.hot_keys is None:
        return entries, None
    light_entries = lookup_join(entries, load.hot_keys, "user_id", "left_anti")
    heavy_entries = lookup_join(entries, load.hot_keys, "user_id", "left_semi")
    return light_entries, materialize(heavy_entries)


def build_self_join_sides(
    entries: DataFrame, between: Between | None
) -> tuple[DataFrame, DataFrame]:
    """Return the left and right inputs of the self-join that pairs the entries."""
    if between is None:
        return entries, as_second(entries, "user_id")
    flagged = entries.withColumns(between._asdict())
    return flagged.filter("is_left"), as_second(flagged.filter("is_right"), "user_id")


def pair_dedup_condition(between: Between | None, right_prefix: str = "") -> str:
    """Return a SQL predicate that deduplicates the pairs produced by the self-join.

    When a pair appears in both orders, the row with ``item < item2`` is kept.

    Args:
        right_prefix: Prefix that qualifies the second entry's column names.
    """
    if between is None:
        return f"item < {right_prefix}item2"
    is_one_way = f"NOT (is_right AND {right_prefix}is_left2)"
    return (
        f"item < {right_prefix}item2 OR (item > {right_prefix}item2 AND {is_one_way})"
    )


def build_tiled_pair_rows(
    entries: DataFrame, load: JoinLoad, between: Between | None = None
) -> DataFrame:
    """Build pair rows using a precomputed join load. With ``between``, the left entry comes first."""
    joined = tiled_join(
        *build_self_join_sides(entries, between), "user_id", load
    ).filter(pair_dedup_condition(between))
    value_columns = get_entry_value_columns(entries)
    return joined.select(
        "user_id", *value_columns, *(f"{name}2" for name in value_columns)
    )


def pair_rows(
    entries: DataFrame, between: Between | None = None, load: JoinLoad | None = None
) -> DataFrame:
    """Return one row per pair of entries from the same user, with ``item < item2``.

    Args:
        between: Optional restriction on which pairs are generated.
        load: Precomputed result of ``measure_users`` for these entries, if available.
    """
    rows = build_tiled_pair_rows(
        entries, load or measure_users(entries, between), between
    )
    return (
        rows
        if between is None
        else swap_where(rows, "item > item2", get_entry_value_columns(entries))
    )


def probe_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per given pair and user with entries for both of its items.

    Each pair is joined to the users of its rarer item, who are then looked up for the other item.
    The cost therefore depends on the requested pairs, not on how many items their users have
    rated. All columns of ``pairs`` are preserved.
    """
    user_counts = entries.groupBy("item").agg(count("*").alias("users"))
    # Use left joins: Spark underestimates the size of exploded pairs and must not broadcast them.
    with_counts = attach_to_both(pairs, user_counts, "left").withColumn(
        "is_swapped", expr("users > users2")
    )
    rarer_first = swap_where(
        with_counts.drop("users", "users2"), "is_swapped", ["item"]
    )
    probes = tiled_join(materialize(rarer_first), entries, "item")
    matched = lookup_join(probes, as_second(entries, "user_id"), ["user_id", "item2"])
    return swap_where(matched, "is_swapped", get_entry_value_columns(entries)).drop(
        "is_swapped"
    )


def rows_of_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Like ``probe_pairs``, for a large materialized table of distinct pairs with ``item < item2``.

    Light users are self-joined directly, which is cheaper than probing that many pairs. Only heavy
    users are probed.
    """
    load = measure_users(entries)
    light_entries, heavy_entries = split_heavy_users(entries, load)
    rows = lookup_join(
        build_tiled_pair_rows(light_entries, JoinLoad(load.light_rows)),
        pairs,
        ["item", "item2"],
    )
    return (
        rows
        if heavy_entries is None
        else rows.unionByName(probe_pairs(pairs, heavy_entries))
    )
