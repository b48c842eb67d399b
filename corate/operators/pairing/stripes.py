"""Compact pair representation. A *stripe* is one entry plus arrays of the entries it pairs with.

Stripes take far fewer rows and bytes than the equivalent pair rows, so they are cheaper to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count_if, sort_array, struct, when

from corate.operators.pairing.columns import Between, get_entry_value_columns
from corate.operators.pairing.rows import pair_dedup_condition
from corate.operators.skew import JoinLoad, Keys, tiled_join


def _build_baskets(
    entries: DataFrame, between: Between, num_partitions: int
) -> DataFrame:
    """Collect each user's entries into one row, with an array per value column, suffixed with 2.

    The arrays hold left-only entries, then entries on both sides, then right-only entries, with
    each section sorted by item. ``left_end`` and ``right_start`` mark the section boundaries.
    """
    is_left, is_right = between
    section = when(~is_right, 0).when(is_left, 1).otherwise(2).alias("section")
    value_columns = get_entry_value_columns(entries)
    array_exprs = (f"basket.`{name}` AS `{name}2`" for name in value_columns)
    return (
        entries.filter(is_left | is_right)
        .repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct(section, *value_columns))).alias("basket"),
            count_if(is_left).cast("int").alias("left_end"),
            count_if(~is_right).cast("int").alias("right_start"),
        )
        .selectExpr("left_end", "right_start", *array_exprs)
    )


def build_stripes(
    entries: DataFrame, between: Between | None, num_partitions: int
) -> DataFrame:
    """Build one stripe per left entry, holding the right entries after it in the user's basket.

    Args:
        entries: Entries of light users only (who fit in one tile), since a basket is a single row.
        num_partitions: Number of partitions to distribute the users across.
    """
    value_columns = get_entry_value_columns(entries)
    entry_exprs = (f"`{name}2`[at] AS `{name}`" for name in value_columns)
    partner_exprs = (
        f"slice(`{name}2`, skipped + 1, size(`{name}2`)) AS `{name}2`"
        for name in value_columns
    )
    return (
        _build_baskets(entries, between or Between.everything(), num_partitions)
        .selectExpr("*", "posexplode(item2) AS (at, item)")
        .selectExpr("*", "greatest(at + 1, right_start) AS skipped")
        .filter("at < left_end AND skipped < size(item2)")
        .selectExpr(*entry_exprs, *partner_exprs)
    )


def build_tiled_stripes(
    join_sides: tuple[DataFrame, DataFrame],
    on: Keys,
    load: JoinLoad,
    value_columns: Sequence[str],
    between: Between | None,
) -> DataFrame:
    """Build heavy users' stripes from ``build_self_join_sides`` output, one per left entry and tile."""
    partners_expr = f"filter(basket, partner -> {pair_dedup_condition(between, 'partner.')}) AS partners"
    array_exprs = (f"partners.`{name}2` AS `{name}2`" for name in value_columns)
    joined = tiled_join(*join_sides, on, load, packed_as="basket").selectExpr(
        "*", partners_expr
    )
    return joined.selectExpr(*(f"`{name}`" for name in value_columns), *array_exprs)


def explode_stripes(stripes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Explode stripes into pair rows without a shuffle."""
    partner_exprs = (f"`{name}2`[at] AS `{name}2`" for name in value_columns)
    exploded = stripes.selectExpr("*", "posexplode(item2) AS (at, partner)")
    return exploded.selectExpr(*(f"`{name}`" for name in value_columns), *partner_exprs)
