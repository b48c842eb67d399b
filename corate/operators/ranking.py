"""Rank scored pairs to find the top pairs overall and each item's nearest neighbors.

A ``measure`` argument is either the name of a score column, or a mapping from labels to column
names to rank by several scores in one pass. The selected score is returned as ``similarity``
and its label as ``measure``. Null scores are dropped, and ties go to the smaller item.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, greatest, inline, least, lit, struct

from corate.operators.ordering import SCORE_PRECISION, score_desc, top_k, top_k_overall
from corate.storage.scratch import materialize

Measure = str | Mapping[str, str]

_COUNT_COLUMNS = ("size", "num_raters", "num_raters2")


def unpivot_measures(
    similarities: DataFrame, measure: Measure, positive_only: bool = False
) -> DataFrame:
    """Unpivot score columns into one row per pair and measure, keeping the count columns."""
    columns_by_label = {measure: measure} if isinstance(measure, str) else measure
    score_structs = [
        struct(lit(label).alias("measure"), col(column).alias("similarity"))
        for label, column in columns_by_label.items()
    ]
    count_columns = [name for name in _COUNT_COLUMNS if name in similarities.columns]
    unpivoted = similarities.select(
        "item", "item2", *count_columns, inline(array(*score_structs))
    )
    similarity = col("similarity")
    return unpivoted.filter(
        similarity > SCORE_PRECISION if positive_only else similarity.isNotNull()
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, swapping each column with its counterpart suffixed with 2."""
    swap_map = {
        name: f"{name}2" for name in pairs.columns if f"{name}2" in pairs.columns
    }
    swap_map |= {second: first for first, second in swap_map.items()}
    reversed_pair = struct(
        *(col(swap_map.get(name, name)).alias(name) for name in pairs.columns)
    )
    return pairs.select(inline(array(struct(*pairs.columns), reversed_pair)))


def top_pairs(
    similarities: DataFrame, measure: Measure = "regularized_correlation", k: int = 100
) -> DataFrame:
    """Return the ``k`` most similar pairs overall. Each task keeps only its top ``k`` in a heap."""
    columns_by_label = {measure: measure} if isinstance(measure, str) else measure
    if len(columns_by_label) > 1:
        score_columns = list(columns_by_label.values())
        required_columns = (
            name
            for name in similarities.columns
            if name in (*_COUNT_COLUMNS, *score_columns)
        )
        scored_pairs = similarities.select("item", "item2", *required_columns).dropna(
            "all", subset=score_columns
        )
        similarities = materialize(scored_pairs)
    order = [score_desc("similarity"), "item", "item2"]
    measure_dfs = (
        unpivot_measures(similarities, {label: column})
        for label, column in columns_by_label.items()
    )
    return reduce(DataFrame.union, (top_k_overall(df, order, k) for df in measure_dfs))


def top_neighbors(
    similarities: DataFrame,
    measure: Measure = "regularized_correlation",
    k: int = 10,
    positive_only: bool = False,
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each ``item`` as ``item2``, with their ``rank``."""
    directed_pairs = symmetrize_pairs(
        unpivot_measures(similarities, measure, positive_only)
    )
    partition_keys = ["item"] if isinstance(measure, str) else ["item", "measure"]
    return top_k(directed_pairs, partition_keys, [score_desc("similarity"), "item2"], k)


def similar_to(
    similarities: DataFrame,
    item: object,
    measure: Measure = "regularized_correlation",
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` nearest neighbors of one item, which may be on either side of a pair."""
    target_item = lit(item)
    target_pairs = similarities.filter(
        (col("item") == target_item) | (col("item2") == target_item)
    )
    return top_neighbors(target_pairs, measure, k).filter(col("item") == target_item)


def get_most_rated_item(counts: DataFrame) -> object:
    """Return the item with the highest ``num_raters`` (the smallest on a tie), or None if empty."""
    top_row = counts.orderBy(desc("num_raters"), "item").first()
    return None if top_row is None else top_row["item"]


def build_neighbor_edges(neighbors: DataFrame) -> DataFrame:
    """Convert neighbor lists into deduplicated undirected edges with ``item < item2``."""
    endpoints = least("item", "item2").alias("item"), greatest("item", "item2").alias(
        "item2"
    )
    return neighbors.groupBy(*endpoints).agg(F.max("similarity").alias("similarity"))
