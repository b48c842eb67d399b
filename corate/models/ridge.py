"""Fit item-to-item weights by ridge regression, so correlated neighbors are not double-counted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, inline, struct

from corate.operators.pairing import rows_of_pairs
from corate.operators.skew import lookup_join
from corate.storage.scratch import materialize


def _solve_normal_equations(
    gram_entries: Column, num_neighbors: int, reg_param: float
) -> Column:
    """Solve each item's normal equations. Index 0 is the item, and its neighbors follow by rank."""

    @arrow_udf("array<double>")
    def solve(systems: pa.Array) -> pa.Array:
        system_idx = systems.value_parent_indices().to_numpy()
        row, column, user_counts = (
            field.to_numpy() for field in systems.flatten().flatten()
        )
        gram = np.zeros((len(systems), num_neighbors + 1, num_neighbors + 1))
        gram[system_idx, row, column] = gram[system_idx, column, row] = user_counts
        weights = np.linalg.solve(
            gram[:, 1:, 1:] + reg_param * np.eye(num_neighbors), gram[:, 1:, :1]
        )
        offsets = np.arange(len(systems) + 1, dtype=np.int32) * num_neighbors
        return pa.ListArray.from_arrays(offsets, weights.ravel())

    return solve(gram_entries)


def fit_neighbor_weights(
    interactions: DataFrame, neighbors: DataFrame, reg_param: float = 10.0
) -> DataFrame:
    """Fit the ``weight`` of each neighbor ``item2`` in a linear model of interactions with ``item``.

    With binary interactions, the normal equations consist of co-occurrence counts. These are
    computed once for all items, leaving one small system per item, sized by its neighbor list.

    Args:
        interactions: Materialized, distinct ``user_id`` and ``item`` rows.
        neighbors: Neighbor lists from ``top_neighbors``, with co-rater and rater counts.
    """
    neighbors = materialize(
        neighbors.selectExpr(
            "item AS target", "item2 AS item", "rank", "size", "num_raters2"
        )
    )
    max_rank = neighbors.select(F.max("rank")).first()[0] or 1
    neighbor_list = collect_list(struct("item", "rank")).over(
        Window.partitionBy("target")
    )
    neighbor_pairs = (
        neighbors.select("target", "item", "rank", neighbor_list.alias("fellows"))
        .select("target", "item", "rank", inline("fellows").alias("item2", "rank2"))
        .filter("item < item2")
    )
    distinct_pairs = materialize(neighbor_pairs.select("item", "item2").distinct())
    cooccurrences = (
        rows_of_pairs(distinct_pairs, interactions).groupBy("item", "item2").count()
    )
    gram_entries = (
        lookup_join(neighbor_pairs, cooccurrences, ["item", "item2"])
        .select("target", "rank", "rank2", "count")
        .union(neighbors.selectExpr("target", "rank", "rank", "num_raters2"))
        .union(neighbors.selectExpr("target", "rank", "0", "size"))
    )
    sparse_gram = collect_list(struct("rank", "rank2", "count"))
    solutions = gram_entries.groupBy("target").agg(
        _solve_normal_equations(sparse_gram, max_rank, reg_param).alias("weights")
    )
    return neighbors.join(solutions, "target").selectExpr(
        "target AS item", "item AS item2", "weights[rank - 1] AS weight"
    )
